"""Raking of sampling weights to the enrolment of each municipality and each network.

A cell's factor is the product of a municipality factor and a network factor. Given the network
factors, the municipality factors have a closed form, so only the few network factors per year need
solving. Newton's method takes a few passes where iterative proportional fitting can take hundreds.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.literacy import is_respondent
from cartilha.models.fitting import CellBatch, minimize, pack_groups, sum_by_year
from cartilha.operators.joins import lookup
from cartilha.operators.small import collect_small, small_table
from cartilha.sources.scratch import materialize


def raked_weights(students: DataFrame) -> DataFrame:
    """Compute the raking `factor` for each year, municipality and network with respondents.

    The factors make `calibrated_total` sum to `students` for every municipality and for
    every network within a year.
    """
    keys = ["ano", "id_municipio", "rede"]
    cells = materialize(
        students.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("students"),
            F.sum(F.when(is_respondent(), F.col("peso_aluno"))).alias("weight_sum"),
        )
        .dropna(subset="weight_sum")
    )
    # Each window partition has only one row per network.
    window = Window.partitionBy("ano", "id_municipio")
    scaled_total = F.sum(F.col("weight_sum") * F.col("network_factor")).over(window)
    factor = F.col("network_factor") * F.sum("students").over(window) / scaled_total
    return (
        lookup(cells, _network_factors(cells), ["ano", "rede"])
        .select(*cells.columns, factor.alias("factor"))
        .withColumn("calibrated_total", F.col("weight_sum") * F.col("factor"))
    )


def _network_factors(cells: DataFrame) -> DataFrame:
    ratios = cells.groupBy("ano", "rede").agg(F.sum("students") / F.sum("weight_sum"))
    networks = defaultdict(list)
    initial_factors = defaultdict(list)
    for year, network, ratio in sorted(collect_small(ratios, "networks")):
        networks[year].append(network)
        initial_factors[year].append(ratio)
    municipalities = pack_groups(cells, "id_municipio")

    def evaluate_objective(log_factors_by_year: dict) -> dict:
        parameters = {
            year: (networks[year], log_factors)
            for year, log_factors in log_factors_by_year.items()
        }
        derivatives = {}
        for year, sums in sum_by_year(
            municipalities, _raking_objective, parameters
        ).items():
            size = len(networks[year])
            derivatives[year] = (
                sums[0],
                sums[1 : size + 1],
                sums[size + 1 :].reshape(size, size),
            )
        return derivatives

    solutions = minimize(
        evaluate_objective,
        {year: np.log(ratios) for year, ratios in initial_factors.items()},
    )
    rows = [
        (year, network, factor)
        for year, log_factors in solutions.items()
        for network, factor in zip(networks[year], np.exp(log_factors))
    ]
    return small_table(
        cells.sparkSession, rows, "ano long, rede string, network_factor double"
    )


def _raking_objective(
    cells: CellBatch, parameters: tuple[list[str], np.ndarray]
) -> np.ndarray:
    """Evaluate the convex objective, its gradient and its Hessian at the networks' log factors.

    The gradient is each network's calibrated total minus its enrolment, so it is 0 at the solution.
    """
    networks, log_factors = parameters
    weights, students = np.zeros((2, cells.group_count, len(networks)))
    cell_index = cells.group, cells.positions("rede", networks)
    weights[cell_index], students[cell_index] = cells["weight_sum"], cells["students"]

    scaled = weights * np.exp(log_factors)
    scaled_total = scaled.sum(axis=1, keepdims=True)
    enrolment = students.sum(axis=1, keepdims=True)
    shares = scaled / scaled_total
    calibrated = enrolment * shares
    has_students = students > 0
    loss = np.sum(
        students[has_students]
        * (1 + np.log(students[has_students] / calibrated[has_students]))
    )
    # Build the Hessian from its off-diagonal terms so each row sums to 0 without cancellation error.
    off_diagonal = calibrated.T @ shares
    np.fill_diagonal(off_diagonal, 0)
    hessian = np.diag(off_diagonal.sum(axis=1)) - off_diagonal
    return np.concatenate(
        [[loss], (calibrated - students).sum(axis=0), hessian.ravel()]
    )
