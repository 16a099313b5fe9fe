"""Tests for models with a unique solution, against slow row-level reference implementations."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from cartilha.models import booklets, factors, multilevel, queries, raking, shrinkage
from cartilha.operators.small import small_table
from cartilha.sql_specs import sql_spec
from tests.support import (
    assert_rows,
    collect_rows,
    run_duckdb_sql,
    make_source_df,
    write_source_tables,
)


@pytest.fixture(scope="module")
def students(odd_tables) -> pd.DataFrame:
    return run_duckdb_sql(sql_spec("located_students"), odd_tables).to_pandas(
        integer_object_nulls=True
    )


def scored(students: pd.DataFrame, *keys: str) -> pd.DataFrame:
    return students[np.isfinite(students.proficiencia)].dropna(subset=list(keys))


class TestRaking:
    def alternate_scaling(self, students: pd.DataFrame) -> list[tuple]:
        has_valid_weight = students.peso_aluno.between(0, math.inf, "neither")
        is_valid = np.isfinite(students.proficiencia) & has_valid_weight
        cells = (
            students.assign(weight=students.peso_aluno.where(is_valid, 0))
            .groupby(["ano", "id_municipio", "rede"])
            .weight.agg(["size", "sum"])
            .query("sum > 0")
            .reset_index()
        )
        margins = [
            cells.groupby(["ano", key]).ngroup().values
            for key in ("id_municipio", "rede")
        ]
        sizes = cells["size"].to_numpy()
        totals = cells["sum"].to_numpy()
        for _, margin in product(range(20_000), margins):
            totals = (
                totals
                * (np.bincount(margin, sizes) / np.bincount(margin, totals))[margin]
            )
        raked_cells = cells.assign(factor=totals / cells["sum"], total=totals)
        return list(raked_cells.itertuples(index=False, name=None))

    def test_factors_match_iterative_proportional_fitting(
        self, spark, odd_tables, students
    ):
        expected = self.alternate_scaling(students)
        assert_rows(queries.weight_raking(spark, odd_tables), expected, 1e-8)

    def test_handles_sparsely_connected_and_disconnected_networks(self, spark):
        cells = [
            (1, "m1", "a", 1.0, 200),
            (1, "m2", "a", 0.001, 1),
            (1, "m2", "b", 50.0, 2),
            (1, "m3", "b", 2.0, 300),
            (1, "m4", "c", 3.0, 5),
            (2, "m1", "a", 4.0, 5),
        ]
        rows = [
            {
                "ano": year,
                "id_municipio": municipality,
                "rede": network,
                "peso_aluno": weight,
            }
            for year, municipality, network, weight, size in cells
            for _ in range(size)
        ]
        df = make_source_df(
            spark, "alunos", [row | {"proficiencia": 700.0} for row in rows]
        )
        assert_rows(
            raking.raked_weights(df), self.alternate_scaling(df.toPandas()), 1e-8
        )


class TestBooklets:
    def least_squares(self, students: pd.DataFrame) -> list[tuple]:
        results = []
        for year, rows in scored(students, "ano", "id_escola", "caderno").groupby(
            "ano"
        ):
            design = pd.get_dummies(rows.caderno, dtype=float)
            scale = np.sqrt(design.sum())
            demeaned_design = design - design.groupby(rows.id_escola).transform("mean")
            demeaned_scores = rows.proficiencia - rows.groupby(
                "id_escola"
            ).proficiencia.transform("mean")
            effects = (
                np.linalg.lstsq(demeaned_design / scale, demeaned_scores, rcond=1e-9)[0]
                / scale
            )
            for booklet, group in rows.groupby("caderno").proficiencia:
                adjusted_mean = rows.proficiencia.mean() + effects[booklet]
                results.append(
                    (int(year), booklet, len(group), group.mean(), adjusted_mean)
                )
        return results

    def test_means_match_dense_least_squares(self, spark, odd_tables, students):
        assert_rows(
            queries.booklet_difficulty(spark, odd_tables), self.least_squares(students)
        )

    def test_handles_chained_and_disconnected_booklets(self, spark):
        assignments = [
            (f"s{i}", f"b{i + offset}") for i in range(6) for offset in (0, 0, 1)
        ]
        assignments += [
            ("apart", "x"),
            ("apart", "y"),
            ("apart", "y"),
            ("alone", "z"),
            ("alone", "z"),
        ]
        scores = np.random.default_rng(0).normal(750, 40, len(assignments))
        rows = [
            {
                "ano": 2024,
                "id_escola": school,
                "caderno": booklet,
                "proficiencia": score,
            }
            for (school, booklet), score in zip(assignments, scores)
        ]
        df = make_source_df(spark, "alunos", rows)
        assert_rows(
            booklets.compute_booklet_means(df), self.least_squares(df.toPandas())
        )


class TestFactors:
    def test_full_gradient_is_zero_at_fitted_coefficients(
        self, spark, odd_tables, students
    ):
        terms = collect_rows(queries.literacy_factor_model(spark, odd_tables))
        features = students.assign(intercept=None).map(
            lambda x: x if x is None else str(x)
        )
        design = np.array(
            [[x == value for x in features[name]] for name, value, _, _ in terms]
        ).T
        assert set(design.sum(axis=1)) == {4}
        assert design.sum(axis=0).tolist() == [count for _, _, count, _ in terms]

        coefficients = np.log([odds_ratio for *_, odds_ratio in terms])
        penalty_mask = np.array([name != "intercept" for name, *_ in terms])
        errors = (
            1 / (1 + np.exp(-(design @ coefficients))) - students.is_literate.to_numpy()
        )
        gradient = (
            design.T @ errors / len(students) + 2 * 0.0005 * coefficients * penalty_mask
        )
        assert np.abs(gradient).max() < 1e-11

    def test_odds_ratios_are_null_for_single_class_outcome(self, spark):
        students_df = make_source_df(
            spark, "alunos", [{"ano": 2024, "alfabetizado": "Sim"}]
        )
        states_df = small_table(spark, [], "id_municipio string, sigla_uf string")
        terms = [
            ("intercept", None),
            ("ano", "2024"),
            ("sigla_uf", None),
            ("rede", None),
        ]
        assert_rows(
            factors.estimate_odds_ratios(students_df, states_df),
            [(*term, 1, None) for term in terms],
        )


class TestShrinkage:
    def fit_and_verify(self, schools: list[tuple[int, int]]) -> tuple[float, float]:
        """Fit and return the beta prior, asserting no nearby or grid point has higher likelihood."""

        def log_likelihood(a: float, b: float) -> float:
            def log_pochhammer(x: float, count: int) -> float:
                return math.fsum(math.log(x + i) for i in range(count))

            return math.fsum(
                log_pochhammer(a, k)
                + log_pochhammer(b, n - k)
                - log_pochhammer(a + b, n)
                for k, n in schools
            )

        literate_counts, sizes = np.array(schools).T
        histograms = [
            np.column_stack(np.unique(values, return_counts=True)).astype(float)
            for values in (literate_counts, sizes - literate_counts, sizes)
        ]
        a, b = shrinkage.fit_beta_prior(*histograms)
        nearby = [(a * x, b * y) for x, y in product((0.9999, 1, 1.0001), repeat=2)]
        candidates = np.clip(
            [*nearby, *product(np.geomspace(0.01, 1e4, 9), repeat=2)], 0.01, 1e4
        )
        assert (
            log_likelihood(a, b)
            >= max(log_likelihood(*params) for params in candidates) - 1e-10
        )
        return a, b

    def test_uses_maximum_likelihood_prior_per_year(self, spark, odd_tables, students):
        expected = []
        for year, rows in students.groupby("ano"):
            schools = list(
                rows.groupby("id_escola").is_literate.agg(["sum", "size"]).itertuples()
            )
            a, b = self.fit_and_verify([(k, n) for _, k, n in schools])
            expected += [
                (
                    int(year),
                    school,
                    n,
                    k,
                    100 * a / (a + b),
                    100 * (k + a) / (n + a + b),
                )
                for school, k, n in schools
            ]
        assert_rows(queries.school_rate_shrinkage(spark, odd_tables), expected)

    @pytest.mark.parametrize(
        ("schools", "limits"),
        [
            ([(3, 10)] * 20, {1: 10_000}),
            ([(7, 10)] * 20, {0: 10_000}),
            ([(0, 10)] * 5, {0: 0.01, 1: 10_000}),
            ([(10, 10)] * 5, {0: 10_000, 1: 0.01}),
            ([(0, 10)] * 5 + [(10, 10)] * 15, {1: 0.01}),
            ([(0, 10)] * 15 + [(10, 10)] * 5, {0: 0.01}),
        ],
    )
    def test_priors_at_parameter_bounds(self, schools, limits):
        prior = self.fit_and_verify(schools)
        assert {index: prior[index] for index in limits} == pytest.approx(limits)


class TestMultilevel:
    def log_likelihood(self, rows: pd.DataFrame, parameters: np.ndarray) -> float:
        mean, municipality_var, school_var, student_var = parameters
        total = 0.0
        for _, group in rows.groupby("id_municipio"):
            ids = pd.factorize(group.id_escola)[0]
            residuals = group.proficiencia.to_numpy() - mean
            covariance = (
                municipality_var
                + school_var * (ids[:, None] == ids)
                + student_var * np.eye(len(ids))
            )
            total -= np.linalg.slogdet(covariance)[1] + residuals @ np.linalg.solve(
                covariance, residuals
            )
        return total / 2

    def test_estimates_are_local_likelihood_maximum(self, spark, odd_tables, students):
        by_year = scored(students, "ano", "id_municipio", "id_escola").groupby("ano")
        results = collect_rows(queries.multilevel_score_model(spark, odd_tables))
        assert len(results) == by_year.ngroups
        for (
            year,
            student_count,
            school_count,
            municipality_count,
            *estimates,
        ) in results:
            rows = by_year.get_group(year)
            distinct_scores = rows.groupby(
                ["id_municipio", "id_escola"]
            ).proficiencia.nunique()
            assert (student_count, school_count) == (len(rows), len(distinct_scores))
            assert municipality_count == rows.id_municipio.nunique()
            if not (
                student_count > school_count > municipality_count > 1
                and distinct_scores.max() > 1
            ):
                assert estimates == [None] * 4
                continue
            fitted_loglik = self.log_likelihood(rows, np.array(estimates))
            for delta in (*0.02 * np.eye(4), *-0.02 * np.eye(4)):
                assert (
                    self.log_likelihood(rows, np.maximum(estimates + delta, 0))
                    <= fitted_loglik + 1e-9
                )

    def test_handles_zero_variance_and_degenerate_years(self, spark):
        combinations = list(
            product("ab", [("low", -10.0), ("high", 10.0)], (-1.0, 1.0))
        )
        rows = [
            {
                "ano": year,
                "id_municipio": municipality,
                "id_escola": school,
                "proficiencia": score,
            }
            for code, (school, school_effect), residual in combinations
            for year, municipality, score in [
                (1, code, 700 + school_effect + residual),
                (2, code, 700.1 + school_effect),
                (3, "only", 700 + school_effect + residual),
            ]
        ]
        unfitted_rows = [(2, 8, 4, 2, *[None] * 4), (3, 8, 2, 1, *[None] * 4)]
        result_df = multilevel.estimate_variance_components(
            make_source_df(spark, "alunos", rows)
        )
        assert_rows(
            result_df, [(1, 8, 4, 2, 700.0, 0.0, 99.0, 2.0), *unfitted_rows], 1e-6
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.weight_raking,
        queries.booklet_difficulty,
        queries.school_rate_shrinkage,
        queries.absent_score_imputation,
        queries.municipality_profile_clusters,
        queries.target_risk_model,
        queries.target_outlook_2030,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_source_tables(tmp_path)).isEmpty()
