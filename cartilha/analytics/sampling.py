"""Student sampling for audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.grouping import distinct
from cartilha.operators.joins import join_on
from cartilha.operators.ordered import top_n_per_group
from cartilha.schema import MUNICIPALITY_YEAR


def draw_stratified_sample(
    students: DataFrame, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` distinct students from each municipality and year.

    Selects the students with the lowest seeded hashes, so the sample is independent of row order,
    partitioning and duplicates, and each task emits only its local top N candidates.
    `sample_weight` is the number of students that each sampled student represents.
    """
    unit_keys = [*MUNICIPALITY_YEAR, "id_aluno"]
    population = distinct(students.select(*unit_keys).dropna())
    stratum_sizes = population.groupBy(*MUNICIPALITY_YEAR).agg(
        F.count("*").alias("stratum_size")
    )
    sort_keys = [F.xxhash64(F.lit(seed), *unit_keys), "id_aluno"]
    sample = top_n_per_group(population, MUNICIPALITY_YEAR, sort_keys, per_stratum)
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    # A null-safe join adds no not-null filters, so both sides still reuse the distinct shuffle.
    sample_with_sizes = join_on(
        sample, stratum_sizes, MUNICIPALITY_YEAR, null_matches=True
    )
    return sample_with_sizes.withColumn("sample_weight", weight)
