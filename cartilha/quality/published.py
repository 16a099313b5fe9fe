"""Audits of published source data: value validation, coverage and rate reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.literacy import has_score, is_literate, get_target_columns
from cartilha.functions.numbers import point_difference, rounded_percent
from cartilha.operators.combining import union_with_label
from cartilha.operators.joins import join_on
from cartilha.schema import LEVEL_SHARES, MUNICIPALITY_YEAR

# The nine published level shares are each rounded, so their sum may differ from 100 by this much.
LEVEL_SUM_TOLERANCE = 0.5


def rate_reconciliation(
    students: DataFrame, results: DataFrame, location_key: str
) -> DataFrame:
    """Compare published rates with those of scored students, per location, year and network."""
    join_keys = [location_key, "ano", "rede"]
    published = results.select(
        *join_keys, F.col("taxa_alfabetizacao").alias("published_rate")
    )
    computed = (
        students.filter(has_score())
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("scored"),
            rounded_percent(F.count_if(is_literate()), F.count("*")).alias(
                "computed_rate"
            ),
        )
    )
    joined = join_on(published.dropna().distinct(), computed, join_keys, "inner")
    return joined.withColumn(
        "difference", point_difference("computed_rate", "published_rate")
    )


def rule_violations(df: DataFrame, location_key: str) -> DataFrame:
    """Count violations per location, year and rule in a normalised results or targets table.

    Null values do not count as violations.
    """
    violations = [
        F.when(is_violated, name)
        for name, is_violated in _value_rules(df.columns).items()
    ]
    rule_name = F.explode(F.array_compact(F.array(*violations))).alias("rule_name")
    return (
        df.select(F.col(location_key).alias("place"), "ano", rule_name)
        .groupBy("place", "ano", "rule_name")
        .agg(F.count("*").alias("row_count"))
    )


def coverage(
    students: DataFrame, results: DataFrame, targets: DataFrame, directory: DataFrame
) -> DataFrame:
    """Count rows in each normalised table per municipality and year, and flag completeness."""
    tables = {"student_rows": students, "result_rows": results, "target_rows": targets}
    tagged = union_with_label(
        "table", {name: df.select(*MUNICIPALITY_YEAR) for name, df in tables.items()}
    )
    counts = (
        tagged.dropna()
        .groupBy(*MUNICIPALITY_YEAR)
        .agg(*[F.count_if(F.col("table") == name).alias(name) for name in tables])
    )
    directory_keys = (
        directory.select("id_municipio")
        .distinct()
        .withColumn("in_directory", F.lit(True))
    )
    return (
        join_on(counts, directory_keys, ["id_municipio"])
        .fillna({"in_directory": False})
        .withColumn("is_complete", F.col("in_directory") & (F.least(*tables) > 0))
    )


def _value_rules(columns: list[str]) -> dict[str, Column]:
    """Return the rules that apply to `columns`, each as a predicate that is true on violation."""

    def is_outside_percent_range(*names: str) -> Column:
        values = F.array(*names)
        return (F.array_min(values) < 0) | (F.array_max(values) > 100)

    rules = {"rate_range": is_outside_percent_range("taxa_alfabetizacao")}
    if set(LEVEL_SHARES) <= set(columns):
        total = F.round(sum(map(F.col, LEVEL_SHARES)), 2)
        rules["level_sum"] = ~total.between(
            100 - LEVEL_SUM_TOLERANCE, 100 + LEVEL_SUM_TOLERANCE
        )
    if targets := list(get_target_columns(columns).values()):
        decrease_flags = [
            F.col(t) < F.array_max(F.array(*targets[: i + 1]))
            for i, t in enumerate(targets)
        ]
        rules["target_range"] = is_outside_percent_range(*targets)
        rules["target_order"] = F.array_max(F.array(*decrease_flags))
    return rules
