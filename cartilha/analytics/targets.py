"""Comparisons of results with agreed targets, to show where investment is needed most.

Target tables must be normalised. Each yearly edition restates the targets for all years. A year's
rate is compared with the target from that year's edition. If networks or duplicate rows have
conflicting targets, the maximum is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.analytics.rates import compute_municipal_rates
from cartilha.functions.literacy import target_for_row_year, get_target_columns
from cartilha.functions.numbers import point_difference, rounded_percent
from cartilha.operators.combining import union_with_label
from cartilha.operators.joins import join_on
from cartilha.operators.ordered import running_sum
from cartilha.schema import MUNICIPALITY_YEAR, STATE_YEAR


def get_yearly_targets(targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum same-year `target` per group of `keys`, which must include `ano`."""
    return targets.groupBy(*keys).agg(
        F.max(target_for_row_year(targets.columns)).alias("target")
    )


def with_target_gap(
    rates: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the year's `target` and `gap` (`rate` minus `target`); a shortfall is negative."""
    rates_with_targets = join_on(rates, get_yearly_targets(targets, keys), keys)
    return rates_with_targets.withColumn("gap", point_difference("rate", "target"))


def unpivot_targets(
    national: DataFrame, state: DataFrame, municipal: DataFrame
) -> DataFrame:
    """Unpivot the three target tables by target year and union their distinct, non-null targets."""

    def unpivot_years(targets: DataFrame, geo_col: str | None) -> DataFrame:
        year_structs = [
            F.struct(
                F.lit(year).cast("long").alias("target_year"),
                F.col(name).alias("target"),
            )
            for year, name in get_target_columns(targets.columns).items()
        ]
        key = F.col(geo_col) if geo_col else F.lit(None).cast("string")
        return targets.select(
            key.alias("place"), "ano", "rede", F.inline(F.array(*year_structs))
        )

    targets_by_level = {
        "country": unpivot_years(national, None),
        "state": unpivot_years(state, "sigla_uf"),
        "municipality": unpivot_years(municipal, "id_municipio"),
    }
    return (
        union_with_label("geo_level", targets_by_level)
        .dropna(subset="target")
        .distinct()
    )


def find_target_revisions(targets: DataFrame) -> DataFrame:
    """Find targets that changed since the last edition that included them.

    Expects the output of `unpivot_targets`. A lowered target can be met without any improvement
    in literacy.
    """
    series_keys = ["geo_level", "place", "rede", "target_year"]
    has_geography = F.isnotnull("place") | (F.col("geo_level") == "country")
    edition_window = Window.partitionBy(*series_keys).orderBy("ano")
    return (
        targets.filter(has_geography & F.isnotnull("ano"))
        .groupBy(*series_keys, "ano")
        .agg(F.max("target").alias("target"))
        .withColumn("previous_edition", F.lag("ano").over(edition_window))
        .withColumn("previous_target", F.lag("target").over(edition_window))
        .filter(F.col("target") != F.col("previous_target"))
        .withColumn("revision", point_difference("target", "previous_target"))
    )


def compute_municipal_gaps(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each municipality's yearly rate, target and gap, and whether it `met` the target."""
    gaps = with_target_gap(compute_municipal_rates(counts), targets, MUNICIPALITY_YEAR)
    target_met = (F.col("gap") >= 0).alias("met")
    return gaps.select(
        *MUNICIPALITY_YEAR, "rate", "total_alunos", "target", "gap", target_met
    )


def rank_shortfalls(gaps: DataFrame, states: DataFrame) -> DataFrame:
    """Rank below-target municipalities nationally and within their state, largest shortfall first.

    Ties are broken by student count, descending. `students_short` is the number of additional
    literate students needed to meet the target.
    """
    shortfalls = join_on(gaps.filter(F.col("gap") < 0), states, ["id_municipio"])
    columns = ["ano", "id_municipio", "sigla_uf", "gap", "total_alunos"]
    # Duplicate each row per scope (national, state) so one partitioned sort computes both ranks.
    is_state_scope = F.col("in_state")
    exploded = shortfalls.select(
        *columns, F.explode(F.lit([False, True])).alias("in_state")
    )
    exploded = exploded.withColumn("state", F.when(is_state_scope, F.col("sigla_uf")))
    sort_keys = ["gap", F.desc("total_alunos"), "id_municipio"]
    return (
        running_sum(exploded, ["ano", "in_state", "state"], sort_keys, F.lit(1))
        .groupBy(*columns)
        .agg(
            (-F.col("gap") * F.col("total_alunos") / 100).alias("students_short"),
            F.max(F.when(~is_state_scope, F.col("running"))).alias("national_rank"),
            F.max(F.when(is_state_scope, F.col("running"))).alias("state_rank"),
        )
    )


def compute_state_gaps(
    counts: DataFrame,
    states: DataFrame,
    state_targets: DataFrame,
    municipal_targets: DataFrame,
) -> DataFrame:
    """Compare each state's rate with its target and count municipalities that met their own."""
    municipal_gaps = with_target_gap(
        compute_municipal_rates(counts), municipal_targets, MUNICIPALITY_YEAR
    )
    count_cols = ["municipalities_with_target", "municipalities_met"]
    state_rates = (
        join_on(municipal_gaps, states.dropna(), ["id_municipio"], "inner")
        .groupBy(*STATE_YEAR)
        .agg(
            F.sum("students").alias("students"),
            rounded_percent(F.sum("literate"), F.sum("students")).alias("rate"),
            F.count("target").alias(count_cols[0]),
            F.count_if(F.col("gap") >= 0).alias(count_cols[1]),
        )
    )
    state_gaps = with_target_gap(state_rates, state_targets, STATE_YEAR)
    return state_gaps.select(
        *STATE_YEAR, "students", "rate", "target", "gap", *count_cols
    )
