"""Rolling-origin backtests that compare literacy forecasts with observed rates."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numbers import percent
from cartilha.models.outlook import PLACES, aggregate_by_geo_level, rate_forecasts
from cartilha.operators.combining import run_concurrently, union_all
from cartilha.operators.joins import join_on
from cartilha.schema import MUNICIPALITY_YEAR
from cartilha.sources.scratch import materialize

_GEO_KEYS = ["geo_level", *PLACES]


def compute_forecast_errors(
    counts_df: DataFrame, states_df: DataFrame, origins: Sequence[int], years_ahead: int
) -> DataFrame:
    """Return error metrics per `origin`, `geo_level` and `ano`, training on data up to each origin.

    `places` counts the locations assessed in both the origin and the forecast year. `bias` and
    `mean_error` are the student-weighted mean signed and absolute errors in percentage points.
    `no_change_error` is the absolute error of a naive baseline that repeats the origin's rate.
    `coverage` is the fraction of locations whose observed rate fell within the 95% interval.
    """
    history_df = materialize(counts_df.dropna(subset=MUNICIPALITY_YEAR))

    def forecast_as_of(origin: int) -> DataFrame:
        train_df = history_df.filter(F.col("ano") <= origin)
        forecast_df = rate_forecasts(train_df, states_df, origin + years_ahead).drop(
            "students"
        )
        return forecast_df.withColumn("origin", F.lit(origin).cast("long")).filter(
            "ano > origin"
        )

    forecasts = run_concurrently(
        counts_df.sparkSession,
        {str(year): partial(forecast_as_of, year) for year in origins},
    )
    rate = percent(F.sum("literate"), F.sum("students")).alias("rate")
    with_state_df = join_on(history_df, states_df, ["id_municipio"])
    actual_df = materialize(
        aggregate_by_geo_level(with_state_df, F.sum("students").alias("assessed"), rate)
    )
    baseline_df = actual_df.selectExpr(
        *_GEO_KEYS, "ano AS origin", "rate AS origin_rate"
    )
    eval_df = join_on(
        union_all(forecasts.values()),
        actual_df,
        [*_GEO_KEYS, "ano"],
        "inner",
        null_matches=True,
    )
    eval_df = join_on(
        eval_df, baseline_df, [*_GEO_KEYS, "origin"], "inner", null_matches=True
    )

    error = F.col("forecast_rate") - F.col("rate")
    return eval_df.groupBy("origin", "geo_level", "ano").agg(
        F.count("*").alias("places"),
        _student_weighted_mean(error).alias("bias"),
        _student_weighted_mean(F.abs(error)).alias("mean_error"),
        _student_weighted_mean(F.expr("abs(origin_rate - rate)")).alias(
            "no_change_error"
        ),
        F.expr("avg(int(rate BETWEEN ci_low AND ci_high))").alias("coverage"),
    )


def _student_weighted_mean(value: Column) -> Column:
    return F.sum(F.col("assessed") * value) / F.sum("assessed")
