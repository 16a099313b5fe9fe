"""Municipal, state and national literacy rate forecasts, with the probability of reaching targets.

The national trend is estimated by `forecast_national_trend`. A municipality's deviation from it
follows a linear trend that is damped far from the base year. With few students or years that fit
is mostly noise, so its level is shrunk towards the state mean and its slope towards zero. The
shrinkage is estimated from the data by the method of moments of DerSimonian and Laird (1986).
State and national forecasts are municipal means weighted by base-year enrolment, so the three
levels are always consistent and a municipality whose code has changed is counted once.

Forecast variance has a local component, which averages out over municipalities, and a shared
component from the national trend.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numbers import Z_95, clamp_percent, normal_cdf, percent
from cartilha.models.national_path import forecast_national_trend
from cartilha.operators.joins import join_on, lookup
from cartilha.operators.small import collect_small, nested_literal
from cartilha.schema import FINAL_TARGET_YEAR, MUNICIPALITY_YEAR
from cartilha.sources.scratch import materialize

# The base year is the latest with at least this share of the largest year's students. It only
# determines the enrolment weights and the first forecast year; estimation uses all years.
FULL_YEAR_SHARE = 0.8
# Damping caps a municipality's cumulative trend at this many years in either direction.
TREND_YEARS = 10.0

PLACES = ["sigla_uf", "id_municipio"]
_LEVELS = ["municipality", "state", "country"]


@dataclass(frozen=True)
class _NationalParams:
    """Parameters shared by all municipalities. Variances are in squared percentage points."""

    base_year: int
    student_variance: float
    path: Column
    path_variance: Column

    @property
    def time(self) -> Column:
        """The damped number of years from the base year to `ano`."""
        return TREND_YEARS * F.tanh(
            (F.col("ano").cast("double") - self.base_year) / TREND_YEARS
        )


def rate_outlook(
    counts: DataFrame,
    states: DataFrame,
    targets: DataFrame,
    until: int = FINAL_TARGET_YEAR,
) -> DataFrame:
    """Return `rate_forecasts` with `target` and `probability_of_reaching` columns added.

    `targets` is the output of `unpivot_targets`. Each year uses the latest edition with a target.
    """
    forecasts = rate_forecasts(counts, states, until)
    keyed = forecasts.withColumn("place", F.coalesce("id_municipio", "sigla_uf"))
    joined = join_on(
        keyed,
        _latest_targets(targets),
        ["geo_level", "place", "ano"],
        null_matches=True,
    )
    probability = _probability_of_reaching(
        *map(F.col, ["target", "forecast_rate", "standard_error"])
    )
    return joined.drop("place").withColumn("probability_of_reaching", probability)


def rate_forecasts(counts: DataFrame, states: DataFrame, until: int) -> DataFrame:
    """Forecast each location's rate for the years after the latest full assessment, up to `until`.

    Each row has `geo_level`, `sigla_uf`, `id_municipio`, `ano`, the assumed `students`,
    `forecast_rate`, `standard_error` and a 95% interval. Every code that was ever assessed gets a
    forecast. A code with no students in the base year has zero weight in its state, and is flagged
    `is_dormant` if it has had none since. Municipalities with a null state are grouped together,
    so that state totals add up to the national total.
    """
    history = materialize(counts.dropna(subset=MUNICIPALITY_YEAR))
    national = _estimate_national_params(history, until)
    trends = _pool_trends(_municipal_trend_stats(history, states, national), national)

    centred_time = national.time - F.col("centre")
    forecast_years = F.lit(list(range(national.base_year + 1, until + 1))).cast(
        "array<long>"
    )
    municipalities = trends.withColumn("ano", F.explode(forecast_years)).withColumns(
        {
            "forecast": clamp_percent(
                national.path + F.col("level") + F.col("slope") * centred_time
            ),
            "variance": F.col("level_variance")
            + F.col("slope_variance") * centred_time**2
            + F.col("noise") / F.col("latest_students"),
        }
    )

    students = F.col("students")
    weighted_mean = F.try_divide(F.sum(students * F.col("forecast")), F.sum(students))
    local_variance = F.try_divide(
        F.sum(students**2 * F.col("variance")), F.sum(students) ** 2
    )
    variance = F.coalesce(local_variance, F.avg("variance")) + national.path_variance
    forecasts = aggregate_by_geo_level(
        municipalities,
        F.sum(students).alias("students"),
        F.bool_and("is_dormant").alias("is_dormant"),
        F.coalesce(weighted_mean, F.avg("forecast")).alias("forecast_rate"),
        F.sqrt(variance).alias("standard_error"),
    )

    rate = F.col("forecast_rate")
    std_error = F.col("standard_error")
    return forecasts.select(
        "geo_level",
        *PLACES,
        "ano",
        "students",
        "is_dormant",
        rate,
        std_error,
        clamp_percent(rate - Z_95 * std_error).alias("ci_low"),
        clamp_percent(rate + Z_95 * std_error).alias("ci_high"),
    )


def aggregate_by_geo_level(municipalities: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `aggregates` per year at the municipality, state and country levels."""
    grouping_sets = [["ano", *PLACES[:depth]] for depth in range(len(_LEVELS))]
    geo_level = F.lit(_LEVELS)[sum(map(F.grouping, PLACES))].alias("geo_level")
    return municipalities.groupingSets(grouping_sets, "ano", *PLACES).agg(
        geo_level, *aggregates
    )


def _estimate_national_params(history: DataFrame, until: int) -> _NationalParams:
    yearly_totals = history.groupBy("ano").agg(F.sum("literate"), F.sum("students"))
    years, literate, students = zip(
        *collect_small(yearly_totals, "years") or [(until, 0, 1)]
    )
    base_year = max(
        year for year, n in zip(years, students) if n >= FULL_YEAR_SHARE * max(students)
    )
    literate_share = (sum(literate) + 0.5) / (sum(students) + 1)
    student_variance = 100**2 * literate_share * (1 - literate_share)

    all_years = sorted({*years, *range(base_year, until + 1)})
    estimates = forecast_national_trend(
        history, all_years, base_year, max(students), student_variance
    )
    by_year = (dict(zip(all_years, values.tolist())) for values in estimates)
    columns = (
        nested_literal(x, "map<string, double>")[F.col("ano").cast("string")]
        for x in by_year
    )
    return _NationalParams(base_year, student_variance, *columns)


def _municipal_trend_stats(
    history: DataFrame, states: DataFrame, national: _NationalParams
) -> DataFrame:
    """Compute regression statistics for each municipality's deviation from the national trend.

    The deviation is regressed on time, with years weighted by student count. `centre` is the mean
    time and `level` the deviation there; `xx`, `xy` and `yy` are centred sums of products.
    """
    weight, time = F.col("students"), national.time
    deviation = percent("literate", "students") - national.path
    total_weight = F.sum(weight)

    def sum_centred_products(x: Column, y: Column) -> Column:
        products = (
            F.sum(weight * x * y) - F.sum(weight * x) * F.sum(weight * y) / total_weight
        )
        return F.when(F.count("*") > 1, products).otherwise(0.0)

    stats = history.groupBy("id_municipio").agg(
        F.count("*").alias("years"),
        total_weight.alias("seen"),
        F.sum(F.when(F.col("ano") == national.base_year, weight).otherwise(0)).alias(
            "students"
        ),
        F.max_by(weight, "ano").alias("latest_students"),
        (F.max("ano") < national.base_year).alias("is_dormant"),
        (F.sum(weight * time) / total_weight).alias("centre"),
        (F.sum(weight * deviation) / total_weight).alias("level"),
        sum_centred_products(time, time).alias("xx"),
        sum_centred_products(time, deviation).alias("xy"),
        sum_centred_products(deviation, deviation).alias("yy"),
    )
    return materialize(join_on(stats, states, ["id_municipio"]))


def _pool_trends(stats: DataFrame, national: _NationalParams) -> DataFrame:
    """Return each municipality's partially pooled `level` and `slope`, their variances and `noise`.

    A yearly rate over n students has a residual variance of `noise` / n around the trend.
    """
    # Year-level effects make rates vary more than student sampling alone explains.
    residual_dof = F.col("years") - 2
    mean_students = F.col("seen") / F.col("years")
    residual_ss = F.col("yy") - F.try_divide(F.col("xy") ** 2, "xx")
    excess = (residual_ss - residual_dof * national.student_variance) / mean_students
    (year_variance,) = (
        stats.filter(residual_dof > 0).agg(F.sum(excess) / F.sum(residual_dof)).first()
    )
    noise = national.student_variance + max(year_variance or 0.0, 0.0) * mean_students

    trends = stats.withColumns(
        {"noise": noise, "slope": F.zeroifnull(F.try_divide("xy", "xx"))}
    )
    # Shrink slopes towards zero, not their mean: the national trend already has the common slope.
    precision = F.col("xx") / F.col("noise")
    between_var = _between_variance(trends, F.col("slope"), precision, [])
    shrinkage = 1 / (1 + between_var * precision)
    slopes = {
        "slope": (1 - shrinkage) * F.col("slope"),
        "slope_variance": shrinkage * between_var,
    }
    return _shrink_to_group_mean(
        trends.withColumns(slopes), "level", F.col("seen") / F.col("noise"), "sigla_uf"
    )


def _between_variance(
    trends: DataFrame, estimate: Column, precision: Column, group_cols: list[str]
) -> float:
    """Estimate the variance of the true values within each group, net of estimation noise."""
    total_precision = F.sum(precision)
    cochran_q = (
        F.sum(precision * estimate**2)
        - F.sum(precision * estimate) ** 2 / total_precision
    )
    moments = (
        trends.filter(precision > 0)
        .groupBy(*group_cols)
        .agg(
            (cochran_q - (F.count("*") - 1)).alias("excess"),
            (total_precision - F.sum(precision**2) / total_precision).alias("scale"),
        )
    )
    (between_var,) = moments.agg(F.try_divide(F.sum("excess"), F.sum("scale"))).first()
    return max(between_var or 0.0, 0.0)


def _shrink_to_group_mean(
    trends: DataFrame, name: str, precision: Column, group_col: str
) -> DataFrame:
    """Shrink column `name` towards its group mean and add its posterior `<name>_variance`."""
    estimate = F.col(name)
    between_var = _between_variance(trends, estimate, precision, [group_col])
    shrinkage = 1 / (1 + between_var * precision)
    weight = precision * shrinkage
    group_means = trends.groupBy(group_col).agg(
        F.coalesce(
            F.try_divide(F.sum(weight * estimate), F.sum(weight)), F.lit(0.0)
        ).alias("mean"),
        F.coalesce(F.try_divide(F.lit(1), F.sum(weight)), F.lit(0.0)).alias(
            "mean_variance"
        ),
    )
    pooled_cols = {
        name: estimate + shrinkage * (F.col("mean") - estimate),
        f"{name}_variance": shrinkage * between_var
        + shrinkage**2 * F.col("mean_variance"),
    }
    joined = lookup(trends, group_means, [group_col], null_matches=True)
    return joined.withColumns(pooled_cols).drop("mean", "mean_variance")


def _latest_targets(targets: DataFrame) -> DataFrame:
    has_place = F.isnotnull("place") | (F.col("geo_level") == "country")
    return (
        targets.filter(has_place & F.isnotnull("ano"))
        .groupBy("geo_level", "place", "target_year")
        .agg(F.max_by("target", F.struct("ano", "target")).alias("target"))
        .withColumnRenamed("target_year", "ano")
    )


def _probability_of_reaching(target: Column, rate: Column, std_error: Column) -> Column:
    boundary_cases = F.when(target <= 0, 1.0).when(target > 100, 0.0)
    return boundary_cases.otherwise(normal_cdf((rate - target) / std_error))
