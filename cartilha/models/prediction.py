"""MLlib models of a municipality's next-year rate and its risk of missing its target.

A small municipality's rate is mostly noise, so last year's rate is a poor predictor. The features
let a model weight it against the municipality's history and its state, according to sample size.
All features come from earlier years, and models are trained on years before the held-out one.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.analytics.rates import compute_municipal_rates
from cartilha.analytics.targets import with_target_gap
from cartilha.functions.numbers import clamp_percent, percent
from cartilha.operators.joins import join_on, lookup
from cartilha.schema import MUNICIPALITY_YEAR, STATE_YEAR
from cartilha.sources.scratch import materialize

log = logging.getLogger(__name__)

# The student count at which a rate is treated as half signal and half noise.
_HALF_RELIABILITY_STUDENTS = 30
# Floating-point sums depend on summation order. Rounding makes reruns deterministic.
_DECIMAL_PLACES = 6


def next_year_features(counts: DataFrame, states: DataFrame) -> DataFrame:
    """Build lagged features for the year `ano` after each known rate, with its `rate` if known."""
    rates = materialize(
        join_on(compute_municipal_rates(counts), states, ["id_municipio"])
    )
    state_rates = rates.groupBy(*STATE_YEAR).agg(F.avg("rate").alias("state_rate"))
    with_state_rate = lookup(rates, state_rates, STATE_YEAR, null_matches=True)

    window = Window.partitionBy("id_municipio").orderBy("ano")
    students, rate = F.col("students"), F.col("rate")
    cum_students = F.sum(students).over(window)
    cum_rate = percent(F.sum("literate").over(window), cum_students)
    cum_state_rate = F.sum(students * F.col("state_rate")).over(window) / cum_students
    diff_from_state = cum_rate - cum_state_rate
    diff_from_history = rate - cum_rate
    features = F.array(
        F.col("state_rate"),
        F.col("state_rate") - cum_state_rate,
        diff_from_state,
        diff_from_state * cum_students / (cum_students + _HALF_RELIABILITY_STUDENTS),
        diff_from_history * students / (students + _HALF_RELIABILITY_STUDENTS),
    )
    return materialize(
        with_state_rate.select(
            "id_municipio",
            (F.col("ano") + 1).alias("next_year"),
            rate.alias("previous_rate"),
            students.alias("previous_students"),
            features.alias("features"),
            F.max(rate).over(window.rangeBetween(1, 1)).alias("next_rate"),
        ).withColumnsRenamed({"next_year": "ano", "next_rate": "rate"})
    )


def predict_rates(counts: DataFrame, states: DataFrame, year: int) -> DataFrame:
    """Return the `predicted_rate` in `year` for each municipality with a rate the year before.

    `actual_rate` is null where that year's result isn't known, so `year` may be in the future.
    """
    examples = next_year_features(counts, states)
    return examples.filter(F.col("ano") == year).select(
        "id_municipio",
        "previous_rate",
        F.col("rate").alias("actual_rate"),
        F.round(_expected_rate(examples, year), _DECIMAL_PLACES).alias(
            "predicted_rate"
        ),
    )


def evaluate_rate_predictions(predictions: DataFrame) -> dict:
    """Return the RMSE of `predict_rates` and of a naive baseline that repeats last year's rate."""
    prediction_cols = {
        "model_rmse": "predicted_rate",
        "last_year_rmse": "previous_rate",
    }
    rmse_exprs = [
        F.sqrt(F.avg((F.col(column) - F.col("actual_rate")) ** 2)).alias(metric)
        for metric, column in prediction_cols.items()
    ]
    report = (
        predictions.agg(F.count("actual_rate").alias("rows"), *rmse_exprs)
        .first()
        .asDict()
    )
    log.info("Held-out rate errors: %s", report)
    return report


def predict_risks(
    counts: DataFrame, states: DataFrame, targets: DataFrame, year: int
) -> DataFrame:
    """Return the predicted `risk` and actual `missed` for municipalities with a target for `year`.

    Logistic regression maps the margin between predicted rate and target to a probability. The
    margin is more reliable in a large municipality, so a second feature scales it by size.
    """
    examples = next_year_features(counts, states)
    shortfall = (F.col("target") - _expected_rate(examples, year)) / 10
    reliability = F.col("previous_students") / (
        F.col("previous_students") + _HALF_RELIABILITY_STUDENTS
    )
    risk_examples = materialize(
        with_target_gap(examples, targets, MUNICIPALITY_YEAR)
        .dropna(subset="target")
        .withColumn(
            "shortfall", F.greatest(F.lit(-20.0), F.least(shortfall, F.lit(20.0)))
        )
        .select(
            *MUNICIPALITY_YEAR,
            "target",
            (F.col("gap") < 0).alias("missed"),
            F.array("shortfall", F.col("shortfall") * reliability).alias("features"),
        )
    )
    train_df = _training_set(risk_examples, F.col("missed").cast("double"), year)
    # Unless both classes are present, fall back to one unit of log odds per ten points of shortfall.
    log_odds = F.col("features")[0]
    if train_df.select("label").distinct().count() == 2:
        log_odds = _linear_score(
            LogisticRegression(regParam=1e-3, tol=1e-9).fit(train_df)
        )
    risk = F.round(1 / (1 + F.exp(-log_odds)), _DECIMAL_PLACES)
    return (
        risk_examples.filter(F.col("ano") == year)
        .select("id_municipio", "target", "missed", risk.alias("risk"))
        .withColumn("at_risk", F.col("risk") >= 0.5)
    )


def evaluate_risk_predictions(predictions: DataFrame) -> dict:
    """Return the ROC AUC of `predict_risks`, its Brier score and that of a constant baseline."""
    labelled = predictions.select(
        "risk", F.col("missed").cast("double").alias("label")
    ).dropna()
    report = labelled.agg(
        F.count("*").alias("rows"),
        F.avg((F.col("risk") - F.col("label")) ** 2).alias("brier_score"),
        F.var_pop("label").alias("constant_brier_score"),
    ).first()
    report = report.asDict() | {"area_under_roc": None}
    if report["constant_brier_score"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
        report["area_under_roc"] = evaluator.evaluate(labelled)
    log.info("Held-out risk quality: %s", report)
    return report


def _expected_rate(examples: DataFrame, year: int) -> Column:
    """Predict the rate from `features`, or use last year's if labels are missing or constant."""
    train_df = _training_set(examples, F.col("rate"), year)
    if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
        return F.col("previous_rate")
    model = LinearRegression(solver="normal", regParam=0.1).fit(train_df)
    return clamp_percent(_linear_score(model))


def _training_set(examples: DataFrame, label: Column, year: int) -> DataFrame:
    train_df = examples.filter((F.col("ano") < year) & label.isNotNull())
    return train_df.select(
        array_to_vector("features").alias("features"), label.alias("label")
    )


def _linear_score(model) -> Column:
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
