"""Tests for models with no exact expected output, evaluated on held-out data."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartilha.analytics.queries import targets_long
from cartilha.models import backtest, clusters, imputation, outlook, prediction, queries
from cartilha.operators.small import small_table
from cartilha.plans.assessment import Assessment
from cartilha.plans.extracts import MUNICIPAL_TARGETS
from cartilha.schema import CUT_SCORE, LEVEL_SHARES, MUNICIPALITY_YEAR
from cartilha.sources.lake import REPORTS, Lake
from cartilha.sources.scratch import materialize
from cartilha.sql_specs import sql_spec
from tests.support import (
    assert_rows,
    assert_same_table,
    collect_rows,
    run_duckdb_sql,
    make_source_df,
)


@pytest.fixture(scope="module")
def data(spark, medium_tables) -> Assessment:
    return Assessment.open(spark, medium_tables)


@pytest.fixture(scope="module")
def counts(data):
    return materialize(data.municipal_counts())


@pytest.fixture(scope="module")
def other_outcome(counts):
    """Return the counts with `literate` zeroed in the held-out year, to detect target leakage."""
    literate = F.when(F.col("ano") < 2026, F.col("literate")).otherwise(0)
    return counts.withColumn("literate", literate)


@pytest.fixture
def saved_report(lake, monkeypatch):
    """Redirect query output to the test lake and return a function that reads a report by name."""
    monkeypatch.setattr(Lake, "fresh", lambda spark: lake)
    return lambda name: json.loads(Path(lake.path(REPORTS, f"{name}.json")).read_text())


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


class TestNextYear:
    def test_rate_model_beats_last_year_and_constant_baselines(
        self, spark, medium_tables, data, other_outcome, saved_report
    ):
        predictions_df = queries.next_year_rate_model(spark, medium_tables)
        observed_df = predictions_df.drop("predicted_rate")
        expected = run_duckdb_sql(sql_spec("held_out_results"), medium_tables)
        assert_same_table(observed_df, expected.select(observed_df.columns))

        pdf = predictions_df.toPandas()
        model_rmse = rmse(pdf.predicted_rate, pdf.actual_rate)
        baseline_rmse = rmse(pdf.previous_rate, pdf.actual_rate)
        assert pdf.predicted_rate.between(0, 100).all()
        assert model_rmse <= 0.97 * baseline_rmse and model_rmse < pdf.actual_rate.std(
            ddof=0
        )
        expected_report = {
            "rows": len(pdf),
            "model_rmse": model_rmse,
            "last_year_rmse": baseline_rmse,
        }
        assert saved_report("rate_model") == pytest.approx(expected_report)

        perturbed_df = prediction.predict_rates(
            other_outcome, data.municipality_states(), 2026
        ).dropna()
        assert_same_table(
            perturbed_df.drop("actual_rate"), predictions_df.drop("actual_rate")
        )

    def test_risk_model_meets_auc_threshold_and_beats_constant_baseline(
        self, spark, medium_tables, data, other_outcome, saved_report
    ):
        predictions_df = queries.target_risk_model(spark, medium_tables)
        observed_df = predictions_df.drop("risk", "at_risk")
        expected = run_duckdb_sql(
            sql_spec("held_out_results"), medium_tables
        ).drop_null()
        assert_same_table(observed_df, expected.select(observed_df.columns))

        pdf = predictions_df.toPandas()
        margins = np.subtract.outer(
            pdf.risk[pdf.missed].values, pdf.risk[~pdf.missed].values
        )
        auc = np.mean(np.sign(margins) + 1) / 2
        assert pdf.risk.between(0, 1).all() and pdf.at_risk.equals(pdf.risk >= 0.5)
        assert auc >= 0.65 and rmse(pdf.risk, pdf.missed) < pdf.missed.std(ddof=0)
        assert saved_report("risk_model")["area_under_roc"] == pytest.approx(auc)

        lookups = data.municipality_states(), data.normalized(MUNICIPAL_TARGETS)
        perturbed_df = prediction.predict_risks(other_outcome, *lookups, 2026).dropna()
        assert_same_table(perturbed_df.drop("missed"), predictions_df.drop("missed"))

    def test_predicts_previous_rate_with_single_year_of_history(self, data, counts):
        single_year_df = counts.where("ano = 2025")
        predictions_df = prediction.predict_rates(
            single_year_df, data.municipality_states(), 2026
        )
        assert all(
            actual is None and predicted == previous
            for _, previous, actual, predicted in collect_rows(predictions_df)
        )


class TestOutlook:
    def test_held_out_forecast_is_accurate_and_calibrated(
        self, spark, medium_tables, data, counts
    ):
        inputs = counts.where("ano < 2026"), data.municipality_states()
        forecasts_df = outlook.rate_outlook(
            *inputs, targets_long(spark, medium_tables), until=2026
        )
        held_out = run_duckdb_sql(sql_spec("held_out_results"), medium_tables)
        actual_pdf = held_out.drop_columns("target").to_pandas()
        pdf = forecasts_df.toPandas().merge(actual_pdf, on="id_municipio")
        assert len(pdf) == len(actual_pdf)
        model_rmse, baseline_rmse = (
            rmse(pdf[x], pdf.actual_rate) for x in ("forecast_rate", "previous_rate")
        )
        assert model_rmse < 0.9 * baseline_rmse
        assert 0.88 <= pdf.actual_rate.between(pdf.ci_low, pdf.ci_high).mean() <= 0.995
        with_target_pdf = pdf.dropna(subset="target")
        reached = with_target_pdf.actual_rate >= with_target_pdf.target
        assert rmse(with_target_pdf.probability_of_reaching, reached) < reached.std(
            ddof=0
        )

    @pytest.fixture
    def forecast(self, spark, medium_tables, data):
        inputs = data.municipality_states(), targets_long(spark, medium_tables)
        return lambda counts: outlook.rate_outlook(counts, *inputs).toPandas()

    @pytest.mark.parametrize("origin", [2023, 2024, 2025])
    def test_national_interval_covers_actual_rate_from_any_origin(
        self, counts, forecast, origin
    ):
        rate = F.expr("100 * sum(literate) / sum(students) AS actual")
        actual_pdf = counts.dropna().groupBy("ano").agg(rate).toPandas()
        pdf = forecast(counts.where(F.col("ano") <= origin)).merge(actual_pdf)
        national_pdf = pdf[pdf.geo_level == "country"]
        assert len(national_pdf) == 2026 - origin
        assert national_pdf.actual.between(
            national_pdf.ci_low, national_pdf.ci_high
        ).all()
        assert abs((national_pdf.forecast_rate - national_pdf.actual).mean()) < 5

    def test_low_coverage_year_is_included_but_downweighted(
        self, spark, counts, forecast
    ):
        max_students = (
            counts.groupBy("ano")
            .sum("students")
            .groupBy()
            .max("sum(students)")
            .first()[0]
        )

        def forecast_national_rate(coverage: float) -> float:
            sparse_rows = [
                ("0712408", 2027, int(coverage * max_students), 0),
                ("newcomer", 2027, 20, 20),
            ]
            schema = "id_municipio string, ano long, students long, literate long"
            pdf = forecast(
                counts.unionByName(small_table(spark, sparse_rows, schema), True)
            )
            final_pdf = pdf[pdf.ano == 2030]
            (national_rate,) = final_pdf.forecast_rate[final_pdf.geo_level == "country"]
            assert (
                final_pdf.forecast_rate[final_pdf.id_municipio == "newcomer"].item()
                > national_rate
            )
            return national_rate

        assert 0 < forecast_national_rate(0.04) - forecast_national_rate(0.07) < 2

    def test_recoded_municipality_is_not_double_counted(self, counts, forecast):
        uses_old_code = (F.col("id_municipio") == "0712408") & (F.col("ano") < 2025)
        code = F.when(uses_old_code, "former").otherwise(F.col("id_municipio"))
        pdf = forecast(counts.withColumn("id_municipio", code))
        enrolled = counts.dropna().where("ano = 2026").agg(F.sum("students")).first()[0]
        assert set(pdf.students[pdf.geo_level == "country"]) == {enrolled}
        assert pdf.is_dormant[pdf.id_municipio == "former"].tolist() == [True] * 4

    def test_forecasts_reconcile_across_geo_levels(self, spark, odd_tables):
        pdf = queries.target_outlook_2030(spark, odd_tables).toPandas()
        assert sorted(set(pdf.ano)) == [2027, 2028, 2029, 2030]
        assert pdf.forecast_rate.between(pdf.ci_low, pdf.ci_high).all()
        assert pdf.probability_of_reaching.between(0, 1).equals(pdf.target.notna())

        pdf["literate"] = pdf.students * pdf.forecast_rate
        by_level = pdf.fillna({"sigla_uf": "none"}).groupby("geo_level")
        for level, keys in {"state": ["ano", "sigla_uf"], "country": ["ano"]}.items():
            level_totals, municipal_totals = (
                by_level.get_group(name)
                .groupby(keys)[["students", "literate"]]
                .sum()
                .to_numpy()
                for name in (level, "municipality")
            )
            assert level_totals == pytest.approx(municipal_totals)


class TestImputation:
    def test_recovers_rates_from_masked_scores(self, data):
        scored_df = materialize(
            data.students().dropna(subset=["proficiencia", *MUNICIPALITY_YEAR])
        )
        # Mask most scores in some schools and few in the others to bias the observed rate.
        absence_pct = F.when(F.xxhash64("id_escola") % 2 == 0, 80).otherwise(10)
        is_present = F.pmod(F.xxhash64("id_aluno", "ano"), F.lit(100)) >= absence_pct
        masked_df = scored_df.withColumn(
            "proficiencia", F.when(is_present, F.col("proficiencia"))
        )
        is_literate = (F.col("proficiencia") >= CUT_SCORE).cast("int")
        true_rate = (100 * F.sum(is_literate) / F.count("*")).alias("truth")
        ground_truth_df = scored_df.groupBy(*MUNICIPALITY_YEAR).agg(true_rate)

        pdf = (
            imputation.impute_full_attendance_rates(masked_df)
            .join(ground_truth_df, MUNICIPALITY_YEAR)
            .toPandas()
        )
        assert len(pdf) == ground_truth_df.count() and pdf.estimated_rate.notna().all()
        observed_pdf = pdf.dropna(subset="observed_rate")
        assert rmse(observed_pdf.estimated_rate, observed_pdf.truth) < 0.8 * rmse(
            observed_pdf.observed_rate, observed_pdf.truth
        )
        imputed_pdf = pdf[pdf.imputed > 0]
        assert (
            0.9
            <= imputed_pdf.truth.between(imputed_pdf.ci_low, imputed_pdf.ci_high).mean()
            <= 0.99
        )

    def test_estimates_stay_within_feasible_bounds(self, spark, odd_tables):
        pdf = queries.absent_score_imputation(spark, odd_tables).toPandas()
        ordered_columns = [
            "lowest_rate",
            "ci_low",
            "estimated_rate",
            "ci_high",
            "highest_rate",
        ]
        assert (np.diff(pdf[ordered_columns].dropna().to_numpy()) >= -1e-9).all()
        complete_pdf = pdf[pdf.imputed == 0]
        assert complete_pdf.estimated_rate.equals(complete_pdf.observed_rate)
        assert not complete_pdf.empty and (complete_pdf.standard_error == 0).all()


class TestClusters:
    def test_clusters_converge_and_beat_quintile_baseline(self, spark, medium_tables):
        result_pdf = queries.municipality_profile_clusters(
            spark, medium_tables
        ).toPandas()
        expected_pdf = run_duckdb_sql(
            sql_spec("level_profiles"), medium_tables
        ).to_pandas()
        pdf = result_pdf.merge(expected_pdf, on=MUNICIPALITY_YEAR)
        assert len(pdf) == len(result_pdf) == len(expected_pdf)

        profiles = pdf[LEVEL_SHARES].to_numpy()
        labels = pdf.cluster_id.to_numpy()
        centroids = np.array(
            [profiles[labels == cluster].mean(axis=0) for cluster in range(5)]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assert pdf.distance.to_numpy() == pytest.approx(
            distances[np.arange(len(pdf)), labels]
        )
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
        assert (np.diff(centroids @ np.arange(9)) > 0).all()
        quintiles = np.array_split(profiles[np.argsort(profiles @ np.arange(9))], 5)
        assert np.sum(pdf.distance**2) <= sum(
            np.sum((x - x.mean(axis=0)) ** 2) for x in quintiles
        )

    @pytest.mark.parametrize("different", [1, 3, 5])
    def test_assigns_one_cluster_per_distinct_profile(self, spark, different):
        values = [0.1] * 40 + [float(value) for value in range(1, different)]
        rows = [
            {"id_municipio": str(i), "ano": 2024} | dict.fromkeys(LEVEL_SHARES, value)
            for i, value in enumerate(values)
        ]
        result_df = clusters.cluster_level_profiles(
            make_source_df(spark, "municipio", rows)
        )
        max_distance_df = result_df.groupBy("cluster_id").agg(F.max("distance"))
        assert_rows(max_distance_df, [(cluster, 0.0) for cluster in range(different)])


def test_backtest_does_not_leak_data_after_forecast_origin(spark):
    literate_by_year = {
        2018: 5000,
        2019: 5000,
        2020: 5000,
        2021: 5000,
        2022: 9000,
        None: 0,
    }
    rows = [
        (code, year, 10_000, n) for code in "ab" for year, n in literate_by_year.items()
    ]
    counts = small_table(
        spark, rows, "id_municipio string, ano long, students long, literate long"
    )
    states = small_table(spark, [("a", "AV")], "id_municipio string, sigla_uf string")
    expected = [
        (2020, level, year, num_locations, -abs_error, abs_error, abs_error, coverage)
        for level, num_locations in {
            "municipality": 2,
            "state": 2,
            "country": 1,
        }.items()
        for year, abs_error, coverage in [(2021, 0.0, 1.0), (2022, 40.0, 0.0)]
    ]
    assert_rows(
        backtest.compute_forecast_errors(counts, states, [2000, 2020], 3),
        expected,
        1e-6,
    )
