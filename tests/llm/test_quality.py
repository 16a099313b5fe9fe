"""Test Bradley-Terry fitting, the quantile threshold and sampling of labelled examples."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartilha.llm import quality, training
from cartilha.operators.small import small_table
from tests.llm.corpus import make_documents_df, junk, make_labels_df, prose
from tests.support import assert_rows, collect_rows

PREFERENCE_PAIRS = [(prose(seed), junk(seed + 100)) for seed in range(30)] + [
    (junk(7), prose(7))
]


@pytest.fixture(scope="module")
def weights(spark):
    rows = [*PREFERENCE_PAIRS, (None, "left out"), ("left out", " ")]
    return quality.fit_preferences(
        small_table(spark, rows, "preferred string, rejected string")
    )


def test_weights_minimise_loss_on_feature_differences(weights):
    preferred, rejected = (
        quality.extract_text_features(pa.array(texts))[0]
        for texts in zip(*PREFERENCE_PAIRS)
    )
    feature_diffs = preferred - rejected
    expected = np.zeros(quality.NUM_FEATURES)
    for _ in range(3_000):
        expected += 0.02 * (
            feature_diffs.T @ (1 / (1 + np.exp(feature_diffs @ expected))) - expected
        )
    assert weights == pytest.approx(expected, abs=2e-3)


def test_threshold_rejects_requested_fraction_of_lowest_quality_texts(spark, weights):
    docs = make_documents_df(
        spark, [*map(junk, range(200, 215)), *map(prose, range(300, 345)), None]
    )
    filtered_df = quality.keep_quality(
        docs, quality.fit_quantile_threshold(docs, weights, 0.25)
    )
    assert sorted(doc_id for doc_id, _ in collect_rows(filtered_df)) == list(
        range(15, 60)
    )


def test_keeps_all_texts_tied_at_threshold(spark, weights):
    docs = make_documents_df(spark, [junk(1), *[prose(1)] * 9])
    assert (
        quality.keep_quality(
            docs, quality.fit_quantile_threshold(docs, weights, 0.5)
        ).count()
        == 9
    )


def test_threshold_reflects_corpus_distribution_not_label_distribution(spark):
    docs = make_documents_df(
        spark, [*map(junk, range(40)), *map(prose, range(40, 400))]
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id >= 40), 0) for doc_id in range(10, 70)]
    )
    model = quality.fit_quality_model(docs, labels_df)
    assert model.reject_share == pytest.approx(0.1, abs=0.005)
    predictions = quality.score_quality(docs, model).toPandas()
    assert predictions.predicted.tolist() == [0] * 40 + [1] * 360
    assert predictions.predicted.astype(bool).equals(
        predictions.score >= quality.PASS_THRESHOLD
    )


def test_single_class_model_accepts_all_non_blank_texts(spark):
    docs = make_documents_df(spark, [prose(1), junk(2), ""])
    model = quality.fit_quality_model(docs, make_labels_df(spark, [(1, 0, 0)]))
    assert_rows(
        quality.score_quality(docs, model).select("predicted"), [(1,), (1,), (0,)]
    )


def test_sample_respects_size_limit_and_keeps_all_rare_label_rows(spark):
    label = F.when(F.col("id") < 10, "rare").otherwise(
        F.col("id").cast("string").substr(-1, 1)
    )
    docs = spark.range(5_000).select(F.col("id").alias("doc_id"), label.alias("text"))
    sample_df = training.sample_labelled_examples(docs, docs, "text", 510)
    counts = dict(collect_rows(sample_df.groupBy("label").count()))
    assert sum(counts.values()) == 510 and counts.pop("rare") == 10
    assert all(30 <= count <= 70 for count in counts.values())
