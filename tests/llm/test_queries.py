"""Test the corpus queries and pipeline against the shared test tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartilha.llm import queries
from cartilha.llm.training import in_fold
from cartilha.sql_specs import sql_spec
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def truth(spark, medium_tables):
    docs, labels_df = (
        queries.read_table(spark, medium_tables, n) for n in ("documents", "labels")
    )
    return docs.join(labels_df, "doc_id", "left").toPandas()


def write_tables_with_mislabelled_fold(
    spark, source_dir: str, target_dir, is_held_out, label_column: str, wrong_label
) -> str:
    """Copy the tables with incorrect labels in the held-out fold and return the new directory."""
    for name in ("documents", "labels"):
        df = queries.read_table(spark, source_dir, name)
        if label_column in df.columns:
            df = df.withColumn(
                label_column,
                F.when(is_held_out, wrong_label).otherwise(F.col(label_column)),
            )
        df.write.parquet(f"{target_dir}/{name}.parquet")
    return str(target_dir)


def test_language_accuracy_on_held_out_fold(spark, medium_tables, truth, tmp_path):
    tables_dir = write_tables_with_mislabelled_fold(
        spark, medium_tables, tmp_path, in_fold(2, 4), "lang", "leaked"
    )
    predictions = queries.document_languages(spark, tables_dir).toPandas().merge(truth)
    assert len(predictions) == len(truth) and 0.2 < predictions.held_out.mean() < 0.3
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99


@pytest.mark.parametrize(
    ("query", "label", "fold", "least_accuracy", "least_recall"),
    [
        (queries.quality_scores, "quality", (2, 4), 0.97, 0.97),
        (queries.toxicity_scores, "toxic", (1, 3), 0.94, 0.7),
    ],
)
def test_classifier_accuracy_and_recall_on_held_out_fold(
    spark,
    medium_tables,
    truth,
    tmp_path,
    query,
    label,
    fold,
    least_accuracy,
    least_recall,
):
    flipped_label = 1 - F.col(label)
    tables_dir = write_tables_with_mislabelled_fold(
        spark, medium_tables, tmp_path, in_fold(*fold), label, flipped_label
    )
    predictions = query(spark, tables_dir).toPandas().merge(truth)
    assert len(predictions) == len(truth) and predictions.predicted.astype(bool).equals(
        predictions.score >= 0.7
    )
    eval_set = predictions[predictions.held_out & predictions[label].notna()]
    assert (eval_set.predicted == eval_set[label]).mean() >= least_accuracy
    assert eval_set.predicted[eval_set[label] == 1].mean() >= least_recall


def test_benchmark_overlap_matches_sql_spec(spark, small_tables):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{small_tables}/{name}.parquet").create_view(name)
    expected = connection.sql(sql_spec("benchmark_overlap")).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_overlap(spark, small_tables), expected)


def test_pipeline_writes_clean_rebalanced_corpus(spark, medium_tables, truth):
    output = corpus_pipeline.run(spark, medium_tables).toPandas().sort_values("start")
    assert output.doc_id.is_monotonic_increasing
    assert output.start.tolist() == [0, *output.n_tokens.cumsum()[:-1]]

    overlap_df = queries.benchmark_overlap(spark, medium_tables).select(
        "doc_id", "contaminated"
    )
    joined = output.merge(truth).merge(overlap_df.toPandas())
    assert not joined.contaminated.any() and not (joined.quality == 0).any()
    assert joined.text.nunique() == joined.doc_id.nunique() > len(truth) / 2
    assert (joined.lang == "en").mean() < (truth.lang == "en").mean() - 0.1
