"""Tests that sampling balances labels without shuffle volume growing with corpus size."""

from cartilha.llm.training import sample_labelled_examples
from tests.support import rows_moved, collect_rows


def test_stratified_sampling_shuffles_only_sampled_rows(spark):
    # Skew the data: duplicates of one rare-label document make up a third of the rows.
    docs_df = spark.range(0, 150_000, numPartitions=4).selectExpr(
        "least(id, 100000) AS doc_id",
        "'some text' AS text",
        "if(least(id, 100000) % 100 = 0, 'rare', 'common') AS lang",
    )
    with rows_moved(spark) as row_counts:
        sample_df = sample_labelled_examples(docs_df, docs_df, "lang", 200)
    label_counts = dict(collect_rows(sample_df.groupBy("label").count()))
    assert sum(label_counts.values()) == 200 and 70 < label_counts["rare"] < 130
    assert row_counts["shuffled"] < 3_000
