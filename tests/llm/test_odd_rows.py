"""Test operators and stages on nulls, duplicates, long texts, column conflicts and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from cartilha.llm import decontamination, language, mixing, quality, secrets, toxicity
from cartilha.llm.token_counts import count_tokens
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents_df
from tests.support import collect_rows

parametrize_edge_case_tables = pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"]
)


def make_edge_case_labels_df(docs):
    return corpus.make_labels_df(docs.sparkSession, corpus.EDGE_CASE_LABELS)


def items(docs):
    return corpus.make_benchmark_df(docs.sparkSession, corpus.EDGE_CASE_BENCHMARK)


# Operators that add columns, each paired with a subset of its expected output for null text.
ANNOTATORS = {
    "language": (
        lambda df: language.identify_languages(df, language.fit_language_model(df)),
        {"lang_pred": "und", "score": 0.0, "family": None},
    ),
    "mixing": (
        lambda df: mixing.assign_rates(
            df,
            mixing.fit_mixture(
                df, mixing.fit_domain_model(df, df, "lang"), tolerance=0.05
            ),
        ),
        {"n_tokens": 0, "domain": "de", "posterior": pytest.approx([1 / 3] * 3)},
    ),
    "secrets": (secrets.find_secrets, {"secrets": []}),
    "token counts": (
        lambda df: count_tokens(df, ["a", "x", "##x"]),
        {"n_tokens": 0, "n_words": 0},
    ),
    "decontamination": (
        lambda df: decontamination.find_contamination(df, items(df)),
        {"n_words": 0, "n_hit": 0, "item_ids": [], "spans": []},
    ),
    "quality": (
        lambda df: quality.score_quality(
            df, quality.fit_quality_model(df, make_edge_case_labels_df(df))
        ),
        {"merit": None, "score": 0.0, "predicted": 0},
    ),
    "toxicity": (
        lambda df: toxicity.score_toxicity(
            df, toxicity.fit_toxicity_model(df, make_edge_case_labels_df(df))
        ),
        {"evidence": []},
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    corpus.make_labels_df(spark, corpus.EDGE_CASE_LABELS).write.parquet(
        f"{path}/labels.parquet"
    )
    corpus.make_benchmark_df(spark, corpus.EDGE_CASE_BENCHMARK).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@parametrize_edge_case_tables
@pytest.mark.parametrize("name", ANNOTATORS)
def test_operator_annotates_every_row_and_preserves_other_columns(spark, name, rows):
    operator, expected_for_null = ANNOTATORS[name]
    result_df = operator(make_edge_case_documents_df(spark, rows))
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )

    result_rows = result_df.toArrow().to_pylist()
    assert Counter((r["doc_id"], r["text"], r["lang"]) for r in result_rows) == Counter(
        rows
    )
    string_columns = [column for column, dtype in result_df.dtypes if dtype == "string"]
    assert (
        len(set(string_columns) & set(corpus.CONFLICTING_COLUMN_NAMES))
        >= len(corpus.CONFLICTING_COLUMN_NAMES) - 3
    )
    for row in result_rows:
        assert all(
            row[c] == f"own {c}"
            for c in corpus.CONFLICTING_COLUMN_NAMES
            if c in string_columns
        )
        assert isinstance(row["score"], str) or 0 <= row["score"] <= 1
        if not row["text"]:
            assert {
                column: row[column] for column in expected_for_null
            } == expected_for_null
    assert len({repr(row) for row in result_rows if row["doc_id"] == 40}) <= 1


@parametrize_edge_case_tables
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_returns_only_input_rows(
    spark, folder, name, stage, rows
):
    docs = make_edge_case_documents_df(spark, rows)
    result_df = stage(spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    result_rows = collect_rows(result_df)
    assert set(result_rows) <= set(collect_rows(docs)) and bool(result_rows) == bool(
        rows
    )

    text_counts = Counter(text for _, text, *_ in result_rows)
    if rows and name == "quality":
        assert not {None, "", " \n\t", corpus.junk(43)} & set(text_counts)
        assert text_counts[corpus.prose(40)] == 4
    if rows and name == "near_dedup":
        assert text_counts == Counter({text for _, text, _ in rows} - {"", " \n\t"})
        assert {0, 40, 41, None} <= {doc_id for doc_id, *_ in result_rows}
    if rows and name == "decontamination":
        contaminated_texts = {corpus.prose(41), corpus.prose(44)}
        assert text_counts == Counter(
            text for _, text, _ in rows if text not in contaminated_texts
        )


@parametrize_edge_case_tables
def test_write_tokens_writes_every_row_in_id_order(spark, folder, rows):
    written_rows = collect_rows(
        corpus_pipeline.write_tokens(
            spark, make_edge_case_documents_df(spark, rows), folder
        )
    )
    ordered_ids = [
        doc_id for doc_id, *_ in sorted(written_rows, key=lambda row: row[1])
    ]
    assert ordered_ids == sorted(
        (row[0] for row in rows), key=lambda n: (n is not None, n or 0)
    )
