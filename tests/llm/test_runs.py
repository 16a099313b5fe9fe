"""Test building a persistent corpus, resuming an interrupted run and reading it without Spark."""

from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cartilha.llm.queries import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILENAME,
    get_tokenizer_path,
)
from cartilha.llm.runs import build_corpus
from cartilha.llm.token_files import TokenDataset, write_token_files
from tests.llm.corpus import make_documents_df, prose

TEXTS = [prose(seed) for seed in range(6)]


def encode_texts(texts: list[str]) -> list[int]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILENAME))
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [
        token for encoding in encodings for token in [*encoding.ids, END_OF_DOCUMENT_ID]
    ]


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "corpus")
    calls = []
    make_documents_df(spark, TEXTS).write.parquet(f"{tables_dir}/documents.parquet")

    def drop_first(spark, docs, tables_dir):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def fail_once(spark, docs, tables_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise InterruptedError
        return docs.filter("doc_id < 4")

    stages = [("first", drop_first), ("second", fail_once)]
    with pytest.raises(InterruptedError):
        build_corpus(spark, tables_dir, output_dir, stages)
    # Simulate partial output from an attempt that was killed while writing shards.
    Path(output_dir, "tokens-1", "shards").mkdir(parents=True)
    report = build_corpus(spark, tables_dir, output_dir, stages)

    expected = encode_texts(TEXTS[1:4])
    assert report == {
        "documents": {"input": 6, "first": 5, "second": 3, "token_files": 3},
        "tokens": len(expected),
        "token_folder": f"{output_dir}/tokens-2",
    }
    assert (
        TokenDataset(report["token_folder"]).tokens(0, len(expected)).tolist()
        == expected
    )
    assert build_corpus(spark, tables_dir, output_dir, stages) == report
    assert calls == ["first", "second", "second"]

    with pytest.raises(ValueError, match="other input or stages"):
        build_corpus(spark, tables_dir, output_dir, stages[1:])
    make_documents_df(spark, TEXTS).write.mode("append").parquet(
        f"{tables_dir}/documents.parquet"
    )
    with pytest.raises(ValueError, match="other input or stages"):
        build_corpus(spark, tables_dir, output_dir, stages)


def test_reads_token_ranges_across_shard_boundaries(spark, tmp_path):
    tokens_dir = str(tmp_path / "tokens")
    expected = encode_texts(TEXTS)
    docs = make_documents_df(spark, TEXTS)
    write_token_files(
        docs,
        tokens_dir,
        get_tokenizer_path(TOKENIZER_FILENAME),
        END_OF_DOCUMENT_ID,
        shard_tokens=1,
    )
    dataset = TokenDataset(tokens_dir)
    assert len(dataset) == len(expected) and len(dataset.files) == len(TEXTS)

    boundaries = {
        min(max(offset + delta, 0), len(expected))
        for offset in dataset.offsets
        for delta in (-1, 0, 1)
    }
    for start, end in (
        (int(a), int(b)) for a in boundaries for b in boundaries if a <= b
    ):
        assert dataset.tokens(start, end).tolist() == expected[start:end]
    with pytest.raises(IndexError):
        dataset.tokens(0, len(expected) + 1)
