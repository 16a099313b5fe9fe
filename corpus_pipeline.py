"""From raw documents to token files for training.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
`sf_dir` is the directory containing `documents`, `labels` and `benchmark`. Every stage accepts null
and duplicate IDs, null texts and extra columns, and returns an empty result for empty input.

Run as a script to build a corpus in a given directory or resume an interrupted run.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartilha.llm import decontamination, mixing, quality, simhash
from cartilha.llm.queries import (
    fit_language_mixture,
    read_table,
    write_and_verify_tokens,
)
from cartilha.llm.runs import build_corpus
from cartilha.session import build_session
from cartilha.sources.scratch import materialize, scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank texts and, if a model can be trained on `labels.quality`, those it rejects."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.keep_quality(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the row with the lowest ID in each cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each language's expected token count matches its target."""
    return mixing.resample_documents(docs, fit_language_mixture(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to a new `tokens-` directory in shared storage; return document digests."""
    return write_and_verify_tokens(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each output as Parquet until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        stage_dir = scratch_folder(spark)
        docs = materialize(stage(spark, docs, sf_dir), stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages with `build_corpus`, which writes the token files, and print its report."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    report = build_corpus(spark, args.tables, args.output, STAGES[:-1])
    print(json.dumps(report, indent=2))


if __name__ == "__main__":
    main()
