"""Build a training corpus in persistent storage so that an interrupted run can be resumed.

The output directory holds each stage's result in `stages/<name>`, the token files in
`tokens-<attempt>`, and a summary in `reports/corpus.json`. Nothing in it is ever deleted.
"""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.queries import read_table, write_and_verify_tokens
from cartilha.sources import storage
from cartilha.sources.lake import Lake

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

STAGE_RESULTS = "stages"
TOKEN_DIGESTS = "token_files"

_INPUT_TABLES = ("documents", "labels", "benchmark")
_TOKEN_DIR_PREFIX = "tokens-"


def build_corpus(
    spark: SparkSession, input_dir: str, output_dir: str, stages: Sequence[Stage]
) -> dict:
    """Run the documents in `input_dir` through `stages`, then write them as token files.

    Stages already completed in `output_dir` are skipped. Raises ValueError if that directory was
    initialised with different input files or stages. Saves and returns a report with the input and
    per-stage row counts (`documents`), the number of `tokens` written and their `token_folder`.
    """
    lake, docs = Lake(spark, output_dir), read_table(spark, input_dir, "documents")
    _register_build_inputs(lake, input_dir, [name for name, _ in stages])

    def write_tokens(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
        return write_and_verify_tokens(
            docs, f"{output_dir}/{_TOKEN_DIR_PREFIX}{_get_last_attempt(lake) + 1}"
        )

    doc_counts = {"input": docs.count()}
    for name, stage in [*stages, (TOKEN_DIGESTS, write_tokens)]:
        if not lake.has(STAGE_RESULTS, name):
            lake.replace(STAGE_RESULTS, name, stage(spark, docs, input_dir))
        docs = lake.read(STAGE_RESULTS, name)
        doc_counts[name] = docs.count()
        log.info("Stage %s: %d documents", name, doc_counts[name])

    report = {
        "documents": doc_counts,
        "tokens": docs.agg(F.zeroifnull(F.sum("n_tokens"))).first()[0],
        "token_folder": f"{output_dir}/{_TOKEN_DIR_PREFIX}{_get_last_attempt(lake)}",
    }
    lake.save_report("corpus", report)
    return report


def _register_build_inputs(lake: Lake, input_dir: str, stage_names: list[str]) -> None:
    """Write or validate the build manifest so that results from different inputs never mix."""
    spark = lake.spark
    manifest_path = lake.path(STAGE_RESULTS, "_origin.json")
    input_globs = [
        f"{input_dir}/{name}.parquet{suffix}"
        for name in _INPUT_TABLES
        for suffix in ("", "/*")
    ]
    fingerprints = [
        storage.files_fingerprint(spark, pattern) for pattern in input_globs
    ]
    manifest = json.dumps({"files": fingerprints, "stages": stage_names})
    if not (existing_manifest := storage.read_text(spark, manifest_path)):
        storage.write_text(spark, manifest_path, manifest)
    elif existing_manifest != manifest:
        raise ValueError(
            f"{lake.root} was begun with other input or stages; choose a new folder."
        )


def _get_last_attempt(lake: Lake) -> int:
    dir_names = storage.matching_names(lake.spark, f"{lake.root}/{_TOKEN_DIR_PREFIX}*")
    suffixes = [name.removeprefix(_TOKEN_DIR_PREFIX) for name in dir_names]
    return max((int(suffix) for suffix in suffixes if suffix.isdecimal()), default=0)
