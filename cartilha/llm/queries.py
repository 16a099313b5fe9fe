"""Queries that run each corpus operator on a directory of `documents`, `labels` and `benchmark`.

Queries that train a model hold out one fold of the documents and flag it in the output, so that
accuracy can be computed from the result. Tokenizer files are loaded from TOKENIZER_DIR.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm import language, mixing, quality, secrets, token_files, toxicity
from cartilha.llm.decontamination import find_contamination
from cartilha.llm.simhash import find_near_duplicate_groups
from cartilha.llm.token_counts import count_tokens, read_vocabulary
from cartilha.llm.training import in_fold
from cartilha.sources.scratch import new_scratch_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
WORD_PIECE_FILENAME = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the table at `<input_dir>/<table_name>.parquet`."""
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str) -> str:
    """Return the path of `filename` under TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and family, training on three quarters of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def stored_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    return write_and_verify_tokens(read_table(spark, sf_dir, "documents"))


def write_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write `docs` as token files and return their digests, as in `stored_token_digests`.

    `output_dir` defaults to a new path in the shared scratch directory.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(TOKENIZER_FILENAME), END_OF_DOCUMENT_ID
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count, upsampling low-resource languages."""
    docs = read_table(spark, sf_dir, "documents")
    rates_df = mixing.assign_rates(docs, fit_language_mixture(docs))
    membership = F.array_max("posterior").alias("membership")
    return rates_df.select("doc_id", "n_tokens", "domain", membership, "rate", "copies")


def fit_language_mixture(docs: DataFrame) -> mixing.Mixture:
    """Fit a mixture that preserves corpus size and weights each language by sqrt(token count)."""
    return mixing.fit_mixture(docs, mixing.fit_domain_model(docs, docs, "lang"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a digest of the matches, and all secret spans."""
    findings = F.col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secrets.find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*secrets.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(findings).alias("spans"),
    )


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words, greedily matched word pieces and out-of-vocabulary words."""
    vocabulary = read_vocabulary(get_tokenizer_path(WORD_PIECE_FILENAME))
    counts_df = count_tokens(read_table(spark, sf_dir, "documents"), vocabulary)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination by overlapping words and matched items."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and classify each document's quality, training on three quarters of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    model = quality.fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum ID in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and nearest training example.

    The model is trained on two thirds of the labels.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(1, 3)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    nearest = F.get("evidence", 0)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )
