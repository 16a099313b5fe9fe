"""Document fingerprinting by consistent weighted sampling, in pure Spark SQL.

Each text is a bag of lowercased words weighted by term frequency. Two signatures match at any given
position with probability equal to the bags' generalised Jaccard similarity: the sum of the minimum
weights over the sum of the maximum weights (Ioffe, "Improved consistent sampling, weighted minhash
and L1 sketching", 2010).

For each position, a term's hash is used to draw r and c from Gamma(2, 1) and b from Uniform(0, 1).
A term with weight w has level t = floor(ln w / r + b) and rank c / exp(r (t - b + 1)).
The sample is the (term, level) pair with the minimum rank. The rank depends only on that pair, so
it identifies the sample, and a plain `min` computes it map-side, before any shuffle.
"""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.keys import quoted
from cartilha.llm.tasks import evaluate_once, sanitize_text

SIGNATURE_LENGTH = 64

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A text's minimum rank is exponential, with its total weight as the rate. It exceeds this multiple
# of its mean with probability 1e-14, far below that of a 32-bit hash collision between two samples.
_RANK_PRUNING_FACTOR = 32.0


def fingerprint_texts(
    docs: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    samples: int = SIGNATURE_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `keep_cols` and its text's `signature`, an array of `samples` integers.

    Identical texts have identical signatures. Texts without words, including nulls, share one
    signature that matches no other. Duplicate rows and null ids are preserved, and text is never
    shuffled. A column in `keep_cols` named `signature` is replaced.
    """
    keep_cols = [name for name in keep_cols if name.lower() != "signature"]
    keys = [f"key_{i}" for i in range(len(keep_cols))]
    texts = docs.select(*map(quoted, keep_cols), sanitize_text()).toDF(*keys, "text")
    terms = texts.withColumn("digest", F.xxhash64("text")).select(
        *keys,
        "digest",
        F.posexplode_outer(_word_counts(F.col("text"))).alias("position", "entry"),
    )
    rng = random.Random(seed)
    rank_cols = [f"rank_{i}" for i in range(samples)]
    min_ranks = (
        terms.select(*keys, "digest", "position", "entry.*")
        .groupBy(*keys, "digest")
        .agg(
            F.count_if(F.zeroifnull("position") == 0).alias("copies"),
            *[F.expr(f"min({_build_rank_sql(rng)})").alias(name) for name in rank_cols],
        )
    )
    signature = F.expr(f"array({', '.join(f'hash({name})' for name in rank_cols)})")
    signatures = min_ranks.select(*keys, signature.alias("signature"), "copies")
    return _replicate_rows(signatures, "copies").toDF(*keep_cols, "signature")


def signature_similarity(a: Column, b: Column) -> Column:
    """Estimate similarity as the fraction of positions at which two signatures match."""
    return F.size(
        F.array_remove(F.zip_with(a, b, lambda x, y: x == y), False)
    ) / F.size(a)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a hex string with eight digits per element."""
    digits = F.transform(
        signature, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _word_counts(text: Column) -> Column:
    """Return each distinct word's hash (`term`), count (`weight`) and the text's rank `ceiling`."""

    def count_sorted_terms(terms: Column) -> Column:
        boundaries_expr = F.filter(
            F.sequence(F.lit(0), F.size(terms)),
            lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i - 1)),
        )
        return evaluate_once(
            boundaries_expr,
            lambda boundaries: _term_counts_from_boundaries(terms, boundaries),
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    return evaluate_once(
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))),
        count_sorted_terms,
    )


def _term_counts_from_boundaries(terms: Column, boundaries: Column) -> Column:
    def build_entry(end: Column, run_idx: Column) -> Column:
        return F.struct(
            terms[end - 1].alias("term"),
            (end - boundaries[run_idx]).cast("double").alias("weight"),
            (_RANK_PRUNING_FACTOR / F.size(terms)).alias("ceiling"),
        )

    return F.transform(F.slice(boundaries, 2, F.size(boundaries)), build_entry)


def _build_rank_sql(rng: random.Random) -> str:
    """Build SQL for a term's rank at one signature position, or null if it can't be the minimum.

    With uniform u, v, x and y, both r = -ln(uv) and c = -ln(xy) are Gamma(2, 1), and b = -ln(v) / r
    is uniform and independent of them. The rank is then c u (uv)^t. Logarithms are expensive, so a
    cheap lower bound is checked first: c > 1 - xy, t = 0 if w < 1/u, and always (uv)^t >= v/w.
    """
    u, v, x, y = (
        f"(({half} + 0.5D) * {2**-32}D)"
        for bits in (f"xxhash64(term ^ {rng.getrandbits(63)}L)" for _ in range(2))
        for half in (f"shiftrightunsigned({bits}, 32)", f"({bits} & {2**32 - 1})")
    )
    lower_bound = f"(1 - {x} * {y}) * {u} * if(weight * {u} < 1, 1D, {v} / weight)"
    level = f"floor(ln({v} / weight) / ln({u} * {v}))"
    rank = f"-ln({x} * {y}) * {u} * if(weight * {u} < 1, 1D, pow({u} * {v}, {level}))"
    return f"if({lower_bound} < ceiling, {rank}, NULL)"


def _replicate_rows(
    df: DataFrame, count_col: str, batch_size: int = 1 << 16
) -> DataFrame:
    """Repeat each row `count_col` times and drop the column. Exploding twice keeps arrays small."""
    remaining = F.explode(F.sequence(F.col(count_col), F.lit(1), F.lit(-batch_size)))
    replica_idx = F.explode(
        F.sequence(F.lit(1), F.least(F.col(count_col), F.lit(batch_size)))
    )
    return (
        df.withColumn(count_col, remaining)
        .withColumn(count_col, replica_idx)
        .drop(count_col)
    )
