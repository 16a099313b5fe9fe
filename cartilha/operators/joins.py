"""Equi-joins for tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.keys import fingerprint, quoted
from cartilha.sources.scratch import materialize

# Maximum in-memory size, in bytes, of a broadcast lookup table.
BROADCAST_LIMIT_SETTING = "spark.cartilha.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Tables this many times smaller on disk than the limit are measured without being materialized.
_TINY_FACTOR = 64

# Maximum number of hot keys to salt when the lookup table is too large to broadcast.
HOT_KEYS = 1_000
# A stream's hot keys aren't known in advance, so every key is salted into this many buckets.
STREAM_SALTS = 16
_SALT = "_lookup_salt"
_TAG = "_group_tag"
# Sampling fraction for hot key detection. It does not affect results.
PROBE_FRACTION = 0.01

# Maximum number of keys to inline in a query plan as an IN filter.
FILTER_KEYS = 10_000

# Offsets into a key's hash that select which bits to set in a Bloom filter word.
_BIT_SHIFTS = (40, 46, 52, 58)

MATCHED = "both"
UNMATCHED = "left_only"


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_matches: bool = False,
) -> DataFrame:
    """Join on shared key names and return the columns of `left`, then the rest of `right`.

    Spark chooses the join strategy, so use this when both sides have few rows per key. Set
    `null_matches` for a null-safe join.
    """
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    operator = "<=>" if null_matches else "="
    condition = F.expr(
        " AND ".join(f"{quoted(key)} {operator} {aliases[key]}" for key in keys)
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_matches: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `fact_df` to a `lookup_df` with few rows per key, as in `join_on`.

    A lookup table within the size limit is broadcast to avoid shuffling the fact rows. Otherwise
    the join shuffles, with each hot key salted across all partitions. Hot keys are detected by
    counting fact rows; if `fact_df` is expensive to compute, pass a plain scan with a similar key
    distribution as `like`. `how` is left, inner, left_semi or left_anti. Inner and semi joins
    filter out nearly all unmatched fact rows before the shuffle.
    """
    if not fact_df.isStreaming and not is_tiny_table(lookup_df):
        if (
            _estimate_stored_bytes(fact_df)
            <= _broadcast_limit(lookup_df.sparkSession) / 4
        ):
            # The fact table fits in a single task, so skew is not a concern.
            return join_on(fact_df, lookup_df, keys, how, null_matches)
        lookup_df = materialize(lookup_df)
    if can_broadcast(lookup_df):
        return join_on(fact_df, F.broadcast(lookup_df), keys, how, null_matches)
    if how in ("inner", "left_semi") and not fact_df.isStreaming:
        fact_df = _apply_bloom_filter(fact_df, lookup_df, keys)
    fact_df, lookup_df = _add_salt(
        fact_df, lookup_df, keys, fact_df if like is None else like
    )
    # Without the hint, Spark would still broadcast the lookup table based on its compressed size.
    return join_on(
        fact_df, lookup_df.hint("merge"), [*keys, _SALT], how, null_matches
    ).drop(_SALT)


def lookup_groups(
    fact_df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe `lookup` against a materialized `groups_df` covering every key in `fact_df`.

    If a shuffle is needed, the fact keys are replaced with a hash and restored from `groups_df`.
    The result is exact because this is only done when the groups have no hash collisions.
    """
    if can_broadcast(groups_df):
        return join_on(fact_df, F.broadcast(groups_df), keys, null_matches=True)
    key_hash, _ = fingerprint(keys)
    hashed = groups_df.withColumn(_TAG, key_hash)
    if not hashed.groupBy(_TAG).count().filter("count > 1").isEmpty():
        return lookup(fact_df, groups_df, keys, null_matches=True)
    narrow = fact_df.withColumn(_TAG, key_hash).drop(*keys)
    narrow, hashed = _add_salt(
        narrow, hashed, [_TAG], narrow.sample(PROBE_FRACTION, seed=0)
    )
    joined = join_on(narrow, hashed.hint("merge"), [_TAG, _SALT])
    return joined.select(
        *map(quoted, [*fact_df.columns, *groups_df.drop(*keys).columns])
    )


def is_tiny_table(df: DataFrame) -> bool:
    """Return whether the files behind `df` are small enough to make recomputation negligible."""
    return _estimate_stored_bytes(df) * _TINY_FACTOR <= _broadcast_limit(
        df.sparkSession
    )


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce `df` to one partition if it is tiny, so that aggregating it needs no shuffle."""
    return df.coalesce(1) if is_tiny_table(df) else df


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` can be broadcast. File size only rules it out, so rows are measured."""
    limit = _broadcast_limit(df.sparkSession)
    return _estimate_stored_bytes(df) <= limit and _measure_memory_bytes(df) <= limit


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    adaptive = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(adaptive or spark.conf.get("spark.sql.shuffle.partitions"))


def mark_matches(
    df: DataFrame, reference_df: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Add `match_status`: 'both' if the row's key exists in `reference_df`, else 'left_only'.

    The join is null-safe, and duplicate reference keys add no rows. See `lookup` for `like`.
    """
    reference_keys = coalesce_if_tiny(reference_df.select(quoted(key))).distinct()
    reference_keys = reference_keys.withColumn("match_status", F.lit(MATCHED))
    joined = lookup(df, reference_keys, [key], null_matches=True, like=like)
    return joined.fillna({"match_status": UNMATCHED})


def find_orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is missing from `parent_df`, using null-safe equality.

    The missing keys are computed first, from the key column alone. There are usually few, so a
    filter can exclude the other rows before the join, regardless of the size of `parent_df`.
    """
    child_keys, parent_keys = (
        side.select(quoted(key)).distinct() for side in (df, parent_df)
    )
    missing = materialize(
        join_on(child_keys, parent_keys, [key], "left_anti", null_matches=True)
    )
    key_hash = _key_hash(df, [key])
    hashes = [value for (value,) in missing.select(key_hash).take(FILTER_KEYS + 1)]
    candidates = df.filter(key_hash.isin(hashes)) if len(hashes) <= FILTER_KEYS else df
    return lookup(candidates, missing, [key], "left_semi", null_matches=True)


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _estimate_stored_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate, which greatly overestimates join results."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _measure_memory_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of the rows, including hash table overhead."""
    lengths = [
        f"zeroifnull(octet_length(string({quoted(name)})))" for name in df.columns
    ]
    overhead = 32 + 16 * len(lengths)
    size_expr = f"zeroifnull(sum({overhead} + {' + '.join(lengths)}))"
    return coalesce_if_tiny(df).selectExpr(size_expr).collect()[0][0]


def _apply_bloom_filter(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `fact_df` with a broadcast Bloom filter built from the keys of `lookup_df`.

    The filter's size is fixed by the broadcast limit. More keys only raise the false positive rate.
    """
    fact_types, lookup_types = (
        df.select(*map(quoted, keys)).dtypes for df in (fact_df, lookup_df)
    )
    if fact_types != lookup_types or any("collate" in dtype for _, dtype in fact_types):
        # Values that compare equal in the join may hash differently.
        return fact_df
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    word = (
        f"pmod({key_hash}, {max(_broadcast_limit(lookup_df.sparkSession) // 64, 1024)})"
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {s}) & 63))" for s in _BIT_SHIFTS
    )
    bloom = lookup_df.groupBy(F.expr(f"{word} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = F.expr(f"{word} = _word AND (_bits | {mask}) = _bits")
    return fact_df.join(F.broadcast(materialize(bloom)), might_contain, "left_semi")


def _add_salt(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], like: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys on both sides: each fact row gets one salt, and lookup rows get every salt.

    Fact rows are salted by input partition ID. This is stable across task retries and, unlike a
    row hash, also distributes exact duplicates.
    """
    key_hash = _key_hash(fact_df, keys)
    if fact_df.isStreaming:
        num_salts, is_hot = STREAM_SALTS, F.lit(True)
    else:
        num_salts = get_shuffle_partitions(fact_df.sparkSession)
        is_hot = key_hash.isin(
            frequent_values(like.select(key_hash.alias("value")), num_salts)
        )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    return (
        fact_df.withColumn(_SALT, F.spark_partition_id() % (max_salt + 1)),
        lookup_df.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt))),
    )


def _key_hash(fact_df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash keys cast to `fact_df`'s types, as equal numbers of different types hash differently."""
    types = dict(fact_df.dtypes)
    return F.xxhash64(*[F.col(quoted(key)).try_cast(types[key]) for key in keys])


def frequent_values(values: DataFrame, num_tasks: int) -> list[int]:
    """Return each `value` whose count exceeds both half the mean rows per task and `num_tasks`."""
    # The rollup's grand total has the highest count and a null value, so it sorts first.
    counts = (
        values.rollup("value")
        .count()
        .orderBy(F.desc("count"), "value")
        .take(HOT_KEYS + 1)
    )
    return [
        value
        for value, n in counts[1:]
        if n > max(counts[0][1] / num_tasks / 2, num_tasks)
    ]
