"""Track municipality code changes using the school IDs shared by old and new codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.combining import union_all
from cartilha.operators.components import connected_components
from cartilha.operators.joins import MATCHED, join_on, lookup, mark_matches
from cartilha.sources.scratch import materialize

# A school with more known codes than this is "wide": a high-fan-out key, such as a placeholder ID.
WIDE_SCHOOL_CODE_THRESHOLD = 16

_VALID_CODE_PATTERN = r"\A(?!0000000)[0-9]{7}\z"


def stable_areas(students: DataFrame) -> DataFrame:
    """Group the well-formed codes in normalised student rows into areas comparable over time.

    Each area is a connected component of codes linked by shared schools, identified by its
    minimum code. Each code gets an edge only to the minimum code of each of its schools, which
    yields the same components as linking all pairs.
    """
    code = F.col("id_municipio")
    valid_students = students.filter(code.rlike(_VALID_CODE_PATTERN))
    pairs = materialize(valid_students.select(code, "id_escola").distinct())
    shared_schools = (
        pairs.dropna()
        .groupBy("id_escola")
        .agg(F.min(code).alias("least_code"), F.count("*").alias("codes"))
        .filter(F.col("codes") > 1)
    )
    edges = lookup(pairs, shared_schools, ["id_escola"], "inner").select(
        code, "least_code"
    )

    components = connected_components(edges)
    areas = components.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    code_areas = lookup(components, areas, ["component"]).withColumnRenamed(
        "node", "id_municipio"
    )
    return join_on(pairs.select(code).distinct(), code_areas, ["id_municipio"]).select(
        code,
        F.coalesce("least", code).alias("area_code"),
        F.coalesce("size", F.lit(1)).alias("area_size"),
    )


def successor_codes(
    students: DataFrame,
    results: DataFrame,
    wide_threshold: int = WIDE_SCHOOL_CODE_THRESHOLD,
) -> DataFrame:
    """Match each code missing from `results` to the known code that shares the most schools.

    Both inputs must be normalised. Ties resolve to the minimum code. A regular school joins each
    of its orphan codes to at most `wide_threshold` known codes. Wide schools count equally, but
    are handled separately because joining on them would approach a cross join.
    """
    return successor_evidence(students, results, wide_threshold).drop("is_tied")


def successor_evidence(
    students: DataFrame,
    results: DataFrame,
    wide_threshold: int = WIDE_SCHOOL_CODE_THRESHOLD,
) -> DataFrame:
    """Return `successor_codes` plus `is_tied`, true if another known code has the same overlap."""
    pairs = (
        students.select("id_municipio", "id_escola")
        .dropna(subset="id_municipio")
        .distinct()
    )
    pairs = materialize(mark_matches(pairs, results, "id_municipio"))
    is_known = F.col("match_status") == MATCHED
    orphan_pairs = pairs.filter(~is_known).select(
        F.col("id_municipio").alias("orphan"), "id_escola"
    )
    known_pairs = pairs.filter(is_known).select(
        F.col("id_municipio").alias("known"), "id_escola"
    )

    schools = materialize(
        pairs.dropna()
        .groupBy("id_escola")
        .agg(
            F.count_if(is_known).alias("codes"),
            F.bool_or(~is_known).alias("has_orphan"),
        )
        .filter(F.col("has_orphan") & (F.col("codes") > 0))
    )
    is_wide = F.col("codes") > wide_threshold
    regular_pairs = lookup(
        known_pairs, schools.filter(~is_wide), ["id_escola"], "left_semi"
    )
    candidates = _count_shared_schools(orphan_pairs, regular_pairs)
    if not schools.filter(is_wide).isEmpty():
        wide_pairs = lookup(pairs, schools.filter(is_wide), ["id_escola"], "inner")
        schools_by_frequency = F.sort_array(
            F.collect_list(F.struct("codes", "id_escola"))
        )["id_escola"]
        school_sets = wide_pairs.groupBy("id_municipio", "match_status").agg(
            schools_by_frequency.alias("wide")
        )
        school_sets = materialize(school_sets)
        sets_by_status = [
            school_sets.filter(condition).drop("match_status")
            for condition in (~is_known, is_known)
        ]
        candidates = _with_wide_schools(materialize(candidates), *sets_by_status)

    school_counts = orphan_pairs.groupBy("orphan").agg(
        F.count("id_escola").alias("schools")
    )
    return join_on(
        school_counts, _select_best_candidates(candidates), ["orphan"]
    ).select(
        F.col("orphan").alias("orphan_code"),
        "schools",
        F.col("known").alias("successor_code"),
        F.coalesce("shared", F.lit(0)).alias("shared_schools"),
        (~F.col("known").eqNullSafe(F.col("rival"))).alias("is_tied"),
    )


def safe_recodings(evidence: DataFrame, directory: DataFrame) -> DataFrame:
    """Select the `old_code` to `new_code` mappings in `successor_evidence` that need no review.

    The old code must be well-formed and absent from the normalised `directory`. Its successor
    must share over half of its schools, and more of them than any other known code.
    """
    is_unambiguous = (2 * F.col("shared_schools") > F.col("schools")) & ~F.col(
        "is_tied"
    )
    matches = evidence.filter(
        F.col("orphan_code").rlike(_VALID_CODE_PATTERN) & is_unambiguous
    ).drop("is_tied")
    mappings = matches.withColumnsRenamed(
        {"orphan_code": "old_code", "successor_code": "new_code"}
    )
    directory_codes = directory.select(
        F.col("id_municipio").alias("old_code")
    ).distinct()
    return join_on(mappings, directory_codes, ["old_code"], "left_anti")


def _count_shared_schools(orphan_pairs: DataFrame, known_pairs: DataFrame) -> DataFrame:
    joined = lookup(orphan_pairs, known_pairs, ["id_escola"], "inner")
    counts = joined.groupBy("orphan", "known").agg(F.count("*").alias("shared"))
    return counts.withColumn("rival", F.col("known"))


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Return the min (`known`) and max (`rival`) code with the highest overlap for each orphan."""
    return candidates.groupBy("orphan").agg(
        F.min_by("known", F.struct(-F.col("shared"), "known")).alias("known"),
        F.max_by("rival", F.struct("shared", "rival")).alias("rival"),
        F.max("shared").alias("shared"),
    )


def _with_wide_schools(
    candidates: DataFrame, orphan_sets: DataFrame, known_sets: DataFrame
) -> DataFrame:
    """Add wide-school overlap to each candidate and append the best matches on wide schools alone.

    `orphan_sets` and `known_sets` hold each code and its wide schools, by ascending frequency.
    """
    orphan_sets = orphan_sets.toDF("orphan", "own")
    known_sets = known_sets.toDF("known", "theirs")
    joined = lookup(
        lookup(candidates, orphan_sets, ["orphan"]),
        known_sets,
        ["known"],
        like=candidates,
    )
    rescored = joined.withColumn(
        "shared", F.col("shared") + _school_overlap_count()
    ).drop("own", "theirs")

    # For codes with identical school sets, keep only the min (tie-break) and max (tie detection).
    min_max_codes = F.min("known").alias("known"), F.max("known").alias("rival")
    distinct_sets = known_sets.groupBy("theirs").agg(*min_max_codes)
    inverted_index = materialize(
        distinct_sets.withColumn("id_escola", F.explode("theirs"))
    )
    first_pass = materialize(
        _best_candidates_via_schools(orphan_sets, F.slice("own", 1, 1), inverted_index)
    )
    # Prefix filtering: a code missing the k rarest of n schools shares at most n - k, so stop
    # probing once that bound falls below the first-pass overlap.
    remaining_prefix = F.slice("own", 2, F.size("own") - F.col("shared"))
    second_pass = _best_candidates_via_schools(
        orphan_sets.join(first_pass.drop("known", "rival"), "orphan"),
        remaining_prefix,
        inverted_index,
    )
    return union_all([rescored, first_pass, second_pass])


def _best_candidates_via_schools(
    orphan_sets: DataFrame, probe_schools: Column, inverted_index: DataFrame
) -> DataFrame:
    """Return each orphan's best match among the codes that have any of its `probe_schools`.

    Pairs are scored and aggregated map-side, so they are never shuffled or materialized.
    """
    probes = orphan_sets.select(
        "orphan", "own", F.explode(probe_schools).alias("id_escola")
    )
    return _select_best_candidates(
        lookup(inverted_index, probes, ["id_escola"], "inner").withColumn(
            "shared", _school_overlap_count()
        )
    )


def _school_overlap_count() -> Column:
    return F.zeroifnull(F.array_size(F.array_intersect("own", "theirs"))).cast("long")
