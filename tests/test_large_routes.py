"""Tests for the number of rows read, shuffled and stored by the large-table code paths."""

import random

import pytest
from pyspark.sql import functions as F

from cartilha.catalog import QUERIES
from cartilha.operators import joins
from cartilha.operators.small import small_table
from cartilha.quality import recoding
from cartilha.quality.students import key_conflicts
from cartilha.sources.tables import SourceTables
from tests.support import (
    assert_rows,
    get_physical_plan,
    rows_moved,
    write_source_tables,
)


@pytest.fixture
def students(spark, medium_tables) -> int:
    return SourceTables.from_parquet(spark, medium_tables)["alunos"].count()


def test_preview_avoids_full_table_scan(spark, medium_tables, students, as_if_large):
    with rows_moved(spark) as metrics:
        assert len(QUERIES["preview_students"](spark, medium_tables).collect()) == 5
    assert 0 < metrics["read"] < students / 4


def test_only_orphan_rows_are_shuffled(spark, medium_tables, students, as_if_large):
    with rows_moved(spark) as metrics:
        assert QUERIES["orphan_rows"](spark, medium_tables).collect()
    assert metrics["shuffled"] < students / 4


def test_placeholder_schools_give_exact_successors_without_materializing_pairs(spark):
    def verify_and_measure(code_count: int) -> dict[str, int]:
        rng = random.Random(code_count)
        schools = {
            f"{n:07}": set(rng.sample("abcdefghijklmnopqrst", 6))
            for n in range(code_count)
        }
        known_codes = list(schools)[::2]
        orphan_codes = list(schools)[1::2]
        best_matches = {
            o: min((-len(schools[o] & schools[k]), k) for k in known_codes)
            for o in orphan_codes
        }
        pairs = [(code, school) for code in schools for school in schools[code]]
        with rows_moved(spark) as metrics:
            successors_df = recoding.successor_codes(
                small_table(spark, pairs, "id_municipio string, id_escola string"),
                small_table(
                    spark, [(code,) for code in known_codes], "id_municipio string"
                ),
            )
            assert_rows(
                successors_df,
                [
                    (o, 6, code, -neg_overlap)
                    for o, (neg_overlap, code) in best_matches.items()
                ],
            )
        return metrics

    baseline = verify_and_measure(400)
    doubled = verify_and_measure(800)
    assert all(
        doubled[metric] < 2.5 * baseline[metric] for metric in ("stored", "shuffled")
    )


def test_long_chain_of_recoded_municipalities_forms_single_area(spark):
    codes = [f"{i:07}" for i in range(1, 41)]
    pairs = [
        (code, str(i + offset)) for i, code in enumerate(codes) for offset in (0, 1)
    ]
    df = small_table(spark, pairs, "id_municipio string, id_escola string")
    assert_rows(recoding.stable_areas(df), [(code, codes[0], 40) for code in codes])


def test_full_rows_are_shuffled_only_for_duplicate_keys(spark, tmp_path, as_if_large):
    rows = [{"ano": 2024, "id_aluno": str(n), "caderno": "1"} for n in range(5_000)]
    source_dir = write_source_tables(
        tmp_path, alunos=[*rows, rows[3], rows[7] | {"caderno": "2"}]
    )
    with rows_moved(spark) as metrics:
        conflicts_df = key_conflicts(SourceTables.at(spark, source_dir)["alunos"])
        assert_rows(conflicts_df, [("7", 2024, 2, "caderno")])
    assert metrics["shuffled"] < 1.2 * len(rows)


@pytest.mark.parametrize("colliding", [False, True])
def test_group_lookup_restores_fact_join_keys(
    spark, as_if_large, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(joins, "fingerprint", lambda keys: [F.lit(0), F.lit(0)])
    keys = [("x", None), (None, "x"), (None, None), ("x", "y")]
    rows = [(n, *keys[n % 4]) for n in range(12)]
    facts_df = small_table(spark, rows, "n long, a string, b string")
    groups_df = small_table(spark, rows[:4], "figure long, a string, b string")
    joined_df = joins.lookup_groups(facts_df, groups_df, ["a", "b"])
    assert ("SortMergeJoin [_group_tag" in get_physical_plan(joined_df)) != colliding
    assert_rows(joined_df, [(*row, row[0] % 4) for row in rows])
