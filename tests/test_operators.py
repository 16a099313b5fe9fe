"""Tests for the generic operators, using hand-computed or brute-force expected results."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cartilha.operators import cleaning, decoding, joins, ordered
from cartilha.operators.combining import run_concurrently
from cartilha.operators.components import connected_components
from cartilha.operators.small import collect_small, small_table
from cartilha.sources.scratch import materialize
from tests.support import (
    NAN,
    assert_rows,
    assert_same_table,
    get_physical_plan,
    rows_moved,
    collect_rows,
)


class TestCleaning:
    def test_deduplicates_rows_after_normalization(self, spark):
        rows = [
            ("123", " sp", NAN, " a"),
            (" 0000123", "SP\n", None, " a"),
            (None, None, 1.0, "a"),
        ]
        df = small_table(spark, rows, "a string, b string, c double, d string")
        raw_df = df.toDF(" ID_Municipio ", "UF_SIGLA", "Nota.Final", "Id `Aluno")
        cleaned_df = cleaning.clean(raw_df)
        assert cleaned_df.columns == [
            "id_municipio",
            "uf_sigla",
            "nota.final",
            "id `aluno",
        ]
        assert_rows(cleaned_df, [("0000123", "SP", None, " a"), (None, None, 1.0, "a")])
        assert_same_table(cleaning.clean(cleaned_df), cleaned_df)

    def test_rejects_colliding_column_names(self, spark):
        with pytest.raises(ValueError, match="collide.*ano"):
            cleaning.clean(small_table(spark, [], "a long, b long").toDF("ano", " ANO"))

    def test_rejects_floating_point_keys(self, spark):
        with pytest.raises(TypeError, match="id_municipio"):
            cleaning.clean(small_table(spark, [(1.0,)], "id_municipio double"))


class TestDecoding:
    ENTRIES = [
        ("t", "a", "1", "one"),
        ("t", "a", "1", "one"),
        ("t", "a", "2", "two"),
        ("t", "a", "2", 'deux "2" \\'),
        ("t", "a", "3", "two"),
        ("t", "a", "4", None),
        ("t", "a", None, "never"),
        ("t", "b", "1", "uno"),
        ("other", "a", "9", "wrong table"),
    ]
    CODES = [("1", "1"), ("2", "1"), ("3", "1"), ("4", " 1"), ("9", None), (None, "2")]
    DECODED = [
        *[("one", "uno")] * 2,
        *[("two", "uno")] * 2,
        ('deux "2" \\', "uno"),
        *[(None, None)] * 3,
    ]

    @pytest.mark.parametrize("unused_entries", [0, decoding.MAX_INLINE_ENTRIES])
    def test_inline_and_join_decoding_match(self, spark, unused_entries):
        entries = self.ENTRIES + [
            ("t", "b", f"x{i}", "unused") for i in range(unused_entries)
        ]
        schema = "id_tabela string, nome_coluna string, chave string, valor string"
        decode_args = small_table(spark, entries, schema), "t", ["a", "b"]
        df = small_table(spark, self.CODES, "a string, b string")
        decoded_df = decoding.decode(df, *decode_args)
        assert_rows(decoded_df, self.DECODED)
        assert ("Join" in get_physical_plan(decoded_df)) == bool(unused_entries)
        assert_rows(decoding.decode_distinct(df, *decode_args), list(set(self.DECODED)))

    def test_add_names_returns_one_row_per_distinct_name(self, spark):
        names = [("A", "x"), ("A", "x"), ("B", "y"), ("B", None), (None, "z")]
        lookup_df = small_table(spark, names, "sigla string, nome string")
        df = small_table(
            spark, [("A", 1), ("B", 2), ("a", 3), (None, 4)], "uf string, n long"
        )
        enriched_df = decoding.add_names(df, lookup_df, "uf", "sigla")
        assert enriched_df.columns == ["uf", "uf_nome", "n"]
        expected = [
            ("A", "x", 1),
            ("B", "y", 2),
            ("B", None, 2),
            ("a", None, 3),
            (None, None, 4),
        ]
        assert_rows(enriched_df, expected)


class TestLookup:
    @pytest.fixture
    def facts(self, spark):
        """Skewed fact table: half of the rows are duplicates with key 0, and some keys are null."""
        key = F.when(F.col("id") % 2 == 0, 0).when(
            F.col("id") % 7 > 0, F.col("id") % 400
        )
        return spark.range(0, 8_000, 1, 16).select(key.alias("key"))

    @pytest.fixture
    def table(self, spark):
        rows = [(key, f"v{key}") for key in (None, *range(300))] + [(0, "again")]
        return small_table(spark, rows, "key int, value string")

    def test_broadcasts_small_table_without_shuffling_facts(self, facts, table):
        plan = get_physical_plan(joins.lookup(facts, table, ["key"]))
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

    def test_join_strategy_uses_actual_size_not_estimate(self, spark, facts, configure):
        configure({joins.BROADCAST_LIMIT_SETTING: "100000"})
        keys_df = (
            spark.range(1_000_000).select((F.col("id") % 9).alias("key")).distinct()
        )
        assert "_salt" not in get_physical_plan(
            joins.lookup(facts, keys_df, ["key"], "inner")
        )
        compressible_df = materialize(
            keys_df.withColumn("text", F.repeat(F.lit("x"), 20_000))
        )
        assert "_salt" in get_physical_plan(
            joins.lookup(facts, compressible_df, ["key"])
        )

    @pytest.mark.parametrize(
        ("how", "null_matches"), [("left", False), ("inner", True), ("left_anti", True)]
    )
    def test_salted_join_matches_unsalted_join(
        self, facts, table, as_if_large, how, null_matches
    ):
        salted_df = joins.lookup(facts, table, ["key"], how, null_matches)
        assert "Broadcast" not in get_physical_plan(salted_df)
        assert_same_table(
            salted_df, joins.join_on(facts, table, ["key"], how, null_matches)
        )

    def test_salting_spreads_hot_key_across_partitions(
        self, facts, table, as_if_large, configure
    ):
        configure({"spark.sql.shuffle.partitions": "16"})
        joined_df = joins.lookup(facts, table, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        row_counts = [
            n
            for _, n in collect_rows(
                joined_df.filter("key = 0").groupBy("task").count()
            )
        ]
        assert max(row_counts) <= sum(row_counts) / 4

    def test_does_not_replicate_lookup_rows_without_skew(
        self, spark, as_if_large, configure
    ):
        configure({"spark.sql.shuffle.partitions": "16"})
        facts_df = spark.range(10_000).selectExpr("id % 100 AS id")
        lookup_df = spark.range(100)
        joined_df = joins.lookup(facts_df, lookup_df, ["id"])
        with rows_moved(spark) as metrics:
            assert len(joined_df.collect()) == 10_000
        assert metrics["shuffled"] == 10_100

    def test_does_not_broadcast_small_files_with_wide_rows(
        self, spark, facts, configure
    ):
        configure({joins.BROADCAST_LIMIT_SETTING: "5000000"})
        names_df = spark.range(0, 1_000, 1, 1).selectExpr(
            "id AS key", "repeat('x', 9000) AS name"
        )
        materialized_df = materialize(names_df)
        assert joins.is_tiny_table(materialized_df)
        assert "Broadcast" not in get_physical_plan(
            joins.lookup(facts, materialized_df, ["key"])
        )

    def test_finds_orphans_when_right_table_has_null_key(self, spark):
        left_df = small_table(spark, [("a",), ("b",), ("b",), (None,)], "key string")
        right_df = small_table(spark, [("a",), ("a",), (None,)], "key string")
        assert_rows(joins.find_orphans(left_df, right_df, "key"), [("b",), ("b",)])
        statuses = [
            ("a", "both"),
            ("b", "left_only"),
            ("b", "left_only"),
            (None, "both"),
        ]
        assert_rows(joins.mark_matches(left_df, right_df, "key"), statuses)


class TestOrdered:
    @pytest.fixture
    def groups(self) -> dict:
        rng = random.Random(1)
        sizes = {"hot": 900, None: 200, "small": 3, "single": 1}
        values = [None, *range(-20, 60)]
        return {
            name: [7, *rng.choices(values, k=size - 1)] for name, size in sizes.items()
        }

    @pytest.fixture
    def table(self, spark, groups):
        rows = [
            (name, *row) for name, values in groups.items() for row in enumerate(values)
        ]
        random.Random(2).shuffle(rows)
        return small_table(spark, rows, "name string, position long, value long")

    def test_running_sum_accumulates_across_partitions(
        self, table, groups, as_if_large
    ):
        expected = []
        for name, values in groups.items():
            sums = list(accumulate(value or 0 for value in values))
            expected += [
                (name, i, value, sums[i], sums[-1]) for i, value in enumerate(values)
            ]
        result_df = ordered.running_sum(table, ["name"], ["position"], F.col("value"))
        assert_rows(result_df, expected)
        hot_key_df = result_df.withColumn("task", F.spark_partition_id()).filter(
            "name = 'hot'"
        )
        assert len({row[-1] for row in collect_rows(hot_key_df)}) > 1

    def test_running_max_in_descending_order(self, table, groups, as_if_large):
        def max_non_null(values):
            return max((value for value in values if value is not None), default=None)

        expected = [
            (name, i, value, max_non_null(values[i:]), max_non_null(values))
            for name, values in groups.items()
            for i, value in enumerate(values)
        ]
        order_by = [F.desc("position")]
        assert_rows(
            ordered.running_max(table, ["name"], order_by, F.col("value")), expected
        )

    def test_medians(self, table, groups, as_if_large):
        expected = [
            (
                name,
                float(
                    statistics.median(value for value in values if value is not None)
                ),
            )
            for name, values in groups.items()
        ]
        assert_rows(ordered.medians(table, ["name"], "value"), expected)

    def test_top_n_applies_limit_before_shuffle(self, table, groups):
        top_n_df = ordered.top_n_per_group(table, ["name"], ["position"], 2)
        expected = [
            (name, *row)
            for name, values in groups.items()
            for row in enumerate(values[:2])
        ]
        assert_rows(top_n_df, expected)
        assert "row_number(), 2, Partial" in get_physical_plan(top_n_df)


def test_connected_components_of_chain_star_and_pair(spark):
    chain = random.Random(3).sample(range(150), 150)
    star = [(1_000, leaf) for leaf in range(1_001, 1_100)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (2_000, 2_001),
        (2_001, 2_000),
        (3_000, 3_000),
    ]
    components_df = connected_components(small_table(spark, edges, "a long, b long"))
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    expected = [list(range(150)), list(range(1_000, 1_100)), [2_000, 2_001]]
    assert sorted(nodes for _, nodes in collect_rows(members_df)) == expected


def test_collect_small_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_small(spark.range(5), "things", limit=5)) == 5
    with pytest.raises(ValueError, match="at most 4 things"):
        collect_small(spark.range(5), "things", limit=4)


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, {"fails": lambda: 1 / 0, "works": lambda: finished.append(True)}
        )
    assert finished == [True]
