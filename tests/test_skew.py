"""Test that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkloom.core.partitions import LARGE_INPUT_SETTING
from linkloom.core.ranking import add_row_numbers, top_k_overall, top_k_per_group
from linkloom.core.scratch import materialize
from linkloom.core.skew import HotKeys, RepeatedJoin, skew_join
from linkloom.plans import editors, links
from tests.support import physical_plan, rows, settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 7."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 101 != 0 THEN id % 1000 END"
    return spark.range(0, 8000, numPartitions=32).selectExpr(f"{key_expr} AS key", "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_equal_plain_joins(spark, as_if_large, skewed, how):
    lookup = spark.range(1000).selectExpr("int(id div 2) AS key", "id AS value")
    salted = skew_join(skewed, lookup, "key", how)
    assert "_salt" in physical_plan(salted)
    assert rows(salted) == rows(skewed.join(lookup, "key", how))


def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_large, skewed):
    def max_partition_size(joined):
        return max(n for _, n in rows(joined.groupBy(F.spark_partition_id()).count()))

    duplicates = skewed.select("key")
    lookup = spark.range(1000).toDF("key").distinct()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert max_partition_size(duplicates.join(lookup, "key")) > 4000
        assert max_partition_size(skew_join(duplicates, lookup, "key")) < 2500


def test_lookup_that_is_small_at_runtime_avoids_shuffling_large_side(spark, skewed):
    hot_keys = skewed.groupBy("key").count().filter("count > 1000")
    thresholds = {
        LARGE_INPUT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "5000",
    }
    with settings(spark, thresholds):
        assert "SortMergeJoin" in physical_plan(
            skewed.join(hot_keys, "key", "left_anti")
        )
        unmatched_df = skew_join(skewed, hot_keys, "key", "left_anti")
        assert "hashpartitioning" not in physical_plan(unmatched_df)
    assert unmatched_df.filter("key = 7").isEmpty()


def test_lookup_that_is_only_small_when_compressed_is_not_broadcast(spark, skewed):
    duplicates = materialize(spark.range(6_000_000).selectExpr("-1L AS key"))
    with settings(spark, {LARGE_INPUT_SETTING: "0"}):
        assert "BroadcastHashJoin" in physical_plan(
            skewed.join(duplicates, "key", "left")
        )
        assert "SortMergeJoin" in physical_plan(
            skew_join(skewed, duplicates, "key", "left")
        )


def test_repeated_join_shuffles_only_lookup_side(spark, as_if_large, skewed):
    lookup = spark.range(1000).selectExpr("id AS key", "-id AS value")
    with RepeatedJoin(skewed, "key") as repeated_join:
        for _ in range(2):
            joined = repeated_join.join(lookup)
            plan = physical_plan(joined)
            assert rows(joined) == rows(skewed.join(lookup, "key"))
    above_cache = plan[: plan.index("InMemoryTableScan")]
    assert (
        "_salt" in above_cache
        and "Exchange" not in above_cache
        and "Sort [" not in above_cache
    )


def test_repeated_join_broadcasts_only_lookups_small_across_all_iterations(
    spark, skewed
):
    materialized_df = materialize(skewed)
    lookup = materialize(
        spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value")
    )
    thresholds = {
        LARGE_INPUT_SETTING: "400000",
        "spark.sql.autoBroadcastJoinThreshold": "400000",
    }
    with settings(spark, thresholds), RepeatedJoin(
        materialized_df, "key"
    ) as repeated_join:
        assert "SortMergeJoin" in physical_plan(repeated_join.join(lookup))
        assert "SortMergeJoin" not in physical_plan(
            repeated_join.join(lookup.limit(10))
        )
        assert rows(repeated_join.join(lookup)) == rows(
            materialized_df.join(lookup, "key")
        )


def test_repeated_join_avoids_tiny_partitions(spark, as_if_large):
    edges = materialize(
        spark.range(300_000).selectExpr("id AS key", "xxhash64(id) AS dst")
    )
    lookup = spark.range(100).toDF("key").groupBy("key").count()
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        with RepeatedJoin(edges, "key") as repeated_join:
            row_partitions = rows(
                repeated_join.join_in_place(lookup).select(
                    "count", F.spark_partition_id()
                )
            )
    assert (
        len(row_partitions) == 100
        and len(set(row_partitions)) == spark.sparkContext.defaultParallelism
    )


def test_hot_key_detection_is_skipped_for_small_input(skewed):
    assert HotKeys(skewed, "key").salts == {}


def test_skew_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="cannot be salted"):
        skew_join(skewed, skewed, "key", "full")


def test_sliced_row_numbering_of_hot_key_matches_window_functions(as_if_large, skewed):
    df = skewed.dropna().selectExpr("*", "nullif(id % 3, 0) AS tag", "id % 5 AS weight")
    numbered = add_row_numbers(df, "key", ["id"], previous="tag", weight="weight")
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("id")
    expected = df.select(
        "*",
        F.row_number().over(ordered_window),
        F.count("*").over(key_window),
        F.lag("tag").over(ordered_window),
        F.sum("weight").over(ordered_window) - F.col("weight"),
        F.sum("weight").over(key_window),
    )
    assert "_slice" in physical_plan(numbered)
    assert rows(numbered) == rows(expected)


@pytest.mark.parametrize("k, first_cut", [(3, "Partial"), (1001, "_part")])
def test_top_k_per_group_applies_partial_limit_before_final_shuffle(
    skewed, k, first_cut
):
    top_df = top_k_per_group(skewed, "key", ["id"], k)
    assert first_cut in physical_plan(top_df)
    pos = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert rows(top_df) == rows(skewed.withColumn("pos", pos).filter(F.col("pos") <= k))


def test_top_k_overall(spark):
    assert rows(top_k_overall(spark.range(100), [-F.col("id")], 2)) == [
        (1, 99),
        (2, 98),
    ]


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        editors_plan = physical_plan(editors.heavy_editors(spark, small_dir))
        links_plan = physical_plan(links.resolve_links(spark, small_dir))
    assert (
        "GreaterThanOrEqual(bytes,50)" in editors_plan
        and "GreaterThan(ts," in editors_plan
    )
    assert "comment" not in editors_plan
    assert "EqualTo(src_ns,0)" in links_plan and "touched" not in links_plan
