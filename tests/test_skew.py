"""Row numbering and joins must stay correct and balanced when one key has a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tensortables.operators import dense, grids, joins
from tensortables.operators.numbering import add_group_row_numbers, add_row_numbers
from tensortables.operators.partitioning import drop_copies_in_ranges, find_hot_keys
from tensortables.sources.tables import GRID_SPECS
from tests.comparison import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

N_ROWS = 60_000


def create_skewed_df(spark, hot_key="7", n_rows=N_ROWS):
    return spark.range(n_rows).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )


def max_partition_fraction(df) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_only_hot_keys_are_reported(spark):
    df = create_skewed_df(spark)
    hot_df = df.filter(find_hot_keys(df, ["key"], "id").match())
    assert hot_df.select("key").distinct().collect() == [(7,)]
    assert not find_hot_keys(df.filter("key != 7"), ["key"], "id")


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_deduplicating_hot_key_avoids_range_partition_skew(spark, hot_key):
    df = create_skewed_df(spark, hot_key)
    dedup_inputs = []
    deduplicated_df = drop_copies_in_ranges(
        df,
        "key",
        lambda input_df: dedup_inputs.append(input_df)
        or input_df.dropDuplicates(["key"]),
    )
    assert_same_rows(
        deduplicated_df.select("key").toArrow(), df.select("key").distinct().toArrow()
    )
    assert max_partition_fraction(dedup_inputs[-1]) < 0.25


def test_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(N_ROWS).select(F.xxhash64("id").alias("key"))
    numbered_df, row_count = add_row_numbers(df, "pos", ["key"])
    assert row_count == N_ROWS
    assert numbered_df.toArrow().sort_by("key")["pos"].to_pylist() == list(
        range(N_ROWS)
    )
    assert max_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_row_numbers_with_fewer_rows_than_partitions(spark, n_rows):
    numbered_df, row_count = add_row_numbers(spark.range(n_rows), "pos", ["id"])
    assert row_count == n_rows
    assert sorted(numbered_df.collect()) == [(k, k) for k in range(n_rows)]


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_group_row_numbers_match_window_function_without_skew(spark, hot_key):
    df = create_skewed_df(spark, hot_key).withColumn("v", F.col("id") % 4)
    numbered_df = add_group_row_numbers(df, "pos", ["key"], ["v", "id"])
    expected_pos = (
        F.row_number().over(Window.partitionBy("key").orderBy("v", "id")).cast("long")
        - 1
    )
    assert_same_rows(
        numbered_df.toArrow(), df.withColumn("pos", expected_pos).toArrow()
    )
    assert max_partition_fraction(numbered_df) < 0.2


@pytest.mark.parametrize(
    "hot_key", ["7", "-1", "NULL"], ids=["known", "unknown", "null"]
)
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    df = create_skewed_df(spark, hot_key)
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join(df, lookup_df, ["key"], "id")
    assert_same_rows(joined_df.toArrow(), df.join(lookup_df, "key", "left").toArrow())
    assert max_partition_fraction(joined_df) < 0.25


def test_many_to_many_join_with_hot_keys_on_either_side(spark):
    left_df = create_skewed_df(spark, "7", 30_000).toDF("left_id", "key")
    right_df = create_skewed_df(spark, "11", 30_000).toDF("right_id", "key")
    joined_df = joins.many_to_many_join(
        left_df, right_df, ["key"], "left_id", "right_id"
    )
    assert_same_rows(joined_df.toArrow(), left_df.join(right_df, "key").toArrow())
    assert max_partition_fraction(joined_df) < 0.25


def test_high_fanout_join_key_is_distributed_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id < 600, -1, id) AS key")
    left_df = df.toDF("left_id", "key")
    right_df = df.toDF("right_id", "key")
    joined_df = joins.many_to_many_join(
        left_df, right_df, ["key"], "left_id", "right_id"
    )
    assert joined_df.count() == 600**2 + 29_400
    assert max_partition_fraction(joined_df) < 0.35


def test_salt_replication_scales_with_key_frequency(spark, configure):
    df = spark.range(N_ROWS).selectExpr(
        "id", "if(id % 100 = 1, -2, if(id % 2 = 0, -1, id)) key"
    )
    configure({"spark.sql.shuffle.partitions": 100})
    replicated_df = find_hot_keys(df, ["key"], "id").replicate(
        spark.range(-2, 1).toDF("key"), "salt"
    )
    n_mild, n_hottest, n_regular = (
        n for _, n in sorted(replicated_df.groupBy("key").count().collect())
    )
    assert n_regular == 1 and 2 <= n_mild <= 8 and n_hottest >= 128


def test_dense_matmul_partitions_by_output_tile_not_inner_tile(spark, configure):
    ones_df = spark.range(49 * 49).selectExpr(
        "id div 49 AS i", "id % 49 AS j", "1D AS v"
    )
    configure({"spark.sql.shuffle.partitions": 150})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": True})
    product_df = dense.matmul(ones_df, ones_df, tile_side=1)
    assert "Aggregate" not in get_physical_plan(product_df).split("MapInArrow")[0]
    cells = product_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert cells["v"].to_pylist() == [49] * 49**2
    assert len(cells["task"].unique()) > 140


def test_mismatched_join_key_types_are_rejected(spark):
    lookup_df = spark.range(10).selectExpr("int(id) AS key")
    with pytest.raises(TypeError, match="same type"):
        joins.lookup_join(create_skewed_df(spark), lookup_df, ["key"], "id")


@pytest.mark.parametrize(("limit", "is_broadcast"), [(5000, True), (4999, False)])
def test_summary_is_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = create_skewed_df(spark)
    summary_df = df.groupBy("key").count()
    joined_df = joins.join_group_summary(df, summary_df, ["key"], "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df.toArrow(), df.join(summary_df, "key").toArrow())


def test_single_large_grid_is_expanded_across_partitions(spark):
    specs_df = spark.createDataFrame([(1, 0.0, 1e6, 1.0, 0)], GRID_SPECS.schema)
    points_df = grids.stepped_grids(specs_df)
    stats = points_df.agg(F.count_distinct("k"), F.count("*"), F.max("x")).first()
    assert stats == (1_000_000, 1_000_000, 999_999)
    assert max_partition_fraction(points_df) < 0.25
