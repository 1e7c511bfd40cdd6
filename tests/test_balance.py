"""Tests that balanced joins and aggregations match the built-in ones while keeping partition sizes bounded."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.plans import get_final_plan, max_partition_rows
from tillhouse.operators.balance import aggregate_high_cardinality, salted_join


@pytest.mark.parametrize(
    "hot_key", ["7", "NULL", "-1"], ids=["listed twice", "null", "unlisted"]
)
def test_salted_join_spreads_hot_key_across_partitions(spark, task_rows, hot_key):
    df = spark.range(40_000, numPartitions=4).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key", "id"
    )
    lookup_df = spark.range(3_000).selectExpr("id % 2000 AS key", "id AS listing")
    joined_df = salted_join(df, lookup_df, "key")
    assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "key", "left")))
    assert max_partition_rows(joined_df) < 3 * task_rows


def test_salted_join_broadcasts_small_lookup(spark, task_rows, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    df = spark.range(10_000).selectExpr("id % 2 AS key", "map(1, id) AS unhashable")
    assert "BroadcastHashJoin" in get_final_plan(
        salted_join(df, spark.range(5).toDF("key"), "key")
    )


def test_salted_join_matches_keys_of_different_types(spark, task_rows):
    lookup_df = spark.range(1).selectExpr("int(id) AS id", "'found' AS note")
    assert_rows_equal(
        salted_join(spark.range(2), lookup_df, "id"), [(0, "found"), (1, None)]
    )


@pytest.mark.parametrize(
    "key",
    ["id", "if(id % 4 = 0, NULL, id)"],
    ids=["small groups", "a large null group"],
)
def test_high_cardinality_aggregation_bounds_partition_size(spark, task_rows, key):
    df = spark.range(60_000, numPartitions=4).selectExpr(f"{key} AS key", "id")
    totals_df = aggregate_high_cardinality(df, ["key"], F.sum("id"))
    assert_rows_equal(totals_df, collect_rows(df.groupBy("key").agg(F.sum("id"))))
    assert max_partition_rows(totals_df) < 2 * task_rows
