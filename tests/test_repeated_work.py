"""Tests that jobs avoid recomputing expensive steps and distribute skewed keys across tasks."""

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.shop import FIRST, make_df, make_purchase
from tillhouse.analytics.baskets import copurchase_scores
from tillhouse.operators.sales import find_skewed_product_ids, enrich
from tillhouse.plans import staging
from tillhouse.plans.validation import validate_run
from tillhouse.schemas import PURCHASE_SCHEMA


def with_evaluation_counter(df, column):
    """Wrap ``column`` in a UDF that counts its evaluations, and return the DataFrame and the accumulator."""
    counter = df.sparkSession.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: counter.add(1) or value).asNondeterministic()
    return df.withColumn(column, counting_udf(column)), counter


def test_append_staged_evaluates_join_once(shop, warehouse, monkeypatch):
    staging.stage_day(shop, warehouse, FIRST)
    sales, evaluations = with_evaluation_counter(
        staging._enrich_staged_purchases(warehouse), "purchase_date"
    )
    monkeypatch.setattr(staging, "enrich", lambda *_: sales)
    staging.append_staged(warehouse)
    assert evaluations.value == 3


def test_join_distributes_skewed_product_id_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    products = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 220, id) AS product_id",
        "string(id) AS product_name",
        "'Hats' AS product_category",
    )
    purchases = make_df(
        spark,
        [make_purchase(1), make_purchase(2, FIRST, 7), make_purchase(3, FIRST, None)],
        PURCHASE_SCHEMA,
    )
    sales = enrich(purchases, products, find_skewed_product_ids(products))
    assert_rows_equal(
        sales.groupBy("purchase_id").count(), [(1, 20_000), (2, 1), (3, 1)]
    )
    partition_ids = [
        partition_id
        for partition_id, _ in collect_rows(
            sales.select(F.spark_partition_id(), "product_name")
        )
    ]
    assert max(map(partition_ids.count, set(partition_ids))) <= 5_000


def test_copurchase_partners_in_large_baskets_are_counted_without_pair_explosion(spark):
    purchases = spark.range(150_000).selectExpr(
        "id DIV 50000 AS user_id",
        f"'{FIRST}' AS purchase_date",
        "(id % 50000 + user_id * 20000) * 1000 AS product_id",
    )
    partner_counts = (
        copurchase_scores(purchases, iterations=1).groupBy("partners").count()
    )
    assert_rows_equal(
        partner_counts, [(49_999, 40_000), (69_999, 40_000), (89_999, 10_000)]
    )
