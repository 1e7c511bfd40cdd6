"""Tests that data quality rule checks keep partition sizes bounded on large purchase datasets."""

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.plans import max_partition_rows
from tests.shop import make_skewed_purchases
from tillhouse.quality.rules import with_failed_rules
from tillhouse.schemas import PRODUCTS


def test_rule_checks_bound_partition_size_with_skewed_keys(spark, shop, task_rows):
    skewed_id = F.expr(
        "CASE WHEN purchase_id < 10000 THEN 0 WHEN purchase_id >= 15000 THEN purchase_id END"
    )
    purchases = make_skewed_purchases(spark, 40_000).withColumn(
        "purchase_id", skewed_id
    )
    checked = with_failed_rules(purchases, shop.read(PRODUCTS))
    assert_rows_equal(
        checked.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count(),
        [("repeated_id", 10_000), ("missing_id", 5_000), ("unknown_product", 20_000)],
    )
    assert max_partition_rows(checked) < 2 * task_rows
