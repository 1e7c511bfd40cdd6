"""Tests that enriching and diffing large tables keeps partition sizes bounded."""

from tests.comparing import assert_rows_equal
from tests.plans import max_partition_rows
from tests.shop import make_skewed_purchases
from tillhouse.operators.compare import diff_rows
from tillhouse.operators.sales import enrich
from tillhouse.schemas import PRODUCTS


def test_enrich_spreads_hot_key_across_partitions(spark, shop, task_rows):
    sales_df = enrich(make_skewed_purchases(spark, 40_000), shop.read(PRODUCTS))
    assert_rows_equal(
        sales_df.groupBy("product_category").count(),
        [("T-Shirt", 20_000), (None, 20_000)],
    )
    assert max_partition_rows(sales_df) < 2 * task_rows


def test_diff_partition_count_scales_with_input_size(spark, task_rows):
    df = make_skewed_purchases(spark, 40_000)
    diff_df = diff_rows(
        df.filter("purchase_id < 30000"), df.filter("purchase_id >= 29000")
    )
    assert_rows_equal(
        diff_df.groupBy("diff", "copies").count(),
        [("unexpected", 1, 29_000), ("missing", 1, 10_000)],
    )
    assert max_partition_rows(diff_df) < 2 * task_rows
