"""Tests that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.comparing import assert_rows_equal, query_rows, collect_rows
from tests.shop import make_purchase
from tillhouse import ParquetFolder, Warehouse
from tillhouse.analytics.sketches import frequent_products, revenue_quantiles
from tillhouse.plans.sampling import sample_source
from tillhouse.queries import analytics, upkeep
from tillhouse.queries.sql_parts import valid_date_sql
from tillhouse.schemas import PRODUCTS, PURCHASES


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_is_within_five_percent(spark, folder):
    exact_counts = query_rows(
        folder,
        f"""SELECT product_category, period, count(DISTINCT user_id)
            FROM (SELECT *, unnest([purchase_date[1:7], 'all']) AS period FROM products_sales
                  WHERE user_id IS NOT NULL AND {valid_date_sql()}) GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(analytics.approx_distinct_buyers(spark, folder))
    }
    assert set(estimates) == {row[:2] for row in exact_counts}
    for *key, buyer_count in exact_counts:
        assert abs(estimates[tuple(key)] - buyer_count) <= max(2, 0.05 * buyer_count)


def test_approx_quantiles_are_observed_values_within_rank_error_bound(spark, folder):
    amounts = defaultdict(list)
    sql = "SELECT product_category, total_revenue FROM products_sales WHERE total_revenue IS NOT NULL ORDER BY 2"
    for category, amount in query_rows(folder, sql):
        amounts[category].append(amount)

    actual = collect_rows(analytics.approx_revenue_quantiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        category: len(values) for category, values in amounts.items()
    }
    for category, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts[category], estimate) + 1
            max_rank = bisect_right(amounts[category], estimate)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_quantiles_stay_accurate_after_merging_many_full_sketches(spark):
    row_count = 3_000_000
    sales_df = spark.range(row_count, numPartitions=32).selectExpr(
        "'Hats' AS product_category", "cast(id + 1 AS decimal(18,2)) AS total_revenue"
    )
    [(_, _, *estimates)] = collect_rows(revenue_quantiles(sales_df))
    for quantile, estimate in zip(("0.5", "0.9", "0.99"), estimates):
        assert abs(estimate - Decimal(quantile) * row_count) <= row_count / 1_000


def test_approx_frequent_products_matches_exact_result(spark, folder):
    expected = query_rows(
        folder,
        """SELECT product_id, count(*) AS n, sum(count(*)) OVER () AS total FROM purchases
           WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY n * 200 >= total""",
    )
    assert_rows_equal(analytics.approx_frequent_products(spark, folder), expected)


def test_detects_product_at_frequency_threshold_among_unique_ids(spark):
    id_expr = (
        "CASE WHEN id < 1000 THEN -1 WHEN id > 199000 THEN -2 ELSE id END AS product_id"
    )
    assert_rows_equal(
        frequent_products(spark.range(200_000, numPartitions=16).selectExpr(id_expr)),
        [(-1, 1_000, 200_000)],
    )


def test_samples_buyers_at_requested_rate_with_all_their_purchases(spark, folder):
    sample_df = upkeep.sample_test_fixture(spark, folder)
    sampled_ids = {row[2] for row in collect_rows(sample_df)}
    [(buyer_count,)] = query_rows(
        folder, "SELECT count(DISTINCT user_id) FROM purchases"
    )

    assert None not in sampled_ids
    assert abs(len(sampled_ids) - 0.05 * buyer_count) <= buyer_count**0.5 + 1
    assert_rows_equal(
        sample_df,
        query_rows(
            folder,
            f"FROM purchases WHERE user_id IN (SELECT unnest({list(sampled_ids)}))",
        ),
    )


def test_sample_includes_all_catalog_rows_for_purchased_products(
    spark, odd_dir, warehouse
):
    source = ParquetFolder(spark, odd_dir)
    sample_source(source, warehouse, fraction=0.5)
    product_ids = {row[3] for row in collect_rows(warehouse.read(PURCHASES))} - {None}
    assert product_ids
    assert_rows_equal(
        warehouse.read(PRODUCTS),
        [row for row in collect_rows(source.read(PRODUCTS)) if row[0] in product_ids],
    )


def test_sample_is_independent_of_row_order(spark, shop, warehouse):
    shop.purchases = [make_purchase(i, user_id=i // 2) for i in range(400)]
    sample_source(shop, warehouse, fraction=0.2)
    shop.purchases.reverse()
    other_warehouse = Warehouse.scratch(spark)
    sample_source(shop, other_warehouse, fraction=0.2)
    assert_rows_equal(
        other_warehouse.read(PURCHASES), collect_rows(warehouse.read(PURCHASES))
    )
