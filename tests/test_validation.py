"""Tests for table comparison, run validation and source purchase validation."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.shop import (
    INJECTED_FAULT_MESSAGE,
    FIRST,
    PURCHASE_ROWS,
    SECOND,
    make_df,
    make_purchase,
)
from tillhouse import History
from tillhouse.functions.checksums import checksum
from tillhouse.operators.compare import diff_rows, diff_summary
from tillhouse.operators.conform import SchemaMismatchError
from tillhouse.plans import validation
from tillhouse.plans.upkeep import delete_day
from tillhouse.schemas import (
    CATEGORY_MART,
    HISTORY,
    PRODUCTS,
    SALE_SCHEMA,
    STAGED_PRODUCTS,
    STAGED_PURCHASES,
)


def test_diff_compares_multisets_with_null_safe_equality(spark):
    actual = make_df(
        spark,
        [(1, None), (1, None), (1, None), (2, "a"), (None, "")],
        "k int, v string",
    )
    expected = make_df(
        spark, [(None, 1), ("a", 2), (None, None), (None, None)], "v string, k int"
    )

    assert_rows_equal(
        diff_rows(actual, expected),
        [
            (None, 1, "unexpected", 2),
            ("", None, "unexpected", 1),
            (None, None, "missing", 2),
        ],
    )
    assert_rows_equal(diff_summary(actual, expected), [(5, 4, 2, 3, False)])
    assert_rows_equal(diff_summary(actual, actual), [(5, 5, 0, 0, True)])


def test_checksum_ignores_row_order_and_detects_duplicates_and_moved_nulls(spark):
    datasets = {
        "plain": [(1, None), (2, 3)],
        "reordered": [(2, 3), (1, None)],
        "moved null": [(None, 1), (2, 3)],
        "swapped values": [(1, 3), (2, None)],
        "two more copies": [(1, None), *[(2, 3)] * 3],
    }
    df = make_df(
        spark,
        [(name, *row) for name, rows in datasets.items() for row in rows],
        "bag string, a int, b int",
    )
    checksums = dict(collect_rows(df.groupBy("bag").agg(checksum(["a", "b"]))))
    assert checksums.pop("reordered") == checksums["plain"]
    assert len(set(checksums.values())) == len(checksums)


def test_diff_reports_all_schema_mismatches_before_comparing_rows(shop):
    expected = shop.read(PRODUCTS)
    actual = expected.select(
        F.col("product_id").cast("int"), "product_name", F.lit(1).alias("extra")
    )
    with pytest.raises(SchemaMismatchError) as exc_info:
        diff_rows(actual, expected)
    assert str(exc_info.value).split("; ") == [
        "product_id: expected bigint, found int",
        "product_category: expected string, found no such column",
        "extra: expected no such column, found int",
    ]


def test_validates_first_run_on_empty_warehouse(shop, warehouse):
    counts = {STAGED_PURCHASES: 3, STAGED_PRODUCTS: 5, HISTORY: 3, CATEGORY_MART: 2}
    assert_rows_equal(
        validation.validate_run(shop, warehouse, FIRST),
        [
            ("before", table, 0, row_count, row_count, 0, False)
            for table, row_count in counts.items()
        ]
        + [
            ("after", table, row_count, row_count, 0, 0, True)
            for table, row_count in counts.items()
        ],
    )


def test_validation_counts_null_duplicate_and_undated_rows(spark, shop, warehouse):
    existing_rows = [
        (*make_purchase(1, day), None, None)
        for day in (FIRST, SECOND, SECOND, None, "2020-1-1")
    ] + [(None,) * 9]
    History(warehouse).append(make_df(spark, existing_rows, SALE_SCHEMA))
    shop.products = [(220, "Cap", "Hats"), (220, "Cap", "Hats"), (None, None, None)]
    shop.purchases = [
        make_purchase(2),
        make_purchase(2),
        make_purchase(None, product_id=None, revenue=None),
        (None,) * 7,
    ]

    counts = {STAGED_PURCHASES: 3, STAGED_PRODUCTS: 3, CATEGORY_MART: 2}
    assert_rows_equal(
        validation.validate_run(shop, warehouse, FIRST),
        [
            ("before", HISTORY, 6, 10, 5, 1, False),
            ("after", HISTORY, 10, 10, 0, 0, True),
        ]
        + [
            ("before", table, 0, row_count, row_count, 0, False)
            for table, row_count in counts.items()
        ]
        + [
            ("after", table, row_count, row_count, 0, 0, True)
            for table, row_count in counts.items()
        ],
    )


def test_validation_propagates_run_failure(shop, warehouse, monkeypatch):
    def fail_run(*_):
        raise RuntimeError(INJECTED_FAULT_MESSAGE)

    monkeypatch.setattr(validation, "run_day", fail_run)
    with pytest.raises(RuntimeError, match=INJECTED_FAULT_MESSAGE):
        validation.validate_run(shop, warehouse, FIRST)


def test_source_validation_splits_purchases_into_valid_and_quarantined(shop, warehouse):
    shop.products *= 2
    shop.purchases += [
        PURCHASE_ROWS[0],
        (None,) * 7,
        (11, FIRST, 1, 220, 5, 0, 5),
        make_purchase(12, "2020-1-1"),
    ]
    report = validation.validate_source_purchases(shop, warehouse)

    assert_rows_equal(validation.read_valid_purchases(warehouse), PURCHASE_ROWS[1:])
    assert_rows_equal(
        validation.read_quarantined_purchases(warehouse).select(
            "purchase_id", F.concat_ws(" ", "failed_rules")
        ),
        [
            (1, "repeated_id"),
            (1, "repeated_id"),
            (None, "missing_id bad_date unknown_product bad_quantity missing_amount"),
            (11, "bad_quantity revenue_mismatch"),
            (12, "bad_date"),
        ],
    )
    assert ("any", 5, 14) in collect_rows(report)


def test_source_validation_overwrites_previous_results_only_on_success(shop, warehouse):
    shop.purchases.append(make_purchase(11, "soon"))
    validation.validate_source_purchases(shop, warehouse)
    shop.purchases.pop()

    shop.broken = True
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
        validation.validate_source_purchases(shop, warehouse)
    assert validation.read_quarantined_purchases(warehouse).count() == 1

    shop.broken = False
    validation.validate_source_purchases(shop, warehouse)
    assert validation.read_quarantined_purchases(warehouse).isEmpty()
    assert_rows_equal(validation.read_valid_purchases(warehouse), PURCHASE_ROWS)
