"""Tests for CDC event lateness against hand-computed values. The change feed starts on 1 February 2020."""

from tests.comparing import assert_rows_equal
from tests.shop import make_change, make_df, make_purchase
from tillhouse.quality.changes import measure_lateness
from tillhouse.schemas import CHANGE_SCHEMA, PURCHASE_SCHEMA


def test_lateness_uses_purchase_date_from_previous_change(spark):
    large_change_id = 2**40
    changes = [
        make_change(1, "insert", make_purchase(2, "2020-01-29")),
        make_change(2, "delete", make_purchase(2)),
        make_change(3, "delete", make_purchase(2)),
        make_change(4, "update", make_purchase(1, "2020-01-27")),
        make_change(large_change_id, "update", make_purchase(1, "2020-01-31")),
        make_change(large_change_id, "update", make_purchase(1, "2020-01-31")),
        make_change(5, "insert", make_purchase(None, "2020-01-22")),
        make_change(6, "delete", make_purchase(None)),
    ]
    lateness_df = measure_lateness(
        make_df(spark, changes, CHANGE_SCHEMA),
        make_df(spark, [make_purchase(1, "2020-01-01")], PURCHASE_SCHEMA),
    )
    expected = [
        ("insert", 3, 0.5),
        ("insert", 10, 1.0),
        ("delete", 3, 1.0),
        ("update", 5, 0.5),
        ("update", 31, 1.0),
    ]
    assert_rows_equal(
        lateness_df,
        [
            (change_type, days_late, 1, share)
            for change_type, days_late, share in expected
        ],
    )
