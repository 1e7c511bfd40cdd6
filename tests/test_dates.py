"""Tests that date validation agrees between Python and Spark and is independent of the session time zone."""

from datetime import date, datetime, timezone
from itertools import combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.odd_tables import INVALID_DATES, VALID_DATES
from tests.shop import make_df
from tillhouse.functions.dates import (
    InvalidDateError,
    date_key,
    make_dates_df,
    days_between,
    is_valid_date,
    normalize_date,
    shift_day,
    utc_day,
    utc_hour,
)


def is_accepted(text) -> bool:
    try:
        return date_key(text) == text
    except InvalidDateError:
        return False


def test_spark_and_python_accept_same_date_strings(spark):
    years = ("0000", "0001", "1500", "1582", "1900", "2000", "2019", "2020")
    texts = [
        f"{year}-{month:02}-{day:02}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    texts += [
        *VALID_DATES,
        *INVALID_DATES,
        "2020-W01-1",
        "2020-01-01\n",
        "2020-1-1 x",
        "02020-1-01",
    ]
    validated_df = make_df(
        spark, [(text,) for text in texts], "purchase_date string"
    ).withColumn("ok", is_valid_date())

    assert_rows_equal(validated_df, [(text, is_accepted(text)) for text in texts])
    assert all(map(is_accepted, VALID_DATES))
    assert not any(map(is_accepted, INVALID_DATES))


def test_spark_and_python_agree_on_corrupted_date_strings(spark):
    # Generate synthetic corrupted dates by replacing, doubling or removing any two characters.
    replacements = [
        "",
        "0",
        "1",
        "11",
        "-",
        "+",
        " ",
        "T",
        "x",
        ":",
        "\t",
        "\0",
        "\x7f",
        "é",
        "١",
    ]
    valid_date = "2020-11-01"
    texts = {
        valid_date[:i]
        + replacement_i
        + valid_date[i + 1 : j]
        + replacement_j
        + valid_date[j + 1 :]
        for i, j in combinations(range(len(valid_date)), 2)
        for replacement_i, replacement_j in product(replacements, repeat=2)
    }
    validated_df = make_df(
        spark, [(text,) for text in texts], "purchase_date string"
    ).withColumn("ok", is_valid_date())
    assert_rows_equal(validated_df, [(text, is_accepted(text)) for text in texts])


def test_date_key_rejects_datetime():
    with pytest.raises(InvalidDateError):
        date_key(datetime(2020, 1, 1, 23, 30))


@given(st.dates(max_value=date(9990, 1, 1)), st.integers(0, 800))
def test_days_between_returns_each_date_once_in_lexicographic_order(
    start_date, offset_days
):
    days = days_between(start_date, shift_day(start_date, offset_days))
    assert len(days) == offset_days + 1
    assert days == sorted(set(days))
    assert days[0] == date_key(start_date)


@pytest.mark.parametrize("days", [[], ["2020-01-01"], ["2020-02-28", "2020-02-29"]])
def test_make_dates_df_returns_one_row_per_date(spark, days):
    assert_rows_equal(make_dates_df(spark, days), [(day,) for day in days])


def test_normalizes_only_valid_dates_in_supported_formats(spark):
    parseable = [
        "2020-1-1",
        " 2020-01-01  ",
        "2020-01-1T9:30\nx",
        "2020-01-01 noon",
        "01/01/2020",
        "20200101",
    ]
    unparseable = [
        None,
        "",
        "2018",
        "2020-1",
        "2019-02-29",
        "1/1/2020",
        "2020-01-011",
        "\t2020-01-01",
        "0000-1-1",
    ]
    expected = (
        dict.fromkeys(parseable, "2020-01-01")
        | dict.fromkeys(unparseable)
        | {"02/03/0004": "0004-03-02"}
    )
    df = make_df(spark, [(text,) for text in expected], "purchase_date string")
    assert_rows_equal(df.withColumn("meant", normalize_date()), expected.items())


def test_timestamps_truncate_to_utc_day_and_hour(spark):
    expected = {
        datetime(2020, 1, 31, 23, 59, 59, 999_999): (
            "2020-01-31",
            datetime(2020, 1, 31, 23),
        ),
        datetime(2020, 2, 1): ("2020-02-01", datetime(2020, 2, 1)),
        datetime(1969, 12, 31, 23, 59, 59, 500_000): (
            "1969-12-31",
            datetime(1969, 12, 31, 23),
        ),
    }
    timestamps_df = make_df(
        spark, [(ts.replace(tzinfo=timezone.utc),) for ts in expected], "at timestamp"
    )
    assert_rows_equal(
        timestamps_df.select(utc_day("at"), utc_hour("at")), expected.values()
    )
