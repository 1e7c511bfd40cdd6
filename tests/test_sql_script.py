"""Tests for running user-supplied SQL scripts."""

import pytest
from tests.shop import FIRST
from tillhouse.functions.dates import InvalidDateError
from tillhouse.plans.sql_script import StatementError, run_statements, split_statements


@pytest.mark.parametrize(
    "bad",
    ["SELEKT 1", "SELECT * FROM nowhere", "SELECT assert_true(id < 0) FROM range(2)"],
)
def test_script_stops_and_reports_first_failing_statement(spark, warehouse, bad):
    statements = [
        "CREATE TABLE early (a INT) USING parquet",
        bad,
        "CREATE TABLE late (a INT) USING parquet",
    ]
    with pytest.raises(StatementError) as exc_info:
        run_statements(warehouse, statements, FIRST)

    assert (exc_info.value.number, exc_info.value.statement) == (2, bad)
    assert warehouse.tables() == ["early"]
    assert spark.catalog.currentDatabase() == "default"


def test_invalid_date_raises_before_any_statement_runs(warehouse):
    with pytest.raises(InvalidDateError):
        run_statements(
            warehouse, ["CREATE TABLE early (a INT) USING parquet"], "2020-1-1"
        )
    assert warehouse.tables() == []


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "SELECT 'a;''b', 'c\\';d', \"e;f\" AS `g;h`",
        "-- it's; fine\nSELECT /* one;\ntwo */ 1",
    ]
    assert split_statements(";\n".join(statements) + ";; -- the end;") == statements
