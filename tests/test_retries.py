"""Tests that output is unchanged when tasks fail after emitting rows (e.g. on executor loss) and are retried."""

from dataclasses import dataclass

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_rows_equal
from tests.shop import (
    DATES,
    INJECTED_FAULT_MESSAGE,
    PRODUCT_ROWS,
    PURCHASE_ROWS,
    FakeShopSource,
)
from tillhouse.queries.copies import open_scratch_database, generate_table_name
from tillhouse.schemas import PRODUCTS, PURCHASE_SCHEMA, PURCHASES
from tillhouse.storage import DayTable


@dataclass
class FlakyShopSource:
    """Fake shop source whose tasks emit all their rows and then fail on the first attempt."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame:
        def fail_once(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError(INJECTED_FAULT_MESSAGE)

        df = FakeShopSource(self.spark).read(table).repartition(2)
        return df.mapInArrow(fail_once, df.schema)


@pytest.fixture
def flaky(spark) -> FlakyShopSource:
    return FlakyShopSource(spark)


def test_files_from_failed_task_attempts_are_not_committed(flaky, warehouse):
    table = DayTable(warehouse, "t", PURCHASE_SCHEMA)
    table.overwrite(flaky.read(PURCHASES))
    assert table.days() == list(DATES)
    assert_rows_equal(table.read(), PURCHASE_ROWS)

    warehouse.append("u", flaky.read(PRODUCTS))
    assert_rows_equal(warehouse.read("u"), PRODUCT_ROWS)


def test_task_retries_do_not_duplicate_database_rows(spark, flaky):
    database = open_scratch_database(spark)
    table = generate_table_name(PRODUCTS)
    database.append(table, flaky.read(PRODUCTS))
    assert_rows_equal(database.read(table), PRODUCT_ROWS)
