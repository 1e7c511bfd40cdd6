"""Tests that transfers into the history materialise their input to scratch space only when rereading it is unsafe."""

from decimal import Decimal

import pytest
from tests.shop import FIRST, make_df
from tillhouse import ParquetFolder
from tillhouse.schemas import HISTORY, SALE_SCHEMA
from tillhouse.session import ensure_materialised

PRICE = Decimal("12.50")
# Synthetic test data with a duplicate row, nulls and malformed dates.
SALES = [
    *[(1, FIRST, 7, 220, PRICE, 1, PRICE, "Cap", "Hats")] * 2,
    (1, "2019-06-01", 7, None, PRICE, 1, PRICE, " Wool\ncap ", ""),
    (2, "2020-1-1", None, 220, None, 1, None, None, None),
    (3, "", 8, 220, PRICE, 0, PRICE, "", "Hats"),
    (None,) * 9,
]


def make_sales_folder(spark, path, sales) -> ParquetFolder:
    make_df(spark, sales, SALE_SCHEMA).write.parquet(f"{path}/{HISTORY}.parquet")
    return ParquetFolder(spark, str(path))


def test_computed_or_mutable_inputs_are_materialised(spark, warehouse, tmp_path):
    source_df = make_sales_folder(spark, tmp_path, SALES).read(HISTORY)
    warehouse.replace("t", source_df)
    for df in (
        source_df.limit(2),
        source_df.filter("rand() < 0.9"),
        source_df.selectExpr("uuid() AS id"),
        warehouse.read("t"),
    ):
        assert set(ensure_materialised(df).inputFiles()).isdisjoint(df.inputFiles())
