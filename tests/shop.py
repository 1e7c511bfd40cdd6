"""A small, hand-verifiable shop dataset, and helpers to build and inspect tables."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tests.comparing import collect_rows
from tillhouse import Warehouse
from tillhouse.schemas import CATEGORY_MART, HISTORY, PRODUCTS, PURCHASES, TABLE_SCHEMAS

FIRST, SECOND, THIRD = DATES = ("2020-01-01", "2020-01-10", "2020-01-15")

# Sample data: five products, and ten purchases across three dates.
PRODUCT_ROWS = [
    (220, "Brand A T-Shirt", "T-Shirt"),
    (222, "Dri-FIT T-Shirt", "T-Shirt"),
    (225, "Brand N T-shirt", "T-Shirt"),
    (227, "Casual Shoes", "Shoes"),
    (228, "Generic Running Shoes", "Shoes"),
]
PURCHASE_ROWS = [
    (1, FIRST, 111, 222, 150, 2, 300),
    (2, FIRST, 101, 225, 75, 1, 75),
    (3, FIRST, 153, 228, 300, 1, 300),
    (4, SECOND, 111, 227, 500, 1, 500),
    (5, SECOND, 199, 222, 150, 3, 450),
    (6, SECOND, 182, 220, 35, 4, 140),
    (7, SECOND, 174, 222, 150, 1, 150),
    (8, THIRD, 166, 227, 500, 1, 500),
    (9, THIRD, 132, 225, 75, 1, 75),
    (10, THIRD, 188, 220, 35, 10, 350),
]
EXPECTED_FULL_MART = {"T-Shirt": 1540, "Shoes": 1300}

FEED_START = datetime(2020, 2, 1, tzinfo=timezone.utc)
INJECTED_FAULT_MESSAGE = "fault made up for the test"


class FakeShopSource:
    """An in-memory source whose rows a test can modify between runs."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.products = list(PRODUCT_ROWS)
        self.purchases = list(PURCHASE_ROWS)
        self.broken = False

    def read(self, table: str) -> DataFrame:
        df = make_df(
            self.spark,
            {PRODUCTS: self.products, PURCHASES: self.purchases}[table],
            TABLE_SCHEMAS[table],
        )
        return (
            inject_task_failure(df, "quantity")
            if self.broken and table == PURCHASES
            else df
        )


def make_purchase(
    purchase_id, purchase_date=FIRST, product_id=220, revenue=10, user_id=1
) -> tuple:
    """Build a purchase row for a single item priced at ``revenue``."""
    return (purchase_id, purchase_date, user_id, product_id, revenue, 1, revenue)


def make_skewed_purchases(spark: SparkSession, row_count: int) -> DataFrame:
    """Generate two purchases per user: product 220 (the hot key) and one of 500 products not in the catalog."""
    amount_expr = "cast(10 AS decimal(18,2))"
    product_expr = "if(id % 2 = 0, 220, 1000 + id % 1000)"
    columns = [
        "id",
        f"'{FIRST}'",
        "id DIV 2",
        product_expr,
        amount_expr,
        "1",
        amount_expr,
    ]
    return (
        spark.range(row_count, numPartitions=4)
        .selectExpr(*columns)
        .toDF(*TABLE_SCHEMAS[PURCHASES].fieldNames())
    )


def make_change(change_id: int, change_type: str, row: tuple, minute: int = 0) -> tuple:
    """Build a CDC event committed ``minute`` minutes after ``FEED_START``. Deletes keep only the row's ID."""
    values = (row[0], *[None] * 6) if change_type == "delete" else row
    return (change_id, FEED_START + timedelta(minutes=minute), change_type, *values)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples. Decimal values may be given as integers or strings."""
    records = [
        {
            field.name: (
                Decimal(value)
                if value is not None and isinstance(field.dataType, DecimalType)
                else value
            )
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from tuples and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def inject_task_failure(df: DataFrame, column: str) -> DataFrame:
    """Make tasks that evaluate ``column`` fail. Repartitioning prevents the error from being raised during planning."""
    failing_col = F.when(
        F.col(column).isNotNull(), F.raise_error(INJECTED_FAULT_MESSAGE)
    ).otherwise(F.col(column))
    return df.repartition(2).withColumn(column, failing_col)


def read_category_mart(warehouse: Warehouse) -> dict:
    """Read the category mart into a dict keyed by category."""
    return dict(collect_rows(warehouse.read(CATEGORY_MART)))


def files_by_day(warehouse: Warehouse, table: str = HISTORY) -> dict[str, set[str]]:
    """Return file names by date partition. Spark file names are unique per write, so equal names mean no rewrite."""
    file_names = defaultdict(set)
    for path in warehouse.stored(table).inputFiles():
        *_, partition_dir, file_name = path.split("/")
        file_names[partition_dir.partition("=")[2]].add(file_name)
    return dict(file_names)


def changed_days(before: dict[str, set[str]], after: dict[str, set[str]]) -> set[str]:
    """Return the date partitions whose files differ between two ``files_by_day`` results."""
    return {day for day in before | after if before.get(day) != after.get(day)}
