"""Table metadata reports: existence, schemas and row counts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.sources import Source
from tillhouse.storage import Warehouse


def count_table_rows(source: Source, tables: Iterable[str]) -> DataFrame:
    """Return ``row_count`` per ``table_name``, including duplicates. No column data is read."""
    return union_all(
        source.read(table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in tables
    )


def get_table_states(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Report whether each table exists and its ``row_count``, which is null for missing tables."""

    def get_state(table: str) -> DataFrame:
        if warehouse.exists(table):
            return count_table_rows(warehouse, [table])
        return warehouse.spark.sql(
            "SELECT ? AS table_name, bigint(NULL) AS row_count", [table]
        )

    exists = F.col("row_count").isNotNull()
    return union_all(map(get_state, tables)).select(
        "table_name", exists.alias("table_exists"), "row_count"
    )


def describe_columns(source: Source, tables: Iterable[str]) -> DataFrame:
    """List each table's columns with their 1-based position, data type and the table's ``row_count``."""

    def describe_table(table: str) -> DataFrame:
        columns = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(pos).alias("column_no"),
                F.lit(dtype).alias("data_type"),
            )
            for pos, (name, dtype) in enumerate(source.read(table).dtypes, start=1)
        )
        return count_table_rows(source, [table]).select(
            "table_name", F.inline(F.array(*columns)), "row_count"
        )

    return union_all(map(describe_table, tables))
