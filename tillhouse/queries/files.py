"""Queries for CSV ingestion and export."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.seeding import seed_table
from tillhouse.plans.staging import create_tables
from tillhouse.queries.copies import open_scratch_warehouse
from tillhouse.queries.sql_parts import (
    PURCHASE_SELECT_LIST,
    SEEDED_PRODUCTS,
    SEEDED_PURCHASES,
    csv_fields_sql,
)
from tillhouse.schemas import (
    HISTORY,
    PRODUCTS,
    PRODUCTS_CSV,
    PURCHASE_COLUMNS,
    PURCHASES,
    PURCHASES_CSV,
    SALE_SCHEMA,
    TABLE_SCHEMAS,
)
from tillhouse.sources import ParquetFolder
from tillhouse.sources.csv_export import export_csv, read_export
from tillhouse.sources.csv_lines import infer_column_types


def _seed_and_read_table(
    spark: SparkSession, data_dir: str, table: str, csv_table: str
) -> DataFrame:
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    create_tables(warehouse, [table])
    seed_table(warehouse, table, source.read(csv_table), TABLE_SCHEMAS[table])
    return warehouse.read(table)


def seed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the purchases table from its CSV exports and return it."""
    return _seed_and_read_table(spark, data_dir, PURCHASES, PURCHASES_CSV)


SEEDED_PURCHASES_SQL = f"SELECT * FROM {SEEDED_PURCHASES}"


def seed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the products table from its CSV exports and return it."""
    return _seed_and_read_table(spark, data_dir, PRODUCTS, PRODUCTS_CSV)


SEEDED_PRODUCTS_SQL = f"SELECT * FROM {SEEDED_PRODUCTS}"


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each purchase CSV file from its values."""
    return infer_column_types(
        ParquetFolder(spark, data_dir).read(PURCHASES_CSV), PURCHASE_COLUMNS
    )


INFERRED_TYPES_SQL = rf"""
SELECT file_name, column_name,
       CASE WHEN count(text) = 0 THEN NULL
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+')) AND count(try_cast(text AS BIGINT)) = count(text)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(text) AS value_count, count(*) - count(text) AS null_count
FROM (
    SELECT file_name, unnest({PURCHASE_COLUMNS}) AS column_name, unnest([{PURCHASE_SELECT_LIST}]) AS text
    FROM {csv_fields_sql("purchases_csv", PURCHASE_COLUMNS)} WHERE well_formed AND NOT skipped
)
GROUP BY file_name, column_name
"""


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales history to CSV and read it back."""
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    return read_export(
        spark,
        export_csv(warehouse, "history_export", source.read(HISTORY)),
        SALE_SCHEMA,
    )


EXPORTED_HISTORY_SQL = "FROM products_sales"
