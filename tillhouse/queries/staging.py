"""Queries that load, join and truncate the staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.plans import staging
from tillhouse.quality.inventory import count_table_rows
from tillhouse.queries.copies import RUN_DATE, open_scratch_warehouse
from tillhouse.queries.sql_parts import enriched_purchases_sql
from tillhouse.schemas import HISTORY, STAGED_PRODUCTS, STAGED_PURCHASES, STAGING_TABLES
from tillhouse.session import materialize

_STAGED_SALES = enriched_purchases_sql("stg_purchases", "stg_products")


def full_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the previous product snapshot with a full load and return the staged products."""
    source, warehouse = open_scratch_warehouse(spark, data_dir, STAGED_PRODUCTS)
    staging.stage_products(source, warehouse)
    return warehouse.read(STAGED_PRODUCTS)


STAGED_PRODUCTS_SQL = "FROM products"


def incremental_load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite previously staged purchases with those for the run date and return the result."""
    source, warehouse = open_scratch_warehouse(spark, data_dir, STAGED_PURCHASES)
    staging.stage_purchases(source, warehouse, RUN_DATE)
    return warehouse.read(STAGED_PURCHASES)


STAGED_PURCHASES_SQL = f"FROM purchases WHERE purchase_date = '{RUN_DATE}'"


def union_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all staged sales without deduplicating and return the history."""
    _, warehouse = open_scratch_warehouse(
        spark, data_dir, STAGED_PURCHASES, STAGED_PRODUCTS, HISTORY
    )
    staging.append_staged(warehouse)
    return warehouse.read(HISTORY)


APPENDED_HISTORY_SQL = f"FROM products_sales UNION ALL FROM {_STAGED_SALES}"


def clean_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging and history row counts before and after truncating staging, plus the final column counts."""
    _, warehouse = open_scratch_warehouse(
        spark, data_dir, STAGED_PURCHASES, STAGED_PRODUCTS, HISTORY
    )
    staging.stage_sales(warehouse)
    tables = (*STAGING_TABLES, HISTORY)
    counts_before = materialize(
        count_table_rows(warehouse, tables).withColumnRenamed(
            "row_count", "rows_before"
        )
    )
    staging.truncate_staging(warehouse)
    counts_after = union_all(
        count_table_rows(warehouse, [table]).withColumn(
            "column_count", F.lit(len(warehouse.read(table).columns))
        )
        for table in tables
    )
    return counts_before.join(
        counts_after.withColumnRenamed("row_count", "rows_after"), "table_name"
    )


TRUNCATED_STAGING_SQL = f"""
SELECT 'stg_purchases' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after, 7 AS column_count
FROM stg_purchases
UNION ALL SELECT 'stg_products', count(*), 0, 3 FROM stg_products
UNION ALL SELECT 'stg_join_purchases_with_products', count(*), 0, 9 FROM {_STAGED_SALES}
UNION ALL SELECT 'products_sales', count(*), count(*), 9 FROM products_sales
"""
