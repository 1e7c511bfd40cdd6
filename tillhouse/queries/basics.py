"""The daily job's steps as read-only queries: scan, filter, join, aggregate, count and derive keys."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sales import (
    derive_change_keys,
    enrich,
    filter_by_dates,
    source_category_totals,
)
from tillhouse.quality.inventory import count_table_rows
from tillhouse.queries.copies import RUN_DATE
from tillhouse.queries.sql_parts import category_mart_sql, enriched_purchases_sql
from tillhouse.schemas import (
    HISTORY,
    PRODUCTS,
    PURCHASE_CHANGES,
    PURCHASES,
    STAGED_PRODUCTS,
    STAGED_PURCHASES,
)
from tillhouse.sources import ParquetFolder
from tillhouse.sources.stores import query_source, read_products, read_purchases

_COUNTED_TABLES = (PURCHASES, PRODUCTS, STAGED_PURCHASES, STAGED_PRODUCTS, HISTORY)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows and columns of the product catalog."""
    return read_products(ParquetFolder(spark, data_dir))


ALL_PRODUCTS_SQL = "SELECT product_id, product_name, product_category FROM products"


def filter_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose date exactly matches the run date."""
    return filter_by_dates(read_purchases(ParquetFolder(spark, data_dir)), [RUN_DATE])


RUN_DATE_PURCHASES_SQL = f"FROM purchases WHERE purchase_date = '{RUN_DATE}'"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project and alias columns in a subquery, then select them with a qualified star. Only those columns are read."""
    query = """
        SELECT picked.*
        FROM (SELECT sale.purchase_id, sale.product_category AS category, sale.total_revenue AS revenue
              FROM {products_sales} AS sale) AS picked
    """
    return query_source(ParquetFolder(spark, data_dir), query)


PROJECTED_SALES_SQL = """
SELECT purchase_id, product_category AS category, total_revenue AS revenue FROM products_sales
"""


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join purchases to products to add the product name and category."""
    source = ParquetFolder(spark, data_dir)
    return enrich(read_purchases(source), read_products(source))


ENRICHED_PURCHASES_SQL = f"SELECT * FROM {enriched_purchases_sql()}"


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by category directly from the source, using the current catalog."""
    source = ParquetFolder(spark, data_dir)
    return source_category_totals(read_purchases(source), read_products(source))


SOURCE_CATEGORY_REVENUE_SQL = category_mart_sql(enriched_purchases_sql())


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source and warehouse table."""
    return count_table_rows(ParquetFolder(spark, data_dir), _COUNTED_TABLES)


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in _COUNTED_TABLES
)


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each change's UTC date key, and cast its purchase id and revenue to strings."""
    return derive_change_keys(ParquetFolder(spark, data_dir).read(PURCHASE_CHANGES))


CHANGE_KEYS_SQL = """
SELECT change_id, strftime(make_timestamp(epoch_us(changed_at)), '%Y-%m-%d') AS date_key,
       purchase_id::VARCHAR AS id_text, total_revenue::VARCHAR AS revenue_text,
       coalesce(purchase_date = date_key, false) AS same_day
FROM purchase_changes
"""
