"""Queries that create and drop tables and run user-supplied SQL against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import join_null_safe, union_all
from tillhouse.operators.sales import enrich
from tillhouse.plans.daily import run_day
from tillhouse.plans.sql_script import run_statements
from tillhouse.plans.staging import STANDARD_TABLES, create_tables, stage_purchases
from tillhouse.quality.inventory import describe_columns, get_table_states
from tillhouse.queries.copies import RUN_DATE, open_scratch_warehouse
from tillhouse.queries.sql_parts import (
    REVENUE,
    enriched_purchases_sql,
    history_after_load_sql,
)
from tillhouse.schemas import (
    CATEGORY_MART,
    HISTORY,
    PRODUCTS,
    STAGED_PRODUCTS,
    STAGED_PURCHASES,
    STAGED_SALES,
)
from tillhouse.session import materialize

_REPORT_TABLE = "two_day_revenue"
_REPORT_SCRIPT = (
    f"DROP TABLE IF EXISTS {_REPORT_TABLE}",
    f"""CREATE TABLE {_REPORT_TABLE} USING parquet AS
        SELECT purchase_date, product_category, sum(total_revenue) AS total_revenue_category
        FROM products_sales WHERE purchase_date = :run_date GROUP BY ALL""",
    f"""INSERT INTO {_REPORT_TABLE}
        SELECT purchase_date, product_category, sum(total_revenue)
        FROM products_sales WHERE purchase_date = string(date(:run_date) - 1) GROUP BY ALL""",
)
_DAILY_SCRIPT = (
    "ALTER TABLE products_sales DROP IF EXISTS PARTITION (load_day = :run_date)",
    """INSERT INTO products_sales BY NAME
       SELECT bought.*, listed.product_name, listed.product_category
       FROM stg_purchases bought LEFT JOIN stg_products listed ON listed.product_id = bought.product_id""",
    "CREATE TABLE IF NOT EXISTS agg_sales_category (product_category STRING, total_revenue_category DECIMAL(28,2))",
    """INSERT OVERWRITE agg_sales_category
       SELECT product_category, sum(total_revenue) FROM products_sales GROUP BY ALL""",
)


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the standard tables twice, with one already present, and return their columns and row counts."""
    _, warehouse = open_scratch_warehouse(spark, data_dir, STAGED_PRODUCTS)
    create_tables(warehouse)
    create_tables(warehouse)
    return describe_columns(warehouse, STANDARD_TABLES)


STANDARD_COLUMNS_SQL = """
WITH templates AS (
    SELECT ['product_id', 'product_name', 'product_category'] AS product,
           ['purchase_id', 'purchase_date', 'user_id', 'product_id', 'unit_price', 'quantity',
            'total_revenue'] AS purchase
), layouts AS (
    SELECT unnest(['products', 'stg_products', 'purchases', 'stg_purchases', 'products_sales']) AS table_name,
           unnest([product, product, purchase, purchase, purchase || product[2:]]) AS names
    FROM templates
)
SELECT table_name, column_name, list_position(names, column_name)::INTEGER AS column_no,
       CASE WHEN ends_with(column_name, '_id') THEN 'bigint'
            WHEN column_name = 'quantity' THEN 'int'
            WHEN column_name IN ('unit_price', 'total_revenue') THEN 'decimal(18,2)'
            ELSE 'string' END AS data_type,
       CASE WHEN table_name = 'stg_products' THEN (SELECT count(*) FROM stg_products) ELSE 0 END AS row_count
FROM (SELECT *, unnest(names) AS column_name FROM layouts)
"""


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run CREATE TABLE AS SELECT twice for one table and return it. Only the first query takes effect."""
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    for products_table in (STAGED_PRODUCTS, PRODUCTS):
        warehouse.create_as(
            STAGED_SALES,
            enrich(source.read(STAGED_PURCHASES), source.read(products_table)),
        )
    return warehouse.read(STAGED_SALES)


STAGED_SALES_SQL = (
    f"SELECT * FROM {enriched_purchases_sql('stg_purchases', 'stg_products')}"
)


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of the staging tables initially and after dropping one, dropping it again and recreating it."""
    tables = (STAGED_PURCHASES, STAGED_PRODUCTS)
    _, warehouse = open_scratch_warehouse(spark, data_dir, *tables)

    def take_snapshot(step_no: int) -> DataFrame:
        return materialize(
            get_table_states(warehouse, tables).select(
                F.lit(step_no).alias("step_no"), "*"
            )
        )

    snapshots = [take_snapshot(0)]
    for step_no in (1, 2):
        warehouse.drop(STAGED_PURCHASES)
        snapshots.append(take_snapshot(step_no))
    create_tables(warehouse, [STAGED_PURCHASES])
    return union_all([*snapshots, take_snapshot(3)])


DROP_STEPS_SQL = """
SELECT 0 AS step_no, 'stg_purchases' AS table_name, true AS table_exists, count(*) AS row_count
FROM stg_purchases
UNION ALL SELECT unnest([1, 2]), 'stg_purchases', false, NULL
UNION ALL SELECT 3, 'stg_purchases', true, 0
UNION ALL SELECT unnest([0, 1, 2, 3]), 'stg_products', true, (SELECT count(*) FROM stg_products)
"""


def sql_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a three-statement SQL script and return revenue per category for the run date and the previous day."""
    _, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    run_statements(warehouse, _REPORT_SCRIPT, RUN_DATE)
    return warehouse.read(_REPORT_TABLE)


TWO_DAY_REVENUE_SQL = f"""
SELECT purchase_date, product_category, {REVENUE} AS total_revenue_category
FROM products_sales WHERE purchase_date IN ('{RUN_DATE}', (DATE '{RUN_DATE}' - 1)::VARCHAR) GROUP BY ALL
"""


def sql_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart with history row counts after each load of one date: two by SQL script, one by the daily job."""
    source, warehouse = open_scratch_warehouse(
        spark, data_dir, STAGED_PRODUCTS, HISTORY
    )
    stage_purchases(source, warehouse, RUN_DATE)

    def take_snapshot(run_no: int) -> DataFrame:
        history_counts = (
            warehouse.read(HISTORY)
            .groupBy("product_category")
            .agg(F.count("*").alias("history_rows"))
        )
        mart_with_counts = join_null_safe(
            history_counts, warehouse.read(CATEGORY_MART), "product_category", "right"
        )
        return materialize(mart_with_counts.select(F.lit(run_no).alias("run_no"), "*"))

    snapshots = []
    for run_no in (1, 2):
        run_statements(warehouse, _DAILY_SCRIPT, RUN_DATE)
        snapshots.append(take_snapshot(run_no))
    run_day(source, warehouse, RUN_DATE)
    return union_all([*snapshots, take_snapshot(3)])


MARTS_AFTER_SCRIPT_AND_JOB_SQL = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, product_category, count(*) AS history_rows, {REVENUE} AS total_revenue_category
        FROM {history_after_load_sql(repr(RUN_DATE), products=products_table)} GROUP BY product_category"""
    for run_no, products_table in enumerate(
        [STAGED_PRODUCTS, STAGED_PRODUCTS, PRODUCTS], start=1
    )
)
