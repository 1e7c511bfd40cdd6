"""End-to-end runs of the daily job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import join_null_safe, union_all
from tillhouse.plans.daily import run_day
from tillhouse.plans.marts import rebuild_mart
from tillhouse.plans.seeding import seed_shop
from tillhouse.plans.validation import validate_run
from tillhouse.queries.copies import RUN_DATE, open_scratch_warehouse
from tillhouse.queries.sql_parts import (
    REVENUE,
    SEEDED_PRODUCTS,
    SEEDED_PURCHASES,
    category_mart_sql,
    enriched_purchases_sql,
    history_after_load_sql,
)
from tillhouse.schemas import (
    CATEGORY_MART,
    HISTORY,
    PRODUCTS_CSV,
    PURCHASES_CSV,
    STAGED_PRODUCTS,
    STAGED_PURCHASES,
)
from tillhouse.session import materialize
from tillhouse.storage import Warehouse

_RUN_DATE_SEQUENCE = (RUN_DATE, "2020-01-10", "2020-01-15", RUN_DATE)
_HISTORY_AFTER_RUN = history_after_load_sql(f"'{RUN_DATE}'")


def daily_sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job once on a warehouse populated by earlier runs and return the category mart."""
    source, warehouse = open_scratch_warehouse(
        spark, data_dir, STAGED_PURCHASES, STAGED_PRODUCTS, HISTORY
    )
    run_day(source, warehouse, RUN_DATE)
    return warehouse.read(CATEGORY_MART)


MART_AFTER_RUN_SQL = category_mart_sql(_HISTORY_AFTER_RUN)


def first_run_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a source from CSV, run the first daily load on an empty warehouse and return the history."""
    csv_source, source_db = open_scratch_warehouse(spark, data_dir)
    seed_shop(source_db, csv_source.read(PURCHASES_CSV), csv_source.read(PRODUCTS_CSV))
    warehouse = Warehouse.scratch(spark)
    run_day(source_db, warehouse, RUN_DATE)
    return warehouse.read(HISTORY)


FIRST_HISTORY_SQL = f"""
SELECT * FROM {enriched_purchases_sql(SEEDED_PURCHASES, SEEDED_PRODUCTS)} WHERE purchase_date = '{RUN_DATE}'
"""


def sales_run_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart with history row counts after each of four runs. The last run repeats the first date."""
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    snapshots = []
    for run_no, run_date in enumerate(_RUN_DATE_SEQUENCE, start=1):
        run_day(source, warehouse, run_date)
        history_counts = (
            warehouse.read(HISTORY)
            .groupBy("product_category")
            .agg(F.count("*").alias("history_rows"))
        )
        mart_with_counts = join_null_safe(
            warehouse.read(CATEGORY_MART), history_counts, "product_category", "left"
        )
        snapshots.append(
            materialize(mart_with_counts.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return union_all(snapshots)


MARTS_AFTER_EACH_RUN_SQL = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, product_category, {REVENUE} AS total_revenue_category,
               count(*) AS history_rows
        FROM {enriched_purchases_sql()} WHERE list_contains({list(_RUN_DATE_SEQUENCE[:run_no])}, purchase_date)
        GROUP BY product_category"""
    for run_no in range(1, len(_RUN_DATE_SEQUENCE) + 1)
)


def validate_sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staging, history and mart tables with their expected contents before and after a daily run."""
    source, warehouse = open_scratch_warehouse(
        spark, data_dir, STAGED_PURCHASES, STAGED_PRODUCTS, HISTORY
    )
    rebuild_mart(warehouse)
    return validate_run(source, warehouse, RUN_DATE)


_STORED_AND_EXPECTED = {
    STAGED_PURCHASES: (
        "stg_purchases",
        f"(FROM purchases WHERE purchase_date = '{RUN_DATE}')",
    ),
    STAGED_PRODUCTS: ("stg_products", "products"),
    HISTORY: ("products_sales", _HISTORY_AFTER_RUN),
    CATEGORY_MART: (
        f"({category_mart_sql('products_sales')})",
        f"({MART_AFTER_RUN_SQL})",
    ),
}
RUN_VALIDATION_SQL = " UNION ALL ".join(
    f"""SELECT *, missing_rows + unexpected_rows = 0 AS ok FROM (
        SELECT '{phase}' AS phase, '{table}' AS table_name,
               (SELECT count(*) FROM {actual}) AS row_count,
               (SELECT count(*) FROM {expected}) AS expected_count,
               (SELECT count(*) FROM (FROM {expected} EXCEPT ALL FROM {actual})) AS missing_rows,
               (SELECT count(*) FROM (FROM {actual} EXCEPT ALL FROM {expected})) AS unexpected_rows)"""
    for table, (initial, expected) in _STORED_AND_EXPECTED.items()
    for phase, actual in (("before", initial), ("after", expected))
)
