"""Backfill and reload jobs that process multiple dates at once."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import days_between
from tillhouse.operators.sales import filter_by_dates
from tillhouse.plans import reloads
from tillhouse.plans.marts import refresh_category_mart
from tillhouse.quality.reconcile import reload_effect
from tillhouse.queries.copies import RUN_DATE, open_scratch_warehouse
from tillhouse.queries.quality import UNLOADABLE_DATES_SQL
from tillhouse.queries.sql_parts import (
    MERGED_PURCHASES,
    LATEST_CHANGES,
    PURCHASE_SELECT_LIST,
    REVENUE,
    date_range_sql,
    category_mart_sql,
    enriched_purchases_sql,
    history_after_load_sql,
    valid_date_sql,
)
from tillhouse.schemas import CATEGORY_MART, HISTORY, PURCHASE_CHANGES, RUN_REQUESTS
from tillhouse.sources import ParquetFolder, RepairedDates
from tillhouse.sources.stores import read_products, read_purchases

_BACKFILL_RANGE = ("2019-12-01", "2020-01-15")
_TRADING_RANGE = ("2019-11-01", "2020-01-31")
_RELOADED_DAYS = ["2019-12-10", RUN_DATE, "2020-01-10"]

_HISTORY_AFTER_RELOAD = history_after_load_sql(f"SELECT unnest({_RELOADED_DAYS})")


def _date_totals_sql(sales: str) -> str:
    return f"(SELECT purchase_date, count(*) AS row_count, {REVENUE} AS revenue FROM {sales} GROUP BY ALL)"


def replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three selected dates in a single job and return the history."""
    source, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    reloads.load_days(source, warehouse, _RELOADED_DAYS)
    return warehouse.read(HISTORY)


RELOADED_HISTORY_SQL = f"SELECT * FROM {_HISTORY_AFTER_RELOAD}"


def refresh_mart_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three dates into a warehouse that maintains daily aggregates and return the category mart."""
    source, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    refresh_category_mart(warehouse)
    reloads.load_days(source, warehouse, _RELOADED_DAYS)
    return warehouse.read(CATEGORY_MART)


MART_AFTER_RELOAD_SQL = category_mart_sql(_HISTORY_AFTER_RELOAD)


def sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a date range using the current product catalog and return the history."""
    source, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    reloads.backfill(source, warehouse, *_BACKFILL_RANGE)
    return warehouse.read(HISTORY)


BACKFILLED_HISTORY_SQL = f"SELECT * FROM {history_after_load_sql('FROM ' + date_range_sql(*_BACKFILL_RANGE))}"


def backfill_keeping_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a date range, preserving historical product names and categories, and return the history."""
    source, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    reloads.backfill(source, warehouse, *_BACKFILL_RANGE, keep_attributes=True)
    return warehouse.read(HISTORY)


UNRESTATED_HISTORY_SQL = f"""
WITH earlier AS (
    SELECT product_id, purchase_date, product_name AS old_name, product_category AS old_category, true AS kept
    FROM (
        SELECT DISTINCT product_id, purchase_date, product_name, product_category FROM products_sales
        SEMI JOIN {date_range_sql(*_BACKFILL_RANGE)} USING (purchase_date)
        WHERE coalesce(product_name, product_category) IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY product_id, purchase_date) = 1
)
SELECT {PURCHASE_SELECT_LIST}, if(kept, old_name, product_name) AS product_name,
       if(kept, old_category, product_category) AS product_category
FROM ({BACKFILLED_HISTORY_SQL}) LEFT JOIN earlier USING (product_id, purchase_date)
"""


def preview_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a backfill and return its effect on row counts and revenue per category. Nothing is written."""
    source = ParquetFolder(spark, data_dir)
    dates = days_between(*_BACKFILL_RANGE)
    return reload_effect(
        filter_by_dates(source.read(HISTORY), dates),
        read_purchases(source, dates),
        read_products(source),
    )


BACKFILL_EFFECT_SQL = f"""
SELECT product_category, count(*) FILTER (NOT fresh) AS rows_before, count(*) FILTER (fresh) AS rows_after,
       coalesce(sum(total_revenue) FILTER (NOT fresh), 0)::DECIMAL(28,2) AS revenue_before,
       coalesce(sum(total_revenue) FILTER (fresh), 0)::DECIMAL(28,2) AS revenue_after,
       (revenue_after - revenue_before)::DECIMAL(28,2) AS revenue_change
FROM (SELECT *, false AS fresh FROM products_sales UNION ALL SELECT *, true FROM {enriched_purchases_sql()})
SEMI JOIN {date_range_sql(*_BACKFILL_RANGE)} USING (purchase_date)
GROUP BY product_category
"""


def catch_up_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dates missing from the history and return their row counts and revenue."""
    source, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    return reloads.catch_up(source, warehouse, *_TRADING_RANGE)


CAUGHT_UP_DATES_SQL = f"""
SELECT purchase_date, coalesce(row_count, 0) AS row_count, revenue
FROM {date_range_sql(*_TRADING_RANGE)}
ANTI JOIN products_sales USING (purchase_date)
LEFT JOIN {_date_totals_sql(enriched_purchases_sql())} USING (purchase_date)
"""


def rebuild_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from scratch for every valid source date and return it."""
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    reloads.rebuild_history(source, warehouse)
    return warehouse.read(HISTORY)


FULL_HISTORY_SQL = f"SELECT * FROM {enriched_purchases_sql()} WHERE {valid_date_sql()}"


def rebuild_with_repaired_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from scratch, normalising malformed dates so those purchases are also loaded."""
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    reloads.rebuild_history(RepairedDates(source), warehouse)
    return warehouse.read(HISTORY)


HISTORY_WITH_REPAIRED_DATES_SQL = f"""
{FULL_HISTORY_SQL}
UNION ALL SELECT sales.* REPLACE (repaired_date AS purchase_date)
FROM {enriched_purchases_sql()} sales JOIN ({UNLOADABLE_DATES_SQL}) USING (purchase_date) WHERE repaired_date IS NOT NULL
"""


def run_requested_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process manually entered run requests and return the outcome of each."""
    source, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    return reloads.run_requests(source, warehouse, source.read(RUN_REQUESTS))


REQUEST_OUTCOMES_SQL = f"""
SELECT request_id, run_date,
       CASE WHEN NOT runnable THEN 'invalid'
            WHEN row_number() OVER (PARTITION BY run_date ORDER BY requested_at, request_id) = 1 THEN 'loaded'
            ELSE 'repeat' END AS outcome,
       CASE WHEN runnable THEN coalesce(earlier.row_count, 0) END AS rows_before,
       CASE WHEN runnable THEN coalesce(later.row_count, 0) END AS rows_after
FROM (SELECT *, {valid_date_sql("run_date")} AS runnable FROM run_requests)
LEFT JOIN {_date_totals_sql("products_sales")} earlier ON earlier.purchase_date = run_date
LEFT JOIN {_date_totals_sql(enriched_purchases_sql())} later ON later.purchase_date = run_date
"""


def repair_stale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the dates that no longer match the source and return the history."""
    source, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    reloads.repair_stale(source, warehouse)
    return warehouse.read(HISTORY)


REPAIRED_HISTORY_SQL = f"""
WITH stored AS (SELECT {PURCHASE_SELECT_LIST} FROM products_sales WHERE {valid_date_sql()}),
fresh AS (SELECT {PURCHASE_SELECT_LIST} FROM {enriched_purchases_sql()} SEMI JOIN stored USING (purchase_date)),
differing AS ((FROM stored EXCEPT ALL FROM fresh) UNION ALL (FROM fresh EXCEPT ALL FROM stored))
SELECT * FROM {history_after_load_sql("SELECT purchase_date FROM differing")}
"""


def reload_changed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the history and return a before-and-after summary of each affected date."""
    source, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    return reloads.reload_changed(source, warehouse, source.read(PURCHASE_CHANGES))


AFFECTED_DATES_SQL = f"""
WITH touched AS (
    SELECT purchase_date FROM purchases SEMI JOIN purchase_changes USING (purchase_id)
    UNION SELECT purchase_date FROM {LATEST_CHANGES} WHERE change_kind <> 'delete'
)
SELECT purchase_date, coalesce(earlier.row_count, 0) AS rows_before,
       coalesce(later.row_count, 0) AS rows_after, later.revenue AS revenue_after
FROM (FROM touched WHERE {valid_date_sql()})
LEFT JOIN {_date_totals_sql("products_sales")} earlier USING (purchase_date)
LEFT JOIN {_date_totals_sql(enriched_purchases_sql(MERGED_PURCHASES))} later USING (purchase_date)
"""
