"""Queries for merges, corrections and maintenance on warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_valid_date
from tillhouse.operators.changes import filter_inserts
from tillhouse.operators.frames import union_all
from tillhouse.operators.sales import aggregate_by_date, enrich
from tillhouse.plans import merges, upkeep
from tillhouse.plans.marts import refresh_category_mart
from tillhouse.plans.reloads import load_days
from tillhouse.plans.sampling import sample_source
from tillhouse.queries.copies import (
    RUN_DATE,
    open_scratch_warehouse,
    open_scratch_replica,
)
from tillhouse.queries.sql_parts import (
    MERGED_PURCHASES,
    INSERTS,
    PURCHASE_SELECT_LIST,
    REVENUE,
    enriched_purchases_sql,
    history_after_load_sql,
    valid_date_sql,
)
from tillhouse.schemas import (
    HISTORY,
    PRODUCTS,
    PURCHASE_CHANGES,
    PURCHASE_COLUMNS,
    PURCHASES,
    STAGED_PRODUCTS,
)
from tillhouse.storage import History

_ARCHIVE_CUTOFF = "2019-12-01"


def delete_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the run date from the history table and return the remaining rows."""
    _, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    upkeep.delete_day(warehouse, RUN_DATE)
    return warehouse.read(HISTORY)


HISTORY_WITHOUT_DATE_SQL = (
    f"FROM products_sales WHERE purchase_date IS DISTINCT FROM '{RUN_DATE}'"
)


def dedupe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the history table and return the result."""
    _, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    upkeep.deduplicate_history(warehouse)
    return warehouse.read(HISTORY)


DISTINCT_HISTORY_SQL = "SELECT DISTINCT * FROM products_sales"


def fill_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the attributes of late-arriving products and return the updated history."""
    source, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    upkeep.fill_missing_attributes(warehouse, source.read(PRODUCTS))
    return warehouse.read(HISTORY)


FILLED_HISTORY_SQL = f"""
WITH agreed AS (
    SELECT product_id, product_name AS new_name, product_category AS new_category
    FROM (SELECT DISTINCT * FROM products) QUALIFY count(*) OVER (PARTITION BY product_id) = 1
)
SELECT {PURCHASE_SELECT_LIST}, if(blank, new_name, product_name) AS product_name,
       if(blank, new_category, product_category) AS product_category
FROM (SELECT *, product_name IS NULL AND product_category IS NULL AS blank FROM products_sales)
LEFT JOIN agreed USING (product_id)
"""


def archive_old_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old dates and return the storage location, row count and revenue for each date."""
    _, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    upkeep.archive_before(warehouse, _ARCHIVE_CUTOFF)
    history = History(warehouse)
    return union_all(
        aggregate_by_date(table.read()).select(F.lit(location).alias("stored_in"), "*")
        for location, table in (
            ("archive", history.archive()),
            ("history", history.live),
        )
    )


DATE_LOCATIONS_SQL = f"""
SELECT if({valid_date_sql()} AND purchase_date < '{_ARCHIVE_CUTOFF}', 'archive', 'history') AS stored_in,
       purchase_date, count(*) AS row_count, {REVENUE} AS revenue
FROM products_sales GROUP BY purchase_date
"""


def reload_archived_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a reload, an append and a delete affecting archived dates, and return all rows with their location."""
    source, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    history = History(warehouse)
    upkeep.archive_before(warehouse, _ARCHIVE_CUTOFF)
    load_days(source, warehouse, ["2019-11-08", "2019-11-12"])

    late_df = (
        filter_inserts(source.read(PURCHASE_CHANGES))
        .filter(is_valid_date())
        .distinct()
        .select(PURCHASE_COLUMNS)
    )
    history.append(enrich(late_df, source.read(PRODUCTS)))
    refresh_category_mart(warehouse)

    upkeep.delete_day(warehouse, "2019-11-21")
    refresh_category_mart(warehouse)
    tables = {"archive": history.archive(), "history": history.live}
    return union_all(
        table.read().withColumn("stored_in", F.lit(location))
        for location, table in tables.items()
    )


CHANGED_ARCHIVE_SQL = f"""
SELECT *, if({valid_date_sql()} AND purchase_date < '{_ARCHIVE_CUTOFF}', 'archive', 'history') AS stored_in
FROM (FROM {history_after_load_sql("'2019-11-08', '2019-11-12'")} UNION ALL FROM {enriched_purchases_sql(INSERTS)} WHERE {valid_date_sql()})
WHERE purchase_date IS DISTINCT FROM '2019-11-21'
"""


def merge_purchase_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the purchase replica and return the result."""
    source, warehouse = open_scratch_replica(spark, data_dir)
    merges.merge_changes(warehouse, source.read(PURCHASE_CHANGES))
    return warehouse.read(merges.PURCHASE_REPLICA)


MERGED_PURCHASES_SQL = f"SELECT * FROM {MERGED_PURCHASES}"


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the product dimension from the staged snapshot, upsert the current catalog and return the result."""
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    warehouse.append(merges.PRODUCT_DIMENSION, source.read(STAGED_PRODUCTS))
    merges.merge_products(warehouse, source.read(PRODUCTS))
    return warehouse.read(merges.PRODUCT_DIMENSION)


PRODUCT_DIMENSION_SQL = """
SELECT * FROM (
    SELECT *, true AS is_listed FROM products
    UNION ALL SELECT *, false FROM stg_products ANTI JOIN products USING (product_id)
)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY product_category NULLS LAST, product_name NULLS LAST) = 1
"""


def sample_test_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the purchases and products of a deterministic 5% sample of buyers, and return the purchases."""
    source, fixture = open_scratch_warehouse(spark, data_dir)
    sample_source(source, fixture, fraction=0.05)
    return fixture.read(PURCHASES)
