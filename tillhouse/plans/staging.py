"""Create the warehouse tables, and load or truncate the staging tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_key
from tillhouse.operators.conform import conform
from tillhouse.operators.sales import find_skewed_product_ids, enrich
from tillhouse.plans.seeding import quarantine_of
from tillhouse.schemas import (
    HISTORY,
    PRODUCTS,
    PURCHASE_SCHEMA,
    PURCHASES,
    STAGED_PRODUCTS,
    STAGED_PURCHASES,
    STAGED_SALES,
    STAGING_TABLES,
    TABLE_SCHEMAS,
)
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.stores import Source, read_raw_purchases, read_products
from tillhouse.storage import History, Warehouse
from tillhouse.storage.layout import rows_per_day

STANDARD_TABLES = (PRODUCTS, PURCHASES, STAGED_PRODUCTS, STAGED_PURCHASES, HISTORY)


def create_tables(
    warehouse: Warehouse, tables: Iterable[str] = STANDARD_TABLES
) -> None:
    """Create empty tables from their declared schemas, skipping any that already exist."""
    for table in tables:
        if table == HISTORY:
            History(warehouse)
        else:
            warehouse.create(table, TABLE_SCHEMAS[table])


def stage_products(source: Source, warehouse: Warehouse) -> None:
    """Full load: overwrite the staged products with a snapshot of the whole catalog."""
    warehouse.replace(STAGED_PRODUCTS, read_products(source))


def stage_purchases(source: Source, warehouse: Warehouse, run_date: str | date) -> None:
    """Incremental load: overwrite the staged purchases with those for ``run_date``.

    If the source schema differs from the target schema, amounts are rounded to the nearest cent, and rows with a
    value that does not fit its target type are quarantined with the reason.
    """
    purchases = read_raw_purchases(source, [date_key(run_date)])
    if purchases.schema.simpleString() != PURCHASE_SCHEMA.simpleString():
        purchases, rejected = conform(
            materialize(purchases), PURCHASE_SCHEMA, round_amounts=True
        )
        warehouse.replace(quarantine_of(STAGED_PURCHASES), rejected)
    warehouse.replace(STAGED_PURCHASES, purchases)


def stage_sales(warehouse: Warehouse) -> None:
    """Enrich the staged purchases with the staged products and overwrite the staged sales."""
    warehouse.replace(STAGED_SALES, _enrich_staged_purchases(warehouse))


def stage_day(source: Source, warehouse: Warehouse, run_date: str | date) -> None:
    """Load all three staging tables for one date. Each source table is read once, and the two loads run in parallel."""
    day = date_key(run_date)
    run_in_parallel(
        warehouse.spark,
        lambda: stage_products(source, warehouse),
        lambda: stage_purchases(source, warehouse, day),
    )
    stage_sales(warehouse)


def append_staged(warehouse: Warehouse) -> None:
    """Enrich the staged purchases and append them to the history. Not idempotent: a rerun duplicates the rows."""
    History(warehouse).append(
        _enrich_staged_purchases(warehouse),
        rows_per_day(warehouse.read(STAGED_PURCHASES)),
    )


def truncate_staging(warehouse: Warehouse) -> None:
    """Truncate the staging tables to free space, keeping their schemas. No run depends on this cleanup."""
    for table in STAGING_TABLES:
        warehouse.truncate(table)


def _enrich_staged_purchases(warehouse: Warehouse) -> DataFrame:
    products = warehouse.read(STAGED_PRODUCTS)
    return enrich(
        warehouse.read(STAGED_PURCHASES), products, find_skewed_product_ids(products)
    )
