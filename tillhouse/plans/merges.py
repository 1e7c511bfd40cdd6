"""Merge changes into the warehouse's replicas of the source tables."""

from collections import Counter
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import (
    get_added_rows,
    apply_changes,
    get_latest_changes,
    get_removed_rows,
    filter_null_key_changes,
)
from tillhouse.operators.products import merge_catalog
from tillhouse.schemas import PRODUCT_SCHEMA, PURCHASE_SCHEMA
from tillhouse.session import run_in_parallel
from tillhouse.storage import DayTable, Warehouse
from tillhouse.storage.layout import rows_per_day, repartition_by_day

PURCHASE_REPLICA = "purchases_replica"
STAGED_CHANGES = "stg_purchase_changes"
ACCEPTED_CHANGES = "log_accepted_changes"
DEFERRED_CHANGES = "purchases_replica_deferred"
UNKEYED_CHANGES = "quarantine_unkeyed_changes"
PRODUCT_DIMENSION = "dim_products"
UNKEYED_PRODUCTS = "quarantine_unkeyed_products"


class CorruptReplicaError(RuntimeError):
    """Raised when a replica partition is missing its files. Use ``reset_replica`` to restore it from a snapshot."""


class PartitionRowCounts(NamedTuple):
    """Per-day counts of the rows currently stored and the rows that a batch of changes removes and adds."""

    stored: Counter[str]
    removed: Counter[str]
    added: Counter[str]

    def touched(self) -> dict[str, int]:
        """Return the resulting row count for each day partition that has rows added or removed."""
        days = sorted({*self.removed, *self.added})
        return {
            day: self.stored[day] - self.removed[day] + self.added[day] for day in days
        }


def count_changes(
    purchases: DataFrame, latest_changes: DataFrame
) -> PartitionRowCounts:
    """Count each day's stored rows and those ``apply_changes`` would remove and add. Only ids and dates are read."""
    dfs = (
        purchases,
        get_removed_rows(purchases, latest_changes),
        get_added_rows(latest_changes),
    )
    return PartitionRowCounts(
        *run_in_parallel(
            purchases.sparkSession, *(partial(rows_per_day, df) for df in dfs)
        )
    )


def get_purchase_replica(warehouse: Warehouse) -> DayTable:
    """Return the warehouse's replica of the purchases table, partitioned by day."""
    return DayTable(warehouse, PURCHASE_REPLICA, PURCHASE_SCHEMA)


def reset_replica(warehouse: Warehouse, purchases: DataFrame) -> None:
    """Rebuild the replica from a snapshot, and drop the deferred changes and the log of accepted changes."""
    replica = get_purchase_replica(warehouse)
    row_counts = rows_per_day(purchases)
    replica.replace_days(purchases, {*row_counts, *replica.days()}, row_counts)
    warehouse.drop(DEFERRED_CHANGES)
    warehouse.drop(ACCEPTED_CHANGES)


def read_replica(warehouse: Warehouse) -> DataFrame:
    """Return the current purchases by reading the replica and applying any deferred changes."""
    purchases = get_purchase_replica(warehouse).read()
    if not warehouse.exists(DEFERRED_CHANGES):
        return purchases
    return apply_changes(
        purchases, _drop_superseded_changes(warehouse, warehouse.read(DEFERRED_CHANGES))
    )


def defer_changes(
    warehouse: Warehouse, changes: DataFrame, merge_after_files: int = 500
) -> None:
    """Store changes for merge-on-read, without reading or rewriting the replica.

    Callers of ``read_replica`` see the same result as after ``merge_changes``. The changes are appended to a
    separate table, which is merged into the replica once it reaches ``merge_after_files`` files.
    """
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.append(DEFERRED_CHANGES, get_latest_changes(changes)),
        lambda: warehouse.append_new(
            UNKEYED_CHANGES, filter_null_key_changes(changes), "change_id"
        ),
    )
    if len(warehouse.read(DEFERRED_CHANGES).inputFiles()) >= merge_after_files:
        merge_deferred_changes(warehouse)


def merge_deferred_changes(warehouse: Warehouse) -> None:
    """Merge the deferred changes into the replica table. The result of ``read_replica`` is unchanged."""
    if warehouse.exists(DEFERRED_CHANGES):
        merge_changes(warehouse, warehouse.read(DEFERRED_CHANGES))
        warehouse.drop(DEFERRED_CHANGES)


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply a batch of the change feed to the replica. Batches may arrive out of order or more than once.

    Only the affected day partitions are rewritten. Changes with a null ``purchase_id`` are quarantined. A merge
    that fails or is killed loses no rows, and the next merge completes any partially published writes.
    """
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(
            STAGED_CHANGES, _drop_superseded_changes(warehouse, changes)
        ),
        lambda: warehouse.append_new(
            UNKEYED_CHANGES, filter_null_key_changes(changes), "change_id"
        ),
    )
    latest_changes = warehouse.read(STAGED_CHANGES)
    replica = get_purchase_replica(warehouse)
    replica.refile()
    counts = count_changes(replica.stored(), latest_changes)
    # A reset that is killed while Spark swaps a partition's files leaves the partition registered but empty.
    if corrupt_days := sorted(set(replica.days()).difference(counts.stored)):
        raise CorruptReplicaError(
            f"{PURCHASE_REPLICA} has no files for {', '.join(corrupt_days)}"
        )
    affected_days = counts.touched()
    if non_empty_days := {
        day: row_count for day, row_count in affected_days.items() if row_count
    }:
        replica.rewrite(
            repartition_by_day(
                apply_changes(replica.read(non_empty_days), latest_changes),
                non_empty_days,
            )
        )
    replica.drop_days(affected_days.keys() - non_empty_days.keys())
    new_changes = latest_changes.filter(
        ~F.col("change_id").eqNullSafe(F.col("accepted_id"))
    )
    warehouse.append(ACCEPTED_CHANGES, new_changes.select("purchase_id", "change_id"))


def compact_change_log(warehouse: Warehouse) -> None:
    """Compact the log of accepted changes, which gains a file per merge, to the latest change for each purchase.

    The output is range-partitioned by ``change_id`` so that later merges can still skip old files.
    """
    if warehouse.exists(ACCEPTED_CHANGES):
        latest = (
            warehouse.read(ACCEPTED_CHANGES)
            .groupBy("purchase_id")
            .agg(F.max("change_id").alias("change_id"))
        )
        warehouse.replace(ACCEPTED_CHANGES, latest.repartitionByRange("change_id"))


def merge_products(warehouse: Warehouse, products: DataFrame) -> None:
    """Upsert the current catalog into the product dimension, which has one row per id and retains delisted ids."""
    warehouse.create(PRODUCT_DIMENSION, PRODUCT_SCHEMA)
    warehouse.create(UNKEYED_PRODUCTS, PRODUCT_SCHEMA)
    dimension = warehouse.read(PRODUCT_DIMENSION)
    null_key_products = (
        dimension.drop("is_listed")
        .unionByName(products)
        .filter(F.col("product_id").isNull())
    )
    warehouse.append(
        UNKEYED_PRODUCTS, null_key_products.exceptAll(warehouse.read(UNKEYED_PRODUCTS))
    )
    warehouse.replace(PRODUCT_DIMENSION, merge_catalog(dimension, products))


def _drop_superseded_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return the batch's latest change for each purchase, unless a newer change has already been accepted.

    The log of accepted changes retains deleted purchases, so a late update cannot restore one. Only entries at or
    above the batch's minimum ``change_id`` matter, and Parquet statistics let the scan skip the rest. A replayed
    change is not superseded by its own log entry, and merging it again is idempotent.
    """
    warehouse.create(
        ACCEPTED_CHANGES, changes.select("purchase_id", "change_id").schema
    )
    min_change_id = changes.agg(F.min("change_id")).first()[0]
    accepted = (
        warehouse.read(ACCEPTED_CHANGES)
        .filter(F.col("change_id") >= min_change_id)
        .groupBy("purchase_id")
        .agg(F.max("change_id").alias("accepted_id"))
    )
    latest_changes = get_latest_changes(changes).join(accepted, "purchase_id", "left")
    return latest_changes.filter("accepted_id IS NULL OR accepted_id <= change_id")
