"""Apply a change data capture (CDC) feed of inserts, updates and deletes to purchases.

The feed may deliver a change late or more than once. The latest change for a purchase is determined solely by
``change_id``, which reflects commit order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import PURCHASE_COLUMNS


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest committed change for each purchase, ignoring changes with a null ``purchase_id``.

    Unlike a window, an aggregation reduces a frequently updated purchase to one row per task before the shuffle.
    """
    return (
        changes.filter(F.col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(F.max_by(F.struct(*changes.columns), "change_id").alias("latest"))
        .select("latest.*")
    )


def filter_null_key_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that cannot be applied because their ``purchase_id`` is null."""
    return changes.filter(F.col("purchase_id").isNull())


def filter_inserts(changes: DataFrame) -> DataFrame:
    """Return the changes that insert a new purchase."""
    return changes.filter(F.col("change_kind") == "insert")


def apply_changes(purchases: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes, replacing or removing all existing rows of each changed purchase."""
    unchanged = purchases.join(
        latest_changes.select("purchase_id"), "purchase_id", "left_anti"
    )
    return unchanged.select(PURCHASE_COLUMNS).unionByName(
        get_added_rows(latest_changes)
    )


def get_removed_rows(purchases: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the rows that ``apply_changes`` removes."""
    return purchases.join(
        latest_changes.select("purchase_id"), "purchase_id", "left_semi"
    )


def get_added_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the rows that ``apply_changes`` adds."""
    return latest_changes.filter(F.col("change_kind") != "delete").select(
        PURCHASE_COLUMNS
    )
