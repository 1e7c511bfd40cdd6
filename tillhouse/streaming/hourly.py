"""Aggregate incoming purchases by hour for monitoring between daily runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.dates import SECONDS_PER_HOUR, is_valid_date, utc_day, utc_hour
from tillhouse.functions.money import total
from tillhouse.operators.changes import filter_inserts
from tillhouse.schemas import CHANGE_SCHEMA, LOAD_DAY
from tillhouse.storage import DayTable, Warehouse
from tillhouse.streaming.feeds import start_foreach_batch

HOURLY_REVENUE_TABLE = "agg_hourly_revenue"
COUNTED_INSERTS_TABLE = "log_counted_inserts"

_LOGGED_COLUMNS = ["change_id", "changed_at", "purchase_date", "total_revenue"]


def start_hourly_revenue(
    changes: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Run ``update_hourly_revenue`` on each micro-batch of the change feed."""
    warehouse.create(HOURLY_REVENUE_TABLE, compute_hourly_totals(changes).schema)
    warehouse.recover_partitions(_get_insert_log(warehouse).name)
    return start_foreach_batch(
        changes, lambda df, _: update_hourly_revenue(df, warehouse), checkpoint, every
    )


def update_hourly_revenue(changes: DataFrame, warehouse: Warehouse) -> None:
    """Append new inserts to the log, then recompute only the affected hours from it."""
    inserts_df = filter_inserts(changes).select(_LOGGED_COLUMNS)
    day = utc_day("changed_at")
    hour = F.unix_seconds(utc_hour("changed_at"))
    daily_stats = (
        inserts_df.groupBy(day.alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.collect_set(hour).alias("hours"),
            F.min("change_id").alias("oldest"),
        )
        .collect()
    )
    if not daily_stats:
        return
    row_counts = {row.day: row.rows for row in daily_stats}
    hours = [start for row in daily_stats for start in row.hours]
    min_change_id = min(row.oldest for row in daily_stats)

    insert_log = _get_insert_log(warehouse)
    existing_ids_df = (
        insert_log.read(row_counts)
        .select("change_id")
        .filter(F.col("change_id") >= min_change_id)
    )
    new_df = inserts_df.distinct().join(existing_ids_df, "change_id", "left_anti")
    insert_log.append(
        new_df.withColumns(
            {"changed_second": F.unix_seconds("changed_at"), LOAD_DAY: day}
        ),
        row_counts,
    )

    recomputed_df = compute_hourly_totals(
        insert_log.read(row_counts).filter(_build_hour_filter(hours))
    )
    unchanged_df = warehouse.read(HOURLY_REVENUE_TABLE).filter(
        ~F.unix_seconds("hour_start").isin(hours)
    )
    warehouse.replace(
        HOURLY_REVENUE_TABLE, unchanged_df.unionByName(recomputed_df).hint("rebalance")
    )


def compute_hourly_totals(new_purchases: DataFrame) -> DataFrame:
    """Return the purchase count, revenue and backdated count per UTC hour of ``changed_at``.

    A purchase is backdated if its ``purchase_date`` is before the UTC day of ``changed_at``.
    """
    is_backdated = is_valid_date() & (F.col("purchase_date") < utc_day("changed_at"))
    return new_purchases.groupBy(utc_hour("changed_at").alias("hour_start")).agg(
        F.count("*").alias("purchase_count"),
        total().alias("revenue"),
        F.count_if(is_backdated).alias("backdated_count"),
    )


def _build_hour_filter(hours: list[int]) -> Column:
    """Build range predicates for ``hours`` (start times in epoch seconds) to enable Parquet data skipping."""
    hours, middle = sorted(hours), len(hours) // 2
    if hours[-1] - hours[0] >= len(hours) * SECONDS_PER_HOUR:
        return _build_hour_filter(hours[:middle]) | _build_hour_filter(hours[middle:])
    return F.col("changed_second").between(hours[0], hours[-1] + SECONDS_PER_HOUR - 1)


def _get_insert_log(warehouse: Warehouse) -> DayTable:
    """Return the log of processed inserts, partitioned by UTC commit date.

    The commit time is also stored as epoch seconds, because Spark writes timestamps without statistics.
    """
    schema = StructType([CHANGE_SCHEMA[name] for name in _LOGGED_COLUMNS]).add(
        "changed_second", "long"
    )
    if (
        warehouse.exists(COUNTED_INSERTS_TABLE)
        and "changed_second" not in warehouse.stored(COUNTED_INSERTS_TABLE).columns
    ):
        migrated_df = warehouse.stored(COUNTED_INSERTS_TABLE).withColumn(
            "changed_second", F.unix_seconds("changed_at")
        )
        warehouse.replace(COUNTED_INSERTS_TABLE, migrated_df, partitioned_by=LOAD_DAY)
    return DayTable(warehouse, COUNTED_INSERTS_TABLE, schema)
