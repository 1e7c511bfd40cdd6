"""Metrics on late-arriving changes in the change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_date, utc_day
from tillhouse.operators.frames import join_skewed

_CHANGE_ID_BUCKET_BITS = 20


def measure_lateness(changes: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count ``changes`` by ``change_kind`` and ``days_late``, with the cumulative share within each kind.

    Lateness is measured from the earliest valid date a change affects: the purchase's new date or its old date.
    The old date comes from the previous change for that id, or from ``purchases`` for the first change. Changes
    that affect no valid date are excluded. The delay at which ``share_within`` approaches 1 indicates the lookback
    window for routine repairs, and how long to wait before archiving a date.
    """
    new_day = F.when(F.col("change_kind") != "delete", as_date())
    distinct_changes = changes.select(
        "change_id",
        "change_kind",
        "purchase_id",
        utc_day("changed_at").alias("changed_on"),
        new_day.alias("new_day"),
    ).distinct()
    stored_days = purchases.groupBy("purchase_id").agg(
        F.min(as_date()).alias("stored_day")
    )
    old_day = F.when(F.col("previous").isNull(), F.col("stored_day")).otherwise(
        F.col("previous.new_day")
    )
    delay = F.datediff("changed_on", F.least("new_day", old_day))
    window = Window.partitionBy("change_kind")
    return (
        join_skewed(
            _with_previous_change(distinct_changes), stored_days, "purchase_id", "left"
        )
        .filter(delay.isNotNull())
        .groupBy("change_kind", F.greatest(delay, F.lit(0)).alias("days_late"))
        .agg(F.count("*").alias("changes"))
        .withColumn(
            "share_within",
            F.sum("changes").over(window.orderBy("days_late"))
            / F.sum("changes").over(window),
        )
    )


def _with_previous_change(changes: DataFrame) -> DataFrame:
    """Add the ``previous`` change for the same purchase, or null for a first change or a null ``purchase_id``.

    Changes are sorted within ``change_id`` range buckets, so a frequently changed purchase is not sorted by one task.
    """
    change = F.struct("change_id", "new_day")
    keys = ["purchase_id", "stretch"]
    df = changes.withColumn(
        "stretch", F.shiftright("change_id", _CHANGE_ID_BUCKET_BITS)
    )
    prev_bucket_last = F.lag("last").over(
        Window.partitionBy("purchase_id").orderBy("stretch")
    )
    carryover = (
        df.groupBy(keys)
        .agg(F.max(change).alias("last"))
        .select(*keys, prev_bucket_last.alias("carried"))
    )
    previous = F.coalesce(
        F.lag(change).over(Window.partitionBy(keys).orderBy("change_id")), "carried"
    )
    return df.join(carryover, keys, "left").withColumn(
        "previous", F.when(F.col("purchase_id").isNotNull(), previous)
    )
