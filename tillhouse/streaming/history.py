"""Append new purchases from the change feed to the history exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import is_valid_date
from tillhouse.operators.changes import filter_inserts
from tillhouse.operators.frames import join_skewed
from tillhouse.operators.sales import enrich
from tillhouse.plans.daily import COMPLETE_DATES
from tillhouse.plans.marts import refresh_category_mart
from tillhouse.schemas import LOAD_CHANGE_ID, PURCHASE_COLUMNS
from tillhouse.session import run_in_parallel
from tillhouse.sources.stores import Source, read_products
from tillhouse.storage import History, Warehouse
from tillhouse.streaming.feeds import start_foreach_batch

UNDATED_INSERTS_TABLE = "quarantine_undated_inserts"


def start_history(
    changes: DataFrame,
    source: Source,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
    refresh_mart: bool = False,
) -> StreamingQuery:
    """Run ``append_inserts`` on each micro-batch of the change feed, reloading the product catalog each time.

    With ``refresh_mart``, the category mart is refreshed after each batch, which scans all rows of the affected dates.
    """

    def process_batch(batch_df: DataFrame, _batch_key: str) -> None:
        append_inserts(batch_df, read_products(source), warehouse)
        if refresh_mart:
            refresh_category_mart(warehouse)

    warehouse.recover_partitions(History(warehouse).live.name)
    return start_foreach_batch(changes, process_batch, checkpoint, every)


def append_inserts(
    changes: DataFrame, products: DataFrame, warehouse: Warehouse
) -> None:
    """Enrich and append inserts that are not yet in the history, and quarantine those without a valid date.

    Each row is stored with its change ID, so one check deduplicates both redelivered changes and replayed batches.
    The check reads one column for the batch's dates, and Parquet statistics skip files with only older changes.
    Change IDs are preserved when a date is reloaded. Inserts already loaded by a daily run are identified by that
    run's ``complete_until`` timestamp, up to which its source was complete.
    """
    inserts_df = filter_inserts(changes)
    run_in_parallel(
        warehouse.spark,
        lambda: _append_new_inserts(
            inserts_df.filter(is_valid_date()), products, History(warehouse)
        ),
        lambda: warehouse.append_new(
            UNDATED_INSERTS_TABLE, inserts_df.filter(~is_valid_date()), "change_id"
        ),
    )


def _append_new_inserts(df: DataFrame, products: DataFrame, history: History) -> None:
    daily_stats = (
        df.groupBy("purchase_date").agg(F.count("*"), F.min("change_id")).collect()
    )
    if not daily_stats:
        return
    row_counts = {day: count for day, count, _ in daily_stats}
    min_change_id = min(change_id for _, _, change_id in daily_stats)
    existing_ids_df = history.streamed_changes(row_counts).filter(
        F.col(LOAD_CHANGE_ID) >= min_change_id
    )
    if history.warehouse.exists(COMPLETE_DATES):
        runs_df = history.warehouse.read(COMPLETE_DATES)
        load_cutoffs_df = runs_df.groupBy("purchase_date").agg(
            F.max("complete_until").alias("until")
        )
        df = join_skewed(df, load_cutoffs_df, "purchase_date", "left").filter(
            "until IS NULL OR changed_at >= until"
        )
    purchases = df.select(
        *PURCHASE_COLUMNS, F.col("change_id").alias(LOAD_CHANGE_ID)
    ).distinct()
    history.append(
        enrich(purchases.join(existing_ids_df, LOAD_CHANGE_ID, "left_anti"), products),
        row_counts,
    )
