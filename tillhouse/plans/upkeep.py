"""Data correction and maintenance jobs for the history table.

Each job finds the affected day partitions and rewrites only those. For routine runs, pass ``since`` to skip
earlier dates. Only ``delete_day`` modifies archived partitions. An interrupted rewrite loses no data: the next
job that writes to the table completes it.
"""

import math
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.checksums import row_hash
from tillhouse.functions.dates import UNDATED, date_key
from tillhouse.functions.money import total
from tillhouse.operators.frames import join_skewed
from tillhouse.operators.products import is_missing_attributes, get_unambiguous_products
from tillhouse.operators.sales import enrich
from tillhouse.plans.marts import refresh_category_mart
from tillhouse.schemas import LOAD_CHANGE_ID, LOAD_DAY, SALE_COLUMNS
from tillhouse.session import materialize
from tillhouse.storage import DayTable, History, Warehouse
from tillhouse.storage.layout import deal_to_files, repartition_by_day

DEDUPLICATION_LOG = "log_removed_copies"
DEFAULT_FILE_BYTES = 256 * 1024 * 1024


def delete_day(warehouse: Warehouse, day: str | date) -> None:
    """Delete one date from the history. Rows with that date in another format are kept. The mart is not refreshed."""
    day_key = date_key(day)
    History(warehouse).delete_days([day_key])


def archive_before(warehouse: Warehouse, cutoff: str | date) -> None:
    """Archive the dates before ``cutoff``. The mart still includes them."""
    cutoff_key = date_key(cutoff)
    History(warehouse).archive_before(cutoff_key)
    refresh_category_mart(warehouse)


def deduplicate_history(warehouse: Warehouse, since: str | date | None = None) -> None:
    """Remove exact duplicate rows and log the number removed per date.

    This also removes duplicates that exist in the source. Use ``repair_stale`` if those must be preserved.
    """
    history = History(warehouse)
    history.recover()
    # Duplicate detection shuffles only ids and hashes. Full rows are compared only on days with duplicates.
    duplicate_stats = materialize(
        _read_since(history.live, since)
        .groupBy(LOAD_DAY, "purchase_date", "purchase_id", row_hash(SALE_COLUMNS))
        .agg(F.count("*").alias("copies"))
        .groupBy(LOAD_DAY, "purchase_date")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col("copies") - 1).alias("copies_removed"),
        )
    )
    has_duplicates = F.col("copies_removed") > 0
    day_counts = _count_rows_in_flagged_days(duplicate_stats, has_duplicates)

    def deduplicate(df: DataFrame) -> DataFrame:
        deduplicated = df.groupBy(*SALE_COLUMNS, LOAD_DAY).agg(
            F.max(LOAD_CHANGE_ID).alias(LOAD_CHANGE_ID)
        )
        return repartition_by_day(deduplicated, day_counts)

    history.rewrite_days(day_counts, deduplicate)
    removed_at = F.current_timestamp().alias("removed_at")
    warehouse.append(
        DEDUPLICATION_LOG,
        duplicate_stats.filter(has_duplicates).select(
            "purchase_date", "copies_removed", removed_at
        ),
    )
    refresh_category_mart(warehouse)


def fill_missing_attributes(
    warehouse: Warehouse, products: DataFrame, since: str | date | None = None
) -> None:
    """Backfill the name and category of late-arriving products whose catalog entries are unambiguous.

    Only rows missing both attributes are joined. Other rows in the affected partitions are copied without a shuffle.
    """
    history = History(warehouse)
    is_missing = is_missing_attributes()
    history.recover()
    incomplete_rows = _read_since(history.live, since).filter(is_missing)
    incomplete_counts = incomplete_rows.groupBy(LOAD_DAY, "product_id").agg(
        F.count("*").alias("rows")
    )
    lookup = materialize(get_unambiguous_products(products).filter(~is_missing))
    day_counts = _count_rows_in_flagged_days(
        join_skewed(incomplete_counts, lookup, "product_id", "left"), ~is_missing
    )

    def backfill(df: DataFrame) -> DataFrame:
        backfilled = enrich(
            df.filter(is_missing).drop("product_name", "product_category"), lookup
        )
        return df.filter(~is_missing).unionByName(
            repartition_by_day(backfilled, day_counts)
        )

    history.rewrite_days(day_counts, backfill)
    refresh_category_mart(warehouse)


def compact(
    table: DayTable,
    file_bytes: int = DEFAULT_FILE_BYTES,
    since: str | date | None = None,
) -> DataFrame:
    """Compact day partitions that have more files than needed for a target file size of ``file_bytes``.

    Returns the row count, revenue, and file counts before and after compaction, per ``purchase_date``.
    """
    if file_bytes <= 0:
        raise ValueError("The file size must be positive")
    table.finish_rewrite()
    stats_before = materialize(_get_file_stats(_read_since(table, since)))
    if target_files := _plan_compaction(stats_before, file_bytes):
        # Salt by file name and row index so duplicate rows also spread evenly. Undated files mix many date
        # strings and are salted by file name only, so no date string ends up in more files than before.
        salt = F.hash(
            "_metadata.file_name",
            F.when(F.col(LOAD_DAY) != UNDATED, F.col("_metadata.row_index")),
        )
        repartition = partial(
            deal_to_files,
            files=target_files,
            lot=F.col("lot"),
            tasks=sum(target_files.values()),
        )
        table.rewrite(table.stored(target_files).withColumn("lot", salt), repartition)
    return _build_compaction_report(
        stats_before, _get_file_stats(_read_since(table, since))
    )


def _read_since(table: DayTable, since: str | date | None) -> DataFrame:
    """Read rows dated on or after ``since``, plus undated rows."""
    return (
        table.stored()
        if since is None
        else table.stored().filter(F.col(LOAD_DAY) >= date_key(since))
    )


def _count_rows_in_flagged_days(counts: DataFrame, condition: Column) -> dict[str, int]:
    """Sum ``rows`` for each day on which at least one row of ``counts`` matches ``condition``."""
    day_stats = (
        counts.groupBy(LOAD_DAY).agg(F.sum("rows"), F.bool_or(condition)).collect()
    )
    return {day: row_count for day, row_count, is_flagged in day_stats if is_flagged}


def _get_file_stats(df: DataFrame) -> DataFrame:
    with_metadata = df.select("*", "_metadata.file_name", "_metadata.file_size")
    return with_metadata.groupBy(
        LOAD_DAY, "file_name", "file_size", "purchase_date"
    ).agg(F.count("*").alias("row_count"), total().alias("revenue"))


def _plan_compaction(file_stats: DataFrame, file_bytes: int) -> dict[str, int]:
    """Return the target file count for each day that currently exceeds it."""
    files = file_stats.select(LOAD_DAY, "file_name", "file_size").distinct()
    day_stats = files.groupBy(LOAD_DAY).agg(F.count("*"), F.sum("file_size")).collect()
    return {
        day: target
        for day, count, size in day_stats
        if (target := math.ceil(size / file_bytes)) < count
    }


def _build_compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    is_after = F.col("is_after")
    return (
        before.withColumn("is_after", F.lit(False))
        .unionByName(after.withColumn("is_after", F.lit(True)))
        .groupBy("purchase_date")
        .agg(
            F.sum(F.when(is_after, F.col("row_count"))).alias("row_count"),
            total(F.when(is_after, F.col("revenue"))).alias("revenue"),
            F.count_if(~is_after).alias("files_before"),
            F.count_if(is_after).alias("files_after"),
        )
    )
