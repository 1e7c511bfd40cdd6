"""Ingest each purchase CSV file exactly once as it arrives."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import total
from tillhouse.operators.conform import conform_or_fail
from tillhouse.schemas import LOAD_BATCH, LOAD_DAY, PURCHASE_SCHEMA, PURCHASES
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_lines import (
    LOADED,
    REJECTED,
    SKIPPED,
    get_loaded_records,
    parse_lines,
    get_rejected_lines,
)
from tillhouse.storage import DayTable, Warehouse
from tillhouse.storage.layout import rows_per_day, repartition_by_day
from tillhouse.streaming.feeds import start_foreach_batch

REJECTED_LINES_TABLE = "quarantine_ingested_lines"
INGESTED_FILES_TABLE = "log_ingested_files"

_STATUS_BY_COUNT_COLUMN = {
    "loaded_rows": LOADED,
    "rejected_rows": REJECTED,
    "skipped_lines": SKIPPED,
}
_MAX_LOG_FILES = 200


def start_csv_ingest(
    lines: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Run ``ingest_batch`` on each micro-batch from ``read_text_stream``.

    The purchases table is partitioned by day so that a daily run reads only its own partition. An existing table
    without that layout is migrated once, preserving its rows.
    """
    warehouse.recover_partitions(_get_purchases_table(warehouse).name)
    for table, df in _build_log_entries(parse_lines(lines, PURCHASE_SCHEMA)).items():
        warehouse.create(table, df.withColumn(LOAD_BATCH, F.lit("")).schema)
    return start_foreach_batch(
        lines, partial(ingest_batch, warehouse=warehouse), checkpoint, every
    )


def ingest_batch(lines: DataFrame, batch_key: str, warehouse: Warehouse) -> None:
    """Append a batch's valid records to the purchases table, quarantine rejected lines and log the ingested files.

    Every row is tagged with the batch key, so a replay overwrites any rows written by the previous attempt.
    """
    parsed_df = parse_lines(lines, PURCHASE_SCHEMA).persist()
    try:
        run_in_parallel(
            warehouse.spark,
            partial(
                _write_purchases_batch,
                _get_purchases_table(warehouse),
                get_loaded_records(parsed_df),
                batch_key,
            ),
            *(
                partial(_write_log_batch, warehouse, table, df, batch_key)
                for table, df in _build_log_entries(parsed_df).items()
            ),
        )
    finally:
        parsed_df.unpersist()


def build_file_report(warehouse: Warehouse) -> DataFrame:
    """Return the loaded, rejected and skipped line counts and the loaded revenue for each ingested file."""
    counts = (F.sum(name).alias(name) for name in _STATUS_BY_COUNT_COLUMN)
    return (
        warehouse.read(INGESTED_FILES_TABLE)
        .groupBy("file_name")
        .agg(*counts, total("revenue").alias("revenue"))
    )


def _get_purchases_table(warehouse: Warehouse) -> DayTable:
    warehouse.create(PURCHASES, PURCHASE_SCHEMA)
    if not warehouse.is_stored_by_day(PURCHASES):
        df = conform_or_fail(
            warehouse.read(PURCHASES).drop(LOAD_BATCH), PURCHASE_SCHEMA
        )
        migrated_df = df.withColumn(LOAD_BATCH, F.lit(None).cast("string"))
        warehouse.replace(
            PURCHASES,
            repartition_by_day(migrated_df, rows_per_day(df)),
            partitioned_by=LOAD_DAY,
        )
    return DayTable.existing(warehouse, PURCHASES)


def _write_purchases_batch(table: DayTable, records: DataFrame, batch_key: str) -> None:
    table.finish_rewrite()
    batch_df = records.withColumn(LOAD_BATCH, F.lit(batch_key))
    row_counts = rows_per_day(records)
    existing_df = table.stored(row_counts)
    is_current_batch = F.col(LOAD_BATCH).eqNullSafe(batch_key)
    if existing_df.filter(is_current_batch).isEmpty():
        table.append(batch_df, row_counts)
    else:
        table.rewrite(
            existing_df.filter(~is_current_batch).unionByName(
                repartition_by_day(batch_df, row_counts)
            )
        )


def _write_log_batch(
    warehouse: Warehouse, table: str, entries: DataFrame, batch_key: str
) -> None:
    """Append a batch's entries to a log table.

    Logs are small relative to the purchases table, so they are fully rewritten on replay or to compact small files.
    """
    if entries.isEmpty():
        return
    batch_df = entries.withColumn(LOAD_BATCH, F.lit(batch_key))
    existing_df = warehouse.stored(table)
    is_current_batch = F.col(LOAD_BATCH) == batch_key
    if (
        len(existing_df.inputFiles()) < _MAX_LOG_FILES
        and existing_df.filter(is_current_batch).isEmpty()
    ):
        warehouse.insert(table, batch_df.hint("rebalance"))
    else:
        warehouse.replace(
            table,
            existing_df.filter(~is_current_batch)
            .unionByName(batch_df)
            .hint("rebalance"),
        )


def _build_log_entries(parsed_df: DataFrame) -> dict[str, DataFrame]:
    status = F.col("status")
    file_stats_df = parsed_df.groupBy("file_name").agg(
        *(
            F.count_if(status == value).alias(name)
            for name, value in _STATUS_BY_COUNT_COLUMN.items()
        ),
        total(F.when(status == LOADED, F.col("record.total_revenue"))).alias("revenue"),
    )
    return {
        REJECTED_LINES_TABLE: get_rejected_lines(parsed_df),
        INGESTED_FILES_TABLE: file_stats_df,
    }
