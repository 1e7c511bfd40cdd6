"""Streaming jobs. Each reads a full table as a stream and stops once all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.merges import read_replica
from tillhouse.queries.copies import open_scratch_warehouse, open_scratch_replica
from tillhouse.queries.sql_parts import (
    MERGED_PURCHASES,
    INSERTS,
    PURCHASE_RECORDS,
    REVENUE,
    category_mart_sql,
    enriched_purchases_sql,
    valid_date_sql,
)
from tillhouse.schemas import CATEGORY_MART, PURCHASE_CHANGES, PURCHASES, PURCHASES_CSV
from tillhouse.session import new_scratch_path
from tillhouse.storage import History
from tillhouse.streaming.category_mart import start_category_mart
from tillhouse.streaming.csv_ingest import build_file_report, start_csv_ingest
from tillhouse.streaming.feeds import read_text_stream, read_table_stream
from tillhouse.streaming.history import start_history
from tillhouse.streaming.hourly import HOURLY_REVENUE_TABLE, start_hourly_revenue
from tillhouse.streaming.replica import start_replica


def _new_checkpoint(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")


def stream_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inserts from the change feed into the sales history and return it."""
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    start_history(
        read_table_stream(source, PURCHASE_CHANGES),
        source,
        warehouse,
        _new_checkpoint(spark),
    ).awaitTermination()
    return History(warehouse).read()


STREAMED_HISTORY_SQL = (
    f"SELECT * FROM {enriched_purchases_sql(INSERTS)} WHERE {valid_date_sql()}"
)


def stream_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all purchases into the category mart and return it."""
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    start_category_mart(
        read_table_stream(source, PURCHASES), source, warehouse, _new_checkpoint(spark)
    ).awaitTermination()
    return warehouse.read(CATEGORY_MART)


STREAMED_MART_SQL = category_mart_sql(
    f"(FROM {enriched_purchases_sql()} WHERE {valid_date_sql()})"
)


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change feed, merge it into the purchase replica and return the replica."""
    source, warehouse = open_scratch_replica(spark, data_dir)
    start_replica(
        read_table_stream(source, PURCHASE_CHANGES), warehouse, _new_checkpoint(spark)
    ).awaitTermination()
    return read_replica(warehouse)


STREAMED_REPLICA_SQL = f"SELECT * FROM {MERGED_PURCHASES}"


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate change feed inserts into purchase count, revenue and backdated count per UTC hour."""
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    start_hourly_revenue(
        read_table_stream(source, PURCHASE_CHANGES), warehouse, _new_checkpoint(spark)
    ).awaitTermination()
    return warehouse.read(HOURLY_REVENUE_TABLE)


HOURLY_REVENUE_SQL = f"""
SELECT hour_start, count(*) AS purchase_count, {REVENUE} AS revenue,
       count(*) FILTER ({valid_date_sql()} AND purchase_date < strftime(hour_start, '%Y-%m-%d')) AS backdated_count
FROM (SELECT *, date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS hour_start FROM {INSERTS})
GROUP BY hour_start
"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all purchase CSV exports from a landing directory and return the per-file load report."""
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    source.read(PURCHASES_CSV).select("file_name", "csv_text").write.partitionBy(
        "file_name"
    ).text(landing_dir)
    start_csv_ingest(
        read_text_stream(spark, landing_dir, in_parts=True),
        warehouse,
        _new_checkpoint(spark),
    ).awaitTermination()
    return build_file_report(warehouse)


FILE_REPORT_SQL = f"""
SELECT file_name, count(*) FILTER (loaded) AS loaded_rows,
       count(*) FILTER (NOT loaded AND NOT skipped) AS rejected_rows, count(*) FILTER (skipped) AS skipped_lines,
       (sum(total_revenue) FILTER (loaded))::DECIMAL(28,2) AS revenue
FROM {PURCHASE_RECORDS} GROUP BY file_name
"""
