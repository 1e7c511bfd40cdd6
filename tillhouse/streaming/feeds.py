"""Read landing directories as streams, and run a function on each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.sources import ParquetFolder
from tillhouse.sources.csv_lines import text_scan_to_lines

# By default Spark ignores files a week older than the newest one, which could skip a late copy with a preserved mtime.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_table_stream(source: ParquetFolder, table: str) -> DataFrame:
    """Stream a source table's existing and new files using its declared schema."""
    # File streams accept only directories and globs. The braces make this a glob, which can also match a single file.
    return read_parquet_stream(
        source.spark, f"{source.path}/{{{table}.parquet}}", TABLE_SCHEMAS[table]
    )


def read_text_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Stream the lines of text files arriving in ``path`` as ``file_name`` and ``csv_text`` columns.

    With ``in_parts``, each file arrives as a ``file_name=<name>`` directory of part files, which is how a cluster
    writes output that is too large for one task.
    """
    reader = _create_stream_reader(spark, files_per_batch)
    if not in_parts:
        return text_scan_to_lines(reader.text(path))
    return (
        reader.schema("csv_text string, file_name string")
        .text(path, lineSep="\n")
        .fillna("", "file_name")
    )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch and its batch key.

    The key is stable across replays and unique to the batch, even across checkpoints.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it processes all
    available data and terminates, which suits scheduled jobs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}_{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
