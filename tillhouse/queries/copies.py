"""Create scratch copies of source tables for jobs that modify data."""

import uuid
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.plans.merges import reset_replica
from tillhouse.schemas import HISTORY, PURCHASES
from tillhouse.session import run_in_parallel, is_single_process
from tillhouse.sources import Database, ParquetFolder
from tillhouse.storage import History, Warehouse

# The date loaded by the predefined queries.
RUN_DATE = "2020-01-01"

JDBC_URL_SETTING = "spark.tillhouse.scratchJdbcUrl"


def open_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[ParquetFolder, Warehouse]:
    """Return a source for ``data_dir`` and a new scratch warehouse seeded with copies of ``tables``."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def copy_table(table: str) -> None:
        df = ParquetFolder(spark, data_dir, declared_schemas=True).read(table)
        if table == HISTORY:
            History(warehouse).append(df)
        else:
            warehouse.append(table, df)

    run_in_parallel(spark, *(partial(copy_table, table) for table in tables))
    return source, warehouse


def open_scratch_replica(
    spark: SparkSession, data_dir: str
) -> tuple[ParquetFolder, Warehouse]:
    """Return a source for ``data_dir`` and a new scratch warehouse with a replica of the source purchases."""
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    reset_replica(warehouse, source.read(PURCHASES))
    return source, warehouse


def open_scratch_database(spark: SparkSession) -> Database:
    """Return the SQL database configured by ``JDBC_URL_SETTING``, in which queries may create tables.

    In local mode the setting is optional and defaults to the Derby database bundled with Spark. It is embedded
    in the session's JVM and is not visible to other processes.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if url:
        return Database(spark, url)
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {JDBC_URL_SETTING} to a database that all executors can reach"
        )
    # Use one partition, since parallel writers would contend for the last page of a Derby table.
    return Database(
        spark, "jdbc:derby:memory:tillhouse;create=true", {"numPartitions": "1"}
    )


def generate_table_name(prefix: str) -> str:
    """Generate a unique table name to avoid collisions with other runs in a shared database."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
