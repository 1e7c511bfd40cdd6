"""Spark session utilities: shared scratch space, lineage truncation and concurrent actions."""

import functools
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors.

    Paths are grouped under ``spark.checkpoint.dir`` in one directory per application, which can be cleaned up
    after the application ends. The setting is optional only in local mode.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _get_local_scratch_root()
    return f"{root.rstrip('/')}/tillhouse-{spark.conf.get('spark.app.id')}/{label}-{uuid.uuid4().hex}"


@functools.cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared scratch space and return a scan of the result.

    The result is unaffected by executor loss or later changes to its inputs. Its size is also known, so Spark
    chooses join strategies from the actual size instead of an estimate.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "rows")
    df.write.parquet(scratch_dir)
    materialized_df = spark.read.schema(df.schema).parquet(scratch_dir)
    _folders[materialized_df] = scratch_dir
    return materialized_df


def ensure_materialised(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if needed, so that repeated reads are cheap and consistent.

    A path-based Parquet scan with untransformed columns is returned as is, since Spark caches its file listing.
    Anything else is materialized: catalog and database tables can change, and queries would be recomputed.
    """
    return df if _is_parquet_scan(df) else materialize(df)


def _is_parquet_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    scan = plan.child() if plan.nodeName() == "Project" else plan
    if scan.nodeName() != "LogicalRelation" or scan.catalogTable().isDefined():
        return False
    return scan.relation().toString() == "parquet" and plan.outputSet().subsetOf(
        scan.outputSet()
    )


def supersede(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration, then delete any directory that ``materialize`` created for ``previous_df``."""
    materialized_df = materialize(next_df)
    if scratch_dir := _folders.pop(previous_df, None):
        spark = previous_df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return materialized_df


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first error, if any."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
