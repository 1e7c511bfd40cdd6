"""Record the timing, arguments and status of each job run in a run log table."""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import functions as F

from tillhouse.storage import Warehouse

logger = logging.getLogger(__name__)

RUN_LOG = "log_runs"


def get_result_table_name(job: str) -> str:
    """Return the name of the table that stores the results of a job's runs."""
    return f"results_{job.replace('-', '_')}"


@contextmanager
def recorded(
    warehouse: Warehouse, job: str, arguments: Mapping[str, Any]
) -> Iterator[None]:
    """Log the run as ``running`` on entry, and as ``succeeded`` or ``failed`` on exit.

    If the application is killed, the status stays ``running``, which marks the run for retry. Each run writes to
    its own partition, so concurrent jobs do not overwrite each other's entries. Only the exception type is
    stored, because error messages can contain row data and connection strings.
    """
    run_id = uuid.uuid4().hex
    started_at = datetime.now(timezone.utc)

    def log_status(status: str, error_type: str | None = None) -> None:
        entry = warehouse.spark.range(1, numPartitions=1).select(
            F.lit(started_at).alias("started_at"),
            F.when(F.lit(status != "running"), F.current_timestamp()).alias("ended_at"),
            F.lit(job).alias("job"),
            F.lit(json.dumps(arguments, default=str)).alias("arguments"),
            F.lit(status).alias("status"),
            F.lit(error_type).cast("string").alias("error"),
            F.lit(warehouse.spark.conf.get("spark.app.id")).alias("application_id"),
        )
        warehouse.create(RUN_LOG, entry.schema, partitioned_by="run_id")
        warehouse.insert(
            RUN_LOG,
            entry.withColumn("run_id", F.lit(run_id)),
            overwrite_partitions=True,
        )
        logger.info("%s on %s: %s", job, warehouse.database, status)

    log_status("running")
    try:
        yield
    except BaseException as error:
        try:
            log_status("failed", type(error).__name__)
        except Exception:
            logger.exception("The failure of %s could not be logged", job)
        raise
    log_status("succeeded")
