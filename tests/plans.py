"""Helpers for inspecting Spark query plans."""

import io
from collections import Counter
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final plan chosen by adaptive query execution (AQE)."""
    df.toArrow()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    partition_ids = df.withColumn("_task", F.spark_partition_id()).toArrow()["_task"]
    return max(Counter(partition_ids.to_pylist()).values())
