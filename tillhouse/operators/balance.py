"""Joins and aggregations that bound the number of rows per task, regardless of input size or skew.

Adaptive query execution (AQE) only coalesces the session's shuffle partitions, and splits a skewed join partition
only above hundreds of compressed megabytes, which expand to gigabytes once sorted. These operators therefore count
the rows first. The counts only affect partitioning: the results match those of a plain join or aggregation.
"""

import math
from collections.abc import Sequence
from itertools import chain
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import join_skewed
from tillhouse.session import get_shuffle_partitions

TASK_ROWS = 500_000
# Each salt of a hot key gets about TASK_ROWS / _SALTS_PER_TASK rows, as several salts may hash to the same task.
_SALTS_PER_TASK = 8
# Only the hottest keys are salted. Any key past this limit holds under 0.1% of the rows and is joined normally.
_MAX_HOT_KEYS = 1_000
_NUM_BUCKETS = 4_096


def estimate_shuffle_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of shuffle partitions for ``row_count`` rows, with the session setting as the minimum."""
    return max(get_shuffle_partitions(spark), math.ceil(row_count / TASK_ROWS))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    sized_by: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Left equi-join ``df`` to ``lookup``, salting hot keys and replicating their ``lookup`` rows for each salt.

    ``sized_by`` is a cheaper DataFrame with the same join keys as ``df``, and is counted instead if given. If later
    steps expand each row into several, ``weight`` names the column that holds the fan-out factor.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # A stream cannot be counted, and equal values of different types hash differently.
    if df.isStreaming or df.select(keys).dtypes != lookup.select(keys).dtypes:
        return df.join(lookup, keys, "left")
    sizing_df = df if sized_by is None else sized_by
    size_expr = (F.sum(weight) if weight else F.count("*")).alias("load")
    rows_per_salt = TASK_ROWS // _SALTS_PER_TASK
    total_rows, is_skewed = _detect_skew(sizing_df, keys, size_expr, rows_per_salt)
    if total_rows <= TASK_ROWS:
        return join_skewed(df, lookup, keys, "left")

    key_hash, num_salts = F.xxhash64(*keys), F.lit(1)
    if is_skewed is not None:
        hot_keys = (
            sizing_df.filter(is_skewed)
            .groupBy(key_hash)
            .agg(size_expr)
            .filter(F.col("load") > rows_per_salt)
        )
        if salt_counts := {
            key: math.ceil(size / rows_per_salt)
            for key, size in hot_keys.sort(F.desc("load")).take(_MAX_HOT_KEYS)
        }:
            num_salts = F.when(
                key_hash.isin(list(salt_counts)),
                F.create_map(*map(F.lit, chain(*salt_counts.items())))[key_hash],
            ).otherwise(1)

    # The salt does not depend on row order, so a retried task sends each row to the same partition.
    hashable_cols = (
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salted_df = df.withColumn(
        "_lane", F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_salts)
    )
    # Spark shuffles ``df`` to match the lookup's partitioning, or skips the shuffle if it can broadcast the lookup.
    salted_lookup = lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_lookup = salted_lookup.repartition(
        estimate_shuffle_partitions(df.sparkSession, total_rows), *keys, "_lane"
    )
    return salted_df.join(salted_lookup, [*keys, "_lane"], "left").drop("_lane")


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(*aggregates)`` when there may be nearly as many groups as rows.

    Partial aggregation barely reduces such data, so it is first repartitioned according to its row count. Skewed
    groups are still partially aggregated before the shuffle.
    """
    total_rows, is_skewed = _detect_skew(df, keys, F.count("*"), TASK_ROWS)
    if total_rows <= TASK_ROWS:
        return df.groupBy(*keys).agg(*aggregates)

    def repartition_and_agg(subset: DataFrame) -> DataFrame:
        return (
            subset.repartition(
                estimate_shuffle_partitions(df.sparkSession, total_rows), *keys
            )
            .groupBy(*keys)
            .agg(*aggregates)
        )

    if is_skewed is None:
        return repartition_and_agg(df)
    return repartition_and_agg(df.filter(~is_skewed)).unionByName(
        df.filter(is_skewed).groupBy(*keys).agg(*aggregates)
    )


def _detect_skew(
    df: DataFrame, keys: Sequence[str], size_expr: Column, threshold: int
) -> tuple[int, Column | None]:
    """Return the total size and a predicate matching rows in skewed hash buckets (``None`` if there are none).

    A bucket is skewed if its size exceeds the median by more than ``threshold``. Using a fixed number of buckets
    keeps memory usage independent of key cardinality.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).agg(size_expr).collect())
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(_NUM_BUCKETS)
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > median_size + threshold
    ]
    return sum(bucket_sizes.values()), (
        bucket.isin(skewed_buckets) if skewed_buckets else None
    )
