"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup`` when ``df`` may be skewed on the join key.

    Spark broadcasts ``lookup`` if it is under the broadcast threshold. Otherwise, adaptive query execution splits a
    hot key across tasks, but only if the join has its own shuffles: it skips this when an aggregation before or
    after the join reuses their partitioning. Adding a hash of the key to the join condition prevents that reuse.

    Prefer a ``left`` join when every row has a match, so that Spark cannot choose ``df`` as the broadcast side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality. The key column appears once in the result."""
    right_key = f"right_{key}"
    joined = left.join(
        right.withColumnRenamed(key, right_key),
        F.col(key).eqNullSafe(F.col(right_key)),
        how,
    )
    return joined.withColumn(key, F.coalesce(key, right_key)).drop(right_key)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often downstream filters reference it.

    Catalyst pushes a filter through a projection by inlining the projected expression at every reference. It
    does not do so through a generator, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(value)))
