"""Rank rows within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize


def with_rank(df: DataFrame, group_col: str, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based ``rank`` within each non-null ``group_col`` value, equivalent to ``row_number`` over a window.

    Rows are range-partitioned evenly and numbered within each partition. Only the partition counts go to a single
    task, to compute offsets. The partitions are materialized first because their bounds come from random sampling.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    rows_before = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .count()
        .select(group_col, "_slice", rows_before.alias("_offset"))
    )
    return (
        partitioned.withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(group_col, "_slice").orderBy(*order_by)
            ),
        )
        .join(offsets, [group_col, "_slice"])
        .select(*df.columns, (F.col("_offset") + F.col("_place")).alias("rank"))
    )
