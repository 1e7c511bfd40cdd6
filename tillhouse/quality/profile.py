"""Column profiling for any table with a flat schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all


def profile(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, and min and max as strings.

    Each column is aggregated separately. Columnar files are still read only once in total, and rows are not
    expanded once per column, as they would be with multiple distinct counts in a single aggregation.
    """
    return union_all(_profile_column(df, column_name) for column_name in df.columns)


def _profile_column(df: DataFrame, column_name: str) -> DataFrame:
    value, frequency = F.col("value"), F.col("copies")
    return (
        df.groupBy(F.col(column_name).alias("value"))
        .agg(F.count("*").alias("copies"))
        .agg(
            F.lit(column_name).alias("column_name"),
            F.coalesce(F.sum(frequency), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(value.isNull(), frequency)), F.lit(0)).alias(
                "null_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(value).cast("string").alias("min_text"),
            F.max(value).cast("string").alias("max_text"),
        )
    )
