"""Compare tables as multisets of rows: order is ignored, duplicates count and nulls compare equal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.balance import aggregate_high_cardinality
from tillhouse.operators.conform import SchemaMismatchError


def require_same_schema(actual: DataFrame, expected: DataFrame) -> None:
    """Raise ``SchemaMismatchError`` listing any missing columns, unexpected columns and type mismatches."""
    actual_types = dict(actual.dtypes)
    expected_types = dict(expected.dtypes)
    mismatches = [
        f"{name}: expected {expected_types.get(name, 'no such column')}, found {actual_types.get(name, 'no such column')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def diff_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the tables.

    ``diff`` marks the row as missing or unexpected, and ``copies`` is the absolute difference in counts.
    """
    count_diff = F.col("_actual") - F.col("_expected")
    return (
        _count_row_occurrences(actual, expected)
        .filter(count_diff != 0)
        .select(
            *expected.columns,
            F.when(count_diff < 0, "missing").otherwise("unexpected").alias("diff"),
            F.abs(count_diff).alias("copies"),
        )
    )


def diff_summary(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one row with the actual, expected, missing and unexpected row counts, and whether the tables match."""
    count_diff = F.col("_actual") - F.col("_expected")
    metrics = {
        "row_count": F.col("_actual"),
        "expected_count": F.col("_expected"),
        "missing_rows": F.when(count_diff < 0, -count_diff),
        "unexpected_rows": F.when(count_diff > 0, count_diff),
    }
    return (
        _count_row_occurrences(actual, expected)
        .agg(
            *(
                F.coalesce(F.sum(expr), F.lit(0)).alias(name)
                for name, expr in metrics.items()
            )
        )
        .withColumn("ok", F.col("missing_rows") + F.col("unexpected_rows") == 0)
    )


def _count_row_occurrences(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in both tables.

    Uses one shuffle, sized by the combined row count. Heavily duplicated rows are partially aggregated before it.
    """
    require_same_schema(actual, expected)
    combined = actual.withColumn("_stored", F.lit(True)).unionByName(
        expected.withColumn("_stored", F.lit(False))
    )
    count_exprs = F.count_if("_stored").alias("_actual"), F.count_if(
        ~F.col("_stored")
    ).alias("_expected")
    return aggregate_high_cardinality(combined, expected.columns, *count_exprs)
