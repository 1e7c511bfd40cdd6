"""Conform incoming rows to a target schema without silently altering values."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.casts import lossless_cast
from tillhouse.operators.frames import with_column_no_pushdown


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the expected schema."""


class ConformResult(NamedTuple):
    """The ``accepted`` rows in the target schema, and the ``rejected`` rows with original values and a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def conform(
    df: DataFrame,
    schema: StructType,
    *,
    by_position: bool = False,
    round_amounts: bool = False,
) -> ConformResult:
    """Split ``df`` into rows that can be cast to ``schema`` and rows that cannot.

    Columns are matched by name, or by position if ``by_position`` is set. Missing or extra columns raise
    ``SchemaMismatchError``. See ``lossless_cast`` for the casting rules.
    """
    df = _match_columns(df, schema, by_position)
    raw_struct = F.struct(*(_quoted_col(name) for name in df.columns))
    cast_df = with_column_no_pushdown(
        df, "_fitted", cast_struct_fields(raw_struct, df.schema, schema, round_amounts)
    )
    reason = cast_failure_reason(raw_struct, F.col("_fitted"), schema)
    return ConformResult(
        accepted=cast_df.filter(reason.isNull()).select("_fitted.*"),
        rejected=cast_df.filter(reason.isNotNull())
        .withColumn("reason", reason)
        .drop("_fitted"),
    )


def conform_or_fail(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name, rounding amounts to the nearest cent. An invalid cast fails the job."""
    df = _match_columns(df, schema, by_position=False)
    cast_cols = {}
    for source, target in zip(df.schema, schema):
        if source.dataType.simpleString() != target.dataType.simpleString():
            value = _quoted_col(target.name)
            cast_value = lossless_cast(
                value, source.dataType, target.dataType, round_amounts=True
            )
            cast_error = F.raise_error(
                F.concat(
                    F.lit(f"{_cast_error_message(target)}: "), value.cast("string")
                )
            )
            cast_cols[target.name] = F.coalesce(
                cast_value, F.when(value.isNotNull(), cast_error)
            )
    return df.withColumns(cast_cols) if cast_cols else df


def cast_struct_fields(
    raw_struct: Column, source: StructType, target: StructType, round_amounts: bool
) -> Column:
    """Cast each struct field to its target type. Fields that cannot be cast become null."""
    return F.struct(
        *(
            lossless_cast(
                raw_struct[name],
                source[name].dataType,
                target[name].dataType,
                round_amounts,
            ).alias(name)
            for name in target.fieldNames()
        )
    )


def cast_failure_reason(
    raw_struct: Column, cast_struct: Column, schema: StructType
) -> Column:
    """Return an error message for the first field ``cast_struct_fields`` could not cast, or null if none failed."""
    return F.coalesce(
        *(
            F.when(
                raw_struct[f.name].isNotNull() & cast_struct[f.name].isNull(),
                _cast_error_message(f),
            )
            for f in schema
        )
    )


def _cast_error_message(field: StructField) -> str:
    return f"{field.name} does not fit {field.dataType.simpleString()}"


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _match_columns(df: DataFrame, schema: StructType, by_position: bool) -> DataFrame:
    actual, expected = df.columns, schema.fieldNames()
    if by_position and len(actual) == len(expected):
        return df.toDF(*expected)
    # Match case-insensitively, since databases fold unquoted identifiers to either upper or lower case.
    if sorted(map(str.lower, actual)) != sorted(map(str.lower, expected)):
        raise SchemaMismatchError(f"Expected the columns {expected}, found {actual}")
    return (
        df
        if actual == expected
        else df.select(*(_quoted_col(name).alias(name) for name in expected))
    )
