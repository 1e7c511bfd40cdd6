"""Casts that return null where a plain cast would silently change the value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
)

INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_WHOLE_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"


def lossless_cast(
    value: Column,
    source_type: DataType,
    target_type: DataType,
    round_amounts: bool = False,
) -> Column:
    """Cast ``value`` from ``source_type`` to ``target_type``, returning null if the cast would be lossy.

    Numeric strings must use plain decimal notation: no spaces, plus sign, grouping or exponent. ``2.0`` casts
    to an integer but ``2.5`` does not. An amount that exceeds the target scale is accepted only with
    ``round_amounts``, which rounds half away from zero.
    """
    if source_type == target_type:
        return value
    if isinstance(target_type, StringType) or isinstance(source_type, NullType):
        return value.cast(target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        return _parse_number(value, target_type, round_amounts)
    converted = value.try_cast(target_type)
    if round_amounts and isinstance(target_type, DecimalType):
        return converted
    return F.when(converted.try_cast(source_type) == value, converted)


def _parse_number(
    text: Column, target_type: NumericType, round_amounts: bool
) -> Column:
    if isinstance(target_type, IntegralType):
        return F.when(
            text.rlike(_WHOLE_NUMBER_PATTERN),
            F.substring_index(text, ".", 1).try_cast(target_type),
        )
    pattern = DECIMAL_PATTERN
    if isinstance(target_type, DecimalType) and not round_amounts:
        pattern = rf"\A-?[0-9]++(?:\.(?=[0-9])[0-9]{{0,{target_type.scale}}}0*+)?\z"
    return F.when(text.rlike(pattern), text.try_cast(target_type))
