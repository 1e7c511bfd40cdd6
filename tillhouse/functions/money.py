"""Exact monetary sums that keep the same data type across repeated rollups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import TOTAL_TYPE


def total(amount: Column | str = "total_revenue") -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str = "total_revenue") -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return amount_or_zero(F.sum(amount))


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)
