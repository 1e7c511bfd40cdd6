"""Row hashes and checksums for comparing large tables without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> Column:
    """Return a null-aware 64-bit row hash. Spark's built-in hash skips nulls, so (1, null) and (null, 1) collide."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the exact sum of the row hashes.

    The checksum is order-independent, sensitive to duplicates and additive across partitions. Two different
    multisets of rows collide with probability 1 in 2^64.
    """
    return F.sum(row_hash(columns).cast("decimal(19,0)"))
