"""Sample the source data for testing and development."""

from pyspark.sql import functions as F

from tillhouse.operators.products import get_distinct_product_ids
from tillhouse.schemas import PRODUCTS, PURCHASES
from tillhouse.sources.stores import Source, read_products, read_purchases
from tillhouse.storage import Warehouse

_HASH_BITS = 53


def sample_source(
    source: Source, target: Warehouse, fraction: float = 0.05, seed: int = 0
) -> None:
    """Write all purchases for a ``fraction`` of the buyers, and the catalog rows for the products they bought.

    Buyers are selected by hashing their id with the seed, so the sample is independent of row order and
    partitioning, buyers stay in it as the source grows, and a larger fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The fraction must be between 0 and 1")
    user_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "user_id"), 64 - _HASH_BITS
    )
    is_sampled = F.col("user_id").isNotNull() & (
        user_hash < int(fraction * 2**_HASH_BITS)
    )
    target.replace(PURCHASES, read_purchases(source).filter(is_sampled))
    purchased_product_ids = get_distinct_product_ids(target.read(PURCHASES))
    target.replace(
        PRODUCTS,
        read_products(source).join(purchased_product_ids, "product_id", "left_semi"),
    )
