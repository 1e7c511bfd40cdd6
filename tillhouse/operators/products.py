"""Deduplicate a product catalog that may contain duplicate or conflicting rows for a product id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import PRODUCT_COLUMNS


def drop_null_product_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``product_id``."""
    return df.filter(F.col("product_id").isNotNull())


def get_distinct_product_ids(products: DataFrame) -> DataFrame:
    """Return the distinct non-null product ids."""
    return drop_null_product_ids(products).select("product_id").distinct()


def get_current_categories(products: DataFrame) -> DataFrame:
    """Return the minimum non-null ``product_category`` for each product id, or null if it has none."""
    return (
        drop_null_product_ids(products)
        .groupBy("product_id")
        .agg(F.min("product_category").alias("product_category"))
    )


def is_missing_attributes() -> Column:
    """Return a predicate matching rows whose name and category are both null, such as sales of unknown products."""
    return F.col("product_name").isNull() & F.col("product_category").isNull()


def get_unambiguous_products(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the name and category per product id and ``group_cols``, excluding groups with conflicting values."""
    attributes = F.struct("product_name", "product_category")
    return (
        drop_null_product_ids(df)
        .groupBy("product_id", *group_cols)
        .agg(F.min(attributes).alias("lowest"), F.max(attributes).alias("highest"))
        .filter("lowest = highest")
        .select("product_id", *group_cols, "lowest.*")
    )


def attribute_sort_key() -> Column:
    """Return a struct that sorts by category, then by name, with nulls last."""
    return F.struct(
        F.col("product_category").isNull().alias("no_category"),
        "product_category",
        F.col("product_name").isNull().alias("no_name"),
        "product_name",
    )


def merge_catalog(dimension: DataFrame, products: DataFrame) -> DataFrame:
    """Upsert the current ``products`` into ``dimension``, returning one row per product id.

    Ids that are no longer in the catalog are retained with ``is_listed`` set to false.
    """
    existing = dimension.select(*PRODUCT_COLUMNS, F.lit(True).alias("retired"))
    incoming = products.select(*PRODUCT_COLUMNS, F.lit(False).alias("retired"))
    return (
        drop_null_product_ids(existing.unionByName(incoming))
        .groupBy("product_id")
        .agg(
            F.min(F.struct("retired", attribute_sort_key().alias("attributes"))).alias(
                "best"
            )
        )
        .select(
            "product_id",
            "best.attributes.product_name",
            "best.attributes.product_category",
            (~F.col("best.retired")).alias("is_listed"),
        )
    )
