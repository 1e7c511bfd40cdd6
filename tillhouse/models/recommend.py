"""Recommend products that a buyer has not purchased yet.

A product's score is its popularity within its category times the buyer's affinity for that category. Affinity is the
number of products purchased in the category, smoothed towards the shop-wide average.

To avoid cross joining buyers with the catalog, products are ranked once per *scope* (the ``shelf`` column): each
category, and the whole shop. If a buyer has purchased k products in a scope, their top n new products are among its
first k + n, so the candidate set scales with the purchases and still contains the exact top n.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.buyers import filter_attributable
from tillhouse.functions.dates import date_key
from tillhouse.operators.balance import (
    aggregate_high_cardinality,
    salted_join,
    estimate_shuffle_partitions,
)
from tillhouse.operators.products import get_current_categories, drop_null_product_ids
from tillhouse.operators.ranking import with_rank
from tillhouse.session import materialize

# Prior strength: the shop-wide average affinity counts as this many of a buyer's purchased products.
_PRIOR_PRODUCTS = 5
# Category names are lowercased, so this sentinel cannot collide with one.
_ALL_CATEGORIES = "ALL"
# Each scope's ranking is split into pages of this size. Most buyers need only the first page.
_PAGE_SIZE = 256


def recommend(
    purchases: DataFrame, products: DataFrame, as_of: str | date, top_n: int = 10
) -> DataFrame:
    """Return each buyer's ``top_n`` unpurchased products (all if fewer remain), using purchases up to ``as_of``."""
    history = drop_null_product_ids(filter_attributable(purchases)).filter(
        F.col("purchase_date") <= date_key(as_of)
    )
    category = F.coalesce(F.lower(F.trim("product_category")), F.lit(""))
    keys = ["user_id", "product_id"]
    user_products = materialize(
        aggregate_high_cardinality(history.select(keys), keys, F.count("*")).select(
            keys
        )
    )
    categorised = salted_join(
        user_products, get_current_categories(products), "product_id"
    )
    purchased = materialize(
        categorised.select("user_id", "product_id", category.alias("category"))
    )

    # Each of these few rows explodes into many, so derive the partition count from the number of candidates.
    candidate_pages = materialize(_get_candidate_pages(purchased, top_n))
    num_partitions = estimate_shuffle_partitions(
        purchases.sparkSession, candidate_pages.agg(F.sum("wanted")).first()[0] or 0
    )
    repartitioned = candidate_pages.repartition(
        num_partitions, "user_id", "shelf", "page"
    )

    # Explode pages after the join, so that Spark chooses the join strategy from the true size of both sides.
    candidates = F.inline(F.slice("listed", 1, F.col("wanted")))
    affinity = F.when(F.col("shelf") == _ALL_CATEGORIES, 0).otherwise(F.col("owned"))
    score = F.col("taste") * F.col("category_share") + _PRIOR_PRODUCTS * F.col(
        "shop_share"
    )
    scored = (
        salted_join(
            repartitioned,
            _build_popularity_pages(purchased),
            ["shelf", "page"],
            sized_by=candidate_pages,
            weight="wanted",
        )
        .select("user_id", affinity.alias("taste"), candidates)
        .select("user_id", "product_id", score.alias("score"))
    )
    # Union in purchased products with a null score, so one aggregation both excludes them and merges the scopes.
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        scored.unionByName(purchased.drop("category"), allowMissingColumns=True)
        .repartition(num_partitions, "user_id")
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
        .select(
            "user_id", F.row_number().over(rank_window).alias("place"), "product_id"
        )
        .filter(F.col("place") <= top_n)
    )


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "shelf", F.explode(F.array("category", F.lit(_ALL_CATEGORIES)))
    )


def _page_index(rank: Column) -> Column:
    return F.floor((rank - 1) / _PAGE_SIZE)


def _build_popularity_pages(purchased: DataFrame) -> DataFrame:
    """Paginate each scope's products by descending popularity, including their category and shop-wide shares."""
    popularity = materialize(
        purchased.groupBy("category", "product_id").agg(F.count("*").alias("buyers"))
    )
    per_category = popularity.groupBy("category").agg(
        F.sum("buyers").alias("category_buyers")
    )
    shares = salted_join(popularity, per_category, "category").withColumns(
        {
            "category_share": F.col("buyers") / F.col("category_buyers"),
            "shop_share": F.col("buyers") / purchased.count(),
        }
    )
    page_entry = F.struct("rank", "product_id", "category_share", "shop_share")
    return (
        with_rank(
            _explode_ranking_scopes(shares),
            "shelf",
            [F.desc("buyers"), F.asc("product_id")],
        )
        .groupBy("shelf", _page_index(F.col("rank")).alias("page"))
        .agg(F.sort_array(F.collect_list(page_entry)).alias("listed"))
    )


def _get_candidate_pages(purchased: DataFrame, top_n: int) -> DataFrame:
    """Return the pages covering ranks 1 to ``owned + top_n`` for each buyer and each scope they have purchased from.

    ``wanted`` is the number of the page's ranks that fall in that range.
    """
    user_scopes = _explode_ranking_scopes(purchased).select("user_id", "shelf")
    remaining_ranks = F.col("owned") + top_n - F.col("page") * _PAGE_SIZE
    return (
        aggregate_high_cardinality(
            user_scopes, ["user_id", "shelf"], F.count("*").alias("owned")
        )
        .withColumn(
            "page", F.explode(F.sequence(F.lit(0), _page_index(F.col("owned") + top_n)))
        )
        .withColumn("wanted", F.least(remaining_ranks, F.lit(_PAGE_SIZE)).cast("int"))
    )
