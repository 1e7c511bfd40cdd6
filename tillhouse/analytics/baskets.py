"""Market basket analysis. A *basket* is the set of products purchased by one buyer on one date.

Generating all pairs in a basket is quadratic, and a wholesale buyer's basket can contain most of the catalog.
These optimizations reduce that cost while keeping the results exact:

* Only small baskets are expanded into edges. For large baskets, scores propagate from products to baskets and
  back. Both paths are linear in the number of purchases.
* Pair generation skips each product's *largest* basket, whose contribution is looked up afterwards.
* Identical baskets, such as recurring orders, are deduplicated before pair generation.
* Products that appear in the same baskets have the same partner count, so it is computed once per group.
* The remaining self-join is split into tiles, so no single task processes an entire large basket.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.buyers import filter_attributable
from tillhouse.functions.dates import as_date
from tillhouse.operators.balance import (
    aggregate_high_cardinality,
    estimate_shuffle_partitions,
)
from tillhouse.operators.frames import join_skewed
from tillhouse.operators.products import drop_null_product_ids
from tillhouse.session import (
    run_in_parallel,
    materialize,
    get_shuffle_partitions,
    supersede,
)

# Size comes first so that a struct of these columns sorts baskets by ascending size.
_BASKET_KEYS = ["size", "user_id", "day"]
# Baskets with up to this many products can be processed by one task. Larger ones are split into tiles.
_SMALL_BASKET_SIZE = 256
_TILES_PER_TASK = 8
# Up to this size, building a basket's edges once shuffles less than propagating scores through it every iteration.
_MAX_LINKED_BASKET_SIZE = 32
# Tasks stream edges without buffering them, and fewer tasks mean fewer partial sums to shuffle per iteration.
_LINKS_PER_TASK = 16_000_000
# Products in more baskets than this rarely have identical basket sets, so their baskets are not collected.
_MAX_BASKETS_FOR_PRODUCT_DEDUP = 256


def find_copurchase_pairs(purchases: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    If a pair shares two baskets, the smaller one cannot be either product's largest. Excluding each product's
    largest basket therefore still finds every such pair and misses at most one shared basket: the smaller of the
    two products' largest. This is the prefix filter of set-similarity joins (Chaudhuri et al., ICDE 2006).

    Identical baskets are deduplicated and weighted by their count, and are never treated as a product's largest.
    """
    if min_baskets < 2:
        raise ValueError("A pair must share at least two baskets")
    items = _deduplicate_baskets(_basket_items(purchases))
    baskets_by_size = items.groupBy("size").agg(
        F.expr("sum(weight) DIV size").alias("baskets")
    )
    largest_basket = F.max(F.when(F.col("weight") == 1, F.struct(*_BASKET_KEYS))).alias(
        "largest"
    )
    basket_count, product_stats = run_in_parallel(
        items.sparkSession,
        lambda: baskets_by_size.agg(F.sum("baskets")).first()[0],
        lambda: materialize(
            items.groupBy("product_id").agg(
                F.sum("weight").alias("baskets"), largest_basket
            )
        ),
    )
    frequent_products = product_stats.filter(F.col("baskets") >= min_baskets)
    prefix_items = materialize(
        join_skewed(items.filter("size > 1"), frequent_products, "product_id")
        .filter((F.col("weight") > 1) | (F.struct(*_BASKET_KEYS) < F.col("largest")))
        .select(*_BASKET_KEYS, "product_id", "weight")
    )

    left_items = prefix_items.withColumnRenamed("product_id", "product_a")
    right_items = prefix_items.withColumnRenamed("product_id", "product_b").drop(
        "weight"
    )
    pairs = (
        _tiled_basket_join(left_items, "product_a", right_items, "product_b")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.sum("weight").alias("paired"))
        .filter(F.col("paired") >= min_baskets - 1)
    )
    for side in "ab":
        side_stats = frequent_products.toDF(
            f"product_{side}", f"baskets_{side}", f"largest_{side}"
        )
        pairs = join_skewed(pairs, side_stats, f"product_{side}", "left")

    skipped_basket = F.least("largest_a", "largest_b")
    lookup_product = F.when(
        skipped_basket == F.col("largest_a"), F.col("product_b")
    ).otherwise(F.col("product_a"))
    candidates = pairs.withColumns(
        {
            "user_id": skipped_basket["user_id"],
            "day": skipped_basket["day"],
            "product_id": lookup_product,
        }
    )
    pair_baskets = F.col("paired") + F.col("size").isNotNull().cast("int")
    expected_baskets = (
        F.col("baskets_a").cast("double") * F.col("baskets_b") / basket_count
    )
    return (
        join_skewed(candidates, items, ["user_id", "day", "product_id"], "left")
        .select(
            "product_a",
            "product_b",
            pair_baskets.alias("pair_baskets"),
            "baskets_a",
            "baskets_b",
        )
        .filter(F.col("pair_baskets") >= min_baskets)
        .withColumn("lift", F.col("pair_baskets") / expected_baskets)
    )


def copurchase_scores(
    purchases: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank and degree (``partners``), weighting edges by shared basket count."""
    spark = purchases.sparkSession
    items = _basket_items(purchases).filter("size > 1")
    expands_to_edges = F.col("size") <= _MAX_LINKED_BASKET_SIZE
    edges_per_item = F.col("size") - 1
    product_stats, large_baskets, edge_count = run_in_parallel(
        spark,
        lambda: materialize(
            items.groupBy("product_id").agg(
                F.count("*").alias("baskets"), _link_weight()
            )
        ),
        lambda: materialize(items.filter(~expands_to_edges)),
        lambda: items.filter(expands_to_edges).agg(F.sum(edges_per_item)).first()[0]
        or 0,
    )
    # Partition the edges by product once, so each iteration shuffles the scores and not the edges.
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(edge_count / _LINKS_PER_TASK)
    )
    edges = (
        _build_edges(items.filter(expands_to_edges))
        .repartition(num_partitions, "product_id")
        .persist()
    )
    try:
        partner_counts = materialize(
            _count_partners(items, large_baskets, edges, product_stats)
        )
        return partner_counts.join(
            _page_rank(large_baskets, edges, product_stats, iterations, damping),
            "product_id",
        )
    finally:
        edges.unpersist()


def _build_edges(items: DataFrame) -> DataFrame:
    """Build an edge from each ``product_id`` to each ``partner``, with their shared basket count as ``weight``."""
    baskets = materialize(
        items.repartition(
            estimate_shuffle_partitions(items.sparkSession, items.count()),
            "user_id",
            "day",
        )
        .groupBy("user_id", "day")
        .agg(F.collect_list("product_id").alias("products"))
        .select("products")
    )
    pairs = (
        baskets.withColumn("a", F.explode("products"))
        .select("a", F.explode("products").alias("b"))
        .filter("a < b")
    )
    return aggregate_high_cardinality(
        pairs, ["a", "b"], F.count("*").alias("weight")
    ).selectExpr("stack(2, a, b, b, a) AS (product_id, partner)", "weight")


def _page_rank(
    large_baskets: DataFrame,
    edges: DataFrame,
    product_stats: DataFrame,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Propagate PageRank scores along ``edges``, and through ``large_baskets`` without expanding them into edges."""
    uniform_score = 1 / max(product_stats.count(), 1)
    has_large_baskets = not large_baskets.isEmpty()
    new_score = (1 - damping) * uniform_score + damping * F.sum("received")
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges.count() / _LINKS_PER_TASK),
    )

    scores = product_stats.withColumn("score", F.lit(uniform_score))
    for _ in range(iterations):
        # A product contributes the same amount to every other product in each of its baskets.
        contributions = scores.selectExpr("product_id", "score / link_weight AS offer")
        messages = (
            edges.join(contributions.hint("shuffle_hash"), "product_id")
            .selectExpr("partner AS product_id", "weight * offer AS received")
            .coalesce(num_partitions)
        )
        if has_large_baskets:
            messages = messages.union(
                _with_basket_contributions(large_baskets, contributions).selectExpr(
                    "product_id", "pool - offer"
                )
            )
        # Union in each product's link weight as a separate row to avoid a join.
        per_product = messages.unionByName(
            product_stats.drop("baskets"), allowMissingColumns=True
        ).groupBy("product_id")
        scores = supersede(
            scores,
            per_product.agg(
                F.max("link_weight").alias("link_weight"), new_score.alias("score")
            ),
        )
    return scores.select("product_id", "score")


def _with_basket_contributions(items: DataFrame, contributions: DataFrame) -> DataFrame:
    """Add each item's contribution (``offer``) and its basket's total (``pool``), spreading baskets across tasks."""
    item_contributions = join_skewed(items, contributions, "product_id", "left")
    basket_totals = item_contributions.groupBy("user_id", "day").agg(
        F.sum("offer").alias("pool")
    )
    return join_skewed(item_contributions, basket_totals, ["user_id", "day"], "left")


def _basket_items(purchases: DataFrame) -> DataFrame:
    """Return one row per basket and product, with the basket's ``size``."""
    items = (
        drop_null_product_ids(filter_attributable(purchases))
        .select("user_id", as_date().alias("day"), "product_id")
        .distinct()
    )
    sizes = items.groupBy("user_id", "day").agg(F.count("*").alias("size"))
    return materialize(join_skewed(items, sizes, ["user_id", "day"], "left"))


def _deduplicate_baskets(items: DataFrame) -> DataFrame:
    """Keep the items of the first basket in each group of identical baskets, with the group size as ``weight``.

    Candidate duplicates are grouped by a hash of their products, then verified item by item against the first.
    """
    basket_key = F.struct("user_id", "day")
    basket_hashes = (
        items.groupBy(*_BASKET_KEYS)
        .agg(F.bit_xor(F.xxhash64("product_id")).alias("hash"))
        .filter("size > 1")
    )
    hash_groups = basket_hashes.groupBy("size", "hash").agg(
        F.min(basket_key).alias("first"), F.count("*").alias("alike")
    )
    candidates = join_skewed(
        basket_hashes, hash_groups.filter("alike > 1"), ["size", "hash"]
    ).filter(basket_key != F.col("first"))
    item_lookup = items.select(basket_key.alias("first"), "product_id")
    duplicates = materialize(
        join_skewed(
            join_skewed(items, candidates, _BASKET_KEYS),
            item_lookup,
            ["first", "product_id"],
            "left_semi",
        )
        .groupBy(*_BASKET_KEYS, "first")
        .count()
        .filter("count = size")
    )
    weights = duplicates.groupBy("first.user_id", "first.day").agg(
        (F.count("*") + 1).alias("weight")
    )
    deduplicated = join_skewed(items, duplicates, _BASKET_KEYS, "left_anti")
    return materialize(
        join_skewed(deduplicated, weights, ["user_id", "day"], "left").fillna(
            {"weight": 1}
        )
    )


def _link_weight() -> Column:
    return F.sum(F.col("size") - 1).alias("link_weight")


def _exclude_largest_basket(items: DataFrame, product_stats: DataFrame) -> DataFrame:
    return join_skewed(items.filter("size > 1"), product_stats, "product_id").filter(
        F.struct(*_BASKET_KEYS) < F.col("largest")
    )


def _tiled_basket_join(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Join two DataFrames on the basket key, salting large baskets into a grid of tiles.

    Each row is replicated along one axis of the grid, so the grid is capped at a few tiles per task.
    """
    max_tiles_per_axis = math.isqrt(
        _TILES_PER_TASK * get_shuffle_partitions(left.sparkSession)
    )
    tiles_per_axis = F.least(
        F.ceil(F.col("size") / _SMALL_BASKET_SIZE), F.lit(max_tiles_per_axis)
    )
    tile_indices = F.explode(F.sequence(F.lit(0), tiles_per_axis - 1))
    left = left.withColumn(
        "tile_x", F.pmod(F.xxhash64(left_key), tiles_per_axis)
    ).withColumn("tile_y", tile_indices)
    right = right.withColumn(
        "tile_y", F.pmod(F.xxhash64(right_key), tiles_per_axis)
    ).withColumn("tile_x", tile_indices)
    # Force a sort-merge join: Spark's size estimate ignores the replication above, so a broadcast is unsafe.
    return left.join(right.hint("merge"), [*_BASKET_KEYS, "tile_x", "tile_y"])


def _count_partners(
    items: DataFrame,
    large_baskets: DataFrame,
    edges: DataFrame,
    product_stats: DataFrame,
) -> DataFrame:
    """Count each product's distinct ``partners``. For products not in ``large_baskets``, this is the edge count."""
    edge_counts = materialize(
        edges.groupBy("product_id").agg(F.count("*").alias("partners"))
    )
    if large_baskets.isEmpty():
        return edge_counts
    largest_per_product = large_baskets.groupBy("product_id").agg(
        F.max(F.struct(*_BASKET_KEYS)).alias("largest")
    )
    full_counts = _count_partners_with_bitmaps(
        items,
        large_baskets,
        edges,
        materialize(product_stats.join(largest_per_product, "product_id")),
    )
    return (
        edge_counts.unionByName(full_counts)
        .groupBy("product_id")
        .agg(F.max("partners").alias("partners"))
    )


def _to_bitmap_columns(id_col: str) -> list[Column]:
    return [
        F.shiftright(id_col, 6).alias("word"),
        F.expr(f"shiftleft(1L, int({id_col} & 63))").alias("bits"),
    ]


def _count_partners_with_bitmaps(
    items: DataFrame,
    large_baskets: DataFrame,
    edges: DataFrame,
    product_stats: DataFrame,
) -> DataFrame:
    """Count the partners in each product's largest basket, plus any additional ones from its edges and other baskets.

    Baskets are encoded as bitmaps with 64 product ids per word, so their union is a bitwise OR.
    """
    bitmaps = (
        large_baskets.select(*_BASKET_KEYS, *_to_bitmap_columns("product_id"))
        .groupBy(*_BASKET_KEYS, "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    canonical_mapping = materialize(_with_canonical_product(items, product_stats))
    canonical_products = canonical_mapping.filter("product_id = twin").drop("twin")
    canonical_edges = edges.join(canonical_products.hint("shuffle_hash"), "product_id")
    other_bitmaps = (
        _tiled_basket_join(
            _exclude_largest_basket(large_baskets, canonical_products),
            "product_id",
            bitmaps,
            "word",
        )
        .select("product_id", "largest", "word", "bits")
        .union(
            canonical_edges.select(
                "product_id", "largest", *_to_bitmap_columns("partner")
            )
        )
        .groupBy("product_id", "largest.user_id", "largest.day", "word")
        .agg(F.bit_or("bits").alias("other_bits"))
    )
    extra_bits = F.col("other_bits").bitwiseAND(
        F.bitwise_not(F.coalesce("bits", F.lit(0)))
    )
    extra_counts = (
        join_skewed(other_bitmaps, bitmaps, ["user_id", "day", "word"], "left")
        .groupBy(F.col("product_id").alias("twin"))
        .agg(F.sum(F.bit_count(extra_bits)).alias("added"))
    )
    partner_count = F.col("largest.size") - 1 + F.coalesce("added", F.lit(0))
    return join_skewed(canonical_mapping, extra_counts, "twin", "left").select(
        "product_id", partner_count.alias("partners")
    )


def _with_canonical_product(items: DataFrame, product_stats: DataFrame) -> DataFrame:
    """Add ``twin`` to the ``facts``: the smallest id among the products that are in exactly the same baskets."""
    basket_lists = (
        join_skewed(
            items,
            product_stats.filter(
                F.col("baskets").between(2, _MAX_BASKETS_FOR_PRODUCT_DEDUP)
            ),
            "product_id",
            "left_semi",
        )
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(F.struct("user_id", "day"))).alias("held_by"))
    )
    product_groups = basket_lists.groupBy("held_by").agg(
        F.min("product_id").alias("twin"), F.count("*").alias("twins")
    )
    canonical_ids = join_skewed(
        basket_lists, product_groups.filter("twins > 1"), "held_by"
    ).select("product_id", "twin")
    return product_stats.join(canonical_ids, "product_id", "left").withColumn(
        "twin", F.coalesce("twin", "product_id")
    )
