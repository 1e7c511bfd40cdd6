"""Tests for connected components, ranking and market basket analysis against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.odd_tables import HIGHEST, LOWEST
from tests.plans import get_physical_plan
from tests.shop import DATES, make_df, make_purchase
from tillhouse.analytics.baskets import find_copurchase_pairs, copurchase_scores
from tillhouse.operators.components import connected_components
from tillhouse.operators.ranking import with_rank
from tillhouse.schemas import PURCHASE_SCHEMA


def test_components_use_min_node_as_root_for_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(0).sample(range(1_000, 1_200), 200)
    components = [
        list(range(200)),
        shuffled_nodes,
        [HIGHEST, *range(-60, -10)],
        [LOWEST, 5_000, 5_001],
    ]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled_nodes),
        *((HIGHEST, node) for node in components[2]),
    ]
    edges += [*permutations(components[3], 2), (7_000, 7_000), (7_001, None)]

    roots_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert_rows_equal(
        roots_df,
        [
            (node, min(nodes))
            for nodes in components
            for node in nodes
            if node != min(nodes)
        ],
    )


def test_ranks_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {"large": 900, "small": 3, "single": 1}
    df = make_df(
        spark,
        [(group, i) for group, size in sizes.items() for i in range(size)],
        "g string, no int",
    )
    ranked_df = with_rank(df, "g", [F.desc("no")])
    assert_rows_equal(
        ranked_df,
        [(group, i, size - i) for group, size in sizes.items() for i in range(size)],
    )


@pytest.fixture(scope="module")
def baskets() -> dict[tuple, list[int]]:
    """Generate many small baskets, some identical, and three large overlapping ones that span several tiles."""
    rng = random.Random(0)
    small_baskets = {
        (user, day): rng.sample(range(-20, 40), rng.randint(1, 5))
        for user in range(60)
        for day in DATES
    }
    duplicates = [
        [1, 2, 3],
        [3, 2, 1],
        [1, 2, 3],
        [-500, 4, 2_000],
        [-500, 4, 2_000],
        [2_001, 2_002],
        [2_001, 2_002],
    ]
    small_baskets |= {
        (100 + user, DATES[0]): basket for user, basket in enumerate(duplicates)
    }
    return small_baskets | {
        (99, day): rng.sample(range(-100, 1_400), size)
        for day, size in zip(DATES, (300, 300, 600))
    }


@pytest.fixture(scope="module")
def purchases(spark, baskets):
    rows = [
        make_purchase(1, day, product, user_id=user)
        for (user, day), basket in baskets.items()
        for product in basket
    ]
    null_key_rows = [
        make_purchase(1, None, 1),
        make_purchase(1, product_id=None),
        make_purchase(1, product_id=1, user_id=None),
    ]
    return make_df(spark, rows + rows[:50] + null_key_rows, PURCHASE_SCHEMA)


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_copurchase_pairs_match_brute_force(purchases, baskets, min_baskets):
    item_counts = Counter(product for basket in baskets.values() for product in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(sorted(basket), 2)
    )
    assert_rows_equal(
        find_copurchase_pairs(purchases, min_baskets),
        [
            (
                a,
                b,
                count,
                item_counts[a],
                item_counts[b],
                count * len(baskets) / (item_counts[a] * item_counts[b]),
            )
            for (a, b), count in pair_counts.items()
            if count >= min_baskets
        ],
    )


def test_copurchase_scores_match_pagerank_on_explicit_graph(purchases, baskets):
    graph = defaultdict(Counter)
    for basket in baskets.values():
        for src, dst in permutations(basket, 2):
            graph[src][dst] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(10):
        contribs = {
            product: scores[product] / graph[product].total() for product in graph
        }
        scores = {
            product: 0.15 / len(graph)
            + 0.85
            * sum(contribs[neighbor] * weight for neighbor, weight in neighbors.items())
            for product, neighbors in graph.items()
        }
    assert_rows_equal(
        copurchase_scores(purchases),
        [(product, len(graph[product]), scores[product]) for product in graph],
    )


def test_identical_baskets_are_expanded_into_pairs_once(spark):
    num_baskets, size = 2_000, 500
    purchases_df = spark.range(num_baskets * size).selectExpr(
        f"id DIV {size} AS user_id",
        f"'{DATES[0]}' AS purchase_date",
        f"id % {size} AS product_id",
    )
    pairs_df = (
        find_copurchase_pairs(purchases_df)
        .groupBy("pair_baskets", "baskets_a", "baskets_b", "lift")
        .count()
    )
    assert_rows_equal(
        pairs_df, [(num_baskets, num_baskets, num_baskets, 1.0, size * (size - 1) // 2)]
    )


def test_large_basket_does_not_cause_pair_explosion(spark):
    size = 100_000
    large_basket_df = spark.range(size).selectExpr(
        "0L AS user_id", f"'{DATES[0]}' AS purchase_date", "id * 100 AS product_id"
    )
    purchases_df = large_basket_df.union(
        large_basket_df.filter("product_id <= 100").withColumn("user_id", F.lit(1))
    )

    assert_rows_equal(find_copurchase_pairs(purchases_df), [(0, 100, 2, 2, 2, 1.0)])
    scores_df = copurchase_scores(purchases_df, iterations=1)
    assert_rows_equal(
        scores_df.groupBy("partners").agg(F.count("*"), F.sum("score")),
        [(size - 1, size, 1.0)],
    )


def test_scoring_iterations_do_not_regroup_small_baskets(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "tillhouse.analytics.baskets.supersede",
        lambda _, df: plans.append(get_physical_plan(df)) or df,
    )
    rows = [
        make_purchase(1, product_id=product, user_id=user)
        for user in (1, 2)
        for product in (0, user)
    ]
    scores_df = copurchase_scores(make_df(spark, rows, PURCHASE_SCHEMA), iterations=1)
    assert_rows_equal(
        scores_df,
        [(0, 2, 0.05 + 0.85 * 2 / 3), (1, 1, 0.05 + 0.85 / 6), (2, 1, 0.05 + 0.85 / 6)],
    )
    assert ["user_id" in plan for plan in plans] == [False]


def test_partners_are_deduplicated_across_small_and_large_baskets(spark):
    itemsets = [range(32), range(20, 53), range(50, 90), range(88, 92), range(20, 22)]
    rows = [
        make_purchase(1, product_id=product, user_id=user)
        for user, basket in enumerate(itemsets)
        for product in basket
    ]
    assert_rows_equal(
        copurchase_scores(make_df(spark, rows, PURCHASE_SCHEMA), iterations=1).drop(
            "score"
        ),
        [
            (
                product,
                len(
                    {
                        other
                        for basket in itemsets
                        if product in basket
                        for other in basket
                    }
                )
                - 1,
            )
            for product in range(92)
        ],
    )
