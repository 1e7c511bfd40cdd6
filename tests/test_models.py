"""Tests that models beat naive baselines on held-out data, avoid data leakage, and handle malformed or empty input."""

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, query_rows, collect_rows
from tests.plans import max_partition_rows
from tests.shop import FIRST, make_df, make_purchase, make_skewed_purchases
from tillhouse import ParquetFolder
from tillhouse.functions.dates import days_between
from tillhouse.models.categorise import suggest_categories
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.recommend import recommend
from tillhouse.models.repeat_buyers import predict_repeat_probabilities
from tillhouse.models.segments import segment_buyers
from tillhouse.queries import models
from tillhouse.queries.models import CUTOFF, FIRST_DAY, LAST_DAY
from tillhouse.queries.sql_parts import REVENUE_OR_ZERO, valid_date_sql
from tillhouse.schemas import PRODUCT_SCHEMA, PRODUCTS, PURCHASE_SCHEMA, PURCHASES

ATTRIBUTABLE_PURCHASES_SQL = f"(FROM purchases WHERE user_id IS NOT NULL AND {valid_date_sql()} AND purchase_date <= '{LAST_DAY}')"


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_forecast_covers_all_categories_and_beats_mean_baseline(
    spark, folder, large_dir
):
    daily_revenue = query_rows(
        folder,
        f"""SELECT category, purchase_date, {REVENUE_OR_ZERO} FROM purchases
            LEFT JOIN (SELECT product_id, min(product_category) AS category FROM products GROUP BY ALL)
            USING (product_id)
            WHERE {valid_date_sql()} AND purchase_date BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}' GROUP BY ALL""",
    )
    revenue = {(category, day): amount for category, day, amount in daily_revenue}
    means = defaultdict(float)
    for category, day, amount in daily_revenue:
        if day <= CUTOFF:
            means[category] += float(amount) / len(days_between(FIRST_DAY, CUTOFF))

    forecast = models.forecast_category_revenue(spark, folder)
    expected_keys = [
        (category, day)
        for category in means
        for day in days_between(CUTOFF, LAST_DAY)[1:]
    ]
    assert_rows_equal(
        forecast.drop("forecast_revenue"),
        [(*key, revenue.get(key, 0)) for key in expected_keys],
    )
    rows = collect_rows(forecast)
    assert all(0 <= predicted < float("inf") for *_, predicted in rows)
    if folder == large_dir:
        absolute_error = sum(
            abs(float(actual) - predicted) for _, _, actual, predicted in rows
        )
        assert absolute_error <= 0.9 * sum(
            abs(float(actual) - means[category]) for category, _, actual, _ in rows
        )


def test_forecast_captures_weekly_seasonality_and_ignores_outlier_day(spark, shop):
    days = days_between("2020-01-06", "2020-02-02")
    shop.purchases = [
        make_purchase(1, day) for i, day in enumerate(days) for _ in range(i % 7 + 1)
    ]
    shop.purchases += [make_purchase(1, days[-3])] * 100
    forecast = forecast_revenue(
        shop.read(PURCHASES), shop.read(PRODUCTS), days[0], days[-1], horizon_days=7
    )
    week = days_between("2020-02-03", "2020-02-09")
    assert_rows_equal(
        forecast,
        [
            ("T-Shirt", day, Decimal("0.00"), 10.0 * (i + 1))
            for i, day in enumerate(week)
        ],
    )


def test_category_prediction_meets_holdout_accuracy_threshold(spark, folder, large_dir):
    predictions = models.predict_missing_category(spark, folder)
    expected_sql = """SELECT product_name, min(nullif(product_category, '')) AS known,
        CASE WHEN known IS NULL THEN 'unlabelled' WHEN length(product_name) % 5 = 0 THEN 'test' ELSE 'train' END
        FROM products WHERE product_name <> '' GROUP BY product_name"""
    assert_rows_equal(
        predictions.drop("predicted_category"), query_rows(folder, expected_sql)
    )

    rows = collect_rows(predictions)
    assert {row[3] for row in rows} <= {
        label for _, label, split, _ in rows if split == "train"
    }
    if folder == large_dir:
        assert (
            np.mean(
                [
                    label == predicted
                    for _, label, split, predicted in rows
                    if split == "test"
                ]
            )
            >= 0.7
        )


def test_holdout_labels_do_not_leak_and_unseen_words_get_majority_category(spark):
    held_out = (4, "socks", "Hosiery")
    rows = [
        (1, "red cap", "Hats"),
        (2, "big cap", "Hats"),
        (3, "red belt", "Belts"),
        held_out,
        (5, "belt!", None),
    ]
    predictions = suggest_categories(make_df(spark, rows, PRODUCT_SCHEMA)).filter(
        "data_role != 'train'"
    )
    assert_rows_equal(
        predictions,
        [("socks", "Hosiery", "test", "Hats"), ("belt!", None, "unlabelled", "Belts")],
    )
    assert_rows_equal(
        suggest_categories(make_df(spark, [held_out], PRODUCT_SCHEMA)),
        [("socks", "Hosiery", "test", None)],
    )


def test_segments_explain_most_buyer_variance(spark, folder, large_dir):
    segmented = models.buyer_segments(spark, folder)
    expected_sql = f"""SELECT user_id, DATE '{LAST_DAY}' - max(purchase_date)::DATE, count(DISTINCT purchase_date),
        {REVENUE_OR_ZERO} FROM {ATTRIBUTABLE_PURCHASES_SQL} GROUP BY user_id"""
    assert_rows_equal(segmented.drop("segment"), query_rows(folder, expected_sql))

    rows = np.array([row[1:] for row in collect_rows(segmented)], dtype=float).reshape(
        -1, 4
    )
    features, segments = np.log1p(rows[:, :3].clip(0)), rows[:, 3]
    assert set(segments) <= {1, 2, 3, 4, 5}
    if folder == large_dir:
        features /= features.std(axis=0)
        within_variance = sum(
            features[segments == i].var(axis=0).sum() * np.mean(segments == i)
            for i in range(1, 6)
        )
        assert within_variance <= 0.35 * features.var(axis=0).sum()


def test_identical_buyers_share_one_segment(spark):
    purchases = make_df(
        spark, [make_purchase(i, user_id=i) for i in range(7)], PURCHASE_SCHEMA
    )
    assert_rows_equal(segment_buyers(purchases, LAST_DAY).select("segment"), [(1,)] * 7)


def test_repeat_buyers_get_higher_probabilities(spark, folder, large_dir):
    predictions = models.predict_repeat_buyers(spark, folder)
    expected_sql = f"""SELECT user_id, max(purchase_date) > '{CUTOFF}' FROM {ATTRIBUTABLE_PURCHASES_SQL}
        GROUP BY user_id HAVING min(purchase_date) <= '{CUTOFF}'"""
    assert_rows_equal(predictions.drop("probability"), query_rows(folder, expected_sql))

    rows = collect_rows(predictions)
    assert all(0 <= prob <= 1 for *_, prob in rows)
    if folder == large_dir:
        pos_probs, neg_probs = (
            [prob for _, label, prob in rows if label is outcome]
            for outcome in (True, False)
        )
        mean_ranks = [
            np.searchsorted(np.sort(neg_probs), pos_probs, side).mean()
            for side in ("left", "right")
        ]
        assert np.mean(mean_ranks) / len(neg_probs) >= 0.75


@pytest.mark.parametrize(
    "days",
    [[CUTOFF], [FIRST], [FIRST, CUTOFF]],
    ids=["no past", "none return", "all return"],
)
def test_repeat_probabilities_are_valid_with_degenerate_training_data(spark, days):
    purchases = make_df(
        spark,
        [make_purchase(1, day, user_id=i) for i in range(3) for day in days],
        PURCHASE_SCHEMA,
    )
    probs = [
        prob
        for *_, prob in collect_rows(predict_repeat_probabilities(purchases, CUTOFF))
    ]
    assert len(probs) == 3
    assert all(0 <= prob <= 1 for prob in probs)


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, folder, large_dir
):
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    recommendations = defaultdict(dict)
    sql = f"SELECT user_id, product_id, purchase_date FROM {ATTRIBUTABLE_PURCHASES_SQL} WHERE product_id IS NOT NULL"
    for user, product, day in query_rows(folder, sql):
        (purchased if day <= CUTOFF else held_out)[user].add(product)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    for user, rank, product in collect_rows(models.recommend_products(spark, folder)):
        assert (
            product in buyer_counts
            and product not in purchased[user]
            and product not in recommendations[user]
        )
        recommendations[user][product] = rank

    for user, products in purchased.items():
        assert sorted(recommendations[user].values()) == list(
            range(1, min(10, len(buyer_counts) - len(products)) + 1)
        )
    if folder == large_dir:
        ranking = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )

        def recommend_best_sellers(user):
            return [
                product
                for product in ranking[: len(purchased[user]) + 10]
                if product not in purchased[user]
            ][:10]

        def count_hits(recommender):
            return sum(
                not held_out[user].isdisjoint(recommender(user)) for user in purchased
            )

        assert count_hits(recommendations.get) > count_hits(recommend_best_sellers)


def test_recommendation_ranking_parallelism_scales_with_buyer_count(
    spark, shop, task_rows
):
    recommendations = recommend(
        make_skewed_purchases(spark, 4_000), shop.read(PRODUCTS), CUTOFF
    )

    def get_top_products(user):
        return [
            product
            for product in range(1_001, 1_023, 2)
            if product != 1_001 + 2 * user % 1_000
        ][:10]

    assert_rows_equal(
        recommendations,
        [
            (user, *ranked)
            for user in range(2_000)
            for ranked in enumerate(get_top_products(user), 1)
        ],
    )
    assert max_partition_rows(recommendations) < task_rows


def test_recommends_remaining_products_when_buyer_purchased_nearly_all(spark, shop):
    rows = [make_purchase(1, product_id=i, user_id=1) for i in range(2_500)]
    rows += [make_purchase(1, product_id=i, user_id=2) for i in range(2_500, 2_503)]
    recommendations = recommend(
        make_df(spark, rows, PURCHASE_SCHEMA), shop.read(PRODUCTS), CUTOFF
    )
    assert_rows_equal(
        recommendations,
        [(1, i + 1, 2_500 + i) for i in range(3)] + [(2, i + 1, i) for i in range(10)],
    )


@pytest.mark.parametrize(
    "predict",
    [
        lambda purchases, products: forecast_revenue(
            purchases, products, FIRST_DAY, CUTOFF
        ).drop("actual_revenue"),
        lambda purchases, products: predict_repeat_probabilities(
            purchases, CUTOFF
        ).drop("bought_again"),
        lambda purchases, products: recommend(purchases, products, CUTOFF),
    ],
    ids=["forecast", "repeat buyers", "suggestions"],
)
def test_purchases_after_cutoff_do_not_leak_into_predictions(spark, small_dir, predict):
    source = ParquetFolder(spark, small_dir)
    purchases = source.read(PURCHASES)
    products = source.read(PRODUCTS)
    train_only_predictions = predict(
        purchases.filter(F.col("purchase_date") <= CUTOFF), products
    )
    assert_rows_equal(
        predict(purchases, products), collect_rows(train_only_predictions)
    )
