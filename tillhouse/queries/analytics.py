"""Marts and reports on categories, products, buyers and baskets."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, buyers, categories, products, sketches
from tillhouse.plans import marts
from tillhouse.queries.copies import open_scratch_warehouse
from tillhouse.queries.sql_parts import (
    REVENUE,
    REVENUE_OR_ZERO,
    category_mart_sql,
    valid_date_sql,
)
from tillhouse.schemas import (
    CATEGORY_MART,
    HISTORY,
    PRODUCTS,
    PURCHASES,
    STAGED_PRODUCTS,
)
from tillhouse.sources import ParquetFolder


def _rebuild_and_read_mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    source, warehouse = open_scratch_warehouse(spark, data_dir)
    marts.rebuild_mart(warehouse, mart, source.read(HISTORY))
    return warehouse.read(mart)


def rebuild_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the category mart from the full history."""
    return _rebuild_and_read_mart(spark, data_dir, CATEGORY_MART)


CATEGORY_MART_SQL = category_mart_sql("products_sales")


def daily_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of daily revenue per category, with a 7-day rolling sum and a running total."""
    return _rebuild_and_read_mart(spark, data_dir, marts.TREND_MART)


CATEGORY_TREND_SQL = f"""
WITH days AS (
    SELECT product_category, purchase_date, count(*) AS row_count, {REVENUE_OR_ZERO} AS revenue
    FROM products_sales WHERE {valid_date_sql()} GROUP BY ALL
)
SELECT days.*,
       sum(if(try_cast(days.purchase_date AS DATE) - try_cast(earlier.purchase_date AS DATE) < 7,
              earlier.revenue, 0))::DECIMAL(28,2) AS revenue_7d,
       sum(earlier.revenue)::DECIMAL(28,2) AS revenue_to_date
FROM days JOIN days earlier
  ON earlier.product_category IS NOT DISTINCT FROM days.product_category
 AND earlier.purchase_date <= days.purchase_date
GROUP BY ALL
"""


def monthly_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of revenue, units and buyers by month and category, with subtotals."""
    return _rebuild_and_read_mart(spark, data_dir, marts.MONTHLY_MART)


MONTHLY_TOTALS_SQL = f"""
SELECT ['month_category', 'month', 'category', 'all'][1 + grouping(sales_month, product_category)] AS grain,
       sales_month, product_category, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       {REVENUE_OR_ZERO} AS revenue, count(DISTINCT user_id) AS buyers
FROM (SELECT *, purchase_date[1:7] AS sales_month FROM products_sales WHERE {valid_date_sql()})
GROUP BY CUBE (sales_month, product_category) HAVING count(*) > 0
"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue in each category."""
    return categories.top_products(
        ParquetFolder(spark, data_dir).read(HISTORY), places=10
    )


TOP_PRODUCTS_SQL = f"""
SELECT product_category,
       (row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id))::INTEGER AS place,
       product_id, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY product_category), 0)::DOUBLE AS revenue_share
FROM (
    SELECT product_category, product_id, {REVENUE_OR_ZERO} AS revenue
    FROM products_sales WHERE product_id IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
"""


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how revenue would move between categories if restated with the current catalog."""
    source = ParquetFolder(spark, data_dir)
    return categories.restatement(source.read(HISTORY), source.read(PRODUCTS))


RESTATEMENT_SQL = f"""
SELECT product_category AS loaded_category, current_category, count(*) AS row_count, {REVENUE} AS revenue
FROM products_sales
LEFT JOIN (SELECT product_id, min(product_category) AS current_category FROM products GROUP BY ALL)
USING (product_id)
GROUP BY ALL
"""


def product_attribute_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 table of product names and categories."""
    return _rebuild_and_read_mart(spark, data_dir, marts.PRODUCT_PERIODS)


ATTRIBUTE_PERIODS_SQL = f"""
WITH states AS (
    SELECT *, [product_name, product_category] AS state FROM products_sales
    WHERE product_id IS NOT NULL AND {valid_date_sql()} AND coalesce(product_name, product_category) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, purchase_date ORDER BY product_category NULLS LAST, product_name NULLS LAST) = 1
), starts AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY purchase_date)
)
SELECT product_id, purchase_date AS valid_from,
       lead(purchase_date) OVER (PARTITION BY product_id ORDER BY purchase_date) AS valid_to,
       product_name, product_category
FROM starts
"""


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each product's most frequent daily price changed."""
    return products.price_changes(ParquetFolder(spark, data_dir).read(PURCHASES))


PRICE_CHANGES_SQL = f"""
WITH prices AS (
    SELECT product_id, purchase_date, unit_price FROM purchases
    WHERE product_id IS NOT NULL AND unit_price > 0 AND {valid_date_sql()}
    GROUP BY product_id, purchase_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, purchase_date ORDER BY count(*) DESC, unit_price) = 1
)
SELECT product_id, purchase_date, lag(purchase_date) OVER by_date AS previous_date,
       lag(unit_price) OVER by_date AS old_price, unit_price AS new_price
FROM prices WINDOW by_date AS (PARTITION BY product_id ORDER BY purchase_date)
QUALIFY old_price <> new_price
"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids into connected components, linking ids that share a name."""
    source = ParquetFolder(spark, data_dir)
    return products.group_linked_products(
        source.read(HISTORY), [source.read(PRODUCTS), source.read(STAGED_PRODUCTS)]
    )


IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT product_id,
           translate(trim(product_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM (FROM products UNION ALL BY NAME FROM stg_products UNION ALL BY NAME FROM products_sales)
    WHERE product_id IS NOT NULL
), links AS (
    SELECT one.product_id AS origin, other.product_id AS target
    FROM names one JOIN names other USING (name) WHERE name <> ''
), reachable AS (
    SELECT product_id, product_id AS reached FROM names
    UNION SELECT product_id, target FROM reachable JOIN links ON origin = reached
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(revenue) OVER (PARTITION BY group_id), 0)::DECIMAL(28,2) AS group_revenue
FROM (SELECT product_id, min(reached) AS group_id FROM reachable GROUP BY ALL)
LEFT JOIN (SELECT product_id, {REVENUE} AS revenue FROM products_sales GROUP BY ALL) USING (product_id)
"""


def buyer_value_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of each buyer's activity, revenue and top category."""
    return _rebuild_and_read_mart(spark, data_dir, marts.BUYER_MART)


BUYER_VALUE_SQL = f"""
WITH sales AS (FROM products_sales WHERE user_id IS NOT NULL AND {valid_date_sql()}),
activity AS (
    SELECT user_id, min(purchase_date) AS first_date, max(purchase_date) AS last_date,
           count(DISTINCT purchase_date) AS active_days, count(*) AS row_count, {REVENUE_OR_ZERO} AS revenue
    FROM sales GROUP BY ALL
), favourites AS (
    SELECT user_id, product_category AS top_category FROM sales WHERE product_category IS NOT NULL
    GROUP BY user_id, product_category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {REVENUE_OR_ZERO} DESC, product_category) = 1
)
SELECT * FROM activity LEFT JOIN favourites USING (user_id)
"""


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly buyer retention, with cohorts defined by week of first purchase."""
    return buyers.weekly_retention(ParquetFolder(spark, data_dir).read(PURCHASES))


COHORT_RETENTION_SQL = f"""
WITH weeks AS (
    SELECT user_id, total_revenue, date_trunc('week', try_cast(purchase_date AS DATE))::DATE AS monday
    FROM purchases WHERE user_id IS NOT NULL AND {valid_date_sql()}
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT user_id, min(monday) AS cohort FROM weeks GROUP BY ALL)
)
SELECT cohort::VARCHAR AS cohort_week, ((monday - cohort) // 7)::INTEGER AS weeks_after,
       count(DISTINCT user_id) AS active_buyers, cohort_size, active_buyers / cohort_size AS retention,
       {REVENUE_OR_ZERO} AS revenue
FROM weeks JOIN members USING (user_id) GROUP BY cohort, monday, cohort_size
"""

_BASKET_ITEMS_SQL = f"""SELECT DISTINCT user_id, purchase_date, product_id FROM purchases
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND {valid_date_sql()}"""
_BASKET_PAIRS_SQL = """SELECT one.product_id AS product_a, other.product_id AS product_b, count(*) AS pair_baskets
    FROM items one JOIN items other USING (user_id, purchase_date)
    WHERE one.product_id <> other.product_id GROUP BY ALL"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift."""
    return baskets.find_copurchase_pairs(ParquetFolder(spark, data_dir).read(PURCHASES))


PRODUCT_PAIRS_SQL = f"""
WITH items AS ({_BASKET_ITEMS_SQL}), links AS ({_BASKET_PAIRS_SQL})
SELECT product_a, product_b, pair_baskets, baskets_a, baskets_b,
       pair_baskets * (SELECT count(DISTINCT (user_id, purchase_date)) FROM items) / (baskets_a * baskets_b) AS lift
FROM links
JOIN (SELECT product_id AS product_a, count(*) AS baskets_a FROM items GROUP BY ALL) USING (product_a)
JOIN (SELECT product_id AS product_b, count(*) AS baskets_b FROM items GROUP BY ALL) USING (product_b)
WHERE product_a < product_b AND pair_baskets >= 2
"""


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's weighted PageRank in the co-purchase graph."""
    return baskets.copurchase_scores(
        ParquetFolder(spark, data_dir).read(PURCHASES), iterations=10
    )


COPURCHASE_SCORES_SQL = f"""
WITH RECURSIVE items AS ({_BASKET_ITEMS_SQL}), links AS ({_BASKET_PAIRS_SQL}),
nodes AS (
    SELECT product_a AS product_id, count(*) AS partners, sum(pair_baskets) AS weight, count(*) OVER () AS n
    FROM links GROUP BY product_a
), scores AS (
    SELECT 0 AS step, product_id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, product_b, 0.15 / n + 0.85 * sum(score * pair_baskets / weight)
    FROM scores JOIN nodes USING (product_id) JOIN links ON product_a = product_id
    WHERE step < 10 GROUP BY step, product_b, n
)
SELECT product_id, partners, score FROM scores JOIN nodes USING (product_id) WHERE step = 10
"""


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and month from sketches stored alongside the history."""
    _, warehouse = open_scratch_warehouse(spark, data_dir, HISTORY)
    return marts.estimate_buyers(warehouse)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase revenue per category."""
    return sketches.revenue_quantiles(ParquetFolder(spark, data_dir).read(HISTORY))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.5% of purchases."""
    return sketches.frequent_products(
        ParquetFolder(spark, data_dir).read(PURCHASES), min_share=0.005
    )
