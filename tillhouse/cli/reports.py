"""Commands that preview or save the results of data quality checks, analyses and models."""

from pyspark.sql import DataFrame

from tillhouse.analytics import baskets, buyers, categories, products, sketches
from tillhouse.cli.commands import (
    DATE_RANGE_ARGS,
    SOURCE_ARGS,
    TABLE_ARG,
    Argument,
    CommandContext,
    CommandGroup,
)
from tillhouse.functions.dates import date_key, days_between
from tillhouse.models.categorise import suggest_categories
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.recommend import recommend
from tillhouse.models.repeat_buyers import predict_repeat_probabilities
from tillhouse.models.segments import segment_buyers
from tillhouse.plans.marts import estimate_buyers
from tillhouse.quality import catalog, changes, profile, purchases, reconcile
from tillhouse.schemas import CATEGORY_MART, PURCHASE_CHANGES, STAGED_PRODUCTS
from tillhouse.sources.stores import read_purchases
from tillhouse.storage import History

commands = CommandGroup()

_AS_OF_ARG = Argument("as_of", type=date_key, help="the last date to learn from")
_HORIZON_ARG = Argument("--horizon-days", type=int, default=14)
_TOP_N_ARG = Argument("--places", type=int, default=10)


@commands.report("reconcile", *SOURCE_ARGS)
def reconcile_dates(ctx: CommandContext) -> DataFrame:
    """Reconcile row counts and revenue between the source and the history, with a status per date."""
    return reconcile.reconcile_dates(ctx.sales, ctx.purchases, ctx.products)


@commands.report("mart-drift")
def mart_drift(ctx: CommandContext) -> DataFrame:
    """Compare revenue per category between the history and the mart. An interrupted run causes drift."""
    return reconcile.reconcile_mart(ctx.sales, ctx.warehouse.read(CATEGORY_MART))


@commands.report("backfill-preview", *DATE_RANGE_ARGS, *SOURCE_ARGS)
def backfill_preview(ctx: CommandContext) -> DataFrame:
    """Preview how backfilling a date range would change each category's row count and revenue."""
    days = days_between(ctx.args.first, ctx.args.last)
    return reconcile.reload_effect(
        History(ctx.warehouse).read(days),
        read_purchases(ctx.source, days),
        ctx.products,
    )


@commands.report("volumes", *DATE_RANGE_ARGS)
def volumes(ctx: CommandContext) -> DataFrame:
    """Compare each day's row count with the previous week to detect skipped or duplicate runs."""
    return reconcile.volume_outliers(ctx.sales, ctx.args.first, ctx.args.last)


@commands.report("bad-dates", *SOURCE_ARGS)
def bad_dates(ctx: CommandContext) -> DataFrame:
    """List malformed dates that are never loaded, with their revenue and normalized values."""
    return purchases.find_unloadable_dates(ctx.purchases)


@commands.report("repeated-ids", *SOURCE_ARGS)
def repeated_ids(ctx: CommandContext) -> DataFrame:
    """List duplicate purchase ids, classified as exact duplicates or conflicts."""
    return purchases.find_duplicate_ids(ctx.purchases)


@commands.report("lateness", *SOURCE_ARGS)
def lateness(ctx: CommandContext) -> DataFrame:
    """Measure how long after the purchase date changes arrive, to size the lookback window for repairs."""
    return changes.measure_lateness(ctx.source.read(PURCHASE_CHANGES), ctx.purchases)


@commands.report("unknown-products", *SOURCE_ARGS)
def unknown_products(ctx: CommandContext) -> DataFrame:
    """List purchased product ids that are missing from the catalog, with their revenue."""
    return catalog.find_unknown_products(
        ctx.purchases, ctx.products, ctx.warehouse.read(STAGED_PRODUCTS)
    )


@commands.report("fanout", *SOURCE_ARGS)
def fanout(ctx: CommandContext) -> DataFrame:
    """List duplicate product ids, with the rows and revenue their join fan-out adds to the history."""
    return catalog.measure_join_fanout(ctx.purchases, ctx.products)


@commands.report("catalog-changes", *SOURCE_ARGS)
def catalog_changes(ctx: CommandContext) -> DataFrame:
    """List products added, removed, renamed or recategorised since the catalog was last staged."""
    return catalog.diff_snapshots(ctx.warehouse.read(STAGED_PRODUCTS), ctx.products)


@commands.report(
    "frequent-products",
    Argument("--min-share", type=float, default=0.005),
    *SOURCE_ARGS
)
def frequent_products(ctx: CommandContext) -> DataFrame:
    """List products that account for a large share of purchases and cause join skew."""
    return sketches.frequent_products(ctx.purchases, ctx.args.min_share)


@commands.report("profile", TABLE_ARG)
def profile_table(ctx: CommandContext) -> DataFrame:
    """Profile the nulls, distinct values and range of every column in a table."""
    return profile.profile(ctx.warehouse.read(ctx.args.table))


@commands.report("top-products", _TOP_N_ARG)
def top_products(ctx: CommandContext) -> DataFrame:
    """List each category's best sellers and their share of its revenue."""
    return categories.top_products(ctx.sales, ctx.args.places)


@commands.report("restatement", *SOURCE_ARGS)
def restatement(ctx: CommandContext) -> DataFrame:
    """Show how revenue would move between categories under the current catalog."""
    return categories.restatement(ctx.sales, ctx.products)


@commands.report("quantiles")
def quantiles(ctx: CommandContext) -> DataFrame:
    """Estimate the median and upper percentiles of purchase revenue per category."""
    return sketches.revenue_quantiles(ctx.sales)


@commands.report("price-changes", *SOURCE_ARGS)
def price_changes(ctx: CommandContext) -> DataFrame:
    """List the dates on which each product's typical price changed."""
    return products.price_changes(ctx.purchases)


@commands.report("product-identity", *SOURCE_ARGS)
def product_identity(ctx: CommandContext) -> DataFrame:
    """List groups of product ids linked by shared names, with their revenue."""
    return products.group_linked_products(
        ctx.sales, [ctx.products, ctx.warehouse.read(STAGED_PRODUCTS)]
    )


@commands.report(
    "bought-together", Argument("--min-baskets", type=int, default=2), *SOURCE_ARGS
)
def bought_together(ctx: CommandContext) -> DataFrame:
    """List product pairs purchased by the same buyer on the same day, with their lift."""
    return baskets.find_copurchase_pairs(ctx.purchases, ctx.args.min_baskets)


@commands.report("copurchase-rank", *SOURCE_ARGS)
def copurchase_rank(ctx: CommandContext) -> DataFrame:
    """Score each product's centrality in the co-purchase graph."""
    return baskets.copurchase_scores(ctx.purchases)


@commands.job("buyers")
def distinct_buyers(ctx: CommandContext) -> DataFrame:
    """Estimate distinct buyers per category and month. Persists daily sketches alongside the history."""
    return estimate_buyers(ctx.warehouse)


@commands.report("retention", *SOURCE_ARGS)
def retention(ctx: CommandContext) -> DataFrame:
    """Count the buyers in each weekly cohort who purchase in each subsequent week."""
    return buyers.weekly_retention(ctx.purchases)


@commands.report("forecast", *DATE_RANGE_ARGS, _HORIZON_ARG, *SOURCE_ARGS)
def forecast(ctx: CommandContext) -> DataFrame:
    """Train on a date range and forecast daily revenue per category for the following days."""
    return forecast_revenue(
        ctx.purchases,
        ctx.products,
        ctx.args.first,
        ctx.args.last,
        ctx.args.horizon_days,
    )


@commands.report("category-suggestions", *SOURCE_ARGS)
def category_suggestions(ctx: CommandContext) -> DataFrame:
    """Predict a category for every product name, training on the names that already have one."""
    return suggest_categories(ctx.products)


@commands.report(
    "segments", _AS_OF_ARG, Argument("--segments", type=int, default=5), *SOURCE_ARGS
)
def segments(ctx: CommandContext) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM)."""
    return segment_buyers(ctx.purchases, ctx.args.as_of, ctx.args.segments)


@commands.report("repeat-buyers", _AS_OF_ARG, _HORIZON_ARG, *SOURCE_ARGS)
def repeat_buyers(ctx: CommandContext) -> DataFrame:
    """Predict each buyer's probability of a repeat purchase within the horizon."""
    return predict_repeat_probabilities(
        ctx.purchases, ctx.args.as_of, ctx.args.horizon_days
    )


@commands.report("recommendations", _AS_OF_ARG, _TOP_N_ARG, *SOURCE_ARGS)
def recommendations(ctx: CommandContext) -> DataFrame:
    """Recommend products that each buyer has not purchased yet."""
    return recommend(ctx.purchases, ctx.products, ctx.args.as_of, ctx.args.places)
