"""Commands that load data into the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.cli.commands import (
    DATE_ARG,
    DATE_RANGE_ARGS,
    SINCE_ARG,
    SOURCE_ARGS,
    TABLE_ARG,
    Argument,
    CommandContext,
    CommandGroup,
)
from tillhouse.plans import (
    daily,
    merges,
    reloads,
    sampling,
    seeding,
    staging,
    validation,
)
from tillhouse.schemas import PURCHASE_CHANGES, RUN_REQUESTS, TABLE_SCHEMAS

commands = CommandGroup()

_KEEP_ATTRIBUTES_ARG = Argument(
    "--keep-attributes",
    action="store_true",
    help="leave products the names and categories they were loaded with",
)
_BY_CHECKSUM_ARG = Argument(
    "--by-checksum",
    action="store_true",
    help="compare a checksum per date, which is cheaper than comparing rows",
)
_COMPLETE_UNTIL_ARG = Argument(
    "--complete-until",
    type=datetime.fromisoformat,
    help="the source holds all commits before this instant, such as 2020-02-02T00:00+00:00; stream-history skips them",
)


@commands.job("run", DATE_ARG, _COMPLETE_UNTIL_ARG, *SOURCE_ARGS)
def run(ctx: CommandContext) -> None:
    """Load one date and update the category mart."""
    daily.run_day(ctx.source, ctx.warehouse, ctx.args.date, ctx.args.complete_until)


@commands.job("validate-run", DATE_ARG, *SOURCE_ARGS)
def validate_run(ctx: CommandContext) -> None:
    """Load one date and fail if the staging, history or mart tables do not contain the expected data."""
    report = validation.validate_run(ctx.source, ctx.warehouse, ctx.args.date)
    report.show(truncate=False)
    if failed_tables := [
        row.table_name for row in report.filter("phase = 'after' AND NOT ok").collect()
    ]:
        raise SystemExit(f"Not as expected after the run: {', '.join(failed_tables)}")


@commands.job("backfill", *DATE_RANGE_ARGS, _KEEP_ATTRIBUTES_ARG, *SOURCE_ARGS)
def backfill(ctx: CommandContext) -> None:
    """Reload every date in a range."""
    args = ctx.args
    reloads.backfill(
        ctx.source,
        ctx.warehouse,
        args.first,
        args.last,
        keep_attributes=args.keep_attributes,
    )


@commands.job("catch-up", *DATE_RANGE_ARGS, *SOURCE_ARGS)
def catch_up(ctx: CommandContext) -> DataFrame:
    """Load the dates in a range that have never been loaded."""
    return reloads.catch_up(ctx.source, ctx.warehouse, ctx.args.first, ctx.args.last)


@commands.job("rebuild-history", *SOURCE_ARGS)
def rebuild_history(ctx: CommandContext) -> None:
    """Load every valid date in the source."""
    reloads.rebuild_history(ctx.source, ctx.warehouse)


@commands.job("run-requests", *SOURCE_ARGS)
def run_requests(ctx: CommandContext) -> DataFrame:
    """Process the source's table of manually entered run requests."""
    return reloads.run_requests(
        ctx.source, ctx.warehouse, ctx.source.read(RUN_REQUESTS)
    )


@commands.job("repair", SINCE_ARG, _KEEP_ATTRIBUTES_ARG, _BY_CHECKSUM_ARG, *SOURCE_ARGS)
def repair(ctx: CommandContext) -> None:
    """Reload and print the dates that no longer match the source."""
    args = ctx.args
    repaired_days = reloads.repair_stale(
        ctx.source,
        ctx.warehouse,
        args.since,
        keep_attributes=args.keep_attributes,
        by_checksum=args.by_checksum,
    )
    for day in repaired_days:
        print(day)


@commands.job("reload-changed", *SOURCE_ARGS)
def reload_changed(ctx: CommandContext) -> DataFrame:
    """Reload the dates affected by the source's change feed."""
    return reloads.reload_changed(
        ctx.source, ctx.warehouse, ctx.source.read(PURCHASE_CHANGES)
    )


@commands.job("stage-products", *SOURCE_ARGS)
def stage_products(ctx: CommandContext) -> None:
    """Overwrite the staged products with the full product catalog."""
    staging.stage_products(ctx.source, ctx.warehouse)


@commands.job("stage-purchases", DATE_ARG, *SOURCE_ARGS)
def stage_purchases(ctx: CommandContext) -> None:
    """Overwrite the staged purchases with the purchases for one date."""
    staging.stage_purchases(ctx.source, ctx.warehouse, ctx.args.date)


@commands.job("append-staged")
def append_staged(ctx: CommandContext) -> None:
    """Join the staging tables and append the result to the history. Delete the date first to avoid duplicates."""
    staging.append_staged(ctx.warehouse)


@commands.job("seed", TABLE_ARG, Argument("path", help="a CSV file, folder or glob"))
def seed(ctx: CommandContext) -> None:
    """Overwrite a table with records from CSV files. The schema is inferred if the table has no predefined one."""
    table = ctx.args.table
    seeding.seed_from_files(
        ctx.spark, ctx.warehouse, table, ctx.args.path, TABLE_SCHEMAS.get(table)
    )


@commands.job(
    "transfer",
    Argument(
        "query", help="Spark SQL in which {table} is a source table and :name a value"
    ),
    TABLE_ARG,
    Argument("--value", nargs=2, action="append", default=[], metavar=("NAME", "TEXT")),
    *SOURCE_ARGS,
)
def transfer(ctx: CommandContext) -> None:
    """Append the result of a source query to a table."""
    seeding.transfer(
        ctx.source, ctx.args.query, ctx.warehouse, ctx.args.table, dict(ctx.args.value)
    )


@commands.job("copy-purchases", *SOURCE_ARGS)
def copy_purchases(ctx: CommandContext) -> None:
    """Reinitialize the purchase replica from the source's purchases."""
    merges.reset_replica(ctx.warehouse, ctx.purchases)


@commands.job("merge-changes", *SOURCE_ARGS)
def merge_changes(ctx: CommandContext) -> None:
    """Merge the source's change feed into the purchase replica."""
    merges.merge_changes(ctx.warehouse, ctx.source.read(PURCHASE_CHANGES))


@commands.job("merge-products", *SOURCE_ARGS)
def merge_products(ctx: CommandContext) -> None:
    """Merge the current catalog into the product dimension."""
    merges.merge_products(ctx.warehouse, ctx.products)


@commands.job("screen", *SOURCE_ARGS)
def screen(ctx: CommandContext) -> DataFrame:
    """Validate the source's purchases and split them into clean and suspect rows."""
    return validation.validate_source_purchases(ctx.source, ctx.warehouse)


@commands.job("sample", Argument("--fraction", type=float, default=0.05), *SOURCE_ARGS)
def sample(ctx: CommandContext) -> None:
    """Copy a sample of the source's buyers, with their products, into the warehouse."""
    sampling.sample_source(ctx.source, ctx.warehouse, ctx.args.fraction)
