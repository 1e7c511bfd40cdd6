"""Maintenance commands that repair and compact the history and keep the marts in sync with it."""

from pyspark.sql import DataFrame

from tillhouse.cli.commands import (
    DATE_ARG,
    SINCE_ARG,
    SOURCE_ARGS,
    Argument,
    CommandContext,
    CommandGroup,
)
from tillhouse.plans import marts, merges, staging, upkeep
from tillhouse.schemas import CATEGORY_MART, HISTORY
from tillhouse.storage import DayTable, History

commands = CommandGroup()


@commands.job(
    "rebuild-mart",
    Argument("mart", nargs="?", choices=list(marts.MARTS), default=CATEGORY_MART),
)
def rebuild_mart(ctx: CommandContext) -> None:
    """Recompute a mart from the full history."""
    marts.rebuild_mart(ctx.warehouse, ctx.args.mart)


@commands.job("refresh-mart")
def refresh_mart(ctx: CommandContext) -> None:
    """Refresh the category mart from daily totals, as every load does."""
    marts.refresh_category_mart(ctx.warehouse)


@commands.job("delete", DATE_ARG)
def delete(ctx: CommandContext) -> None:
    """Delete one date from the history and refresh the category mart."""
    upkeep.delete_day(ctx.warehouse, ctx.args.date)
    marts.refresh_category_mart(ctx.warehouse)


@commands.job("dedupe", SINCE_ARG)
def dedupe(ctx: CommandContext) -> None:
    """Remove exact duplicate rows from the history."""
    upkeep.deduplicate_history(ctx.warehouse, ctx.args.since)


@commands.job("fill-unknown", SINCE_ARG, *SOURCE_ARGS)
def fill_unknown(ctx: CommandContext) -> None:
    """Backfill missing attributes on history rows loaded before their product was added to the catalog."""
    upkeep.fill_missing_attributes(ctx.warehouse, ctx.products, ctx.args.since)


@commands.job("archive", DATE_ARG)
def archive(ctx: CommandContext) -> None:
    """Move history older than the given date to the archive."""
    upkeep.archive_before(ctx.warehouse, ctx.args.date)


@commands.job(
    "compact",
    Argument(
        "table",
        nargs="?",
        default=HISTORY,
        help="the history, or a table that a stream fills by day",
    ),
    Argument("--file-bytes", type=int, default=upkeep.DEFAULT_FILE_BYTES),
    SINCE_ARG,
)
def compact(ctx: CommandContext) -> DataFrame:
    """Compact a table's small files into larger ones."""
    if ctx.args.table == HISTORY:
        History(ctx.warehouse).recover()
    return upkeep.compact(
        DayTable.existing(ctx.warehouse, ctx.args.table),
        ctx.args.file_bytes,
        ctx.args.since,
    )


@commands.job("fold-changes")
def fold_changes(ctx: CommandContext) -> None:
    """Merge the changes that stream-replica has deferred into the replica's own rows. Stop the stream first."""
    merges.merge_deferred_changes(ctx.warehouse)


@commands.job("compact-change-log")
def compact_change_log(ctx: CommandContext) -> None:
    """Compact the replica's log of accepted changes. Do not run concurrently with a merge."""
    merges.compact_change_log(ctx.warehouse)


@commands.job("clean-staging")
def clean_staging(ctx: CommandContext) -> None:
    """Truncate the staging tables."""
    staging.truncate_staging(ctx.warehouse)
