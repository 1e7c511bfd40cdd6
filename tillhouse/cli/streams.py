"""Commands that stream files from a landing directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cli.commands import SOURCE_ARGS, Argument, CommandContext, CommandGroup
from tillhouse.schemas import CHANGE_SCHEMA, PURCHASE_SCHEMA
from tillhouse.sources import Source
from tillhouse.streaming.category_mart import start_category_mart
from tillhouse.streaming.csv_ingest import start_csv_ingest
from tillhouse.streaming.feeds import read_text_stream, read_parquet_stream
from tillhouse.streaming.history import start_history
from tillhouse.streaming.hourly import start_hourly_revenue
from tillhouse.streaming.replica import start_replica

commands = CommandGroup()

_FEED_ARGS = (
    Argument("folder", help="where new files land"),
    Argument(
        "--checkpoint",
        required=True,
        help="a shared folder in which the stream keeps its progress",
    ),
    Argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and end",
    ),
    Argument(
        "--files-per-batch",
        type=int,
        help="work a backlog off in batches of this many files",
    ),
)


@commands.job(
    "stream-history",
    *_FEED_ARGS,
    Argument(
        "--refresh-mart",
        action="store_true",
        help="bring the category mart up to date after every batch",
    ),
    *SOURCE_ARGS,
)
def stream_history(ctx: CommandContext) -> None:
    """Append new purchases from the change feed to the history."""
    _run_stream(
        ctx,
        partial(start_history, refresh_mart=ctx.args.refresh_mart),
        _read_change_feed(ctx),
        ctx.source,
    )


@commands.job("stream-replica", *_FEED_ARGS)
def stream_replica(ctx: CommandContext) -> None:
    """Merge the change feed into the purchase replica."""
    _run_stream(ctx, start_replica, _read_change_feed(ctx))


@commands.job("stream-hourly", *_FEED_ARGS)
def stream_hourly(ctx: CommandContext) -> None:
    """Aggregate new purchases from the change feed by hour."""
    _run_stream(ctx, start_hourly_revenue, _read_change_feed(ctx))


@commands.job("stream-mart", *_FEED_ARGS, *SOURCE_ARGS)
def stream_mart(ctx: CommandContext) -> None:
    """Update the category mart from a stream of purchases."""
    purchases = read_parquet_stream(
        ctx.spark, ctx.args.folder, PURCHASE_SCHEMA, ctx.args.files_per_batch
    )
    _run_stream(ctx, start_category_mart, purchases, ctx.source)


@commands.job("stream-csv", *_FEED_ARGS)
def stream_csv(ctx: CommandContext) -> None:
    """Ingest purchase CSV files as they arrive."""
    _run_stream(
        ctx,
        start_csv_ingest,
        read_text_stream(ctx.spark, ctx.args.folder, ctx.args.files_per_batch),
    )


def _read_change_feed(ctx: CommandContext) -> DataFrame:
    return read_parquet_stream(
        ctx.spark, ctx.args.folder, CHANGE_SCHEMA, ctx.args.files_per_batch
    )


def _run_stream(
    ctx: CommandContext,
    start_query: Callable[..., StreamingQuery],
    *inputs: DataFrame | Source
) -> None:
    start_query(
        *inputs, ctx.warehouse, ctx.args.checkpoint, ctx.args.every
    ).awaitTermination()
