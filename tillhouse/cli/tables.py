"""General-purpose commands for warehouse tables."""

from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.cli.commands import (
    CONNECTION_ARGS,
    DATE_ARG,
    TABLE_ARG,
    Argument,
    CommandContext,
    CommandGroup,
)
from tillhouse.functions.dates import date_key
from tillhouse.plans import merges, publishing, sql_script, staging, validation
from tillhouse.schemas import HISTORY
from tillhouse.sources.csv_export import export_csv
from tillhouse.storage import History

commands = CommandGroup()

_TARGET_ARGS = (
    Argument("--to", secret=True, required=True, help="the database's jdbc: URL"),
    *CONNECTION_ARGS,
)


@commands.job("create-tables")
def create_tables(ctx: CommandContext) -> None:
    """Create the source, staging and history tables if they do not exist."""
    staging.create_tables(ctx.warehouse)


@commands.job(
    "sql",
    DATE_ARG,
    Argument("scripts", nargs="+", type=Path, help="files of Spark SQL statements"),
)
def sql(ctx: CommandContext) -> None:
    """Run SQL scripts on the warehouse, with the date bound to :run_date."""
    sql_texts = [script.read_text("utf-8") for script in ctx.args.scripts]
    statements = [
        statement
        for sql_text in sql_texts
        for statement in sql_script.split_statements(sql_text)
    ]
    sql_script.run_statements(ctx.warehouse, statements, ctx.args.date)


@commands.report("show", TABLE_ARG)
def show(ctx: CommandContext) -> DataFrame:
    """Print the first rows of a table."""
    return _read_table(ctx)


@commands.report(
    "compare",
    TABLE_ARG,
    Argument("expected", help="a CSV file, folder or glob, with headers"),
)
def compare(ctx: CommandContext) -> None:
    """Compare a table with expected CSV data. Print the differing rows and fail on any mismatch."""
    differences = validation.compare_with_csv(
        ctx.warehouse, ctx.args.table, ctx.args.expected
    )
    if count := differences.count():
        differences.show(truncate=False)
        raise SystemExit(
            f"{ctx.args.table} differs from {ctx.args.expected} in {count} distinct rows"
        )


@commands.job("export", TABLE_ARG)
def export(ctx: CommandContext) -> None:
    """Export a table as CSV files and print the output directory."""
    table = ctx.args.table
    print(export_csv(ctx.warehouse, f"export_{table}", _read_table(ctx)))


@commands.job(
    "publish",
    TABLE_ARG,
    Argument(
        "--append", action="store_true", help="add in batches, rather than replace"
    ),
    Argument(
        "--all-or-nothing",
        action="store_true",
        help="append in one transaction, by way of a side table",
    ),
    *_TARGET_ARGS,
)
def publish(ctx: CommandContext) -> None:
    """Copy a table to a SQL database, such as one serving a dashboard."""
    database = ctx.database(ctx.args.to)
    table = ctx.args.table
    append = (
        database.append_all_or_nothing if ctx.args.all_or_nothing else database.append
    )
    write = append if ctx.args.append else database.replace
    write(table, _read_table(ctx))


@commands.job("publish-day", DATE_ARG, *_TARGET_ARGS)
def publish_day(ctx: CommandContext) -> None:
    """Overwrite one date in a SQL database's copy of the history."""
    day = ctx.args.date
    ctx.database(ctx.args.to).replace_day(
        HISTORY, History(ctx.warehouse).read([day]), day
    )


@commands.job(
    "publish-dates",
    Argument("dates", nargs="+", type=date_key, help="YYYY-MM-DD"),
    *_TARGET_ARGS,
)
def publish_dates(ctx: CommandContext) -> None:
    """Overwrite the given history dates in a SQL database in batches, then overwrite its category mart."""
    publishing.publish_dates(ctx.warehouse, ctx.database(ctx.args.to), ctx.args.dates)


@commands.job("drop", TABLE_ARG)
def drop(ctx: CommandContext) -> None:
    """Drop a table and delete its data."""
    ctx.warehouse.drop(ctx.args.table)


def _read_table(ctx: CommandContext) -> DataFrame:
    table = ctx.args.table
    return (
        merges.read_replica(ctx.warehouse)
        if table == merges.PURCHASE_REPLICA
        else ctx.warehouse.read(table)
    )
