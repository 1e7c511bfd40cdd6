"""Run warehouse jobs and reports from a shell or a scheduler. Exits with a non-zero status on failure."""

import argparse
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.cli import loads, reports, streams, tables, upkeep
from tillhouse.cli.commands import CommandContext, Command
from tillhouse.plans.run_log import recorded, get_result_table_name
from tillhouse.session import materialize

_MAX_DISPLAY_ROWS = 100


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--warehouse",
        default="sales",
        help="the catalog database (default: %(default)s)",
    )
    parser.add_argument(
        "--location",
        help="where a new warehouse keeps its files (default: the catalog's choice)",
    )
    parser.set_defaults(into=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_commands(
        subparsers,
        [*loads.commands, *upkeep.commands, *tables.commands, *streams.commands],
    )

    report_parser = subparsers.add_parser(
        "report", help=reports.__doc__, description=reports.__doc__
    )
    for subparser in _add_commands(
        report_parser.add_subparsers(required=True, metavar="REPORT"), reports.commands
    ):
        subparser.add_argument(
            "--into",
            metavar="TABLE",
            help="store the whole report, replacing this table",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. If ``spark`` is omitted, start a session with a persistent Hive metastore."""
    args = build_parser().parse_args(argv)
    ctx = CommandContext(spark or _start_session(args.command.name), args)
    if args.command.writes or args.into:
        with recorded(ctx.warehouse, args.command.name, ctx.harmless_arguments()):
            _execute(ctx)
    else:
        _execute(ctx)


def _add_commands(
    subparsers: argparse.Action, commands: Iterable[Command]
) -> list[argparse.ArgumentParser]:
    parsers = []
    for command in commands:
        parser = subparsers.add_parser(
            command.name, help=command.run.__doc__, description=command.run.__doc__
        )
        parser.set_defaults(command=command)
        for argument in command.arguments:
            parser.add_argument(argument.name, **argument.settings)
        parsers.append(parser)
    return parsers


def _start_session(job_name: str) -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return (
        SparkSession.builder.appName(f"tillhouse {job_name}")
        .config("spark.ui.enabled", "false")
        # Expire cached metadata so long-running streams detect when another process replaces the catalog.
        .config("spark.sql.metadataCacheTTLSeconds", "10")
        .enableHiveSupport()
        .getOrCreate()
    )


def _execute(ctx: CommandContext) -> None:
    result = ctx.args.command.run(ctx)
    if result is None:
        return
    if ctx.args.into:
        ctx.warehouse.replace(ctx.args.into, result)
        return
    if ctx.args.command.writes:
        # Save the result, since it cannot be recomputed after the job has modified the tables.
        result = materialize(result)
        table = get_result_table_name(ctx.args.command.name)
        ctx.warehouse.append(
            table, result.withColumn("finished_at", F.current_timestamp())
        )
        print(f"The whole result has been added to the table {table}.")
    result.orderBy(result.columns[:2]).show(_MAX_DISPLAY_ROWS, truncate=False)
