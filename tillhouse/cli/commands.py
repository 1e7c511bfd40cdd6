"""Command registration, execution context and shared CLI arguments."""

import argparse
import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import date_key
from tillhouse.sources import Database, ParquetFolder, RepairedDates, Source
from tillhouse.sources.stores import read_products, read_purchases
from tillhouse.storage import History, Warehouse


@dataclass
class CommandContext:
    """Context for one command invocation: the parsed arguments and the data stores and tables they refer to."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        """The target warehouse, created if it does not exist."""
        return Warehouse.open(self.spark, self.args.warehouse, self.args.location)

    @cached_property
    def source(self) -> Source:
        """The data source specified by ``--source``."""
        scheme, _, database_name = self.args.source.partition(":")
        if scheme == "jdbc":
            store = self.database(self.args.source)
        elif scheme == "catalog":
            store = Warehouse(self.spark, database_name)
        else:
            store = ParquetFolder(self.spark, self.args.source)
        return RepairedDates(store) if self.args.repair_dates else store

    @property
    def purchases(self) -> DataFrame:
        """All purchases in the source."""
        return read_purchases(self.source)

    @property
    def products(self) -> DataFrame:
        """The source's product catalog."""
        return read_products(self.source)

    @property
    def sales(self) -> DataFrame:
        """The full sales history, including archived days."""
        return History(self.warehouse).read()

    def database(self, url: str) -> Database:
        """Return the JDBC database at ``url``, configured with the command-line connection options."""
        options = (
            json.loads(self.args.jdbc_options.read_text("utf-8"))
            if self.args.jdbc_options
            else {}
        )
        return Database(self.spark, url, options, self.args.connections)

    def harmless_arguments(self) -> dict[str, Any]:
        """Return the command-specific arguments, excluding any that may contain credentials."""
        names = (
            argument.attribute
            for argument in self.args.command.arguments
            if not argument.secret
        )
        return {name: getattr(self.args, name) for name in names}


class Argument:
    """An ``argparse`` argument definition. Arguments marked ``secret`` are excluded from the run log."""

    def __init__(self, name: str, *, secret: bool = False, **settings: Any):
        self.name = name
        self.attribute = name.removeprefix("--").replace("-", "_")
        self.secret = secret
        self.settings = settings


Handler = Callable[[CommandContext], DataFrame | None]


class Command(NamedTuple):
    """A CLI command. ``run``'s docstring is the help text. A returned DataFrame is printed and, for jobs, saved."""

    name: str
    run: Handler
    arguments: Sequence[Argument]
    writes: bool


class CommandGroup:
    """A registry of one module's commands, in declaration order."""

    def __init__(self) -> None:
        self._commands: list[Command] = []

    def __iter__(self) -> Iterator[Command]:
        return iter(self._commands)

    def job(self, name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
        """Register a command that modifies data. Its runs are logged."""
        return self._declare(name, arguments, writes=True)

    def report(self, name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
        """Register a read-only command."""
        return self._declare(name, arguments, writes=False)

    def _declare(
        self, name: str, arguments: Sequence[Argument], writes: bool
    ) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._commands.append(Command(name, handler, arguments, writes))
            return handler

        return register


CONNECTION_ARGS = (
    Argument(
        "--jdbc-options",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    ),
    Argument(
        "--connections",
        type=int,
        default=8,
        help="tasks that talk to a database at once (default: 8)",
    ),
)
SOURCE_ARGS = (
    Argument(
        "--source",
        secret=True,
        required=True,
        help="a folder of Parquet tables, a jdbc: URL or catalog:NAME",
    ),
    Argument(
        "--repair-dates",
        action="store_true",
        help="take source dates such as 2020-1-1 for the day they mean",
    ),
    *CONNECTION_ARGS,
)
DATE_ARG = Argument("date", type=date_key, help="YYYY-MM-DD")
DATE_RANGE_ARGS = (
    Argument("first", type=date_key, help="YYYY-MM-DD"),
    Argument("last", type=date_key, help="included"),
)
SINCE_ARG = Argument("--since", type=date_key, help="look at no earlier date")
TABLE_ARG = Argument("table")
