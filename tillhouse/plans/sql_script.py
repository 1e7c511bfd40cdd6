"""Run user-supplied Spark SQL against the warehouse."""

import logging
import re
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tillhouse.functions.dates import date_key
from tillhouse.schemas import HISTORY
from tillhouse.storage import History, Warehouse

logger = logging.getLogger(__name__)

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""


class StatementError(RuntimeError):
    """Raised when a statement fails. Earlier statements have taken effect; later ones were not run."""

    def __init__(self, number: int, statement: str):
        super().__init__(f"Statement {number} failed: {statement.strip()}")
        self.number = number
        self.statement = statement


def split_statements(script: str) -> list[str]:
    """Split a SQL script into statements on semicolons outside quotes and comments."""
    statements = re.findall(
        rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", script, re.DOTALL
    )
    return [
        stmt.strip()
        for stmt in statements
        if re.sub(_COMMENT_PATTERN, "", stmt, flags=re.DOTALL).strip()
    ]


def run_statements(
    warehouse: Warehouse, statements: Sequence[str], run_date: str | date
) -> None:
    """Run ``statements`` in order, stopping at the first failure.

    Unqualified table names resolve to the warehouse. ``:run_date`` is bound as a string parameter, never interpolated
    into the SQL, where ``2020-01-01`` would parse as subtraction. A ``SELECT`` is executed and its rows are
    discarded, so a query using ``assert_true`` can guard the statements after it.

    A script may write to the history. It must insert the nine columns ``BY NAME`` or with a column list; the rows
    are moved to the partition for their ``purchase_date`` before the next statement. Spark has no ``DELETE`` for
    Parquet tables, so clear a date with ``ALTER TABLE products_sales DROP IF EXISTS PARTITION (load_day = :run_date)``.
    Filtering on ``load_day`` also enables partition pruning on reads.
    """
    spark, day = warehouse.spark, date_key(run_date)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(warehouse.database)
    try:
        with (
            History(warehouse).outside_writes(day)
            if warehouse.is_stored_by_day(HISTORY)
            else nullcontext()
        ):
            for number, statement in enumerate(statements, start=1):
                logger.info("Running statement %d of %d", number, len(statements))
                _run_statement(spark, number, statement, {"run_date": day})
                if warehouse.is_stored_by_day(HISTORY):
                    History(warehouse).recover()
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _run_statement(
    spark: SparkSession, number: int, statement: str, params: dict[str, str]
) -> None:
    try:
        result = spark.sql(statement, args=params)
        if result.columns:
            result.write.format("noop").mode("append").save()
    except (PySparkException, Py4JJavaError) as error:
        raise StatementError(number, statement) from error
