"""Line deduplication against leveled sorted runs of line hashes, using only built-in Spark functions.

Documents are processed in batches, in id order. Each batch anti-joins its line hashes against the runs of earlier
batches with a sort-merge join and writes the remaining hashes as a new run. A full level is compacted into one run
at the next level, so both the run count and the write amplification are logarithmic in the number of batches.
"""

import re
import string
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import keyed_texts
from tillhouse.operators.frames import union_all, with_column_no_pushdown
from tillhouse.session import materialize, get_shuffle_partitions
from tillhouse.storage import Warehouse

_WHITE_SPACE = " \t\n\x0b\x0c\r"


class IndexRun(NamedTuple):
    """A sorted run of the hashes added by batches ``first`` through ``last``."""

    first: int
    last: int
    level: int

    @property
    def table(self) -> str:
        return f"line_run_{self.first}_{self.last}_{self.level}"


@dataclass(frozen=True)
class LineIndex:
    """An index of the lines seen so far, stored as tables of ``line_hash`` and the owning document's ``ordinal``.

    All runs are bucketed and sorted by hash, so joins shuffle only the incoming batch. Runs are tracked only in the
    catalog: reopen the same warehouse with the same ``buckets`` to resume with later batches.
    """

    warehouse: Warehouse
    buckets: int
    runs_per_level: int = 3

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first, excluding stale runs left by an interrupted compaction."""
        matches = (
            re.fullmatch(r"line_run_(\d+)_(\d+)_(\d+)", table)
            for table in self.warehouse.tables()
        )
        stored_runs = [
            IndexRun(*map(int, match.groups())) for match in matches if match
        ]
        return sorted(
            run
            for run in stored_runs
            if not any(
                other.level > run.level and other.first <= run.first <= other.last
                for other in stored_runs
            )
        )

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Index a batch of ``hash_lines`` output and return ``doc`` and ``line`` for lines owned by another document.

        Batch ids must increase. Adding the latest batch is idempotent, so it can be retried after a failure.
        """
        batch_run = IndexRun(batch_id, batch_id, 0)
        if any(run.last >= batch_id and run != batch_run for run in self.runs()):
            raise ValueError(f"Batch {batch_id} is not later than those in the index")
        self.warehouse.drop(batch_run.table)
        self._compact()

        new_hashes = lines.groupBy("line_hash").agg(
            F.min("doc.ordinal").alias("ordinal")
        )
        for run in self.runs():
            new_hashes = new_hashes.join(
                self.warehouse.read(run.table).hint("merge"), "line_hash", "left_anti"
            )
        self._write(batch_run, new_hashes)

        # The join key includes the document, so a line that appears in every document does not cause skew.
        keyed_lines = lines.withColumn("ordinal", F.col("doc.ordinal"))
        duplicates = keyed_lines.join(
            self.warehouse.read(batch_run.table), ["line_hash", "ordinal"], "left_anti"
        )
        return materialize(duplicates.select("doc", "line"))

    def _compact(self) -> None:
        level = 0
        while len(runs := [run for run in self.runs() if run.level == level]) >= max(
            self.runs_per_level, 2
        ):
            level += 1
            self._write(
                IndexRun(runs[0].first, runs[-1].last, level),
                union_all(self.warehouse.read(run.table) for run in runs),
            )
            for run in runs:
                self.warehouse.drop(run.table)

    def _write(self, run: IndexRun, hashes: DataFrame) -> None:
        writer = hashes.repartition(self.buckets, "line_hash").write.format("parquet")
        writer.bucketBy(self.buckets, "line_hash").sortBy("line_hash").saveAsTable(
            self.warehouse.qualified(run.table)
        )


def remove_repeated_lines(
    docs: DataFrame, min_length: int = 10, batches: int = 4
) -> DataFrame:
    """Drop lines whose key also appears in a document with a smaller id; see ``hash_lines`` and ``drop_lines``.

    Documents are split into ``batches`` id ranges; the batch count does not affect the result. The document that
    owns a key keeps all its lines with that key, as do other rows with the same id.
    """
    spark = docs.sparkSession
    lines = materialize(
        hash_lines(docs, min_length).withColumn("ordinal", F.col("doc.ordinal"))
    )
    boundaries = sorted(set(_inner_quantiles(lines, "ordinal", batches)))

    index = LineIndex(Warehouse.scratch(spark), get_shuffle_partitions(spark))
    duplicates = [
        index.add(batch_id, lines.filter(_in_range(F.col("ordinal"), low, high)))
        for batch_id, (low, high) in enumerate(
            zip([None, *boundaries], [*boundaries, None])
        )
    ]
    return drop_lines(docs, union_all(duplicates))


def hash_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``doc``, the ``line`` number and a 128-bit ``line_hash`` of each line's key.

    Text is split on line feeds. The key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines whose
    key has fewer than ``min_length`` code points are skipped.
    """
    lines = keyed_texts(docs).select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line", "raw")
    )
    trimmed = F.col("bare")
    is_ascii = F.octet_length(trimmed) == F.length(trimmed)
    key = F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        with_column_no_pushdown(lines, "bare", F.btrim("raw", F.lit(_WHITE_SPACE)))
        .filter(F.length(trimmed) >= min_length)
        .select(
            "doc",
            "line",
            F.unhex(F.substring(F.sha2(key, 256), 1, 32)).alias("line_hash"),
        )
    )


def drop_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Drop the given lines and return ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for every row.

    Null text counts as one empty line.
    """
    dropped_by_doc = lines_to_drop.groupBy("doc").agg(
        F.collect_set("line").alias("dropped")
    )
    joined = with_column_no_pushdown(
        keyed_texts(docs).join(dropped_by_doc, "doc", "left"),
        "lines",
        F.split("text", "\n"),
    )
    dropped_indices = F.coalesce("dropped", F.array())
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_indices
    )
    return joined.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size(dropped_indices).cast("long").alias("n_dropped"),
        F.array_join(
            F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
    )


def _inner_quantiles(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    fractions = [i / num_ranges for i in range(1, num_ranges)]
    return (
        (df.agg(F.percentile_approx(column, fractions, 1000)).first()[0] or [])
        if fractions
        else []
    )


def _in_range(value: Column, low: int | None, high: int | None) -> Column:
    return (F.lit(True) if low is None else value > low) & (
        F.lit(True) if high is None else value <= high
    )
