"""Assign rows to write tasks for day-partitioned tables.

Repartitioning by day alone would send a high-volume day to one task, while skipping the shuffle would create a small
file per task and day. Rows are therefore counted first: small days get one file and large days as many as needed.
Spark sorts each task's rows by day before writing, so tasks are capped at roughly ``TASK_ROWS`` rows.
"""

import heapq
import json
import math
import zlib
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_or_undated
from tillhouse.operators import balance
from tillhouse.schemas import LOAD_DAY

# Each file holds at most 1/_PARTS of the rows in a write, clamped to the limits below.
_PARTS = 16
_MIN_ROWS_PER_FILE = 20_000
_MAX_ROWS_PER_FILE = balance.TASK_ROWS


def with_load_day(rows: DataFrame) -> DataFrame:
    """Derive the ``load_day`` partition column from ``purchase_date``, unless it is already present."""
    return (
        rows
        if LOAD_DAY in rows.columns
        else rows.withColumn(LOAD_DAY, day_or_undated())
    )


def rows_per_day(rows: DataFrame) -> Counter[str]:
    """Count ``rows`` per day partition. The collected result is bounded by the number of calendar days."""
    return Counter(dict(with_load_day(rows).groupBy(LOAD_DAY).count().collect()))


def repartition_by_day(rows: DataFrame, row_counts: Mapping[str, int]) -> DataFrame:
    """Repartition ``rows`` for writing, given approximate row counts per day.

    Small days are bin-packed into shared tasks, and large days get one task per output file.
    """
    rows_per_file = min(
        max(sum(row_counts.values()) / _PARTS, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE
    )
    small_day_rows = {
        day: count for day, count in row_counts.items() if 0 < count <= rows_per_file
    }
    splits = {
        day: math.ceil(count / rows_per_file)
        for day, count in row_counts.items()
        if count > rows_per_file
    }
    task_by_day = _bin_pack_days(
        small_day_rows, rows.sparkSession.sparkContext.defaultParallelism
    )
    num_bins = len(set(task_by_day.values()))
    assignments = {
        day: (task, 1) for day, task in task_by_day.items()
    } | _assign_task_ranges(splits, num_bins)
    # Salting with the input partition ID spreads identical rows across files. Each input partition feeds only
    # a few of a day's files, so shuffle blocks stay large regardless of the file count.
    salt = F.spark_partition_id() + F.pmod(F.hash(*rows.columns), F.lit(_PARTS))
    return _repartition_by_assignment(
        with_load_day(rows), assignments, salt, max(num_bins + sum(splits.values()), 1)
    )


def deal_to_files(
    rows: DataFrame, files: Mapping[str, int], lot: Column, tasks: int
) -> DataFrame:
    """Repartition ``rows`` into ``tasks`` partitions, splitting each day by its target file count in ``files``.

    ``lot`` is the salt that selects a row's file. It must be independent of row order, so that a task retried after
    an executor failure sends every row to the same partition.
    """
    return _repartition_by_assignment(rows, _assign_task_ranges(files, 0), lot, tasks)


def _bin_pack_days(row_counts: Mapping[str, int], num_cores: int) -> dict[str, int]:
    """Assign each day, largest first, to the least-loaded task, or to a new task if it does not fit."""
    load_heap = [(0, task) for task in range(num_cores)]
    task_by_day = {}
    for day in sorted(row_counts, key=row_counts.get, reverse=True):
        # Every file has a fixed overhead, so a minimum weight keeps one task from getting too many tiny days.
        weight = max(row_counts[day], _MIN_ROWS_PER_FILE)
        min_load = load_heap[0][0]
        has_capacity = not min_load or min_load + weight <= balance.TASK_ROWS
        load, task_by_day[day] = (
            heapq.heappop(load_heap) if has_capacity else (0, len(load_heap))
        )
        heapq.heappush(load_heap, (load + weight, task_by_day[day]))
    return task_by_day


def _assign_task_ranges(
    files: Mapping[str, int], first_task: int
) -> dict[str, tuple[int, int]]:
    """Assign consecutive tasks, one per file, and return each day's first task and file count."""
    starts = accumulate(files.values(), initial=first_task)
    return {
        day: (start, count)
        for (day, count), start in zip(files.items(), starts)
        if count
    }


def _repartition_by_assignment(
    rows: DataFrame, assignments: Mapping[str, tuple[int, int]], lot: Column, tasks: int
) -> DataFrame:
    """Repartition ``rows`` using each day's first task and file count. Unassigned days are hash-partitioned.

    Spark map lookups are linear scans, so ``assignments`` is split into hash buckets of about one day each.
    """
    buckets = [{} for _ in range(len(assignments) + 1)]
    for day, assignment in assignments.items():
        buckets[zlib.crc32(str(day).encode()) % len(buckets)][day] = assignment
    maps = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, array<int>>>")
    day_hash = F.crc32(LOAD_DAY)
    task_range = F.try_element_at(
        F.get(maps, (day_hash % len(buckets)).cast("int")), LOAD_DAY
    )
    task = F.coalesce(task_range[0] + F.pmod(lot, task_range[1]), day_hash, F.lit(0))
    assigned_df = rows.withColumn("_task", F.pmod(task, F.lit(tasks)).cast("int"))
    return assigned_df.repartitionById(tasks, "_task").drop("_task")
