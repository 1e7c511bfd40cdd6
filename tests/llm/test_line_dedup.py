"""Tests for line deduplication against a Python reference implementation, and for index compaction."""

import random
import re

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    Rows,
    make_docs_df,
    edge_case_rows,
    id_sort_key,
    random_text,
)
from tests.plans import get_physical_plan
from tillhouse.llm.line_dedup import (
    LineIndex,
    IndexRun,
    hash_lines,
    remove_repeated_lines,
    drop_lines,
)


def brute_force(rows: Rows) -> list[tuple]:
    def normalize(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    first_doc_ids, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0])):
        lines = (text or "").split("\n")
        deduped = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or first_doc_ids.setdefault(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (doc_id, len(lines), len(lines) - len(deduped), "\n".join(deduped))
        )
    return result


@pytest.mark.parametrize("batches", [1, 5])
def test_result_is_independent_of_batch_count(spark, without_broadcasts, batches):
    rng = random.Random(2)
    lines = [
        "",
        "ninechars",
        "ten  chars",
        " TEN  Chars\r",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "Zoë KEEPS it",
        "zoë keeps it",
    ]
    lines += ["𝒜" * 9, *(random_text(seed, 4) for seed in range(60))]
    rows = [
        (n, "\n".join(["a line in every text", *rng.choices(lines, k=5)]))
        for n in range(60)
    ]
    long_text = "\n".join(f"line number {n}" for n in range(20_000))
    rows += [
        (100, long_text),
        (101, long_text + "\nand one more line\n"),
        *edge_case_rows("an odd line\nan odd line"),
    ]
    assert_rows_equal(
        remove_repeated_lines(make_docs_df(spark, rows), batches=batches),
        brute_force(rows),
    )


def test_runs_are_compacted_by_level_without_losing_lines(spark, warehouse):
    def add_batch(batch_id: int, text: str) -> str:
        docs = make_docs_df(spark, [(batch_id, text)])
        reopened_index = LineIndex(warehouse, buckets=2, runs_per_level=2)
        return (
            drop_lines(docs, reopened_index.add(batch_id, hash_lines(docs)))
            .first()
            .text
        )

    for batch_id in range(4):
        assert (
            add_batch(batch_id, f"line of batch {batch_id}")
            == f"line of batch {batch_id}"
        )
    for _ in ("added", "added again after a failure"):
        assert (
            add_batch(4, "line of batch 0\nline of batch 4\nline of batch 3")
            == "line of batch 4"
        )

    runs = LineIndex(warehouse, buckets=2).runs()
    assert runs == [IndexRun(0, 3, level=2), IndexRun(4, 4, level=0)]
    assert warehouse.tables() == [run.table for run in runs]
    with pytest.raises(ValueError, match="not later"):
        add_batch(2, "too late for this")

    older_df, newer_df = (warehouse.read(run.table) for run in runs)
    assert "Exchange" not in get_physical_plan(
        newer_df.join(older_df.hint("merge"), "line_hash", "left_anti")
    )
