"""Deduplicate passages across documents using shared recompression symbols, keeping the earliest document's copy.

1. Each window is anchored at a high-level symbol of its interior, and consecutive windows with the same anchor form
   a *run*. Identical windows have identical anchors, so only runs are shuffled: about one for every four words.
2. If all runs of an anchor have the same content, it is a confirmed duplicate and is removed from all but the
   earliest document. This resolves the interior of every long duplicate passage.
3. If they differ, as at the edges of a duplicate passage, their windows are compared individually by 128-bit hash.

Each task resolves duplicates within a batch locally and shuffles them under salted keys. Content repeated within a
document is shuffled once, and its other occurrences are recovered at removal time. This limits skew: however common
a passage is, its key receives about one row per batch.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import batches
from tillhouse.llm.corpus import doc_id_from_key, keyed_texts
from tillhouse.llm.recompression import find_anchors

# These rows dominate the shuffle, so a run's first window, length and verdict are packed into one integer, ``mark``.
# Columns that vary from row to row are adjacent, so the remaining ones compress well.
_WINDOW_RUN_SCHEMA = "key long, content long, mark long, stamp long, ordinal long"
_OPEN = 0b00
_REPEATED = 0b01
_SUSPECT = 0b10
_VERDICTS = 0b100
_MAX_RUN_LENGTH = 256
# Anchor hash collisions are safe: the content differs, so they only trigger a per-window comparison.
_ANCHOR_BITS = 48


class _WindowRuns(NamedTuple):
    """Runs of ``count`` consecutive windows in row ``owner``, beginning at word offset ``start`` of the batch."""

    key: np.ndarray
    content: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    count: np.ndarray


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by single spaces, for every
    row. Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the
    original input. Nothing is removed from a text that is null or shorter than a window. Repeats within a document,
    or between rows with the same id, are kept.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = keyed_texts(docs).select("doc", "text")

    by_anchor = Window.partitionBy("key")
    local_verdict = F.col("mark") % _VERDICTS
    content_differs = F.min("content").over(by_anchor) != F.max("content").over(
        by_anchor
    )
    anchor_verdicts = texts.mapInArrow(
        partial(_emit_anchored_runs, window=window), _WINDOW_RUN_SCHEMA
    ).withColumn(
        "verdict",
        F.when(
            content_differs
            | (F.bit_or("mark").over(by_anchor).bitwiseAND(_SUSPECT) != 0),
            _SUSPECT,
        )
        .when(F.col("ordinal") > F.min("ordinal").over(by_anchor), _REPEATED)
        .otherwise(local_verdict),
    )

    # A retried task must form the same batches, since they determine which rows are salted.
    candidate_docs = texts.join(
        _mark_duplicate_runs(anchor_verdicts), "doc"
    ).sortWithinPartitions("doc")
    is_duplicate = F.col("ordinal") > F.min("ordinal").over(
        Window.partitionBy("key", "content")
    )
    window_verdicts = candidate_docs.mapInArrow(
        partial(_emit_candidate_windows, window=window), _WINDOW_RUN_SCHEMA
    ).withColumn("verdict", F.when(is_duplicate, _REPEATED).otherwise(local_verdict))

    return (
        texts.join(_mark_duplicate_runs(window_verdicts), "doc", "left")
        .select(doc_id_from_key("doc").alias("doc_id"), "text", "marks")
        .mapInArrow(
            partial(_remove_repeated_windows, window=window),
            "doc_id long, n_words long, n_removed long, text string",
        )
    )


def _mark_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Collect the ``marks`` of repeated or suspect runs per ``doc``, updated with their new ``verdict``."""
    mark = F.col("mark") - F.col("mark") % _VERDICTS + F.col("verdict")
    flagged = runs.filter(F.col("verdict") != _OPEN)
    return flagged.groupBy(F.struct("ordinal", "stamp").alias("doc")).agg(
        F.collect_set(mark).alias("marks")
    )


def _emit_anchored_runs(
    rows: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    # Each round shrinks a window's interior by about three symbols, then by a quarter. Stop while a few remain.
    rounds = max(window.bit_length() - 2, 1)
    for batch in batches.rebatch_by_text_size(rows):
        words = batches.split_words(batch["text"])
        word_hashes = batches.word_hashes(words)
        span_hashes = batches.SpanHashes(word_hashes)
        starts = batches.concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        anchor = find_anchors(word_hashes, starts, window, rounds)
        # Include the neighbouring words that determined the symbol's parse, so that few anchors match by chance.
        context_hash = span_hashes.of(
            np.maximum(anchor.start - rounds, starts),
            np.minimum(anchor.end + rounds, starts + window),
        )
        runs = _merge_windows(
            words, starts, (anchor.name ^ context_hash) << (64 - _ANCHOR_BITS)
        )
        runs = _deduplicate_runs(
            runs._replace(
                content=span_hashes.of(runs.start, runs.start + runs.count + window - 1)
            )
        )

        earliest, in_later_doc = _find_first_occurrences(batch, runs.owner, runs.key)
        content_differs = np.isin(
            earliest, earliest[runs.content != runs.content[earliest]], kind="table"
        )
        verdict = np.select(
            [content_differs, in_later_doc], [_SUSPECT, _REPEATED], _OPEN
        )
        yield _to_record_batch(
            batch,
            words,
            runs,
            verdict,
            (verdict != _OPEN) & (earliest != np.arange(len(earliest))),
        )


def _emit_candidate_windows(
    rows: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_text_size(rows):
        words = batches.split_words(batch["text"])
        repeated_starts = _marked_window_starts(batch, words, _REPEATED)
        confirmed_runs = _merge_windows(
            words, repeated_starts, np.zeros(len(repeated_starts), np.uint64)
        )
        yield _to_record_batch(
            batch,
            words,
            confirmed_runs,
            np.full(len(confirmed_runs.key), _REPEATED),
            True,
        )

        word_hashes = batches.word_hashes(words)
        starts = _marked_window_starts(batch, words, _SUSPECT)
        hash_halves = (
            batches.SpanHashes(values).of(starts, starts + window)
            for values in (word_hashes, batches.mix64(word_hashes))
        )
        runs = _deduplicate_runs(_merge_windows(words, starts, *hash_halves))
        _, in_later_doc = _find_first_occurrences(
            batch, runs.owner, runs.key, runs.content
        )
        yield _to_record_batch(
            batch, words, runs, np.where(in_later_doc, _REPEATED, _OPEN), in_later_doc
        )


def _remove_repeated_windows(
    rows: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_text_size(rows):
        words = batches.split_words(batch["text"])
        starts = _include_duplicate_windows(
            _marked_window_starts(batch, words, _REPEATED), words, window
        )
        size = len(words.codes) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=size)
            - np.bincount(starts + window, minlength=size)
        )
        keep_mask = coverage[:-1] == 0
        bounds = batches.offsets(keep_mask)[words.bounds]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(bounds),
                "text": batches.join_words(
                    words._replace(codes=words.codes[keep_mask]), bounds
                ),
            }
        )


def _merge_windows(
    words: batches.TokenizedTexts,
    starts: np.ndarray,
    key: np.ndarray,
    content: np.ndarray | None = None,
) -> _WindowRuns:
    """Merge a row's consecutive windows with the same ``key`` and ``content`` into runs."""
    content = key if content is None else content
    row_indices = words.owners[starts]
    run_starts = np.flatnonzero(
        batches.group_start_mask(
            key, content, row_indices, starts - np.arange(len(starts))
        )
    )
    chunk_counts = -(-np.diff(run_starts, append=len(starts)) // _MAX_RUN_LENGTH)
    run_starts = batches.concat_ranges(run_starts, chunk_counts, _MAX_RUN_LENGTH)
    return _WindowRuns(
        key[run_starts],
        content[run_starts],
        row_indices[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
    )


def _deduplicate_runs(runs: _WindowRuns) -> _WindowRuns:
    """Deduplicate runs within each row, keeping the first occurrence."""
    order = np.argsort(runs.content + runs.owner.view(np.uint64), kind="stable")
    first = np.sort(
        order[
            batches.group_start_mask(
                runs.key[order], runs.content[order], runs.owner[order]
            )
        ]
    )
    return _WindowRuns(*(column[first] for column in runs))


def _include_duplicate_windows(
    starts: np.ndarray, words: batches.TokenizedTexts, window: int
) -> np.ndarray:
    """Return ``starts`` plus the start offsets of identical windows within the same row."""
    row_indices = words.owners
    span_hashes = batches.SpanHashes(batches.mix64(words.codes.astype(np.uint64)))

    def hash_windows(offsets: np.ndarray) -> np.ndarray:
        return span_hashes.of(offsets, offsets + window) + row_indices[offsets].view(
            np.uint64
        )

    rows = np.flatnonzero(np.bincount(row_indices[starts]))
    other_starts = batches.concat_ranges(
        words.bounds[rows], words.counts[rows] - window + 1
    )
    other_starts = other_starts[~np.isin(other_starts, starts, kind="table")]
    match = (
        pc.index_in(
            hash_windows(other_starts), value_set=pa.array(hash_windows(starts))
        )
        .fill_null(-1)
        .to_numpy()
    )
    candidates = other_starts[match >= 0]
    originals = starts[match[match >= 0]]
    words_equal = [
        words.codes[candidates + step] == words.codes[originals + step]
        for step in range(window)
    ]
    return np.concatenate([starts, candidates[np.logical_and.reduce(words_equal)]])


def _find_first_occurrences(
    batch: pa.RecordBatch, row_indices: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each run, find the batch's earliest run with the same ``keys`` and whether its document id is smaller."""
    ordinal = batch["doc"].field("ordinal").to_numpy()[row_indices]
    order = np.lexsort([ordinal, *keys])
    is_group_start = batches.group_start_mask(*(key[order] for key in keys))
    earliest = np.empty_like(order)
    earliest[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return earliest, ordinal > ordinal[earliest]


def _to_record_batch(
    batch: pa.RecordBatch,
    words: batches.TokenizedTexts,
    runs: _WindowRuns,
    verdict: np.ndarray,
    should_salt: np.ndarray | bool,
) -> pa.RecordBatch:
    ordinal, stamp = (
        batch["doc"].field(name).to_numpy()[runs.owner] for name in ("ordinal", "stamp")
    )
    packed_span = (
        (runs.start - words.bounds[runs.owner]) * _MAX_RUN_LENGTH + runs.count - 1
    )
    salted_key = batches.mix64(
        batches.mix64((ordinal ^ stamp).view(np.uint64)) + packed_span.view(np.uint64)
    )
    return pa.record_batch(
        {
            "key": np.where(should_salt, salted_key, runs.key).view(np.int64),
            "content": runs.content.view(np.int64),
            "mark": packed_span * _VERDICTS + verdict,
            "stamp": stamp,
            "ordinal": ordinal,
        }
    )


def _marked_window_starts(
    batch: pa.RecordBatch, words: batches.TokenizedTexts, verdict: int
) -> np.ndarray:
    """Return the sorted, batch-relative start offsets of the windows marked with ``verdict``."""
    packed_spans, verdicts = np.divmod(batch["marks"].flatten().to_numpy(), _VERDICTS)
    rows = pc.list_parent_indices(batch["marks"]).to_numpy()[verdicts == verdict]
    run_starts, extra_windows = np.divmod(
        packed_spans[verdicts == verdict], _MAX_RUN_LENGTH
    )
    return np.sort(
        batches.concat_ranges(words.bounds[rows] + run_starts, extra_windows + 1)
    )
