"""Recompression of a word sequence (Jeż, "Recompression: a simple and powerful technique for word equations").

Each round replaces every run of one symbol, and then every pair of a "left" and a "right" symbol, with a new symbol.
A symbol's name is a hash of its children and its side is one bit of that hash, so all tasks agree on both without
sharing a dictionary. Two equal windows are therefore parsed identically, except for a few boundary symbols
that depend on the surrounding words. The remaining symbols form the window's *interior*.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import group_start_mask, mix64


class Anchors(NamedTuple):
    """One interior symbol per window: its hash (``name``) and the word range ``start:end`` that it covers."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray


class _Level(NamedTuple):
    """One parse level. Symbol ``i`` covers words ``bounds[i]:bounds[i + 1]``; a window's interior is ``low:high``."""

    names: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray
    low: np.ndarray
    high: np.ndarray


def find_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window_size: int, num_rounds: int
) -> Anchors:
    """Return each window's longest interior symbol at the highest level where its interior is non-empty.

    The choice depends only on the window's words, so equal windows have the same anchor at the same offset.
    """
    levels = [
        _Level(
            word_hashes,
            np.arange(len(word_hashes) + 1),
            np.arange(len(starts)),
            starts,
            starts + window_size,
        )
    ]
    for round_index in range(num_rounds):
        levels.append(_compress_pairs(_compress_runs(levels[-1]), round_index))

    anchors = Anchors(
        np.zeros(len(starts), np.uint64), np.zeros_like(starts), np.zeros_like(starts)
    )
    for level in reversed(levels):
        needs_anchor = anchors.end[level.windows] == 0
        windows = level.windows[needs_anchor]
        symbols = _longest_symbols(
            level, level.low[needs_anchor], level.high[needs_anchor]
        )
        anchors.name[windows] = level.names[symbols]
        anchors.start[windows] = level.bounds[symbols]
        anchors.end[windows] = level.bounds[symbols + 1]
    return anchors


def _compress_runs(level: _Level) -> _Level:
    """Replace each run of equal symbols with a single symbol.

    The first and last runs of an interior may extend beyond it, so they are excluded from it.
    """
    start_mask = group_start_mask(level.names)
    run_starts = np.flatnonzero(start_mask)
    run_lengths = np.diff(run_starts, append=len(start_mask)).astype(np.uint64)
    names = level.names[run_starts]
    runs = np.flatnonzero(run_lengths > 1)
    names[runs] = mix64(names[runs] + mix64(run_lengths[runs]))
    return _next_level(level, start_mask, names, 1, 1)


def _compress_pairs(level: _Level, round_index: int) -> _Level:
    """Replace each adjacent left-right pair with a single symbol.

    An interior's leading right symbol or trailing left symbol may pair outside it, so it is excluded from it.
    """
    is_left = (level.names >> round_index & 1).astype(bool)
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    names = level.names.copy()
    names[pair_starts] = mix64(mix64(names[pair_starts]) + names[pair_starts + 1])
    start_mask = np.ones(len(names), bool)
    start_mask[pair_starts + 1] = False
    return _next_level(
        level,
        start_mask,
        names[start_mask],
        ~is_left[level.low],
        is_left[level.high - 1],
    )


def _next_level(
    level: _Level,
    start_mask: np.ndarray,
    names: np.ndarray,
    trim_first: np.ndarray | int,
    trim_last: np.ndarray | int,
) -> _Level:
    parents = np.cumsum(start_mask) - 1
    low = parents[level.low] + trim_first
    high = parents[level.high - 1] + 1 - trim_last
    nonempty = low < high
    return _Level(
        names,
        level.bounds[np.append(start_mask, True)],
        level.windows[nonempty],
        low[nonempty],
        high[nonempty],
    )


def _longest_symbols(level: _Level, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the index of the symbol covering the most words in each range, breaking ties by hash, then position."""
    priority = np.diff(level.bounds) << 32 | (level.names >> 32).astype(np.int64)
    best, best_priority = low, priority[low]
    for offset in range(1, (high - low).max(initial=0)):
        candidate = np.minimum(low + offset, high - 1)
        candidate_priority = priority[candidate]
        best = np.where(candidate_priority > best_priority, candidate, best)
        best_priority = np.maximum(candidate_priority, best_priority)
    return best
