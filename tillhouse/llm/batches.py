"""Array helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
MAX_WORD_LENGTH = 128

_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    mask = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(mask).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets(mask)[token_lists.offsets.to_numpy()],
    )


def split_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase texts and tokenize on ASCII non-letters. Words longer than ``MAX_WORD_LENGTH`` are split."""
    lowered = pc.utf8_lower(texts)
    _, offsets_buf, data_buf = lowered.buffers()
    letters_buf = pa.py_buffer(data_buf.to_pybytes().translate(_LETTERS_ONLY))
    letters = pa.Array.from_buffers(
        lowered.type,
        len(lowered),
        [None, offsets_buf, letters_buf],
        offset=lowered.offset,
    )
    words = split_words(letters)
    if pc.utf8_length(words.vocabulary).to_numpy().max(initial=0) <= MAX_WORD_LENGTH:
        return words
    return split_words(
        pc.replace_substring_regex(letters, f"([^ ]{{{MAX_WORD_LENGTH}}})", r"\1 ")
    )


def join_words(words: TokenizedTexts, bounds: np.ndarray) -> pa.Array:
    """Join the words between each pair of consecutive ``bounds`` with single spaces."""
    decoded = words.vocabulary.take(words.codes).cast(pa.string())
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds.astype(np.int32), decoded), " "
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings to UTF-8 encoded Python bytes."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def word_hashes(words: TokenizedTexts) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
    )[words.codes]


class SpanHashes:
    """Polynomial rolling hashes over a sequence of 64-bit values, with constant-time lookup for any span."""

    def __init__(self, values: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values)), out=self._sums[1:])
        self._shifts = _powers(pow(base, -1, 1 << 64), len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``lengths[i]`` values that begin at ``starts[i]`` and increase by ``step``."""
    bounds = offsets(lengths) * step
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(0, bounds[-1], step)


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totalling at most ``target_size`` plus the size of one item."""
    starts = np.flatnonzero(
        group_start_mask(offsets(sizes)[:-1] // target_size)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_size`` bytes of ``text`` to bound a task's working memory."""
    for batch in _release_memory_per_batch(batches):
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_size
        ):
            yield batch[row_slice]


def _release_memory_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Release unused Arrow memory after each batch. Workers are reused across tasks and would otherwise retain it."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of rows with equal numeric ``keys``, followed by the final end offset."""
    return np.append(
        np.flatnonzero(group_start_mask(*(batch[key].to_numpy() for key in keys))),
        len(batch),
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], payload: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys`` to about ``SLICE_BYTES`` of ``payload`` per batch, without splitting groups."""
    pending = []
    for batch in filter(len, _release_memory_per_batch(batches)):
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        group_starts = group_bounds(combined, keys)[:-1]
        group_sizes = np.add.reduceat(
            pc.binary_length(combined[payload]).to_numpy(), group_starts
        )
        for group_slice in chunk_by_size(group_sizes[:-1], SLICE_BYTES):
            yield combined[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        pending = [combined.take(np.arange(group_starts[-1], len(combined)))]
    yield from pending
