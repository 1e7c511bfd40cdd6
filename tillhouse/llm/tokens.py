"""Tokenize documents with a pretrained tokenizer and split the token ids into pieces."""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm import batches
from tillhouse.llm.corpus import KEY_TYPE, keyed_texts, get_vocabulary_path

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHE_BYTES = 96 << 20
_SEPARATOR = "~"
_WORDS_PER_CALL = 64
_PIECE_SCHEMA = (
    f"doc {KEY_TYPE}, doc_id long, piece int, start long, length long, ids binary"
)


def tokenize_into_pieces(
    docs: DataFrame, max_length: int, tokenizer_path: str | None = None, end_id: int = 1
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the result into pieces of at most ``max_length`` tokens.

    Returns ``doc``, ``doc_id``, the ``piece`` index, its ``start`` in the document, its ``length``, and its ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. The tokenizer file is read
    on the driver, not on the executors.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_path or get_vocabulary_path("word_bpe_49k.json")
    )
    # Each Python worker reuses its own copy of a broadcast value across tasks, so the word cache is stored there.
    per_worker = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    tokenize_batches = partial(
        _tokenize_and_split,
        per_worker=per_worker,
        by_word=_encodes_words_independently(tokenizer),
        size=max_length,
        end_id=end_id,
    )
    return keyed_texts(docs).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check whether a probe text produces the same token ids when encoded whole and word by word."""
    probe = " It's  one\ttext,\n\nof 12 34 wörds\r\n. "
    return np.array_equal(
        _encode(tokenizer, [probe])[0], _encode(tokenizer, probe.split())[0]
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    parts, counts = [np.empty(0, _TOKEN_ID_DTYPE)], []
    for start in range(0, len(texts), 256):
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts[start : start + 256], add_special_tokens=False
            )
        ]
        counts.extend(map(len, ids))
        parts.append(np.fromiter(chain.from_iterable(ids), _TOKEN_ID_DTYPE))
    return np.concatenate(parts), np.array(counts, np.int64)


def _encode_words(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode like ``_encode``, but join each group of words into one text with a separator token after each word.

    Falls back to encoding words individually if the separator's id also occurs within them.
    """
    separator_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
    if len(separator_ids) != 1 or not words:
        return _encode(tokenizer, words)

    def encode_group(group: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = _encode(tokenizer, [f" {_SEPARATOR} ".join([*group, ""])])
        ends = np.flatnonzero(ids == separator_ids[0])
        if len(ends) != len(group):
            return _encode(tokenizer, group)
        return ids[ids != separator_ids[0]], np.diff(ends, prepend=-1) - 1

    groups = (
        encode_group(words[start : start + _WORDS_PER_CALL])
        for start in range(0, len(words), _WORDS_PER_CALL)
    )
    ids, counts = zip(*groups)
    return np.concatenate(ids), np.concatenate(counts)


class _WordCache:
    """Cache of token ids per word. Tokenization is the main cost, and most words in a batch have been seen before."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids, self._bounds = np.empty(0, _TOKEN_ID_DTYPE), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = batches.split_words(texts)
        cache_indices = self._entries(words.vocabulary.cast(pa.string()))
        starts = self._bounds[cache_indices]
        counts = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        starts = starts[words.codes]
        counts = counts[words.codes]
        return self._ids[batches.concat_ranges(starts, counts)], np.diff(
            batches.offsets(counts)[words.bounds]
        )

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        if self._words.nbytes + self._ids.nbytes + self._bounds.nbytes > _CACHE_BYTES:
            self._forget()
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = vocabulary.take(misses)
        ids, counts = _encode_words(
            self._tokenizer, new_words.to_numpy(zero_copy_only=False).tolist()
        )
        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + np.cumsum(counts)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices


def _tokenize_and_split(
    rows: Iterable[pa.RecordBatch],
    per_worker: Broadcast,
    by_word: bool,
    size: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threading because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = per_worker.value["tokenizer"]
    cache = per_worker.value.setdefault("cache", _WordCache(tokenizer))
    for batch in batches.rebatch_by_text_size(rows):
        ids, counts = (
            cache.encode(batch["text"])
            if by_word
            else _encode(tokenizer, batch["text"].to_pylist())
        )
        ids = np.insert(ids, np.cumsum(counts), end_id)
        counts = counts + 1

        piece_counts = -(-counts // size)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = batches.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(counts[row_indices] - piece_indices * size, size)
        byte_offsets = (batches.offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices),
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * size,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(row_indices),
                    [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
                ),
            }
        )
