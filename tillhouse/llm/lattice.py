"""Vectorised forward-backward algorithm over all subword segmentations of a batch of words.

Words are prefixed with a space and concatenated into one byte array. Each position is a lattice node, and each piece
that matches the bytes between two positions is an edge. Every single byte is a piece, so every word has a path.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import batches


class PieceTrie:
    """Trie of reversed pieces. Node 0 is the dead state (no match) and node 1 is the root."""

    def __init__(self, pieces: Sequence[bytes]):
        nodes = {b"": 1}
        for piece in pieces:
            for start in reversed(range(len(piece))):
                nodes.setdefault(piece[start:], len(nodes) + 1)
        self.children = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        for suffix, node in nodes.items():
            if suffix:
                self.children[nodes[suffix[1:]], suffix[0]] = node
        self.piece = np.full(len(nodes) + 1, -1)
        self.piece[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))


class Lattice:
    """Lattice of all subword segmentations of ``words``."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        lengths = pc.binary_length(words).to_numpy() + 1
        # A padding byte separates each word's last node from the next word's first node.
        self._bytes = np.frombuffer(
            b" " + b"\0 ".join(batches.as_bytes(words)) + b"\0", np.uint8
        )
        self._starts = batches.offsets(lengths + 1)[:-1]
        self._ends = self._starts + lengths
        self._edges = list(self._find_edges(lengths, trie))

    def _find_edges(
        self, lengths: np.ndarray, trie: PieceTrie
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield groups of edges as (end nodes, piece length, piece ids), ordered by end offset within the word."""
        for end_offset in range(1, lengths.max(initial=0) + 1):
            ends = self._starts[lengths >= end_offset] + end_offset
            nodes = 1
            for length in range(1, end_offset + 1):
                nodes = trie.children[nodes, self._bytes[ends - length]]
                active = np.flatnonzero(nodes)
                if not len(active):
                    break
                ends, nodes = ends[active], nodes[active]
                piece_ids = trie.piece[nodes]
                matches = np.flatnonzero(piece_ids >= 0)
                yield ends[matches], length, piece_ids[matches]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over segmentations, for each column of ``log_probs``."""
        return self._forward(log_probs)[self._ends]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, given the ``log_probs`` of a single model."""
        forward = self._forward(log_probs)
        backward = np.full_like(forward, -np.inf)
        backward[self._ends] = np.log(word_counts) - forward[self._ends]
        counts = np.zeros(len(log_probs))
        for ends, length, piece_ids in reversed(self._edges):
            starts = ends - length
            suffix_scores = log_probs[piece_ids] + backward[ends]
            backward[starts] = np.logaddexp(backward[starts], suffix_scores)
            np.add.at(counts, piece_ids, np.exp(forward[starts] + suffix_scores))
        return counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.zeros((len(self._bytes), *log_probs.shape[1:]), log_probs.dtype)
        for ends, length, piece_ids in self._edges:
            path_scores = forward.take(ends - length, axis=0) + log_probs.take(
                piece_ids, axis=0
            )
            forward[ends] = (
                path_scores
                if length == 1
                else _log_add_exp(forward.take(ends, axis=0), path_scores)
            )
        return forward


def _log_add_exp(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` for finite values using operations that NumPy vectorises."""
    return np.maximum(x, y) + np.log(1 + np.exp(-np.abs(x - y)))
