"""MinHash signatures of word shingles, with Bayesian candidate pruning (Satuluri and Parthasarathy, VLDB 2012)."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tillhouse.llm import batches


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and the LSH parameters used to find similar pairs.

    Texts are similar if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. A pair is a candidate if it matches in any of ``bands`` bands of ``band_values`` MinHash values.
    Its signatures are then compared ``bands_per_step`` bands at a time, and it is pruned once its probability of being
    similar falls below ``tolerance``. The defaults miss fewer than one in a million pairs at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 4
    bands_per_step: int = 8
    tolerance: float = 1e-8

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if (1 - self.threshold**self.band_values) ** self.bands > 1e-3:
            raise ValueError(
                "These bands would miss pairs on the threshold: use more bands, or fewer values in each"
            )

    def min_matches(self, num_compared: int) -> int:
        """Return the minimum number of matching values, out of ``num_compared``, required to keep a pair.

        Under a uniform prior, ``m`` matches out of ``n`` give the similarity a Beta(m + 1, n - m + 1) posterior. Its
        mass above the threshold is the probability of at most ``m`` successes in ``n + 1`` trials with p = threshold.
        """
        trials, p = num_compared + 1, self.threshold
        pmf = (
            math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
            for m in range(num_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))


def shingle_spans(
    words: batches.TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle starts, shingle ends and per-text offsets. A text shorter than ``width`` is a single shingle."""
    counts = np.maximum(words.counts - width + 1, 1)
    starts = batches.concat_ranges(words.bounds[:-1], counts)
    return (
        starts,
        np.minimum(starts + width, np.repeat(words.bounds[1:], counts)),
        batches.offsets(counts),
    )


def compute_signatures(
    hashes: np.ndarray, bounds: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute each text's MinHash signature: the minimum of its shingle ``hashes`` under each permutation."""
    # Odd multipliers permute the odd numbers uniformly. Even values, especially zero, would be the minimum too often.
    values = (hashes >> 32).astype(np.uint32) | 1
    multipliers = (
        batches.mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    return np.column_stack(
        [
            np.minimum.reduceat(values * multiplier, bounds[:-1])
            for multiplier in multipliers
        ]
    )


def prune_candidate_pairs(
    signatures: np.ndarray,
    row_bands: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    rule: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune candidate pairs and return those that remain as row indices into ``signatures``.

    A pair is generated once per matching band. To deduplicate, it is kept only where the band of its rows, given by
    ``row_bands``, is its first matching band.
    """
    matches = np.zeros(len(left), np.int64)
    for first_band in range(0, rule.bands, rule.bands_per_step):
        band_ids = np.arange(
            first_band, min(first_band + rule.bands_per_step, rule.bands)
        )
        num_compared = (band_ids[-1].item() + 1) * rule.band_values
        step_values = signatures[:, first_band * rule.band_values : num_compared]
        is_equal = step_values[left] == step_values[right]
        matches += np.count_nonzero(is_equal, axis=1)
        band_matches = np.logical_and.reduce(
            [is_equal[:, i :: rule.band_values] for i in range(rule.band_values)]
        )
        matched_earlier = (band_matches & (band_ids < row_bands[left, None])).any(
            axis=1
        )
        keep_mask = (matches >= rule.min_matches(num_compared)) & ~matched_earlier
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right


def shingle_sets(
    words: batches.TokenizedTexts, width: int
) -> tuple[list[np.ndarray], int]:
    """Return each text's distinct shingle ids, dictionary-encoded rather than hashed, and the dictionary size."""
    starts, ends, bounds = shingle_spans(words, width)
    codes = np.append(words.codes, np.int32(-1))
    shingle_codes = np.column_stack(
        [codes[np.where(starts + i < ends, starts + i, -1)] for i in range(width)]
    )
    shingles = pa.Array.from_buffers(
        pa.binary(codes.itemsize * width),
        len(shingle_codes),
        [None, pa.py_buffer(shingle_codes)],
    )
    encoded = shingles.dictionary_encode()
    sorted_ids = map(np.sort, np.split(encoded.indices.to_numpy(), bounds[1:-1]))
    return [ids[batches.group_start_mask(ids)] for ids in sorted_ids], len(
        encoded.dictionary
    )
