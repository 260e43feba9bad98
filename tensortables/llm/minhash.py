"""Shingle sets, MinHash signatures, and a sequential test for pruning candidate pairs.

A signature stores one byte of each minimum hash (Li and König 2010), so two sets with Jaccard
similarity J match at a given position with probability J + (1 - J) / 256.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tensortables.llm import segments, words

SIGNATURE_SIZE = 256
BATCH_SIZE = 32

# A band's bytes and its index must fit in one 64-bit key.
_MAX_BAND_SIZE = 7
# The row index is packed into the top bits of each shingle hash, so that one sort orders many sets.
_ROW_BITS = (words.CHUNK_ROWS - 1).bit_length()
_MULTIPLIERS = (
    words.mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text in a flat array, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the size of each set."""
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set. Sets with equal digests are treated as equal."""
        mixed_hashes = words.mix64(self.hashes)
        prefix_sums = np.zeros((2, len(mixed_hashes) + 1), np.uint64)
        np.cumsum(
            [mixed_hashes, words.mix64(mixed_hashes)], axis=1, out=prefix_sums[:, 1:]
        )
        return np.diff(prefix_sums[:, self.bounds]).T

    def signatures(self) -> np.ndarray:
        """Return each set's MinHash signature as a row of bytes, all zeros for an empty set."""
        is_nonempty = self.sizes() > 0
        starts = self.bounds[:-1][is_nonempty]
        values = self.hashes.astype(np.uint32)
        min_hashes = np.array(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in _MULTIPLIERS
            ]
        )
        signatures = np.zeros((len(is_nonempty), SIGNATURE_SIZE), np.uint8)
        signatures[is_nonempty] = words.mix64(min_hashes.T.astype(np.uint64)).astype(
            np.uint8
        )
        return signatures


def build_shingle_sets(batches: Iterable[pa.RecordBatch], width: int) -> ShingleSets:
    """Return each ``text``'s set of ``width``-word shingles. A shorter text has one, or none if empty."""
    hashes, sizes = [], []
    for chunk in words.chunk_batches(batches):
        spans = words.split(chunk["text"])
        n_shingles = np.maximum(spans.counts() - width + 1, spans.counts() > 0)
        shingles = words.shingles(spans.hashes(), spans.bounds, width)
        shingles = shingles[segments.ranges(spans.bounds[:-1], n_shingles)]
        row_prefixes = np.arange(len(chunk), dtype=np.uint64) << (64 - _ROW_BITS)
        packed_keys = np.sort(
            np.repeat(row_prefixes, n_shingles) | (shingles >> _ROW_BITS)
        )
        packed_keys = packed_keys[segments.run_starts(packed_keys)]
        hashes.append(packed_keys << _ROW_BITS >> _ROW_BITS)
        sizes.append(
            np.diff(np.searchsorted(packed_keys, row_prefixes), append=len(packed_keys))
        )
    return ShingleSets(
        np.concatenate(hashes), segments.sizes_to_bounds(np.concatenate(sizes))
    )


class Screen(NamedTuple):
    """Parameters for generating and pruning candidate pairs: the bytes per LSH band, and the
    minimum cumulative matches a pair needs after each batch.
    """

    band_size: int
    min_agreements: tuple[int, ...]

    @classmethod
    def tuned(cls, similarity: float, miss_probability: float) -> "Screen":
        """Choose the strictest settings with a false negative rate of about ``miss_probability``.

        Half of the error budget goes to LSH banding. The rest is split across the batches: a pair
        is pruned once its posterior probability of being similar, under a uniform prior, falls
        below the per-batch budget (Satuluri and Parthasarathy 2012).
        """
        match_rate = similarity + (1 - similarity) / 256
        error_budget = miss_probability / 2
        valid_sizes = [
            size
            for size in range(1, _MAX_BAND_SIZE + 1)
            if (1 - match_rate**size) ** (SIGNATURE_SIZE // size) <= error_budget
        ]
        if not valid_sizes:
            raise ValueError(
                "the similarity is too low for so small a miss probability"
            )
        batch_ends = range(BATCH_SIZE, SIGNATURE_SIZE + 1, BATCH_SIZE)
        return cls(
            valid_sizes[-1],
            tuple(
                _min_required_matches(n, match_rate, error_budget / len(batch_ends))
                for n in batch_ends
            ),
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH key per signature and band: the band's bytes, with its index as the top byte."""
        n_bands = SIGNATURE_SIZE // self.band_size
        keys = np.zeros((len(signatures), n_bands, 8), np.uint8)
        band_bytes = signatures[:, : n_bands * self.band_size]
        keys[:, :, : self.band_size] = band_bytes.reshape(-1, n_bands, self.band_size)
        keys[:, :, 7] = np.arange(n_bands)
        return keys.view("<i8")[:, :, 0]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs that pass every batch, stopping early for pruned pairs."""
        active_pairs = np.arange(len(left))
        n_matches = np.zeros(len(left), np.int64)
        for start, min_matches in zip(
            range(0, SIGNATURE_SIZE, BATCH_SIZE), self.min_agreements
        ):
            batch = np.ascontiguousarray(signatures[:, start : start + BATCH_SIZE])
            is_match = batch.take(left[active_pairs], axis=0) == batch.take(
                right[active_pairs], axis=0
            )
            n_matches += np.bitwise_count(np.packbits(is_match).view(np.uint32))
            active_pairs = active_pairs[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return active_pairs


def _min_required_matches(
    n_compared: int, match_rate: float, error_budget: float
) -> int:
    """Return the smallest m for which P(rate >= match_rate | m of n match) >= error_budget.

    That tail of the Beta posterior equals P(Binomial(n + 1, match_rate) <= m).
    """
    trials, posterior = n_compared + 1, 0.0
    for m in range(n_compared):
        posterior += (
            math.comb(trials, m) * match_rate**m * (1 - match_rate) ** (trials - m)
        )
        if posterior >= error_budget:
            return m
    return n_compared
