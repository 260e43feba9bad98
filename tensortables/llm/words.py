"""Vectorized word splitting and hashing, with no Python loop over texts or words.

Texts are processed as UTF-8 bytes, with A-Z lowercased. A word is a maximal run of non-separator
bytes, identified by a 64-bit hash of all its bytes. A null text has no words.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tensortables.llm import segments

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte and row limits per chunk, so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 12

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte offsets and lengths of the words in ``data``; ``bounds`` groups the words by text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def heads(self, size: int) -> np.ndarray:
        """Return each word's first ``size`` bytes (at most eight), packed into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def hashes(self) -> np.ndarray:
        """Return each word's hash."""
        hashes = mix64(self.heads(8) + self.lengths.view(np.uint64) * _GOLDEN_GAMMA)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * segments.ranges(np.ones_like(long_words), n_tail_blocks)
        blocks = self._read(
            self.starts[word_idx] + offsets,
            np.minimum(self.lengths[word_idx] - offsets, 8),
        )
        blocks = mix64(blocks + offsets.view(np.uint64) * _GOLDEN_GAMMA)
        hashes[long_words] = combine(
            hashes[long_words],
            np.add.reduceat(blocks, segments.sizes_to_bounds(n_tail_blocks)[:-1]),
        )
        return hashes

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _PREFIX_MASKS[sizes]


def split(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> WordSpans:
    """Split each text into word spans."""
    padded = pc.binary_join_element_wise(
        b"", texts.cast(pa.binary()).fill_null(b""), b" "
    )
    raw, text_starts = segments.from_binary_array(padded, np.uint8)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = raw.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[0::2] + 1
    return WordSpans(
        data, starts, edges[1::2] - edges[0::2], np.searchsorted(starts, text_starts)
    )


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of bounded ``text`` size. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for rows in segments.chunk_by_size(
            np.maximum(sizes, CHUNK_BYTES // CHUNK_ROWS), CHUNK_BYTES
        ):
            yield batch[rows]


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word, truncated at the end of its text."""
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    shingle_hashes = hashes.copy()
    for offset in range(1, width):
        extended = shingle_hashes[:-offset] * _GOLDEN_GAMMA + hashes[offset:]
        np.copyto(
            shingle_hashes[:-offset], extended, where=remaining[:-offset] > offset
        )
    return mix64(shingle_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of hashes."""
    return mix64(first * _GOLDEN_GAMMA + second)


def word_count(text: Column | str) -> Column:
    """Return the number of whitespace-separated words, or 0 for null."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([split(chunk["text"]).counts() for chunk in chunks])
        )

    return count(text)
