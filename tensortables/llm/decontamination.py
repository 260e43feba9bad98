"""Benchmark contamination detection using a set-similarity join with prefix filtering.

Each window of a benchmark item is a set of (shingle, offset) pairs. A document span that meets the
containment threshold must contain at least one of the window's rarest shingles, called its prefix
(Chaudhuri et al. 2006; Xiao et al. 2008). Only prefixes are joined with the documents. Length and
position filters prune the candidate pairs, and the rest are verified shingle by shingle.

The corpus is scanned twice, to count shingle frequencies and to probe, and no text is shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tensortables.llm import segments, words
from tensortables.operators.joins import many_to_many_join
from tensortables.sources.storage import truncate_lineage, scratch_tables

# The Bloom filter uses one 64-bit cell per key, capped at 32 MiB. Reaching the cap only raises the
# false positive rate, which sends more shingles to the join.
_MIN_FILTER_CELLS = 1 << 16
_MAX_FILTER_CELLS = 1 << 22
_BIT_SHIFTS = (46, 52, 58)

_PROBE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_words", "position", "shingle"], pa.int64())
    | {"around": pa.list_(pa.int64())}
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 3,
    containment_percent: int = 100,
    hit_percent: int = 5,
) -> DataFrame:
    """Match documents (doc_id, text) against benchmark (item_id, text); other columns are ignored.

    Words are runs of letters, digits and non-ASCII characters. Each item is split into sliding
    windows of ``window_words`` words; a shorter item is one window. A window matches a document
    span of equal length with at least ``containment_percent`` of its shingles at the same offsets.

    Returns (doc_id, n_words, n_hit, spans, item_ids, contaminated). ``n_hit`` counts the words
    covered by matches, ``spans`` gives their positions as half-open ranges, and ``item_ids`` lists
    the matched items. A document is ``contaminated`` if it has matches and they cover at least
    ``hit_percent`` of its words.

    Null and empty texts have no words and match nothing. Items with a null id count towards matches
    but are not listed. Documents with a null id are dropped, and rows with the same id are treated
    as duplicates and counted once. Either table may be empty.
    """
    if not (1 <= shingle_words <= window_words and 0 < containment_percent <= 100):
        raise ValueError(
            "need 1 <= shingle_words <= window_words, 0 < containment_percent <= 100"
        )
    texts = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), "text"
    )
    radius = window_words - shingle_words
    with scratch_tables(documents.sparkSession, "decontamination") as materialize:
        windows = materialize(
            _windows(benchmark, window_words, shingle_words, containment_percent)
        )
        widths = windows.agg(
            F.collect_set(F.least("length", F.lit(shingle_words)))
        ).first()[0]
        window_shingles = windows.select(
            "window", F.posexplode("shingles").alias("offset", "shingle")
        )
        frequencies = materialize(
            _count_shingles(texts, widths, _build_bloom_filter(window_shingles))
        )
        prefixes = materialize(
            _explode_prefixes(
                windows, window_shingles.join(frequencies, "shingle", "left")
            )
        )
        probes = materialize(
            _build_probes(texts, widths, radius, _build_bloom_filter(prefixes))
        )
        occurrences = _find_occurrences(
            probes.where("shingle IS NOT NULL"), prefixes, radius
        )
        doc_lengths = probes.where("shingle IS NULL").select("doc_id", "n_words")
        findings = doc_lengths.unionByName(occurrences, allowMissingColumns=True)
        return truncate_lineage(_summarise_contamination(findings, hit_percent))


def _windows(
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment_percent: int,
) -> DataFrame:
    """Return the distinct benchmark windows as (shingles, length, item_ids, window, needed)."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunk_batches(batches):
            tokens = words.split(chunk["text"], words.NOT_ALPHANUMERIC)
            lengths = np.minimum(tokens.counts(), window_words)
            n_windows = np.where(lengths > 0, tokens.counts() - lengths + 1, 0)
            item_idx = segments.segment_ids(segments.sizes_to_bounds(n_windows))
            starts = segments.ranges(tokens.bounds[:-1], n_windows)
            sizes = np.maximum(lengths[item_idx] - shingle_words + 1, 1)
            shingles = words.shingles(tokens.hashes(), tokens.bounds, shingle_words)
            columns = [
                chunk["item_id"].take(item_idx),
                lengths[item_idx],
                _slice_shingles(shingles, starts, sizes),
            ]
            yield pa.record_batch(columns, ["item_id", "length", "shingles"])

    items = benchmark.select("item_id", "text")
    schema = f"item_id {items.dtypes[0][1]}, length bigint, shingles array<bigint>"
    min_overlap = F.ceil(F.array_size("shingles") * containment_percent / 100)
    return (
        items.mapInArrow(extract_windows, schema)
        .groupBy("shingles", "length")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumns(
            {"window": F.xxhash64("shingles"), "needed": min_overlap.cast("int")}
        )
    )


def _build_bloom_filter(keys: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter over the ``shingle`` column."""
    n_cells = min(
        max(1 << keys.count().bit_length(), _MIN_FILTER_CELLS), _MAX_FILTER_CELLS
    )
    bitmask_sql = " | ".join(
        f"(1L << int((shingle >> {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell_idx = F.col("shingle").bitwiseAND(n_cells - 1).alias("cell")
    nonzero_cells = (
        keys.groupBy(cell_idx)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(cells)


def _query_bloom_filter(shingles: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the positions of the shingles that pass a Bloom filter."""
    bits = cells[shingles & (len(cells) - 1)]
    positions = np.flatnonzero(bits)
    for shift in _BIT_SHIFTS:
        positions = positions[
            (bits[positions] >> ((shingles[positions] >> shift) & 63)) & 1 == 1
        ]
    return positions


def _count_shingles(
    texts: DataFrame, widths: Sequence[int], bloom_filter: Broadcast
) -> DataFrame:
    """Return (shingle, frequency) for the corpus shingles that pass the Bloom filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunk_batches(batches):
            tokens = words.split(chunk["text"], words.NOT_ALPHANUMERIC)
            hashes = tokens.hashes()
            for width in widths:
                shingles = words.shingles(hashes, tokens.bounds, width).view(np.int64)
                frequencies = np.unique_counts(
                    shingles[_query_bloom_filter(shingles, bloom_filter.value)]
                )
                yield pa.record_batch(
                    {"shingle": frequencies.values, "n": frequencies.counts}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "shingle bigint, n bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))


def _explode_prefixes(windows: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Explode each window into one row per (shingle, offset) in its prefix."""
    shingle_struct = F.struct(
        F.zeroifnull("frequency").alias("frequency"), "shingle", "offset"
    )
    ranked_df = window_shingles.groupBy("window").agg(
        F.sort_array(F.collect_list(shingle_struct)).alias("by_rarity")
    )
    prefix = F.slice("by_rarity", 1, F.array_size("shingles") - F.col("needed") + 1)
    return windows.join(ranked_df, "window").select(*windows.columns, F.inline(prefix))


def _build_probes(
    texts: DataFrame, widths: Sequence[int], radius: int, bloom_filter: Broadcast
) -> DataFrame:
    """Return document shingles that pass the Bloom filter, with their context within ``radius``.

    Also emits one row per document containing only its id and word count.
    """

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunk_batches(batches):
            tokens = words.split(chunk["text"], words.NOT_ALPHANUMERIC)
            hashes = tokens.hashes()
            bounds = tokens.bounds
            n_words = tokens.counts()
            null_cols = [
                pa.nulls(len(chunk), dtype) for dtype in _PROBE_SCHEMA.types[2:]
            ]
            yield pa.record_batch(
                [chunk["doc_id"], n_words, *null_cols], schema=_PROBE_SCHEMA
            )
            for width in widths:
                shingles = words.shingles(hashes, bounds, width).view(np.int64)
                positions = _query_bloom_filter(shingles, bloom_filter.value)
                doc_idx = np.searchsorted(bounds, positions, "right") - 1
                starts = np.maximum(positions - radius, bounds[doc_idx])
                context = _slice_shingles(
                    shingles,
                    starts,
                    np.minimum(positions + radius + 1, bounds[doc_idx + 1]) - starts,
                )
                location_cols = [
                    chunk["doc_id"].take(doc_idx),
                    n_words[doc_idx],
                    positions - bounds[doc_idx],
                ]
                yield pa.record_batch(
                    [*location_cols, shingles[positions], context], schema=_PROBE_SCHEMA
                )

    return texts.mapInArrow(probe_partition, from_arrow_schema(_PROBE_SCHEMA))


def _slice_shingles(
    shingles: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    values = shingles.view(np.int64)[segments.ranges(starts, sizes)]
    return segments.to_list_array(values, segments.sizes_to_bounds(sizes))


def _find_occurrences(probes: DataFrame, prefixes: DataFrame, radius: int) -> DataFrame:
    """Return (doc_id, occurrence, item_ids) for document spans that match a benchmark window."""
    length = F.col("length")
    n_words = F.col("n_words")
    start = F.col("position") - F.col("offset")
    within_bounds = (length <= n_words) & start.between(0, n_words - length)

    context_offset = F.least("position", F.lit(radius)) - F.col("offset")
    span_shingles = F.slice(
        "around", (context_offset + 1).cast("int"), F.array_size("shingles")
    )
    aligned_matches = F.array_remove(
        F.zip_with(span_shingles, "shingles", lambda a, b: a == b), False
    )
    is_contained = F.when(
        within_bounds, F.array_size(aligned_matches) >= F.col("needed")
    )

    occurrence = F.struct(start.alias("first"), (start + length - 1).alias("last"))
    candidate_pairs = many_to_many_join(
        probes, prefixes, ["shingle"], "doc_id", "window"
    )
    return candidate_pairs.where(is_contained).select(
        "doc_id", occurrence.alias("occurrence"), "item_ids"
    )


def _summarise_contamination(findings: DataFrame, hit_percent: int) -> DataFrame:
    hit_positions = F.transform(
        F.collect_set("occurrence"),
        lambda span: F.sequence(span["first"], span["last"]),
    )
    per_document_df = findings.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        _sorted_union(hit_positions).alias("hit"),
        _sorted_union(F.collect_set("item_ids")).alias("item_ids"),
    )
    n_hit = F.array_size("hit").cast("bigint")
    next_positions = F.transform("hit", lambda pos: pos + 1)
    starts = F.array_except("hit", next_positions)
    stops = F.array_except(next_positions, "hit")
    return per_document_df.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.arrays_zip(starts.alias("start"), stops.alias("stop")).alias("spans"),
        "item_ids",
        ((n_hit > 0) & (100 * n_hit >= hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
