"""Shared counting, storage and lookup utilities for the n-gram language models.

Each text is tokenized into its words plus one end token, and left-padded with end tokens to give
the first word a context. A model has one sharded table per n-gram length, starting at 0. Each table
stores n-gram counts and, below the highest order, each n-gram's context total and backoff weight.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tensortables.llm import segments, shards, words
from tensortables.llm.shards import Entries, ShardedTable
from tensortables.sources.storage import (
    find_bucket_keys,
    truncate_lineage,
    scratch_tables,
    create_small_dataframe,
    write_new,
)

# Target bytes of text per document block and per model shard. Bounds task memory usage.
BLOCK_BYTES = 4 << 20

# Every block sends a row to every shard. Above this block count, the numbers of blocks and shards
# scale with the square root of the corpus size, so the shuffle row count grows only linearly. The
# resulting growth in block size is capped to limit memory usage.
_BLOCKS_BEFORE_GROWTH = 128
_MAX_GROWTH = 4

# Hash of a newline, which cannot appear in a word.
_END_TOKEN_HASH = words.split(pa.array(["\n"]), separators=b" ").hashes()[0]
_BYTES_PER_DOCUMENT = 32
_METADATA_SCHEMA = "n_shards int, discounts array<array<double>>, total bigint, n_words bigint, n_buckets int"

Tokenizer = Callable[[words.WordSpans], np.ndarray]


class FrequencySpectrum(NamedTuple):
    """Counts of counts: ``n[r]`` is the number of n-grams with count r, for small r.

    ``distinct`` is the number of distinct n-grams and ``total`` is the sum of their counts.
    """

    n: list[int]
    total: int
    distinct: int


class Model(NamedTuple):
    """An n-gram model whose k-grams are stored in ``tables[k]``.

    A k-gram with count r is discounted by ``discounts[k - 1][r]``, or by the last entry if r is out
    of range. ``n_words`` is the number of distinct unigrams and ``total`` is the sum of their counts.
    """

    tables: list[ShardedTable]
    discounts: list[np.ndarray]
    total: int
    n_words: int


class NgramStats(NamedTuple):
    """Per-token statistics for one n-gram length: the count of the n-gram ending at the token, its
    discounted probability, and its context's backoff weight (1 for an unseen context).
    """

    seen: np.ndarray
    probability: np.ndarray
    weight: np.ndarray


def count(
    documents: DataFrame,
    order: int,
    tokenizer: Tokenizer,
    suffix_count_fn: Callable[[np.ndarray], np.ndarray],
    block_bytes: int,
    folder: str,
) -> list[ShardedTable]:
    """Count the n-grams of lengths 1 to ``order`` in all texts, keyed by their tokens.

    The highest order is counted directly from the text. For lower orders, ``suffix_count_fn`` maps
    each n-gram's count to its contribution to its suffix. The tables are written to ``folder``.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, got {order}")

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for chunk in words.chunk_batches(batches):
            grams, _ = _extract_ngrams(chunk["text"], order, tokenizer)
            yield Entries(grams, np.ones((len(grams), 1), bool))

    def to_suffixes(grams: Entries) -> Entries:
        return Entries(grams.keys[:, 1:], suffix_count_fn(grams.values))

    texts = documents.select("text")
    n_shards = _block_count(texts, block_bytes)
    tables = []
    buckets = shards.plan_buckets(texts.sparkSession, n_shards)
    sums = shards.partial_sums(texts, emit_occurrences, n_shards)
    while True:
        merged = shards.merge(sums, n_shards, buckets, 1)
        tables.insert(0, _save_table(folder, order - len(tables), merged))
        if len(tables) == order:
            return tables
        sums = tables[0].partial_sums(to_suffixes)


def compute_frequency_spectra(
    counts: Sequence[ShardedTable], max_count: int
) -> list[FrequencySpectrum]:
    """For each table, compute the number of n-grams with each count from 1 to ``max_count``."""
    n_bins = max_count + 2

    def build_histogram(
        table_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = shards.decode_values(batch)
            bins = np.minimum(values, n_bins - 1).astype(np.intp)
            n = np.bincount(bins, minlength=n_bins)
            total = np.bincount(bins, values, n_bins).astype(np.int64)
            cell = table_index * n_bins + np.arange(n_bins)
            yield pa.record_batch({"cell": cell, "n": n, "total": total})

    schema = "cell long, n long, total long"
    histograms = (
        table.rows.select("small", "values").mapInArrow(
            partial(build_histogram, k), schema
        )
        for k, table in enumerate(counts)
    )
    sums = np.zeros((len(counts) * n_bins, 2), np.int64)
    for cell, *cell_sums in (
        reduce(DataFrame.union, histograms).groupBy("cell").sum("n", "total").collect()
    ):
        sums[cell] = cell_sums
    by_table = sums.reshape(len(counts), n_bins, 2).mT.tolist()
    return [FrequencySpectrum(n[:-1], sum(totals), sum(n)) for n, totals in by_table]


def get_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Return the discount for each count."""
    return discounts[np.minimum(counts, len(discounts) - 1).astype(np.intp)]


def context_terms(
    grams: Entries, discounts: np.ndarray, lower: np.ndarray | float = 0
) -> Entries:
    """Return each n-gram's count, discount and lower-order probability, keyed by its context."""
    values = np.zeros((len(grams.keys), 4))
    values[:, 1] = grams.values[:, 0]
    values[:, 2], values[:, 3] = get_discounts(grams.values[:, 0], discounts), lower
    return Entries(shards.fold(grams.keys[:, :-1])[:, None], values)


def save_contexts(
    folder: str,
    counts: Sequence[ShardedTable],
    length: int,
    terms: DataFrame,
    weight_fn: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ],
) -> ShardedTable:
    """Write the model table for an n-gram length below the highest order.

    ``terms`` holds partial sums of ``context_terms``. The first of its four values is reserved for
    the n-gram's own count. ``weight_fn`` maps the other three to the context's total and weight.
    """

    def to_count_entries(grams: Entries) -> Entries:
        return Entries(_fold_keys(grams).keys, np.pad(grams.values, [(0, 0), (0, 3)]))

    def finalize(sums: np.ndarray) -> np.ndarray:
        return np.column_stack([sums[:, 0], *weight_fn(*sums[:, 1:].T)])

    if length > 0:
        terms = terms.union(counts[length - 1].mapped(to_count_entries, 4).rows)
    merged = shards.merge(terms, counts[0].n_shards, counts[0].buckets, 3, finalize)
    return _save_table(folder, length, merged)


def save_model(
    folder: str,
    counts: Sequence[ShardedTable],
    contexts: list[ShardedTable],
    discounts: list[np.ndarray],
    unigram_spectrum: FrequencySpectrum,
) -> Model:
    """Write the highest-order table and return the model. The metadata is written last."""
    top_table = _save_table(folder, len(counts), counts[-1].mapped(_fold_keys, 1))
    discount_lists = [order_discounts.tolist() for order_discounts in discounts]
    metadata = (
        top_table.n_shards,
        discount_lists,
        unigram_spectrum.total,
        unigram_spectrum.distinct,
        len(top_table.buckets),
    )
    write_new(
        create_small_dataframe(
            top_table.rows.sparkSession, [metadata], _METADATA_SCHEMA
        ),
        f"{folder}/figures",
    )
    return Model(
        [*contexts, top_table],
        discounts,
        unigram_spectrum.total,
        unigram_spectrum.distinct,
    )


def load(spark: SparkSession, folder: str) -> Model:
    """Load a saved model. A model saved without bucketing is shuffled on every lookup."""
    metadata = spark.read.schema(_METADATA_SCHEMA).parquet(f"{folder}/figures")
    n_shards, discounts, total, n_words, n_buckets = metadata.first()
    buckets = find_bucket_keys(spark, n_buckets) if n_buckets else ()
    tables = [
        shards.read(spark, f"{folder}/length_{length}", n_shards, width, buckets)
        for length, width in enumerate([3] * len(discounts) + [1])
    ]
    return Model(tables, list(map(np.array, discounts)), total, n_words)


def sum_over_tokens(
    documents: DataFrame,
    model: Model,
    tokenizer: Tokenizer,
    metrics: dict[str, Callable[[list[NgramStats]], np.ndarray]],
    passes: int,
    block_bytes: int,
) -> DataFrame:
    """Replace each row's ``text`` with ``n_tokens`` and the sum of each metric over its tokens."""
    discounts = model.discounts
    passthrough_cols = [column for column in documents.columns if column != "text"]
    metrics_ddl = ", ".join(
        ["n_tokens bigint", *(f"{name} double" for name in metrics)]
    )
    schema = StructType(
        [*documents.select(*passthrough_cols).schema, *StructType.fromDDL(metrics_ddl)]
    )

    def score_chunk(
        chunk: pa.RecordBatch, bounds: np.ndarray, *lookups: np.ndarray
    ) -> pa.RecordBatch:
        stats = list(
            map(partial(_compute_ngram_stats, bounds), lookups, lookups[1:], discounts)
        )
        sums = (
            np.add.reduceat(metric_fn(stats), bounds[:-1], dtype=float)
            for metric_fn in metrics.values()
        )
        return pa.record_batch(
            [*chunk.select(passthrough_cols).columns, np.diff(bounds), *sums],
            schema.names,
        )

    def prepare_block(
        block: pa.Table,
    ) -> tuple[list[np.ndarray], Callable[..., pa.Table]]:
        chunks = list(words.chunk_batches(block.to_batches()))
        bounds, *keys = zip(
            *(
                _build_lookup_keys(chunk["text"], len(discounts), tokenizer)
                for chunk in chunks
            )
        )

        def score_block(*lookups: np.ndarray) -> pa.Table:
            chunk_ends = (
                np.cumsum(list(map(len, keys_by_chunk))) for keys_by_chunk in keys
            )
            return pa.Table.from_batches(
                map(score_chunk, chunks, bounds, *map(np.split, lookups, chunk_ends))
            )

        return list(map(np.concatenate, keys)), score_block

    n_blocks = _block_count(documents, block_bytes)
    block_id = F.pmod(F.xxhash64(*documents.columns), F.lit(n_blocks)).cast("int")
    blocks = documents.withColumn("block", block_id)
    with scratch_tables(documents.sparkSession, "ngram-scores") as store:
        sums = shards.join(
            blocks, n_blocks, model.tables, prepare_block, schema, store, passes
        )
        return truncate_lineage(sums)


def _save_table(folder: str, length: int, table: ShardedTable) -> ShardedTable:
    return table.stored(f"{folder}/length_{length}")


def _fold_keys(grams: Entries) -> Entries:
    return Entries(shards.fold(grams.keys)[:, None], grams.values)


def _block_count(documents: DataFrame, block_bytes: int) -> int:
    size = F.zeroifnull(F.octet_length("text")).cast("bigint") + _BYTES_PER_DOCUMENT
    n_blocks = (documents.agg(F.sum(size)).first()[0] or 1) / block_bytes
    growth = np.clip(math.sqrt(n_blocks / _BLOCKS_BEFORE_GROWTH), 1, _MAX_GROWTH)
    return math.ceil(n_blocks / growth)


def _extract_ngrams(
    texts: pa.Array, order: int, tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token, as a row of hashes, and each text's token offsets."""
    word_spans = words.split(texts)
    n_tokens = word_spans.counts() + 1
    text_starts = segments.sizes_to_bounds(n_tokens + order - 1)
    padded = np.full(text_starts[-1], _END_TOKEN_HASH)
    padded[segments.ranges(text_starts[:-1] + order - 1, word_spans.counts())] = (
        tokenizer(word_spans)
    )
    gram_starts = segments.ranges(text_starts[:-1], n_tokens)
    grams = np.column_stack([padded[offset:][gram_starts] for offset in range(order)])
    return grams, segments.sizes_to_bounds(n_tokens)


def _build_lookup_keys(
    texts: pa.Array, order: int, tokenizer: Tokenizer
) -> tuple[np.ndarray, ...]:
    """Return each text's token offsets, followed by the lookup keys for each n-gram length.

    Each key array begins with the start-of-text context, followed by one key per token. Length 0
    has only the first key.
    """
    grams, bounds = _extract_ngrams(texts, order, tokenizer)
    grams = np.vstack([np.full(order, _END_TOKEN_HASH), grams])
    suffixes = [grams[:1, :0], *(grams[:, -length:] for length in range(1, order + 1))]
    return bounds, *map(shards.fold, suffixes)


def _compute_ngram_stats(
    bounds: np.ndarray, shorter: np.ndarray, grams: np.ndarray, discounts: np.ndarray
) -> NgramStats:
    """Compute per-token statistics. The context is the (n-1)-gram ending at the previous token."""
    context_indices = np.arange(bounds[-1])
    context_indices[bounds[:-1]] = 0
    counts, (_, total, weight) = (
        grams[1:, 0],
        shorter.take(context_indices, axis=0, mode="clip").T,
    )
    probability = (counts - get_discounts(counts, discounts)) / np.maximum(total, 1)
    return NgramStats(counts, probability, np.where(total > 0, weight, 1))
