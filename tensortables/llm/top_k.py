"""Exact top-k inner-product search over sparse integer vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and every query block is
cogrouped with every candidate block. Each group builds posting lists from its candidates and
accumulates weighted postings into dense per-query score rows, term at a time (Turtle and Flood
1995). Each group emits its top k per query, and Spark merges the results.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensortables.functions import arrays
from tensortables.llm import segments

BLOCK_POSTINGS = 1 << 19

# Fixed cost per row on top of its postings, so that blocks of empty vectors are also bounded.
_ROW_OVERHEAD = 8
_SCORES_PER_CHUNK = 1 << 17
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


class _InvertedIndex(NamedTuple):
    """Maps each of ``terms`` to a posting list of row numbers and weights."""

    n_rows: int
    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    def of(self, term_idx: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[term_idx], self.bounds[term_idx + 1])
        return self.rows[span], self.weights[span]


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to sparse (id, terms, weights), with weights ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = F.col(vector_column)
    dense = vectors.filter(arrays.all_finite(vector)).select(
        F.col(id_column).alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("dense"),
    )
    terms = F.array_compact(
        F.transform("dense", lambda weight, term: F.when(weight != 0, term))
    )
    weights = F.array_remove("dense", 0)
    return dense.select("id", terms.alias("terms"), weights.alias("weights"))


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as (query_id, rank, id, score).

    Both inputs have columns (id, terms, weights); other columns are ignored. Ranks start at 1 and
    ties go to the smaller id. A candidate with no matching terms scores 0 and is still ranked. Rows
    are deduplicated by id. Rows with any null or with mismatched array lengths are dropped. Empty
    input produces an empty result, and a score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = _block_count(queries, block_postings)
    n_candidate_blocks = _block_count(candidates, block_postings)
    query_blocks = queries.withColumns(
        {
            "query_block": _block_id(n_query_blocks),
            "candidate_block": _explode_block_ids(n_candidate_blocks),
        }
    )
    candidate_blocks = candidates.withColumns(
        {
            "query_block": _explode_block_ids(n_query_blocks),
            "candidate_block": _block_id(n_candidate_blocks),
        }
    )

    def search_cogroup(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        hits = _search_block(
            _deduplicate_by_id(query_rows),
            _deduplicate_by_id(candidate_rows),
            k,
            skip_own_id,
        )
        return pa.Table.from_batches(hits, _HITS_SCHEMA)

    group_keys = ["query_block", "candidate_block"]
    hits = query_blocks.groupBy(*group_keys).cogroup(
        candidate_blocks.groupBy(*group_keys)
    )
    hits = hits.applyInArrow(search_cogroup, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    terms, weights = F.col("terms"), F.col("weights")
    has_no_nulls = (
        F.col("id").isNotNull()
        & arrays.all_non_null(terms)
        & arrays.all_non_null(weights)
    )
    return vectors.filter(
        has_no_nulls & (F.array_size(terms) == F.array_size(weights))
    ).select(
        F.col("id").cast("bigint"),
        terms.cast("array<bigint>"),
        weights.cast("array<bigint>"),
    )


def _block_count(vectors: DataFrame, block_postings: int) -> int:
    n_postings = vectors.agg(F.sum(F.array_size("terms") + _ROW_OVERHEAD)).first()[0]
    return math.ceil((n_postings or 1) / block_postings)


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _deduplicate_by_id(vectors: pa.Table) -> pa.Table:
    return vectors.take(np.unique(vectors["id"].to_numpy(), return_index=True)[1])


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    if candidates.num_rows == 0:
        return
    ids = candidates["id"].to_numpy()
    index = _build_inverted_index(candidates)
    max_abs_weight = np.abs(index.weights.astype(float)).max(initial=0)
    batch_size = max(_SCORES_PER_CHUNK // len(ids), 1)
    for offset in range(0, queries.num_rows, batch_size):
        batch = queries[offset : offset + batch_size]
        query_ids = batch["id"].to_numpy()
        query_index = _build_inverted_index(batch)
        eligible = (query_ids[:, None] != ids) | (not skip_own_id)
        if max_abs_weight * np.abs(query_index.weights.astype(float)).sum() >= 2**63:
            _check_overflow(query_index, index, eligible)
        scores = _accumulate_scores(query_index, index)
        rows, columns = _top_k_mask(scores, eligible, k).nonzero()
        yield pa.record_batch(
            [query_ids[rows], ids[columns], scores[rows, columns]], schema=_HITS_SCHEMA
        )


def _build_inverted_index(vectors: pa.Table) -> _InvertedIndex:
    """Index the rows by term, summing the weights of duplicate terms within a row."""
    terms, bounds = segments.flatten(vectors["terms"])
    terms, term_indices = np.unique(terms.to_numpy(), return_inverse=True)
    posting_keys = term_indices * vectors.num_rows + segments.segment_ids(bounds)
    order = np.argsort(posting_keys)
    starts = segments.run_starts(posting_keys[order])
    weights = np.add.reduceat(
        segments.flatten(vectors["weights"])[0].to_numpy()[order], starts
    )
    term_indices, rows = np.divmod(posting_keys[order[starts]], vectors.num_rows)
    term_bounds = np.searchsorted(term_indices, np.arange(len(terms) + 1))
    return _InvertedIndex(vectors.num_rows, terms, term_bounds, rows, weights)


def _accumulate_scores(queries: _InvertedIndex, index: _InvertedIndex) -> np.ndarray:
    scores = np.zeros((queries.n_rows, index.n_rows), queries.weights.dtype)
    _, query_positions, index_positions = np.intersect1d(
        queries.terms, index.terms, return_indices=True
    )
    for query_pos, index_pos in zip(query_positions, index_positions):
        query_rows, query_weights = queries.of(query_pos)
        rows, weights = index.of(index_pos)
        if 4 * len(rows) < index.n_rows:
            scores[np.ix_(query_rows, rows)] += np.outer(query_weights, weights)
        else:
            # Scatter a long posting list into a dense vector once, then update whole score rows.
            dense_weights = np.zeros(index.n_rows, np.int64)
            dense_weights[rows] = weights
            scores[query_rows] += np.outer(query_weights, dense_weights)
    return scores


def _check_overflow(
    queries: _InvertedIndex, index: _InvertedIndex, eligible: np.ndarray
) -> None:
    float_scores = _accumulate_scores(
        queries._replace(weights=queries.weights.astype(float)), index
    )
    if (np.abs(float_scores[eligible]) >= 2**63).any():
        raise OverflowError(
            "an inner product does not fit in 64 bits; use a smaller scale"
        )


def _top_k_mask(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top k eligible scores, breaking ties by lowest column index."""
    kth = max(scores.shape[1] - k, 0)
    partitioned = np.partition(
        np.where(eligible, scores, np.iinfo(np.int64).min), kth, axis=1
    )
    cutoff = partitioned[:, [kth]]
    above = eligible & (scores > cutoff)
    tied = eligible & (scores == cutoff)
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
