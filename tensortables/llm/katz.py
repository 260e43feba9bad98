"""A backoff language model with Good-Turing discounts (Katz 1987).

An observed n-gram gets its discounted relative frequency. An unseen n-gram backs off to the
next lower order, scaled by a backoff weight that makes the context's probabilities sum to
exactly 1. The mass discounted from unigrams goes to the unknown token, which represents all
out-of-vocabulary words. Rare n-grams are not pruned.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.llm import ngrams, shards, words
from tensortables.llm.ngrams import BLOCK_BYTES, NgramStats, Model
from tensortables.llm.shards import ShardedTable
from tensortables.sources.storage import Store, scratch_folder, scratch_tables

# Counts above this value are not discounted.
_MAX_DISCOUNTED_COUNT = 5
_FALLBACK_DISCOUNT = 0.5


def fit(
    documents: DataFrame,
    model_dir: str,
    order: int = 2,
    passes: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> Model:
    """Train a model on the ``text`` column and save it to a new directory for ``ngrams.load``.

    Null text is treated as empty, and duplicate rows are each counted. A model trained on no text
    has an empty vocabulary and assigns probability 1 to the unknown token. Increasing ``passes``
    reduces shuffle space without changing the result.
    """
    spark = documents.sparkSession
    tokenizer = words.WordSpans.hashes
    with scratch_tables(spark, "katz") as store, scratch_folder(
        spark, "katz-counts"
    ) as scratch_dir:
        counts = ngrams.count(
            documents, order, tokenizer, np.asarray, block_bytes, scratch_dir
        )
        spectra = ngrams.compute_frequency_spectra(counts, _MAX_DISCOUNTED_COUNT + 1)
        discounts = [good_turing_discounts(spectrum.n) for spectrum in spectra]
        terms_df = counts[0].partial_sums(
            partial(ngrams.context_terms, discounts=discounts[0])
        )
        contexts = [
            ngrams.save_contexts(
                model_dir, counts, 0, terms_df, _total_and_backoff_weight
            )
        ]
        for length in range(1, order):
            lower_order = (
                counts[length - 1],
                contexts[length - 1],
                discounts[length - 1],
            )
            terms_df = _compute_backoff_terms(
                counts[length], discounts[length], *lower_order, store, passes
            )
            contexts.append(
                ngrams.save_contexts(
                    model_dir, counts, length, terms_df, _total_and_backoff_weight
                )
            )
        return ngrams.save_model(model_dir, counts, contexts, discounts, spectra[0])


def score(
    documents: DataFrame,
    model: Model,
    passes: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for each row of (doc_id, text).

    ``score`` is the log10 probability of the whole text. ``base_score`` is the same under an
    add-one smoothed unigram baseline, and ``n_known`` counts the tokens seen in training. Null
    text is treated as empty, so only the end token is scored. Duplicate rows and null ids pass
    through, other columns are ignored, and empty input produces an empty result.
    """
    add_one_total = model.total + model.n_words + 1
    metrics = {
        "n_known": lambda levels: levels[0].seen > 0,
        "base_score": lambda levels: np.log10((levels[0].seen + 1) / add_one_total),
        "score": lambda levels: np.log10(_backoff_probability(levels)),
    }
    text_df = documents.select("doc_id", "text")
    totals_df = ngrams.sum_over_tokens(
        text_df, model, words.WordSpans.hashes, metrics, passes, block_bytes
    )
    return totals_df.withColumn("n_known", F.col("n_known").cast("bigint"))


def good_turing_discounts(n: Sequence[int]) -> np.ndarray:
    """Return the discount for each count, given the number ``n[r]`` of n-grams with count r.

    If the counts are too sparse or irregular for the estimate, the discount cutoff is lowered.
    If no cutoff works, as on a tiny corpus, each small count is discounted by 0.5.
    """
    for cutoff in range(len(n) - 2, 1, -1):
        if all(n[1 : cutoff + 2]) and n[1] > (cutoff + 1) * n[cutoff + 1]:
            r = np.arange(1, cutoff + 1)
            adjusted_counts = (
                (r + 1) * np.array(n[2 : cutoff + 2]) / np.array(n[1 : cutoff + 1])
            )
            discounts = (r - adjusted_counts) / (
                1 - (cutoff + 1) * n[cutoff + 1] / n[1]
            )
            if ((discounts > 0) & (discounts < r)).all():
                return np.array([0, *discounts, 0])
    return np.array([0, *[_FALLBACK_DISCOUNT] * _MAX_DISCOUNTED_COUNT, 0])


def _backoff_probability(levels: Sequence[NgramStats]) -> np.ndarray | float:
    if not levels:
        return 1.0
    *lower_orders, highest = levels
    return np.where(
        highest.seen > 0,
        highest.probability,
        highest.weight * _backoff_probability(lower_orders),
    )


def _compute_backoff_terms(
    counts: ShardedTable,
    discounts: np.ndarray,
    lower_counts: ShardedTable,
    lower_contexts: ShardedTable,
    lower_discounts: np.ndarray,
    store: Store,
    passes: int,
) -> DataFrame:
    """Return partial sums of ``context_terms``, joining each n-gram to its lower-order suffix."""
    n_shards = counts.n_shards
    buckets = counts.buckets

    def prepare_lookups(
        shard: pa.Table,
    ) -> tuple[list[np.ndarray], Callable[..., pa.Table]]:
        ngram_counts = shards.unpack(shard)

        def aggregate_terms(
            suffix_counts: np.ndarray, suffix_contexts: np.ndarray
        ) -> pa.Table:
            discounted_counts = suffix_counts[:, 0] - ngrams.get_discounts(
                suffix_counts[:, 0], lower_discounts
            )
            terms = ngrams.context_terms(
                ngram_counts, discounts, discounted_counts / suffix_contexts[:, 1]
            )
            return pa.table(shards.pack_summed(terms, n_shards))

        return [
            shards.fold(ngram_counts.keys[:, 1:]),
            shards.fold(ngram_counts.keys[:, 1:-1]),
        ], aggregate_terms

    blocks_df = counts.rows.withColumnRenamed("shard", "block")
    lookup_tables = [lower_counts, lower_contexts]
    return shards.join(
        blocks_df,
        n_shards,
        lookup_tables,
        prepare_lookups,
        shards.SCHEMA,
        store,
        passes,
        buckets,
    )


def _total_and_backoff_weight(
    total: np.ndarray, freed: np.ndarray, seen_below: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # A context with only large counts has no discounted mass. A pseudocount reserves some for unseen n-grams.
    pseudocount = freed == 0
    unseen_lower_mass = np.maximum(1 - seen_below, np.finfo(float).eps)
    return (
        total + pseudocount,
        (freed + pseudocount) / (total + pseudocount) / unseen_lower_mass,
    )
