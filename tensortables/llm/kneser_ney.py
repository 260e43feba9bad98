"""An interpolated language model with modified Kneser-Ney smoothing (Chen and Goodman 1999).

Counts of 1, 2 and 3+ have separate discounts, and the discounted mass goes to the next lower order.
Lower orders use continuation counts (the number of distinct preceding words), and unigrams are
interpolated with a uniform distribution over the vocabulary and the unknown token.

Consecutive repeats of a word are treated as a distinct token for each position in the run.
Otherwise a common word repeated a hundred times would be as probable as prose.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.llm import ngrams, words
from tensortables.llm.ngrams import BLOCK_BYTES, NgramStats, Model
from tensortables.sources.storage import scratch_folder

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def fit(
    documents: DataFrame, model_dir: str, order: int = 2, block_bytes: int = BLOCK_BYTES
) -> Model:
    """Train a model on the ``text`` column and save it to a new directory for ``ngrams.load``.

    Null text is treated as empty, and duplicate rows are each counted. A model trained on no text
    assigns probability 1 to every text.
    """
    with scratch_folder(documents.sparkSession, "kneser-ney") as scratch_dir:
        counts = ngrams.count(
            documents, order, _hash_tokens, np.ones_like, block_bytes, scratch_dir
        )
        spectra = ngrams.compute_frequency_spectra(counts, 4)
        contexts = []
        discounts = [modified_discounts(spectrum.n) for spectrum in spectra]
        for length, ngram_counts in enumerate(counts):
            terms_df = ngram_counts.partial_sums(
                partial(ngrams.context_terms, discounts=discounts[length])
            )
            contexts.append(
                ngrams.save_contexts(
                    model_dir, counts, length, terms_df, _total_and_backoff_weight
                )
            )
        return ngrams.save_model(model_dir, counts, contexts, discounts, spectra[0])


def compute_perplexities(
    documents: DataFrame,
    model: Model,
    keep_cols: Sequence[str] = ("doc_id",),
    passes: int = 6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``keep_cols``, along with the ``n_tokens`` and ``perplexity`` of its text.

    Increasing ``passes`` reduces shuffle space without changing the result.
    """
    uniform_probability = 1 / (model.n_words + 1)

    def compute_log_probability(levels: Sequence[NgramStats]) -> np.ndarray:
        probability = uniform_probability
        for level in levels:
            probability = level.probability + level.weight * probability
        return np.log(probability)

    text_df = documents.select(*keep_cols, "text")
    metrics = {"log_probability": compute_log_probability}
    totals_df = ngrams.sum_over_tokens(
        text_df, model, _hash_tokens, metrics, passes, block_bytes
    )
    perplexity = F.exp(-F.col("log_probability") / F.col("n_tokens"))
    return totals_df.select(*keep_cols, "n_tokens", perplexity.alias("perplexity"))


def modified_discounts(n: Sequence[int]) -> np.ndarray:
    """Return the discounts for counts of 0, 1, 2 and 3+, or fixed defaults if estimation fails."""
    if all(n[1:5]):
        scale = n[1] / (n[1] + 2 * n[2])
        discounts = [r - (r + 1) * scale * n[r + 1] / n[r] for r in (1, 2, 3)]
        if min(discounts) > 0:
            return np.array([0, *discounts])
    return np.array([0, *_FALLBACK_DISCOUNTS])


def _hash_tokens(found: words.WordSpans) -> np.ndarray:
    hashes = found.hashes()
    positions = np.arange(len(found.starts))
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[found.bounds] = True
    position_in_run = positions - np.maximum.accumulate(positions * is_run_start[:-1])
    repeat_indices = np.flatnonzero(position_in_run)
    hashes[repeat_indices] = words.combine(
        hashes[repeat_indices], position_in_run[repeat_indices].view(np.uint64)
    )
    return hashes


def _total_and_backoff_weight(
    total: np.ndarray, freed: np.ndarray, _seen_below: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return total, freed / np.maximum(total, 1)
