"""Document quality filtering by perplexity under a model trained on trusted text.

Half of the trusted documents train a Kneser-Ney model. The held-out half provides a reference
perplexity distribution for each language, and a quantile of that distribution sets the threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensortables.llm import kneser_ney
from tensortables.llm.ngrams import BLOCK_BYTES
from tensortables.operators.joins import join_group_summary
from tensortables.sources.storage import scratch_folder, scratch_tables

# Quantiles are estimated from a log-scale histogram of all perplexities, with bins 1% wide.
_BINS_PER_LOG_UNIT = 100

# Extra surprisal allowed per text, since one rare word can inflate a short text's perplexity.
_RARE_WORD_NATS = 8.0


def classify(
    documents: DataFrame,
    trusted: DataFrame,
    order: int = 2,
    quantile: float = 0.95,
    tolerance: float = 2.0,
    min_references: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, lang, n_tokens, perplexity, threshold, keep) for each (doc_id, text, lang).

    ``trusted`` lists the doc_ids of known good documents. A document is kept unless its perplexity
    exceeds ``tolerance`` times the ``quantile`` of its language's held-out trusted documents. A
    language with fewer than ``min_references`` of those falls back to the quantile of all its
    documents, so it is not rejected just for being unknown. Very short texts get a wider margin.

    A null language forms its own group, null text is treated as empty, and a null id is never
    trusted. Duplicate rows are preserved and other columns are ignored. If there is no trusted
    text, all documents are kept.
    """
    spark = documents.sparkSession
    is_training = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(2)) == 0
    trusted = trusted.select("doc_id").distinct()
    training = (
        documents.filter(is_training)
        .join(trusted, "doc_id", "left_semi")
        .select("text")
    )
    with scratch_folder(spark, "quality-model") as folder:
        with scratch_tables(spark, "trusted-text") as store:
            model = kneser_ney.fit(store(training), folder, order, block_bytes)
        scored = kneser_ney.compute_perplexities(
            documents, model, ["doc_id", "lang"], block_bytes=block_bytes
        )
    # Wrap the language in a struct to make the join key null-safe.
    scored = scored.withColumn("language", F.struct("lang"))
    references = trusted.filter(~is_training).withColumn("is_reference", F.lit(True))
    quantiles = _compute_language_quantiles(
        scored.join(references, "doc_id", "left"), quantile, min_references
    )
    threshold = (
        tolerance * F.col("quantile") * F.exp(_RARE_WORD_NATS / F.col("n_tokens"))
    )
    return join_group_summary(scored, quantiles, ["language"], "doc_id").select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        threshold.alias("threshold"),
        (F.col("perplexity") <= threshold).alias("keep"),
    )


def _compute_language_quantiles(
    scored: DataFrame, quantile: float, min_references: int
) -> DataFrame:
    """Return (language, quantile), with each quantile rounded up to its bin's upper edge."""
    histogram = scored.groupBy(
        "language", F.ceil(F.log("perplexity") * _BINS_PER_LOG_UNIT).alias("bin")
    ).agg(F.count("*").alias("n_all"), F.count("is_reference").alias("n_references"))
    lang_window = Window.partitionBy("language")

    def reaches_quantile(count_col: str) -> Column:
        return F.sum(count_col).over(lang_window.orderBy("bin")) >= quantile * F.sum(
            count_col
        ).over(lang_window)

    has_references = F.sum("n_references").over(lang_window) >= min_references
    reached = F.when(has_references, reaches_quantile("n_references")).otherwise(
        reaches_quantile("n_all")
    )
    return (
        histogram.withColumn("reached", reached)
        .filter("reached")
        .groupBy("language")
        .agg(F.exp(F.min("bin") / _BINS_PER_LOG_UNIT).alias("quantile"))
    )
