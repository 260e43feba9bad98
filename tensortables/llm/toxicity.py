"""Document toxicity scoring with a convolutional classifier and per-language thresholds.

A single task trains the network on a bounded sample of the labelled documents. Each text is then
scored in full, without a shuffle. All held-out labelled documents are used to calibrate thresholds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensortables.llm import text_cnn, words
from tensortables.llm.text_cnn import Network
from tensortables.operators.joins import join_group_summary
from tensortables.sources.storage import truncate_lineage

MAX_SAMPLE_DOCUMENTS = 40_000
MAX_SAMPLE_BYTES = 32 << 20
TRAINING_STEPS = 600

_CALIBRATION_MODULUS = 5
_SCORE_BINS = 100
_UNTRAINED_SCORE = 1e-4


def classify(
    documents: DataFrame,
    labels: DataFrame,
    max_sample_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
    default_threshold: float = 0.3,
    min_examples: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, lang, score, threshold, flagged) for each row of (doc_id, text, lang).

    ``labels`` has columns (doc_id, toxic), with 1 for toxic and 0 for clean. Other values are
    ignored, and an id with both labels is treated as toxic. The network is trained on distinct,
    untruncated texts, capped at ``max_sample_documents`` and ``max_sample_bytes`` in total, with
    half of each limit per label. Scores range from 0 to 1 and depend only on the text. A document
    is flagged if its score is at least its language's threshold.

    Null text is treated as empty, null is a separate language, and a null id has no label.
    Duplicate rows are preserved and other columns are ignored. Nothing is flagged unless the sample
    contains both labels.
    """
    labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_keys = _choose_sample(
        documents, labels, max_sample_documents, max_sample_bytes, seed
    )
    keyed = documents.select("doc_id", "text", _sampling_key(seed))
    sample = keyed.join(F.broadcast(sample_keys), ["doc_id", "draw"]).dropDuplicates(
        ["draw"]
    )
    network = _fit(sample, steps, seed)

    # Wrap the language in a struct to make the join key null-safe.
    scored = truncate_lineage(score(documents, network)).withColumn(
        "language", F.struct("lang")
    )
    holdout = labels.join(F.broadcast(sample_keys), "doc_id", "left_anti")
    thresholds = calibrate(
        scored.join(holdout, "doc_id"), default_threshold, min_examples
    )
    threshold = F.coalesce("threshold", F.lit(default_threshold))
    return join_group_summary(scored, thresholds, ["language"], "doc_id").select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )


def score(documents: DataFrame, serialized_network: bytes) -> DataFrame:
    """Return (doc_id, lang, score) for each row, without a shuffle."""
    broadcast_network = documents.sparkSession.sparkContext.broadcast(
        serialized_network
    )

    @F.arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = Network.from_bytes(broadcast_network.value)
        for texts in batches:
            encoded = (
                text_cnn.encode([chunk])
                for chunk in words.chunk_batches([pa.record_batch({"text": texts})])
            )
            yield pa.array(np.concatenate(list(map(network.probabilities, encoded))))

    return documents.select("doc_id", "lang", predict("text").alias("score"))


def calibrate(examples: DataFrame, default: float, min_examples: int) -> DataFrame:
    """Return (language, threshold) from (language, score, toxic).

    The threshold is the positive multiple of 0.01 that maximizes F1, with ties going to the value
    closest to ``default``. Languages with fewer than ``min_examples`` of either label are omitted.
    """
    score_bin = F.least(F.floor(F.col("score") * _SCORE_BINS), F.lit(_SCORE_BINS - 1))
    bin_counts = examples.groupBy("language", score_bin.alias("bin")).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    language_window = Window.partitionBy("language")
    desc_window = language_window.orderBy(F.desc("bin"))
    true_positives = F.sum("toxic").over(desc_window)
    false_positives = F.sum("clean").over(desc_window)
    n_toxic = F.sum("toxic").over(language_window)
    n_clean = F.sum("clean").over(language_window)
    # Any threshold down to just above the next non-empty bin flags the same examples.
    min_bin = F.lead("bin", 1, 0).over(desc_window) + 1
    default_bin = F.lit(round(default * _SCORE_BINS))
    candidates = bin_counts.select(
        "language",
        (F.greatest(min_bin, F.least("bin", default_bin)) / _SCORE_BINS).alias(
            "threshold"
        ),
        (2 * true_positives / (true_positives + false_positives + n_toxic)).alias("f1"),
        ((F.least(n_toxic, n_clean) >= min_examples) & (F.col("bin") > 0)).alias(
            "is_usable"
        ),
    )
    rank_key = F.struct("f1", -F.abs(F.col("threshold") - default), "threshold")
    best_threshold = F.max(rank_key)["threshold"].alias("threshold")
    return candidates.filter("is_usable").groupBy("language").agg(best_threshold)


def _sampling_key(seed: int) -> Column:
    """Return a seeded hash of the text, so duplicate texts get the same sampling key."""
    return F.xxhash64(F.lit(seed), "text").alias("draw")


def _choose_sample(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Return (draw, doc_id, toxic) for the training sample, without shuffling any text."""
    size = F.zeroifnull(F.octet_length("text")).alias("size")
    eligible = (F.pmod("draw", F.lit(_CALIBRATION_MODULUS)) != 0) & (
        F.col("size") <= max_bytes // 2
    )
    candidates = truncate_lineage(
        documents.select("doc_id", _sampling_key(seed), size)
        .join(labels, "doc_id")
        .groupBy("draw", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )

    def sample_class(label: int) -> pa.Table:
        ranked = candidates.filter(eligible & (F.col("toxic") == label)).orderBy("draw")
        rows = ranked.limit(max_documents // 2).toArrow()
        return rows.filter(rows["size"].to_numpy().cumsum() <= max_bytes // 2)

    sample = pa.concat_tables([sample_class(0), sample_class(1)])
    return documents.sparkSession.createDataFrame(sample, candidates.schema).drop(
        "size"
    )


def _fit(sample: DataFrame, steps: int, seed: int) -> bytes:
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        labels = np.array(
            [label for batch in batches for label in batch["toxic"].to_pylist()]
        )
        if len(set(labels)) == 2:
            network = text_cnn.train(text_cnn.encode(batches), labels, steps, seed)
            yield pa.record_batch({"saved": [network.to_bytes()]})

    sorted_sample = sample.repartition(1).sortWithinPartitions("draw")
    fitted = sorted_sample.mapInArrow(fit, "saved binary").collect()
    return (
        bytes(fitted[0].saved)
        if fitted
        else text_cnn.constant_network(_UNTRAINED_SCORE).to_bytes()
    )
