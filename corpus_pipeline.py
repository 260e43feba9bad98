"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory that also contains
the labels and the benchmark. A stage processes all input documents and preserves their columns.

Every stage drops rows with a null ``doc_id``, deduplicates on ``doc_id``, treats null text as an
empty string, and returns an empty table for empty input.

    spark-submit corpus_pipeline.py <data directory> <output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.llm import decontamination, mixing, near_duplicates, quality, toxicity
from tensortables.llm.queries import SOURCE_WEIGHTS
from tensortables.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tensortables.sources.storage import make_unique_path, write_new


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity far exceeds that of high-quality ones in their language."""
    high_quality_df = LABELS.load(spark, sf_dir).filter("quality = 1")
    return _filter_by_doc_ids(
        docs, quality.classify(docs, high_quality_df).filter("keep")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold."""
    return _filter_by_doc_ids(
        docs, toxicity.classify(docs, LABELS.load(spark, sf_dir)).filter("NOT flagged")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group (80% overlap of 5-word shingles)."""
    return _filter_by_doc_ids(docs, near_duplicates.find_groups(docs).filter("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    contamination_df = decontamination.find_contamination(
        docs, BENCHMARK.load(spark, sf_dir)
    )
    return _filter_by_doc_ids(docs, contamination_df.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. ``epoch`` numbers each document's copies from 1."""
    mix_input_df = mixing.prepare_mix_input(
        docs.filter("doc_id IS NOT NULL")
    ).dropDuplicates(["doc_id"])
    sampled_df = mixing.mix(mix_input_df, SOURCE_WEIGHTS).documents.filter("copies > 0")
    epochs_df = sampled_df.select(
        "doc_id", F.sequence(F.lit(1), "copies").alias("epoch")
    )
    mixed_df = docs.drop("epoch").join(epochs_df, "doc_id").dropDuplicates(["doc_id"])
    return mixed_df.withColumn("epoch", F.explode("epoch"))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage writes Parquet under ``output``, which the next stage reads. ``output`` defaults to
    a unique path in the shared directory.
    """
    output = output or make_unique_path(spark, "corpus")
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_new(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def _filter_by_doc_ids(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    return docs.join(
        selected_df.select("doc_id"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    with SparkSession.builder.config(
        "spark.ui.enabled", "false"
    ).getOrCreate() as session:
        run(session, arguments.data_dir, arguments.output)
