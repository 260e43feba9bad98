"""Near-duplicate detection using MinHash LSH, a sequential Bayesian test and exact verification.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. The remaining documents are assigned to one LSH bucket per signature band.
3. Each bucket's smallest id is compared with the other members. This takes linear time and
   connects nearly all of even the largest near-duplicate cluster.
4. If a bucket still spans several components, every document outside its highest-weight component
   is compared with all members, so no bucket is capped and no candidate is skipped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.llm import minhash, segments, words
from tensortables.llm.components import connected_components
from tensortables.llm.minhash import SIGNATURE_SIZE, Screen
from tensortables.llm.verification import TILE_WEIGHT, MatchConfig, find_links
from tensortables.sources.storage import Store, truncate_lineage, scratch_tables


def find_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity_percent: int = 80,
    miss_probability: float = 1e-5,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each document in (doc_id, text).

    Two documents are linked if their sets of word shingles have a Jaccard similarity of at least
    ``similarity_percent``. A text shorter than ``shingle_words`` is one shingle. ``component_id`` is
    the smallest id in the connected component, and that document is marked ``kept``. Every link is
    verified on the full shingle sets. The false negative rate is about ``miss_probability`` for a
    pair at the threshold, and much lower for more similar pairs.

    Null and empty texts have no shingles and are never linked. Rows with a null id are dropped, and
    rows that share an id are treated as duplicates and counted once. Other columns are ignored, and
    empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 < similarity_percent <= 100:
        raise ValueError("need shingle_words >= 1 and 0 < similarity_percent <= 100")
    screen = Screen.tuned(similarity_percent / 100, miss_probability)
    config = MatchConfig(shingle_words, similarity_percent, screen, tile_weight)
    text_df = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), "text"
    )
    spark = documents.sparkSession
    with scratch_tables(spark, "near-duplicates") as store:
        sketches_df = store(_compute_sketches(text_df, shingle_words))
        # Downstream tables are no larger than this one, so more files would only slow each step.
        n_files = max(
            sketches_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
        )

        def coalesce_and_store(df: DataFrame) -> DataFrame:
            return store(df.coalesce(n_files))

        unique_df = coalesce_and_store(_deduplicate_sketches(sketches_df))
        roots_df = _find_components(
            unique_df, text_df, config, coalesce_and_store
        ).toDF("original", "root")
        groups_df = (
            sketches_df.join(
                unique_df.selectExpr("digest", "doc_id AS original"), "digest", "left"
            )
            .withColumn("original", F.coalesce("original", "doc_id"))
            .join(roots_df, "original", "left")
            .groupBy("doc_id")
            .agg(
                F.max("n_shingles").alias("n_shingles"),
                F.min(F.coalesce("root", "original")).alias("component_id"),
            )
        )
        return truncate_lineage(
            groups_df.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def _compute_sketches(text_df: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunk_batches(batches):
            shingle_sets = minhash.build_shingle_sets([chunk], shingle_words)
            offsets = np.arange(len(chunk) + 1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": shingle_sets.sizes(),
                    "digest": segments.to_binary_array(shingle_sets.digests(), offsets),
                    "signature": segments.to_binary_array(
                        shingle_sets.signatures(), offsets
                    ),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
    return text_df.mapInArrow(sketch_partition, schema)


def _deduplicate_sketches(sketches_df: DataFrame) -> DataFrame:
    """Return the document with the smallest id for each distinct, non-empty shingle set."""
    return (
        sketches_df.filter("n_shingles > 0")
        .groupBy(
            "digest",
            "signature",
            (F.col("n_shingles") + SIGNATURE_SIZE).alias("weight"),
        )
        .agg(F.min("doc_id").alias("doc_id"))
    )


def _find_components(
    unique_df: DataFrame, text_df: DataFrame, config: MatchConfig, store: Store
) -> DataFrame:
    """Return (node, root) for each deduplicated document connected to one with a smaller id.

    Per-bucket aggregates are materialized before being joined back to the bucket members, so that
    Spark's skew join can split a very large bucket across tasks.
    """
    bucketed_df = _assign_lsh_buckets(unique_df, config.screen)
    bucket_stats_df = bucketed_df.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    members_df = store(
        bucketed_df.join(store(bucket_stats_df.filter("n > 1").drop("n")), "bucket")
    )
    candidates_df = unique_df.join(members_df, "doc_id", "left_semi").select(
        "doc_id", "signature"
    )
    documents = store(candidates_df.join(text_df, "doc_id").dropDuplicates(["doc_id"]))

    # Materialize immediately, since a retried task may pick different edges for the same components.
    leader_edges_df = store(
        find_links(_group_by_leader(members_df, store), documents, config)
    )
    roots_df = connected_components(leader_edges_df, store)
    extra_edges_df = store(
        find_links(
            _group_unresolved_buckets(members_df, roots_df, store), documents, config
        )
    )
    return connected_components(extra_edges_df.union(roots_df), store)


def _assign_lsh_buckets(unique_df: DataFrame, screen: Screen) -> DataFrame:
    """Return one (doc_id, weight, bucket) row per document and band."""

    @F.arrow_udf("array<bigint>")
    def band_keys_udf(signatures: pa.Array) -> pa.Array:
        signature_bytes, _ = segments.from_binary_array(signatures, np.uint8)
        keys = screen.band_keys(signature_bytes.reshape(-1, SIGNATURE_SIZE))
        return segments.to_list_array(
            keys.ravel(), keys.shape[1] * np.arange(len(keys) + 1)
        )

    return unique_df.select(
        "doc_id", "weight", F.explode(band_keys_udf("signature")).alias("bucket")
    )


def _group_by_leader(members_df: DataFrame, store: Store) -> DataFrame:
    """Build one group per leader, in which the leader is compared with all members of its buckets."""
    group_members_df = store(
        members_df.selectExpr("leader AS group", "doc_id", "weight").distinct()
    )
    is_leader = F.col("doc_id") == F.col("group")
    group_weights_df = group_members_df.groupBy("group").agg(
        F.sum("weight").alias("total_weight"),
        F.max(F.when(is_leader, F.col("weight"))).alias("challenger_weight"),
    )
    comparison_cols = {
        "band": F.lit(0),
        "component": F.col("doc_id"),
        "challenges": is_leader,
    }
    return group_members_df.join(store(group_weights_df), "group").withColumns(
        comparison_cols
    )


def _group_unresolved_buckets(
    members_df: DataFrame, roots_df: DataFrame, store: Store
) -> DataFrame:
    """Build one group per bucket that spans multiple components.

    Members outside the highest-weight component are flagged for comparison with the whole group.
    """
    labeled_df = members_df.join(
        roots_df.toDF("doc_id", "root"), "doc_id", "left"
    ).selectExpr(
        "bucket AS group", "doc_id", "weight", "coalesce(root, doc_id) AS component"
    )
    component_weights_df = labeled_df.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    group_weights_df = component_weights_df.groupBy("group").agg(
        F.max_by("component", "weight").alias("heaviest"),
        F.sum("weight").alias("total_weight"),
        (F.sum("weight") - F.max("weight")).alias("challenger_weight"),
    )
    comparison_cols = {
        "band": F.shiftrightunsigned("group", 56),
        "challenges": F.col("component") != F.col("heaviest"),
    }
    return labeled_df.join(
        store(group_weights_df.filter("challenger_weight > 0")), "group"
    ).withColumns(comparison_cols)
