"""Queries that run each corpus operator on a data directory, as ``query(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.llm import (
    decontamination,
    html_text,
    katz,
    mixing,
    near_duplicates,
    quality,
    token_counts,
    top_k,
    toxicity,
    url_filter,
)
from tensortables.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES, VECTORS
from tensortables.sources.storage import scratch_folder, create_small_dataframe

SOURCE_WEIGHTS = (5, 2, 1)

# (host, path, verdict)
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Hostname keywords that indicate gambling, adult, drug and advertising sites.
BLOCKED_HOST_WORDS = (
    "casino poker bets betting adult porn xxx pills viagra ads spam".split()
)

TOP_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(q.weights, lambda w, i: w * c.weights[i])), 0) AS score
    FROM whole q JOIN whole c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score::BIGINT AS score
FROM scored QUALIFY rank <= 10
"""

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}), parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule,
    coalesce(r.verdict, if(list_has_any(regexp_extract_all(p.host, '[a-z0-9]+'),
        {BLOCKED_HOST_WORDS}), 'block', 'allow')) AS verdict
FROM parsed p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches by inner product for each embedding whose id is divisible by 100."""
    vectors = top_k.quantize(
        VECTORS.load(spark, data_dir), "vec_id", "embedding", scale=1024
    )
    hits = top_k.search(vectors.filter("id % 100 = 0"), vectors, k=10, skip_own_id=True)
    return hits.withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the sources at the original corpus size, with at most three copies per document."""
    mix = mixing.mix(
        mixing.prepare_mix_input(DOCUMENTS.load(spark, data_dir)), SOURCE_WEIGHTS
    )
    join_condition = F.col("sources")[0].eqNullSafe(F.col("source"))
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    return mix.documents.join(F.broadcast(mix.sources), join_condition).select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching rule in ``URL_RULES`` and the resulting verdict.

    If no rule matches, a page is blocked when its host contains one of ``BLOCKED_HOST_WORDS``.
    """
    site_rules = [(*rule, 1) for rule in URL_RULES]
    keyword_rules = [(f"*^{word}^*", "", "block", 0) for word in BLOCKED_HOST_WORDS]
    schema = "host string, path string, verdict string, priority int"
    rules = create_small_dataframe(spark, site_rules + keyword_rules, schema)
    matched_site_rule = F.when(F.col("priority") == 1, F.col("rule")).alias("rule")
    verdicts = url_filter.apply_rules(PAGES.load(spark, data_dir), rules)
    return verdicts.select("page_id", "host", "path", matched_site_rule, "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation."""
    labels = LABELS.load(spark, data_dir).filter(~_is_held_out(4))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return toxicity.classify(DOCUMENTS.load(spark, data_dir), labels).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark items."""
    contamination = decontamination.find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every page."""
    return html_text.extract(PAGES.load(spark, data_dir))


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz backoff model trained on six sevenths of the corpus."""
    documents = DOCUMENTS.load(spark, data_dir)
    with scratch_folder(spark, "katz-model") as folder:
        model = katz.fit(documents.filter(~_is_held_out(7)), folder)
        scores = katz.score(documents, model)
    held_out = _is_held_out(7).alias("held_out")
    train_tokens = F.lit(model.total).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of exact document lengths in byte-level BPE tokens."""
    vocabulary = token_counts.default_vocabulary()
    return token_counts.length_histogram(DOCUMENTS.load(spark, data_dir), vocabulary)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by perplexity under a model trained on those labelled high quality."""
    trusted = LABELS.load(spark, data_dir).filter("quality = 1")
    return quality.classify(DOCUMENTS.load(spark, data_dir), trusted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose two-word shingle sets have a Jaccard similarity of at least 0.8."""
    return near_duplicates.find_groups(DOCUMENTS.load(spark, data_dir), shingle_words=2)


def _is_held_out(n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
