"""Test the sharded n-gram models against in-memory, dictionary-based reference implementations."""

import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tensortables.functions import spooling
from tensortables.llm import katz, kneser_ney, ngrams, queries, segments, shards
from tensortables.sources import storage
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    words_of,
)

END_TOKEN = " "
TRAINING = (
    [generate_text(key, 60, 4000) for key in range(80)]
    + ["always the same"] * 9
    + EDGE_CASE_TEXTS[:6]
)
HELD_OUT = [generate_text(-key, 40, 5000) for key in range(1, 9)] + [
    "always other",
    "the same the",
]
SCORED = TRAINING[::7] + HELD_OUT + EDGE_CASE_TEXTS

# Small enough to produce several shards and blocks.
BLOCK_BYTES = 9000


def padded_ngrams(tokens, order):
    padded = [END_TOKEN] * (order - 1) + tokens + [END_TOKEN]
    return [tuple(padded[i : i + order]) for i in range(len(tokens) + 1)]


def count_next_tokens_by_context(token_lists, order, use_continuation_counts):
    counts = Counter(
        ngram for tokens in token_lists for ngram in padded_ngrams(tokens, order)
    )
    next_token_counts = defaultdict(dict)
    counts_of_counts = {}
    for length in range(order, 0, -1):
        counts_of_counts[length], lower_order_counts = (
            Counter(counts.values()),
            Counter(),
        )
        for ngram, count in counts.items():
            next_token_counts[ngram[:-1]][ngram[-1]] = count
            lower_order_counts[ngram[1:]] += 1 if use_continuation_counts else count
        counts = lower_order_counts
    return next_token_counts, counts_of_counts


def textbook_katz(order):
    next_token_counts, counts_of_counts = count_next_tokens_by_context(
        map(words_of, TRAINING), order, False
    )

    @cache
    def get_probs_and_backoff_weight(context):
        discounts = katz.good_turing_discounts(
            [counts_of_counts[len(context) + 1][r] for r in range(7)]
        )
        counts = next_token_counts[context]
        discounted = {
            word: c - discounts[min(c, len(discounts) - 1)]
            for word, c in counts.items()
        }
        total = sum(counts.values()) + (discounted == counts)
        seen_probs = {word: count / total for word, count in discounted.items()}
        lower_order_mass = (
            sum(probability((*context[1:], word)) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(ngram):
        if not ngram:
            return 1
        seen_probs, weight = get_probs_and_backoff_weight(ngram[:-1])
        return seen_probs.get(ngram[-1]) or weight * probability(ngram[1:])

    return probability, [*next_token_counts[()], "an unknown word"]


def numbered_repeats(text):
    return [
        (word, n) for word, run in groupby(words_of(text)) for n, _ in enumerate(run)
    ]


def textbook_kneser_ney(order):
    next_token_counts, counts_of_counts = count_next_tokens_by_context(
        map(numbered_repeats, TRAINING), order, True
    )

    @cache
    def get_probs_and_backoff_weight(context):
        discounts = kneser_ney.modified_discounts(
            [counts_of_counts[len(context) + 1][r] for r in range(5)]
        )
        counts = next_token_counts[context]
        total = sum(counts.values())
        seen_probs = {
            word: (count - discounts[min(count, 3)]) / total
            for word, count in counts.items()
        }
        return seen_probs, 1 - sum(seen_probs.values())

    def probability(ngram):
        if not ngram:
            return 1 / (len(next_token_counts[()]) + 1)
        seen_probs, weight = get_probs_and_backoff_weight(ngram[:-1])
        return seen_probs.get(ngram[-1], 0) + weight * probability(ngram[1:])

    return probability, [*next_token_counts[()], "an unknown word"]


def test_discounts_match_hand_computed_values():
    discount_ratios = 1 - katz.good_turing_discounts([0, 100, 30, 10])[1:3] / [1, 2]
    assert discount_ratios == pytest.approx([(0.6 - 0.3) / 0.7, (0.5 - 0.3) / 0.7])
    assert katz.good_turing_discounts([0, 3, 0, 1, 0, 0, 0]).tolist() == [
        0,
        *[0.5] * 5,
        0,
    ]
    assert kneser_ney.modified_discounts([0, 60, 20, 10, 5]) == pytest.approx(
        [0, 0.6, 1.1, 1.8]
    )


@pytest.mark.parametrize(
    ("textbook", "tokens"),
    [(textbook_katz, words_of), (textbook_kneser_ney, numbered_repeats)],
)
def test_reference_probabilities_sum_to_one_per_context(textbook, tokens):
    probability, vocabulary = textbook(3)
    for ngram in padded_ngrams(tokens("always the same w1 w2 unheard w1"), 3):
        assert sum(
            probability((*ngram[:-1], word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3])
@pytest.mark.usefixtures("as_if_large")
def test_saved_katz_model_scores_match_reference(spark, output, order):
    katz.fit(documents(spark, enumerate(TRAINING)), output, order, 1, BLOCK_BYTES)
    rows = [*enumerate(SCORED), (0, SCORED[0]), (None, SCORED[0])]
    scored_df = katz.score(
        documents(spark, rows), ngrams.load(spark, output), 2, BLOCK_BYTES // 2
    )
    probability, _ = textbook_katz(order)
    assert scored_df.count() == len(rows)
    for row in scored_df.collect():
        doc_ngrams = padded_ngrams(words_of(SCORED[row.doc_id or 0]), order)
        assert row.n_tokens == len(doc_ngrams)
        assert row.score == pytest.approx(
            sum(math.log10(probability(ngram)) for ngram in doc_ngrams)
        )


@pytest.mark.usefixtures("as_if_large")
def test_kneser_ney_perplexities_match_reference(spark, output):
    model = kneser_ney.fit(
        documents(spark, enumerate(TRAINING)), output, 3, BLOCK_BYTES
    )
    scored_df = kneser_ney.compute_perplexities(
        documents(spark, enumerate(SCORED)), model
    )
    probability, _ = textbook_kneser_ney(3)
    for row, text in zip(sorted(scored_df.collect()), SCORED, strict=True):
        log_probs = [
            math.log(probability(ngram))
            for ngram in padded_ngrams(numbered_repeats(text), 3)
        ]
        assert row.perplexity == pytest.approx(math.exp(-np.mean(log_probs)))


def test_empty_tables(spark, output):
    model = katz.fit(documents(spark, []), output)
    assert katz.score(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0)
    ]
    assert katz.score(documents(spark, []), model).collect() == []


def test_loads_model_fitted_on_empty_corpus(spark, output):
    katz.fit(documents(spark, []), output)
    scored_df = katz.score(documents(spark, [(1, "a b")]), ngrams.load(spark, output))
    assert scored_df.collect() == [(1, 3, 0, 0, 0)]


def assert_scores_match_reference(spark, model):
    rows = [*enumerate(SCORED), (0, SCORED[0]), (None, SCORED[0])]
    scored_rows = katz.score(
        documents(spark, rows), model, block_bytes=10 * BLOCK_BYTES
    ).collect()
    probability, _ = textbook_katz(2)
    assert Counter(row.doc_id for row in scored_rows) == Counter(key for key, _ in rows)
    for row in scored_rows:
        doc_ngrams = padded_ngrams(words_of(SCORED[row.doc_id or 0]), 2)
        assert row.score == pytest.approx(
            sum(math.log10(probability(ngram)) for ngram in doc_ngrams)
        )


def shuffled_scans(plan):
    """Count the file scans whose output is shuffled before reaching a Python operator."""
    ancestors, count = {}, 0
    for indent, node in re.findall(r"^([ :+-]*)!?(\w+)", plan, re.MULTILINE):
        ancestors = {
            depth: name for depth, name in ancestors.items() if depth < len(indent)
        }
        if node == "Exchange" or node.endswith("InArrow"):
            ancestors[len(indent)] = node
        count += node == "FileScan" and ancestors[max(ancestors)] == "Exchange"
    return count


@pytest.mark.usefixtures("as_if_large")
def test_lookups_do_not_shuffle_stored_tables(spark, output, monkeypatch):
    plans, original_write = [], storage.write_new
    monkeypatch.setattr(
        storage,
        "write_new",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    monkeypatch.setattr(shards, "_MIN_BLOCKS_PER_PASS", 1)
    katz.fit(
        documents(spark, enumerate(TRAINING)), output, block_bytes=BLOCK_BYTES // 8
    )
    assert_scores_match_reference(spark, ngrams.load(spark, output))
    assert all("FileScan" in plan for plan in plans)
    assert list(map(shuffled_scans, plans)) == [0] * 5


def test_unbucketed_model_scores_match_reference(spark, output):
    katz.fit(
        documents(spark, enumerate(TRAINING)), f"{output}/new", block_bytes=BLOCK_BYTES
    )
    for name in ("figures", "length_0", "length_1", "length_2"):
        unbucketed_df = spark.read.parquet(f"{output}/new/{name}").drop(
            "bucket", "n_buckets"
        )
        unbucketed_df.write.parquet(f"{output}/plain/{name}")
    assert_scores_match_reference(spark, ngrams.load(spark, f"{output}/plain"))


@pytest.mark.parametrize(
    "feature", ["sources.bucketing.enabled", "unionOutputPartitioning"]
)
def test_scores_match_reference_with_bucketing_optimizations_disabled(
    spark, output, configure, feature
):
    configure({f"spark.sql.{feature}": False})
    model = katz.fit(
        documents(spark, enumerate(TRAINING)), output, block_bytes=BLOCK_BYTES
    )
    assert_scores_match_reference(spark, model)


def test_query_returns_exact_counts_and_beats_baseline_on_held_out_text(
    spark, small_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(small_dir, "documents")
    }
    tokens = {key: [*words_of(text), END_TOKEN] for key, text in texts.items()}
    is_held_out = {key: zlib.crc32(str(key).encode()) % 7 == 2 for key in texts}
    counts = Counter(
        token for key in texts if not is_held_out[key] for token in tokens[key]
    )
    total = counts.total()
    rows = queries.katz_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for key, *stats, base_score, _ in rows:
        unigram_counts = np.array([counts[token] for token in tokens[key]])
        assert stats == [
            is_held_out[key],
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            total,
        ]
        assert base_score == pytest.approx(
            np.log10((unigram_counts + 1) / (total + len(counts) + 1)).sum()
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_block_shard_pairs_scale_linearly_with_corpus_size(spark):
    def count_blocks(n_texts):
        return ngrams._block_count(
            spark.range(n_texts).selectExpr("repeat('a', 968) text"), 1000
        )

    assert count_blocks(100) == 100
    assert count_blocks(2000) ** 2 <= 10.1 * count_blocks(200) ** 2
    assert count_blocks(40_000) == 10_000


def test_small_counts_pack_into_one_byte_and_values_round_trip():
    keys = np.arange(1000, dtype=np.uint64)[:, None] << 54
    counts = shards.pack_summed(shards.Entries(keys, np.ones((1000, 1))), 3)
    assert counts.nbytes < 10 * len(keys)
    assert shards.unpack(counts).values.tolist() == [[1]] * 1000
    values = np.resize([0, 254, 255, 256, 0.5, -1, 2.0**53], (1000, 3))
    packed = shards.pack_summed(shards.Entries(keys, values), 7)
    np.testing.assert_array_equal(shards.unpack(packed).values, values)
    np.testing.assert_array_equal(
        shards.unpack(packed[1:]).values, values[packed["size"][0].as_py() :]
    )


def test_reads_values_stored_as_doubles(spark, output):
    row = 0, 2, np.uint64([3, 4]).tobytes(), np.float64([1, 300, 0.5, 2]).tobytes()
    df = spark.createDataFrame([row], "shard int, size int, keys binary, values binary")
    df.write.parquet(output)
    entries = shards.unpack(shards.read(spark, output, 1, 2).rows.toArrow())
    assert entries.values.tolist() == [[1, 300], [0.5, 2]]


@pytest.mark.parametrize("n_spread", [1, 2, 5000])
@pytest.mark.parametrize("n_crowded", [0, 500])
def test_hash_lookup_matches_binary_search(n_spread, n_crowded):
    uniform_hashes = np.random.default_rng(0).integers(0, 2**64, n_spread, np.uint64)
    hashes = np.union1d(uniform_hashes, 3 * np.arange(n_crowded, dtype=np.uint64))
    probes = np.concatenate([hashes, hashes + 1, hashes - 1, np.uint64([0, 2**64 - 1])])
    assert (
        segments.search_sorted_hashes(hashes, probes)
        == np.searchsorted(hashes[:-1], probes)
    ).all()


def test_partial_sums_are_emitted_only_after_input_is_consumed(spark, monkeypatch):
    def to_entries(batches):
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)[:, None]
            yield shards.Entries(keys, np.ones(keys.shape))

    source_df = spark.range(0)
    monkeypatch.setattr(source_df, "mapInArrow", lambda func, schema: func)
    monkeypatch.setattr(shards, "_ENTRIES_PER_BLOCK", 2)
    monkeypatch.setattr(spooling, "_BYTES_IN_MEMORY", 600)
    batches = (pa.record_batch({"key": [n] * n}) for n in range(2, 7))
    output_batches = shards.partial_sums(source_df, to_entries, 1)(batches)
    first = next(output_batches)
    assert list(batches) == []
    assert [
        shards.decode_values(batch).item() for batch in (first, *output_batches)
    ] == [2, 3, 4, 5, 6]


def test_each_task_receives_bounded_number_of_groups_in_one_call(spark):
    def describe_call(task_input):
        groups = np.unique(task_input["shard"])
        return pa.table({"task": [TaskContext.get().partitionId()], "groups": [groups]})

    grouped = shards._group_into_tasks(
        spark.range(500).selectExpr("id % 50 AS shard"), "shard", 50
    )
    calls = grouped.applyInArrow(
        describe_call, "task bigint, groups array<bigint>"
    ).collect()
    assert len({call.task for call in calls}) == len(calls)
    assert max(len(call.groups) for call in calls) <= 4
    assert sorted(group for call in calls for group in call.groups) == list(range(50))
