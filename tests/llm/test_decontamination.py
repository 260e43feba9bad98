"""Test the prefix-filtered join against a brute-force sliding-window comparison."""

import hashlib
import random
from collections import defaultdict

import pytest

from tensortables.llm import queries
from tensortables.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    table,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"


def extract_ngrams(words, n):
    n = min(n, len(words))
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1) if n]


def brute_force_contamination(text, items, percent):
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        for window in extract_ngrams(words_of(item_text, WORD_PATTERN), 13):
            if set(window).isdisjoint(words):
                continue
            for start in range(len(words) - len(window) + 1):
                candidate = words[start : start + len(window)]
                matches = [
                    a == b
                    for a, b in zip(
                        extract_ngrams(window, 3), extract_ngrams(candidate, 3)
                    )
                ]
                if 100 * sum(matches) >= percent * len(matches):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("percent", [100, 70])
@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_on_short_items_overlaps_edits_and_edge_cases(
    spark, percent
):
    rng = random.Random(3)
    items = [
        (i, generate_text(i, size, 60))
        for i, size in enumerate([2, 3, 5, 12, 13, 14, 30])
    ]
    items += [
        (20, "ONE!"),
        (21, items[6][1]),
        (None, "nameless item"),
        (22, None),
        (23, " - "),
    ]
    texts = [*EDGE_CASE_TEXTS, "a Nameless, item"]
    for i in range(60):
        passage = rng.choice(items[:7])[1].split()[rng.choice([0, 0, 1, 9]) :]
        if passage and i % 3 == 0:
            passage[rng.randrange(len(passage))] = "edited"
        padding = generate_text(100 + i, rng.choice([0, 4, 25]), 60)
        texts.append(
            f"{padding} {', '.join(passage * rng.randint(1, 2)).upper()} {padding}"
        )
    rows = [*enumerate(texts), (10, texts[10]), (None, "one")]
    result_df = find_contamination(
        documents(spark, rows),
        table(spark, items * 2, ITEMS_SCHEMA),
        containment_percent=percent,
    )
    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        hit_positions = [
            pos for span in row.spans for pos in range(span.start, span.stop)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            text, items, percent
        )
        assert row.n_hit == len(hit_positions)
        assert row.contaminated == (0 < row.n_words <= 20 * len(hit_positions))


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert find_contamination(docs_df, items_df.limit(0)).collect() == [
        (1, 2, 0, [], [], False)
    ]


def test_query_matches_ngram_lookup_reference(spark, small_dir):
    ngram_index = defaultdict(set)
    for item in read_stored_rows(small_dir, "benchmark"):
        for window in extract_ngrams(words_of(item["text"], WORD_PATTERN), 13):
            ngram_index[window].add(str(item["item_id"]))
    expected = []
    for document in read_stored_rows(small_dir, "documents"):
        words = words_of(document["text"], WORD_PATTERN)
        hit_positions = set()
        item_ids = set()
        for length in {len(window) for window in ngram_index}:
            for start, ngram in enumerate(extract_ngrams(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + len(ngram)))
                    item_ids |= ngram_index[ngram]
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        metrics = (
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            0 < len(words) <= 20 * len(hit_positions),
        )
        expected.append((document["doc_id"], *metrics))
    assert any(row[-1] for row in expected)
    assert sorted(
        queries.benchmark_contamination(spark, small_dir).collect()
    ) == sorted(expected)
