"""Test that the perplexity filter rejects low-quality text and keeps clean text in every language."""

import pytest

from tensortables.llm import quality, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_stored_rows, table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.mark.usefixtures("as_if_large")
def test_threshold_is_computed_per_language(spark):
    clean = [(key, generate_text(key, 150, 30), "plain") for key in range(100)]
    clean += [
        (key, generate_text(key, 150, 2000, stem="r"), None) for key in range(100, 200)
    ]
    clean += [
        (key, generate_text(key, 150, stem="u"), "unknown") for key in range(200, 210)
    ]
    clean += [(None, *clean[0][1:]), clean[1], (210, "w1 rarity", "plain")]
    # Synthetic low-quality text: out-of-vocabulary words, or a single repeated common word.
    low_quality = [
        (300, generate_text(0, 150, stem="#"), "plain"),
        (301, "w1 " * 200, "plain"),
    ]
    low_quality += [(302, generate_text(0, 150, stem="#"), None)]
    edge_cases = [(400 + key, text, "odd") for key, text in enumerate(EDGE_CASE_TEXTS)]
    trusted_ids = [(key,) for key in (*range(70), *range(100, 170), 1, None)]
    classified_rows = quality.classify(
        table(spark, clean + low_quality + edge_cases, DOCUMENTS_SCHEMA),
        table(spark, trusted_ids, "doc_id bigint"),
    ).collect()
    assert len(classified_rows) == len(clean + low_quality + edge_cases)
    assert sorted(row.doc_id for row in classified_rows if not row.keep) == [
        300,
        301,
        302,
    ]
    thresholds = {
        row.lang: row.threshold for row in classified_rows if row.n_tokens == 151
    }
    assert thresholds["plain"] < thresholds[None] < thresholds["unknown"]


@pytest.mark.parametrize("rows", [[], [(1, "a b", "en"), (2, None, None)]])
def test_keeps_all_documents_when_trusted_set_is_empty(spark, rows):
    classified_df = quality.classify(
        table(spark, rows, DOCUMENTS_SCHEMA), table(spark, [], "doc_id bigint")
    )
    assert [row.keep for row in classified_df.collect()] == [True] * len(rows)


def test_query_meets_minimum_recall_per_label(spark, small_dir):
    predictions = dict(
        queries.perplexity_quality(spark, small_dir).select("doc_id", "keep").collect()
    )
    labels = read_stored_rows(small_dir, "labels")
    for label, min_recall in [(1, 0.98), (0, 0.9)]:
        is_correct = [
            predictions[row["doc_id"]] == label
            for row in labels
            if row["quality"] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
