"""Test that each pipeline stage removes exactly the synthetic documents designed to trigger it."""

from collections import Counter

import pytest

import corpus_pipeline
from tensortables.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tensortables.sources.storage import write_new
from tests.llm.corpora import generate_text, table
from tests.odd_tables import write_rows

BENCHMARK_ITEM = generate_text(-1, 30, 300)
TOXIC_DOC_IDS = set(range(0, 200, 5))
REMOVED_IDS_BY_STAGE = {
    "quality": {300},
    "toxicity": TOXIC_DOC_IDS,
    "near_duplicates": {301, 302},
    "decontamination": {303},
}


def corpus():
    texts = {
        key: generate_text(key + 2, 120, 300) + " grrble" * (key in TOXIC_DOC_IDS)
        for key in range(200)
    }
    texts[300] = generate_text(0, 120, stem="#")
    texts |= {
        301: texts[1],
        302: texts[1] + " w2 w3",
        303: f"{generate_text(999, 90, 300)} {BENCHMARK_ITEM}",
    }
    texts[304] = generate_text(998, 50_000, 300)
    rows = [(key, text, "en", "ab"[key % 2], len(text)) for key, text in texts.items()]
    return [*rows, (305, None, None, None, None), (306, "", None, None, 0)]


@pytest.fixture
def data_dir(tmp_path):
    labels = [(key, 1, int(key in TOXIC_DOC_IDS)) for key in range(160)] + [
        (160, None, None)
    ]
    for table_def, rows in [
        (DOCUMENTS, []),
        (LABELS, labels),
        (BENCHMARK, [(1, BENCHMARK_ITEM)]),
    ]:
        write_rows(table_def.path(tmp_path), table_def, rows)
    return str(tmp_path)


def test_stages_filter_and_mix_synthetic_corpus_with_edge_cases(
    spark, data_dir, output
):
    rows = corpus()
    docs_df = table(spark, [*rows, *rows[:9], (None, *rows[3][1:])], DOCUMENTS.schema)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_dtypes, docs_df = docs_df.dtypes, write_new(
            stage(spark, docs_df, data_dir), f"{output}/{name}"
        )
        rows = [row for row in rows if row[0] not in REMOVED_IDS_BY_STAGE[name]]
        assert docs_df.dtypes == input_dtypes
        assert sorted(row[:5] for row in docs_df.collect()) == rows

    mixed_rows = mix_stage(
        spark, docs_df.union(docs_df).filter("doc_id != 304"), data_dir
    ).collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
    assert word_counts["a"] / word_counts["b"] == pytest.approx(5 / 2, rel=0.03)
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert {row.epoch for row in mixed_rows} == {1, 2}


def test_all_stages_handle_empty_corpus(spark, data_dir, output):
    assert corpus_pipeline.run(spark, data_dir, output).collect() == []
    for name, _ in corpus_pipeline.STAGES:
        assert spark.read.parquet(f"{output}/{name}").isEmpty()
