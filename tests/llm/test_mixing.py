"""Test budget allocation, min-cost flow against brute force, and sampling against source targets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import pytest

from tensortables.llm import mixing, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, read_stored_rows, table, words_of

SCHEMA = "doc_id bigint, sources array<string>, size bigint"


def test_excess_budget_is_redistributed_within_limits():
    limits = {"a": 10, "b": 55, "c": 999, "unnamed": 999}
    targets = mixing.allocate_budget(Fraction(100), {"a": 5, "b": 2, "c": 1}, limits)
    assert targets == {"a": 10, "b": 55, "c": 35, "unnamed": 0}


@pytest.mark.parametrize("seed", range(25))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    capacities = {pattern: rng.randint(1, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(flow):
        outflow = {p: sum(flow[p, source] for source in p) for p in patterns}
        inflow = {s: sum(flow[p, s] for p in patterns if s in p) for s in quotas}
        is_feasible = all(inflow[s] <= quotas[s] for s in quotas)
        is_feasible &= all(outflow[p] <= 2 * capacities[p] for p in patterns)
        cost = sum(
            1 + token // capacities[p] for p in patterns for token in range(outflow[p])
        )
        return is_feasible, sum(inflow.values()), -cost

    candidate_flows = product(*(range(quotas[source] + 1) for _, source in arcs))
    best_score = max(
        score_flow(dict(zip(arcs, amounts))) for amounts in candidate_flows
    )
    assert score_flow(mixing.solve_min_cost_flow(capacities, quotas, 2)) == best_score


def test_multi_source_documents_are_assigned_to_minimize_repeats(spark):
    sources = (
        [["web"]] * 50
        + [["web", "books"], ["books", "web", "web"]] * 20
        + [["books"]] * 10
    )
    rows = [(key, doc_sources, 10) for key, doc_sources in enumerate(sources)]
    mixed_rows = mixing.mix(
        table(spark, rows, SCHEMA), {"web": 1, "books": 1}
    ).documents.collect()
    assert {row.copies for row in mixed_rows} == {1}
    assert Counter(row.credited[0] for row in mixed_rows) == {"web": 50, "books": 50}


@pytest.mark.usefixtures("as_if_large")
def test_skewed_sources_meet_targets_regardless_of_partitioning(spark, configure):
    rng = random.Random(0)
    source_names = ["hot"] * 8 + ["rare", None]
    rows = [
        (key, [rng.choice(source_names)], rng.randint(1, 30)) for key in range(5000)
    ]
    rows += [
        (None, ["hot"], 5),
        (-1, None, 7),
        (-2, [], 7),
        (-3, ["hot"], None),
        rows[0],
    ]

    def run_and_check_mix(seed):
        mix = mixing.mix(table(spark, rows, SCHEMA), [2, 5, 1], seed=seed)
        mixed_rows = mix.documents.collect()
        credited_sizes = Counter()
        for row in mixed_rows:
            credited_sizes.update(
                {source: row.size * row.copies for source in row.credited}
            )
        for source in mix.sources.collect():
            assert abs(credited_sizes[source.source] - source.target) <= 16
        assert (
            len(mixed_rows) == len(rows) and max(row.copies for row in mixed_rows) == 3
        )
        return Counter((row.doc_id, row.copies) for row in mixed_rows)

    baseline = run_and_check_mix(seed=0)
    assert all(baseline[key, 0] for key in (-1, -2, -3))
    configure({"spark.sql.shuffle.partitions": 2})
    assert run_and_check_mix(seed=0) == baseline != run_and_check_mix(seed=1)


def test_empty_table_and_too_many_patterns(spark):
    empty_mix = mixing.mix(table(spark, [], SCHEMA), [1])
    assert empty_mix.documents.collect() == empty_mix.sources.collect() == []
    with pytest.raises(ValueError, match="max_patterns"):
        mixing.mix(
            table(spark, [(1, ["a"], 1), (2, ["b"], 1)], SCHEMA), [1], max_patterns=1
        )


def test_size_is_word_count_for_edge_case_texts(spark):
    rows = [(key, None, text) for key, text in enumerate(EDGE_CASE_TEXTS)]
    prepared_df = mixing.prepare_mix_input(
        table(spark, rows, "doc_id bigint, source string, text string")
    )
    assert sorted(prepared_df.collect()) == [
        (key, [None], len(words_of(text))) for key, _, text in rows
    ]


def test_query_meets_weighted_targets(spark, small_dir):
    sizes, sampled_sizes = Counter(), Counter()
    for row in read_stored_rows(small_dir, "documents"):
        sizes[row["source"]] += len(words_of(row["text"]))
    weights = dict(zip(sorted(sizes), cycle([5, 2, 1])))
    rows = queries.source_mix(spark, small_dir).collect()
    for row in rows:
        sampled_sizes[row.source] += row.taken
    max_doc_size = max(row.size for row in rows)
    for row in rows:
        target = sizes.total() * weights[row.source] / sum(weights.values())
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(target),
        )
        assert (
            row.taken <= 3 * row.size
            and abs(sampled_sizes[row.source] - target) <= max_doc_size / 2 + 1
        )
