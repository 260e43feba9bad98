"""Test exact top-k inner product search against a brute-force reference."""

import math
import random

import pytest
from pyspark.errors import PythonException

from tensortables.llm import queries, top_k
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpora import table

SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def generate_sparse_rows(count):
    rng = random.Random(1)
    for key in range(-5, count - 5):
        size = rng.choice([0, 1, 3, 8])
        terms = [rng.choice([0, rng.randrange(40), 10**12]) for _ in range(size)]
        yield key, terms, [rng.randint(-2, 2) for _ in terms]


def brute_force_top_k(query_rows, candidate_rows, k, skip_own_id):
    def inner_product(left, right):
        return sum(
            x * y for s, x in zip(*left[1:]) for t, y in zip(*right[1:]) if s == t
        )

    for query in query_rows:
        eligible_rows = [
            row for row in candidate_rows if not (skip_own_id and row[0] == query[0])
        ]
        ranked = sorted((-inner_product(query, row), row[0]) for row in eligible_rows)[
            :k
        ]
        yield from (
            (query[0], rank, key, -score) for rank, (score, key) in enumerate(ranked, 1)
        )


@pytest.mark.parametrize(
    ("k", "skip_own_id", "block_postings"),
    [(5, True, 60), (500, True, 10**6), (1, False, 400)],
)
@pytest.mark.usefixtures("as_if_large")
def test_search_handles_ties_zeros_duplicates_and_invalid_rows(
    spark, k, skip_own_id, block_postings
):
    rows = list(generate_sparse_rows(90))
    invalid_rows = [
        (None, [0], [9]),
        (200, None, None),
        (201, [None], [1]),
        (202, [0, 1], [9]),
    ]
    queries_df = table(spark, rows[::7] * 2 + invalid_rows, SCHEMA)
    candidates_df = table(spark, rows + rows[:30] + invalid_rows, SCHEMA)
    result_df = top_k.search(queries_df, candidates_df, k, skip_own_id, block_postings)
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_top_k(rows[::7], rows, k, skip_own_id)
    )


def test_empty_tables(spark):
    df = table(spark, [(1, [0], [1])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert (
        collect_sorted_rows(top_k.search(df, empty_df, 3))
        == collect_sorted_rows(top_k.search(empty_df, df, 3))
        == []
    )


def test_scores_are_exact_beyond_double_precision_and_overflow_raises(spark):
    df = table(spark, [(1, [0], [2**40 + 1]), (2, [0], [2**20 + 1])], SCHEMA)
    assert collect_sorted_rows(top_k.search(df, df, 1, True))[0] == (
        1,
        1,
        2,
        (2**40 + 1) * (2**20 + 1),
    )
    with pytest.raises(PythonException, match="does not fit in 64 bits"):
        top_k.search(df, df, 1).collect()


def test_quantize_rounds_down_and_skips_invalid_vectors(spark):
    vectors = [[0.5, 0.0001, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = table(spark, enumerate(vectors), "key bigint, vector array<float>")
    assert collect_sorted_rows(top_k.quantize(df, "key", "vector", 1024)) == [
        (0, [0, 2], [512, -1]),
        (1, [], []),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(queries.TOP_INNER_PRODUCTS_SQL, data_dir)
    assert_same_rows(queries.top_inner_products(spark, data_dir).toArrow(), expected)
