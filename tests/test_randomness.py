"""Test reproducibility and error bounds of random draws, shuffling, sampling and estimates."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tensortables.networks import batching
from tensortables.operators import grids, ordering
from tensortables.operators.sampling import sample_exact
from tensortables.plans import generators, reductions, scoring, sql_inputs, training
from tests import textbook
from tests.comparison import collect_sorted_rows, run_sql


def collect_draws(df, width=25) -> np.ndarray:
    sort_keys = [("row_id", "ascending"), ("j", "ascending")]
    return df.toArrow().sort_by(sort_keys)["v"].to_numpy().reshape(-1, width)


def abs_correlation(left, right) -> float:
    return abs(np.corrcoef(np.ravel(left), np.ravel(right))[0, 1])


@pytest.mark.parametrize(
    ("query", "cdf"),
    [(generators.random_uniform, float), (generators.random_normal, NormalDist().cdf)],
)
def test_draws_match_distribution_and_are_uncorrelated(spark, small_dir, query, cdf):
    draws = collect_draws(query(spark, small_dir))
    assert (
        len(draws)
        == run_sql("SELECT DISTINCT row_id FROM feature_rows", small_dir).num_rows
    )
    standard_error = 1 / math.sqrt(draws.size)
    cdf_values = np.array([cdf(v) for v in np.sort(draws, axis=None)])
    assert np.abs(cdf_values - np.linspace(0, 1, draws.size)).max() < 3 * standard_error
    assert abs_correlation(draws[:, 1:], draws[:, :-1]) < 6 * standard_error
    assert abs_correlation(draws[1:], draws[:-1]) < 6 * standard_error


@pytest.mark.parametrize("generate", [grids.random_uniform, grids.random_normal])
def test_draws_depend_only_on_seed_and_position(spark, generate):
    ids_df = spark.range(100).toDF("row_id")
    draws = collect_draws(generate(ids_df, 4, seed=1), 4)
    subset_draws = collect_draws(
        generate(ids_df.filter("row_id >= 60").repartition(3), 2, seed=1), 2
    )
    assert (subset_draws == draws[60:, :2]).all()
    assert (collect_draws(generate(ids_df, 4, seed=2), 4) != draws).all()


def test_draws_respect_bounds_mean_and_stddev(spark):
    ids_df = spark.range(2000).toDF("row_id")
    uniform = collect_draws(grids.random_uniform(ids_df, 25, 1, low=-3, high=5))
    assert -3 <= uniform.min() < -2.99 and 4.99 < uniform.max() < 5
    normal = collect_draws(grids.random_normal(ids_df, 25, 1, mean=10, deviation=2))
    assert (normal.mean(), normal.std()) == pytest.approx((10, 2), abs=0.05)
    narrow_range_df = grids.random_uniform(
        ids_df, 25, 1, low=1.0, high=math.nextafter(1, 2)
    )
    assert (collect_draws(narrow_range_df) == 1).all()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_sequential_and_shuffled_batches_cover_all_training_rows(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected_ids = textbook.features(data_dir, textbook.TRAIN_FILTER).ids
    rows = collect_sorted_rows(training.mini_batches(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (row_id, i // 64) for i, row_id in enumerate(expected_ids)
    ]
    assert sorted(row[2] for row in rows) == [row[1] for row in rows]


def test_shuffle_is_deterministic_and_varies_by_epoch(spark, configure):
    def collect_batch_ids(epoch):
        assignments_df = batching.assign_batches(
            spark.range(2000), "id", 64, seed=42, epoch=epoch
        )
        return np.array(collect_sorted_rows(assignments_df)).T[1:]

    sequential, shuffled = collect_batch_ids(epoch=1)
    assert abs_correlation(sequential, shuffled) < 5 / math.sqrt(len(sequential))
    assert abs_correlation(collect_batch_ids(epoch=2)[1], shuffled) < 5 / math.sqrt(
        len(sequential)
    )
    configure({"spark.sql.shuffle.partitions": 5, "spark.sql.adaptive.enabled": False})
    assert (collect_batch_ids(epoch=1)[1] == shuffled).all()


@pytest.mark.parametrize(("n_rows", "size"), [(10, 4), (1000, 7), (300_001, 2)])
def test_batch_sizes_are_exact_and_count_duplicate_keys_once(spark, n_rows, size):
    df = spark.range(n_rows).union(spark.range(5)).selectExpr("3 * id - 9 AS key", "id")
    batched = batching.batch_in_key_order(df, "key", size)
    assert batched.sizes == dict(enumerate([size] * (n_rows // size) + [n_rows % size]))
    assert batched.rows.filter(f"batch = id div {size}").count() == n_rows + 5


@pytest.mark.parametrize(("size", "expected"), [(0, 0), (137, 137), (9999, 1000)])
def test_sample_has_exactly_the_requested_size(spark, size, expected):
    sampled_df, n_rows = sample_exact(spark.range(1000), "id", lambda _: size, seed=3)
    assert (sampled_df.count(), n_rows) == (expected, 1000)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sampled_loss_approximates_full_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    images = textbook.images(data_dir, textbook.TRAIN_FILTER)
    scores = textbook.cnn_scores(textbook.model(data_dir, "cnn"), images.values)
    losses = textbook.losses(scores, images.labels)
    n, n_sampled, mean_loss = scoring.approx_cnn_loss(spark, data_dir).first()
    assert (n, n_sampled) == (len(losses), min(len(losses), 100))
    tolerance = 5 * losses.std() / math.sqrt(n_sampled) if n_sampled < n else 1e-9
    assert mean_loss == pytest.approx(losses.mean(), abs=tolerance)


def test_sampled_loss_is_null_for_empty_input(spark, empty_dir):
    assert collect_sorted_rows(scoring.approx_cnn_loss(spark, empty_dir)) == [
        (0, 0, None)
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = (
        f"SELECT vector, count(DISTINCT v + 0.0) FROM {sql_inputs.ENTRIES} GROUP BY 1"
    )
    exact_counts = dict(zip(*run_sql(statement, data_dir).to_pydict().values()))
    estimates = dict(reductions.approx_unique_count(spark, data_dir).collect())
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_saturated_sketch_estimate_ignores_duplicates_and_row_order(spark):
    entries_df = spark.range(300_000).select(
        F.lit("x").alias("vector"), (F.col("id") / 7).alias("v")
    )
    [(_, estimate)] = collect_sorted_rows(ordering.approx_unique_count(entries_df))
    assert estimate == pytest.approx(300_000, rel=0.03)
    for n_partitions in (1, 5):
        duplicated_df = entries_df.union(entries_df.filter("v < 999")).repartition(
            n_partitions
        )
        assert collect_sorted_rows(ordering.approx_unique_count(duplicated_df)) == [
            ("x", estimate)
        ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_percentiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = f"""
        SELECT vector, list(v ORDER BY v) FROM {sql_inputs.ENTRIES} WHERE isfinite(v) GROUP BY 1
    """
    values_by_vector = dict(zip(*run_sql(statement, data_dir).to_pydict().values()))
    rows = collect_sorted_rows(reductions.approx_sorted_positions(spark, data_dir))
    expected_keys = [
        (vector, percentile)
        for vector in sorted(values_by_vector)
        for percentile in (1, 25, 50, 75, 99)
    ]
    assert [row[:2] for row in rows] == expected_keys
    for vector, percentile, n, v in rows:
        ranks = 1 + np.flatnonzero(np.equal(values_by_vector[vector], v))
        assert n == len(values_by_vector[vector])
        assert np.abs(ranks - n * percentile / 100).min() <= n / 1000 + 1
