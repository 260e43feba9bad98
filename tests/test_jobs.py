"""Test batch job outputs: quarantine tables, typed tables, reruns and idempotent merges."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tensortables.jobs import arrays, ingestion, patches, queries, scoring
from tensortables.plans.indexing import UPDATE_CELLS_SQL
from tensortables.plans.scoring import RESCORE_PATCHED_ROWS_SQL
from tensortables.sources import tables, tensors
from tensortables.sources.tables import CELL_PATCHES, FEATURE_ROWS, IMAGES, MODEL_PARAMS
from tests import odd_tables, textbook
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql


def count_quarantine_reasons(quarantine_df) -> Counter:
    return Counter(row.reason for row in quarantine_df.select("reason").collect())


@pytest.mark.parametrize(
    ("job", "inputs", "key", "reasons"),
    [
        (
            scoring.score_features,
            [FEATURE_ROWS, MODEL_PARAMS],
            "row_id",
            {"no_features": 2, "bad_width": 3, "not_finite": 4},
        ),
        (
            scoring.score_images,
            [IMAGES, MODEL_PARAMS],
            "image_id",
            {"bad_shape": 11, "bad_pixels": 6},
        ),
        (
            scoring.extract_feature_maps,
            [IMAGES, MODEL_PARAMS],
            "image_id",
            {"bad_shape": 5, "bad_pixels": 6, "bad_channels": 3},
        ),
        (
            arrays.increment_tensors,
            [tables.TENSORS],
            "tensor_id",
            {"bad_shape": 4, "bad_count": 6, "bad_value": 5},
        ),
    ],
)
def test_each_row_is_written_or_quarantined_once_and_rerun_overwrites_both(
    spark, tiny_dir, odd_dir, output, job, inputs, key, reasons
):
    for data_dir in (tiny_dir, odd_dir):
        output_df = job(spark, *(table.path(data_dir) for table in inputs), output)
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    input_keys_df = inputs[0].load(spark, odd_dir).select(key).distinct()
    assert collect_sorted_rows(
        output_df.select(key).union(quarantine_df.select(key))
    ) == collect_sorted_rows(input_keys_df)
    assert count_quarantine_reasons(quarantine_df) == reasons


def test_run_query_writes_named_query_result(spark, odd_dir, output):
    queries.run_query(spark, "reductions.any_all_true", odd_dir, output)
    assert ("void", False, True) in collect_sorted_rows(
        spark.read.parquet(f"{output}/result")
    )


def test_incompatible_model_fails_before_writing_output(spark, odd_dir, output):
    paths = FEATURE_ROWS.path(odd_dir), MODEL_PARAMS.path(odd_dir)
    with pytest.raises(ValueError, match="does not fit"):
        scoring.score_features(spark, *paths, output, model="mlp_other_input")
    assert not Path(output).exists()


def test_two_unit_network_matches_hand_computed_values(spark, tmp_path, output):
    entries = [
        ("x", 0, 0.5),
        ("y", 0, 0.3),
        ("x", 1, 1.0),
        ("x", 2, None),
        ("y", 2, 1.0),
    ]
    path = odd_tables.write_rows(
        tmp_path / "entries.parquet", tables.VECTOR_ENTRIES, entries
    )
    [row] = scoring.score_reading_pairs(spark, path, output).collect()
    assert tuple(row) == pytest.approx(
        (0, 0.476946, 0.528696, 0.589025, 0.518025), abs=1e-6
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select("pos", "reason")
    assert collect_sorted_rows(quarantine_df) == [(1, "no_y"), (2, "no_x")]

    weights = scoring.HIDDEN_WEIGHTS
    [tied_weights_row] = scoring.score_reading_pairs(
        spark, path, output, weights, weights
    ).collect()
    assert tied_weights_row[1:3] == row[3:]
    with pytest.raises(ValueError, match="one weight for each"):
        scoring.score_reading_pairs(spark, path, output, hidden_weights=[[1, 2, 3]])


def test_only_invalid_grids_are_quarantined(spark, odd_dir, output):
    arrays.sample_curves(spark, tables.GRID_SPECS.path(odd_dir), output)
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert count_quarantine_reasons(quarantine_df) == {"bad_range": 6, "bad_step": 5}


def test_point_count_overflow_fails_job_and_reports_grid_id(spark, tmp_path, output):
    specs = [(1, 0.0, 1.0, 0.5, 1), (99, -1e308, 1e308, 1.0, 1)]
    path = odd_tables.write_rows(tmp_path / "specs.parquet", tables.GRID_SPECS, specs)
    with pytest.raises(SparkRuntimeException, match="grid 99 has too many points"):
        arrays.sample_curves(spark, path, output)


def test_each_row_id_appears_once_in_combined_or_unmatched_output(
    spark, odd_dir, output
):
    paths = FEATURE_ROWS.path(odd_dir), tables.PAIRED_ROWS.path(odd_dir)
    combined = collect_sorted_rows(arrays.combine_features(spark, *paths, output))
    unmatched = collect_sorted_rows(spark.read.parquet(f"{output}/unmatched"))
    input_ids = {row[0] for row in odd_tables.feature_rows() + odd_tables.paired_rows()}
    assert sorted(row[0] for row in combined + unmatched) == sorted(input_ids)
    expected_subset = {
        (9, "ok", "missing"),
        (200, "ok", "unusable"),
        (401, "unusable", "ok"),
    }
    assert expected_subset | {
        (999, "missing", "ok"),
        (300, "unusable", "unusable"),
    } <= set(unmatched)


def test_standardize_features_writes_training_moments(spark, odd_dir, output):
    arrays.standardize_features(spark, FEATURE_ROWS.path(odd_dir), output)
    train_features = textbook.features(odd_dir, "is_train").values
    _, means, stddevs = zip(
        *collect_sorted_rows(spark.read.parquet(f"{output}/moments"))
    )
    assert means == pytest.approx(train_features.mean(axis=0))
    assert stddevs == pytest.approx(train_features.std(axis=0))


def test_tensors_are_stored_with_matching_spark_type(spark, odd_dir, output):
    ingestion.scan_tensors(spark, tables.TENSORS.path(odd_dir), output)
    dfs_by_dtype = {
        dtype: spark.read.parquet(f"{output}/{dtype}") for dtype in tensors.SPARK_TYPES
    }
    element_types = ["boolean", "smallint", "bigint", "float", "float", "double"]
    for df, element_type in zip(dfs_by_dtype.values(), element_types, strict=True):
        assert dict(df.dtypes)["vals"] == f"array<{element_type}>"
    assert [vals for *_, vals in collect_sorted_rows(dfs_by_dtype["bool"])] == [
        [],
        [True, False],
    ]
    assert [vals[1] for *_, vals in collect_sorted_rows(dfs_by_dtype["int16"])] == [
        0,
        2,
        32767,
        -32768,
    ]


def test_images_are_partitioned_by_set_and_overwritten_on_rerun(spark, odd_dir, output):
    def count_rows_by_partition():
        partition_dirs = Path(output, "images").glob("set=*")
        return {
            path.name: spark.read.parquet(str(path)).count() for path in partition_dirs
        }

    ingestion.scan_images(spark, IMAGES.path(odd_dir), output)
    assert count_rows_by_partition() == {
        "set=train": 7,
        "set=test": 5,
        "set=quarantine": 24,
    }
    ingestion.scan_images(
        spark, IMAGES.path(odd_dir), output, shape=(1, 32, 32), class_count=2
    )
    assert count_rows_by_partition() == {"set=train": 1, "set=quarantine": 35}


def test_ingestion_recovers_from_partial_write_and_is_idempotent(
    spark, odd_dir, output
):
    def ingest_and_count():
        return ingestion.ingest_features(
            spark, FEATURE_ROWS.path(odd_dir), output
        ).count()

    valid_ids = textbook.features(odd_dir).ids
    assert ingest_and_count() == len(valid_ids)
    # Simulate a crash after committing the quarantine table but before committing the features.
    Path(output, "features", "version=0", "_SUCCESS").unlink()
    assert (ingest_and_count(), ingest_and_count()) == (len(valid_ids), 0)
    store = ingestion.FeatureStore(spark, output)
    assert collect_sorted_rows(store.rows.read().select("row_id")) == [
        (row_id,) for row_id in valid_ids
    ]
    assert count_quarantine_reasons(store.quarantine.read()).total() == 9


def test_only_complete_valid_models_are_published_with_expanded_biases(
    spark, odd_dir, output
):
    report_df = ingestion.publish_models(spark, MODEL_PARAMS.path(odd_dir), output)
    published_df = spark.read.parquet(f"{output}/models")
    param_counts_df = published_df.groupBy("model").agg(F.sum(F.size("vals")))
    assert collect_sorted_rows(param_counts_df) == collect_sorted_rows(
        report_df.filter("status = 'ok'").select("model", "n_parameters")
    )
    bias = textbook.params_to_arrays(
        published_df.filter("model = 'mlp_one_bias'").collect()
    )[1]
    assert bias.tolist() == textbook.model(odd_dir, "mlp_one_bias")[1].tolist() * 16
    n_quarantined = spark.read.parquet(f"{output}/quarantine").count()
    assert (
        published_df.count() + n_quarantined
        == MODEL_PARAMS.load(spark, odd_dir).count()
    )


@pytest.fixture
def patch_logs(tmp_path):
    """Return two overlapping log paths, newest patches first, then the first again as a replay."""
    patch_rows = sorted(
        odd_tables.cell_patches(), key=lambda patch: patch[-1], reverse=True
    )
    first_log_path = odd_tables.write_rows(
        tmp_path / "first.parquet", CELL_PATCHES, patch_rows[:300]
    )
    return (
        first_log_path,
        odd_tables.write_rows(
            tmp_path / "late.parquet", CELL_PATCHES, patch_rows[200:]
        ),
        first_log_path,
    )


def test_merge_patches_is_order_independent_and_idempotent(
    spark, odd_dir, patch_logs, output
):
    for log_path in patch_logs:
        merged_df = patches.merge_patches(
            spark, FEATURE_ROWS.path(odd_dir), log_path, output
        )
    assert_same_rows(merged_df.toArrow(), run_sql(UPDATE_CELLS_SQL, odd_dir))
    quarantine_df = patches.read_quarantine(spark, output)
    assert count_quarantine_reasons(quarantine_df) == {
        "bad_op": 4,
        "bad_value": 4,
        "no_column": 5,
        "no_row": 4,
    }


def test_uncommitted_merge_is_ignored_and_can_be_retried(
    spark, odd_dir, patch_logs, output
):
    first_log_path, late_log_path, _ = patch_logs
    for log_path in (first_log_path, late_log_path):
        patches.merge_patches(spark, FEATURE_ROWS.path(odd_dir), log_path, output)
    # Simulate a crash after writing the buckets but before committing the bucket manifest.
    Path(output, "current", "version=1", "_SUCCESS").unlink()
    merged_df = patches.merge_patches(
        spark, FEATURE_ROWS.path(odd_dir), late_log_path, output
    )
    assert_same_rows(merged_df.toArrow(), run_sql(UPDATE_CELLS_SQL, odd_dir))


@pytest.mark.parametrize(
    ("job", "models", "statement"),
    [
        (patches.merge_patches, [], UPDATE_CELLS_SQL),
        (patches.refresh_scores, [MODEL_PARAMS], RESCORE_PATCHED_ROWS_SQL),
    ],
    ids=["features", "scores"],
)
def test_earlier_patches_are_applied_to_late_arriving_rows(
    spark, odd_dir, patch_logs, tmp_path, output, job, models, statement
):
    initial_rows = [row for row in odd_tables.feature_rows() if row[0] > 50]
    initial_path = odd_tables.write_rows(
        tmp_path / "half.parquet", FEATURE_ROWS, initial_rows
    )
    for features_path, log_path in zip(
        [initial_path, FEATURE_ROWS.path(odd_dir)], patch_logs
    ):
        result_df = job(
            spark,
            features_path,
            log_path,
            *(table.path(odd_dir) for table in models),
            output,
        )
    assert_same_rows(result_df.toArrow(), run_sql(statement, odd_dir))
    assert (
        count_quarantine_reasons(patches.read_quarantine(spark, output))["no_row"] == 4
    )


def test_single_patch_rewrites_one_bucket_and_replay_is_noop(
    spark, odd_dir, tmp_path, output
):
    def merge_and_get_new_paths(log_path):
        existing_paths = set(Path(output).glob("*/version=*/*"))
        patches.merge_patches(
            spark, FEATURE_ROWS.path(odd_dir), log_path, output, n_buckets=5
        )
        return set(Path(output).glob("*/version=*/*")) - existing_paths

    patch_rows = [(5000, 6, 1, "add", 1.0, odd_tables.START_TIME)]
    small_log_path = odd_tables.write_rows(
        tmp_path / "small.parquet", CELL_PATCHES, patch_rows
    )
    merge_and_get_new_paths(CELL_PATCHES.path(odd_dir))
    bucket_paths = [
        path
        for path in merge_and_get_new_paths(small_log_path)
        if path.name.startswith("bucket=")
    ]
    assert len({path.name for path in bucket_paths}) == 1
    assert "originals" not in {path.parts[-3] for path in bucket_paths}
    assert merge_and_get_new_paths(small_log_path) == set()
