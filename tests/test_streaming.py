"""Streaming results must match batch results across file splits, stops, crashes and restarts."""

import os
import random
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from tensortables.jobs.patches import read_quarantine
from tensortables.plans import streams
from tensortables.sources import tables
from tensortables.sources.tables import CELL_PATCHES, FEATURE_ROWS, MODEL_PARAMS
from tensortables.streaming import features, patches, training
from tests import odd_tables, textbook
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def simulate_crash_before_commit(
    output_dir: str, uncommitted_table: str | None = None
) -> None:
    """Simulate a crash just before the latest micro-batch was committed."""
    latest_commit = max(Path(output_dir, "checkpoint", "commits").glob("[0-9]"))
    for file in latest_commit.parent.glob(f"*{latest_commit.name}*"):
        file.unlink()
    if uncommitted_table:
        max(Path(output_dir, uncommitted_table).glob("version=*/_SUCCESS")).unlink()


def run_stream_with_restart(
    run_stream, table, rows, input_dir, output_dir, uncommitted_table=None
):
    """Stream shuffled rows from two overlapping files, with a crash and a restart between them."""
    rows = random.Random(0).sample(rows, len(rows))
    odd_tables.write_rows(
        f"{input_dir}/first.parquet", table, rows[: len(rows) * 2 // 3]
    )
    run_stream()
    simulate_crash_before_commit(output_dir, uncommitted_table)
    odd_tables.write_rows(f"{input_dir}/second.parquet", table, rows[len(rows) // 2 :])
    return run_stream().toArrow()


def test_scores_are_appended_exactly_once(spark, odd_dir, inbox, output):
    def run_stream():
        return features.follow_scores(spark, inbox, MODEL_PARAMS.path(odd_dir), output)

    rows = odd_tables.feature_rows()
    scores = run_stream_with_restart(
        run_stream, FEATURE_ROWS, rows, inbox, output, "quarantine"
    )
    assert_same_rows(scores, run_sql(streams.STREAM_MLP_SCORE_SQL, odd_dir))
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine").select("row_id")
    )
    assert quarantined == [(row_id,) for row_id in (*range(300, 308), 401)]


def test_running_stream_processes_one_file_per_micro_batch(
    spark, odd_dir, inbox, output
):
    rows = odd_tables.feature_rows()
    odd_tables.write_rows(f"{inbox}/first.parquet", FEATURE_ROWS, rows[:20])
    odd_tables.write_rows(f"{inbox}/second.parquet", FEATURE_ROWS, rows[10:40])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            features.follow_column_totals,
            spark,
            inbox,
            output,
            files_per_batch=1,
            every_seconds=1,
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            hidden_path = odd_tables.write_rows(
                f"{inbox}/_third.parquet", FEATURE_ROWS, rows[30:]
            )
            Path(hidden_path).rename(f"{inbox}/third.parquet")
            query.processAllAvailable()
            query.stop()
    assert_same_rows(
        future.result().toArrow(), run_sql(streams.STREAM_COLUMN_TOTALS_SQL, odd_dir)
    )
    assert len(list(Path(output, "columns").glob("version=*"))) == 3


def test_late_rows_are_counted_in_their_event_time_hour(spark, odd_dir, inbox, output):
    def run_stream():
        return features.follow_hourly_predictions(
            spark, inbox, MODEL_PARAMS.path(odd_dir), output
        )

    hourly_predictions = run_stream_with_restart(
        run_stream, FEATURE_ROWS, odd_tables.feature_rows(), inbox, output
    )
    assert_same_rows(
        hourly_predictions, run_sql(streams.STREAM_HOURLY_PREDICTIONS_SQL, odd_dir)
    )


def test_column_totals_count_each_row_once(spark, odd_dir, inbox, output):
    def run_stream():
        return features.follow_column_totals(spark, inbox, output)

    rows = odd_tables.feature_rows()
    totals = run_stream_with_restart(
        run_stream, FEATURE_ROWS, rows, inbox, output, "columns"
    )
    assert_same_rows(totals, run_sql(streams.STREAM_COLUMN_TOTALS_SQL, odd_dir))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_out_of_order_patches_match_batch_result(spark, odd_dir, inbox, output):
    def run_stream():
        return patches.follow_patches(spark, FEATURE_ROWS.path(odd_dir), inbox, output)

    rows = odd_tables.cell_patches()
    cells = run_stream_with_restart(
        run_stream, CELL_PATCHES, rows, inbox, output, "current"
    )
    assert_same_rows(cells, run_sql(streams.STREAM_UPDATE_CELLS_SQL, odd_dir))
    assert read_quarantine(spark, output).count() == 17


def test_online_training_takes_one_step_per_daily_batch_across_restarts(
    spark, odd_dir, inbox, output
):
    rows_by_day = defaultdict(list)
    for row in sorted(odd_tables.feature_rows(), key=lambda row: row[-1]):
        rows_by_day[row[-1].date()].append(row)
    days = list(rows_by_day)

    # The first file is a three-day backlog, and the last replays an already processed day.
    for file_index, file_days in enumerate([days[:3], days[3:] + days[:1]]):
        rows = [row for day in file_days for row in rows_by_day[day]]
        odd_tables.write_rows(f"{inbox}/{file_index}.parquet", FEATURE_ROWS, rows)
        log_df = training.follow_training(
            spark, inbox, MODEL_PARAMS.path(odd_dir), output, rate=0.3
        )
        simulate_crash_before_commit(output, "models" if file_index == 0 else None)

    model = textbook.model(odd_dir, "mlp")
    expected = []
    for day in days:
        samples = textbook.features(
            odd_dir, f"{textbook.TRAIN_FILTER} AND arrived_at::DATE = '{day}'"
        )
        batch = samples.values, samples.labels
        loss = pytest.approx(textbook.dense_loss(model, *batch))
        expected.append((len(expected) + 1, day, len(samples.ids), loss))
        model = textbook.apply_gradient_step(
            model, textbook.dense_gradients(model, *batch), 0.3
        )
    assert collect_sorted_rows(log_df) == expected
    saved_model = textbook.params_to_arrays(
        spark.read.parquet(f"{output}/models/version=1").collect()
    )
    np.testing.assert_allclose(textbook.flat(saved_model), textbook.flat(model))


def test_online_training_is_independent_of_micro_batch_boundaries(
    spark, odd_dir, inbox, tmp_path
):
    def run_stream(run_name, **options):
        output_dir = tmp_path / run_name
        paths = inbox, MODEL_PARAMS.path(odd_dir), str(output_dir)
        log = collect_sorted_rows(
            training.follow_training(spark, *paths, rate=0.3, **options)
        )
        param_rows = spark.read.parquet(
            str(max(output_dir.glob("models/version=*")))
        ).collect()
        return log, textbook.flat(textbook.params_to_arrays(param_rows))

    # Split one day across three overlapping files whose names sort in reverse arrival order.
    rows = [
        (*row[:-1], odd_tables.START_TIME) for row in odd_tables.feature_rows()[:30]
    ]
    for mtime, (name, file_rows) in enumerate(
        [("c", rows[:10]), ("b", rows[5:20]), ("a", rows)]
    ):
        os.utime(
            odd_tables.write_rows(f"{inbox}/{name}.parquet", FEATURE_ROWS, file_rows),
            (0, mtime),
        )
        if name == "b":
            run_stream("restarted")
    log, model = run_stream("whole")
    assert [step[2] for step in log] == [8, 8, 8]
    for other_log, other_model in run_stream("restarted"), run_stream(
        "singly", files_per_batch=1
    ):
        assert other_log == [(*step[:3], pytest.approx(step[3])) for step in log]
        np.testing.assert_allclose(other_model, model)


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, odd_dir, inbox, output, monkeypatch
):
    monkeypatch.setattr(tables, "BYTES_PER_BATCH", 1)
    for file_index in (0, 1):
        rows = odd_tables.feature_rows()[file_index::2]
        odd_tables.write_rows(f"{inbox}/{file_index}.parquet", FEATURE_ROWS, rows)
    totals_df = features.follow_column_totals(spark, inbox, output)
    assert_same_rows(
        totals_df.toArrow(), run_sql(streams.STREAM_COLUMN_TOTALS_SQL, odd_dir)
    )
    assert len(list(Path(output, "columns").glob("version=*"))) == 2


def test_online_training_takes_no_steps_on_empty_input(spark, empty_dir):
    assert streams.stream_online_training(spark, empty_dir).collect() == []
