"""Test distributed training against a NumPy reference implementation and on held-out data."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tensortables.jobs import dense_training, image_training
from tensortables.networks import batching, stacked, staging
from tensortables.networks.grouped import train_per_group
from tensortables.networks.parameters import load_dense
from tensortables.plans import training
from tensortables.sources import features, labels
from tensortables.sources.storage import get_shared_dir
from tensortables.sources.tables import FEATURE_ROWS, IMAGES, MODEL_PARAMS
from tests import textbook
from tests.comparison import collect_sorted_rows


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def inputs(data_dir, samples_table=FEATURE_ROWS):
    return samples_table.path(data_dir), MODEL_PARAMS.path(data_dir)


def read_model_arrays(spark, path) -> list[np.ndarray]:
    params_df = spark.read.parquet(path)
    assert (
        params_df.schema.simpleString()
        == MODEL_PARAMS.read(spark, path).schema.simpleString()
    )
    return textbook.params_to_arrays(params_df.collect())


def assert_close(actual, expected):
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-12)


def accuracy(predictions_df) -> float:
    labelled_df = predictions_df.filter(labels.has_valid_label())
    return labelled_df.filter("predicted = label").count() / labelled_df.count()


def train_reference_model(data_dir, epochs, rate=0.01):
    """Return the trained model and (epoch, running loss, final loss) for each four-batch epoch."""
    model = textbook.model(data_dir, "mlp")
    train_set = textbook.features(data_dir, textbook.TRAIN_FILTER)
    history = []
    for epoch in range(1, epochs + 1):
        running_loss = 0.0
        for batch_indices in textbook.split_into_four_batches(len(train_set.ids)):
            batch = train_set.values[batch_indices], train_set.labels[batch_indices]
            running_loss += (
                textbook.dense_loss(model, *batch) * len(batch[1]) / len(train_set.ids)
            )
            model = textbook.apply_gradient_step(
                model, textbook.dense_gradients(model, *batch), rate
            )
        history.append(
            (
                epoch,
                running_loss,
                textbook.dense_loss(model, train_set.values, train_set.labels),
            )
        )
    return model, history


def run_full_batch_steps(model, values, targets, steps, rate):
    for _ in range(steps):
        model = textbook.apply_gradient_step(
            model, textbook.dense_gradients(model, values, targets), rate
        )
    return model


@pytest.mark.usefixtures("as_if_large")
def test_dense_gradients(spark, data_dir):
    train_set = textbook.features(data_dir, textbook.TRAIN_FILTER)
    expected = textbook.dense_gradients(
        textbook.model(data_dir, "mlp"), train_set.values, train_set.labels
    )
    actual = textbook.collect_flat_column(
        training.batch_gradients(spark, data_dir), "gradient"
    )
    assert_close(actual, textbook.flat(expected))


def test_convolutional_gradients(spark, data_dir):
    images = textbook.images(data_dir, textbook.TRAIN_FILTER)
    expected = textbook.cnn_gradients(
        textbook.model(data_dir, "cnn"), images.values, images.labels
    )
    actual = textbook.collect_flat_column(
        training.cnn_gradients(spark, data_dir), "gradient"
    )
    assert_close(actual, textbook.flat(expected))


def test_cnn_sgd_epoch_matches_reference(spark, data_dir):
    model = textbook.model(data_dir, "cnn")
    images = textbook.images(data_dir, textbook.TRAIN_FILTER)
    for batch_indices in textbook.split_into_four_batches(len(images.ids)):
        gradients = textbook.cnn_gradients(
            model, images.values[batch_indices], images.labels[batch_indices]
        )
        model = textbook.apply_gradient_step(model, gradients, 0.01)
    actual = textbook.collect_flat_column(training.cnn_sgd_epoch(spark, data_dir), "v")
    assert_close(actual, textbook.flat(model))


def test_losses_per_epoch(spark, odd_dir, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    assert_close(
        collect_sorted_rows(training.train_epochs(spark, odd_dir)),
        train_reference_model(odd_dir, 20)[1],
    )


@pytest.mark.usefixtures("as_if_large")
def test_tree_aggregation_across_many_tasks_matches_reference(
    spark, tiny_dir, output, monkeypatch
):
    monkeypatch.setattr(staging, "_TASK_MULTIPLICATIONS", 1)
    monkeypatch.setattr(staging, "_BLOCK_BYTES", 300)
    monkeypatch.setattr(staging, "_FAN_IN", 2)
    monkeypatch.setattr(staging, "_OPEN_BATCHES", 1)
    monkeypatch.setattr(batching, "MAX_RANGES", 2)
    losses_df = dense_training.train_dense(
        spark, *inputs(tiny_dir), output, epochs=2, rate=0.5
    )
    model, history = train_reference_model(tiny_dir, 2, rate=0.5)
    assert_close(collect_sorted_rows(losses_df), history)
    assert_close(
        textbook.flat(read_model_arrays(spark, f"{output}/model")), textbook.flat(model)
    )


def test_divergence_raises_and_cleans_up_staged_files(spark, tiny_dir, output):
    with pytest.raises(FloatingPointError, match="diverged"):
        image_training.train_one_image_epoch(
            spark, *inputs(tiny_dir, IMAGES), output, rate=1e200
        )
    assert not list(Path(get_shared_dir(spark)).glob("batches-*"))


def test_resumed_run_matches_uninterrupted_run(spark, odd_dir):
    actual = textbook.collect_flat_column(training.train_resume(spark, odd_dir), "v")
    assert_close(actual, textbook.flat(train_reference_model(odd_dir, 20)[0]))


def test_resume_skips_completed_epochs_and_reruns_uncommitted_epoch(
    spark, tiny_dir, output
):
    features_path, parameters_path = inputs(tiny_dir)

    def train(initial_params_path="not needed once there are saves", **options):
        return dense_training.train_dense_resumably(
            spark, features_path, initial_params_path, output, **options
        )

    assert (
        train(parameters_path, epochs=4, should_stop=lambda step: step.epoch == 3)
        is None
    )
    # Simulate a crash while checkpointing epoch 3: its directory has data but no _SUCCESS marker.
    checkpoint_dir = Path(output, "epochs")
    shutil.copytree(checkpoint_dir / "version=1", checkpoint_dir / "version=3")
    (checkpoint_dir / "version=3" / "_SUCCESS").unlink()

    steps = []
    params_df = train(epochs=4, should_stop=steps.append)
    assert [step[:2] for step in steps] == [
        (e, b) for e in (3, 4) for b in (1, 2, 3, 4)
    ]
    expected = train_reference_model(tiny_dir, 4)[0]
    assert_close(
        textbook.flat(textbook.params_to_arrays(params_df.collect())),
        textbook.flat(expected),
    )
    with pytest.raises(ValueError, match="holds a run with"):
        train(epochs=5, rate=0.5)


def test_stored_model_steps_are_idempotent_and_sequential(spark, tiny_dir, output):
    def run_step(step):
        return dense_training.step_stored_model(
            spark, *inputs(tiny_dir), output, step=step
        )

    for step in (1, 1, 2, 1):
        params_df = run_step(step)
    train_set = textbook.features(tiny_dir, textbook.TRAIN_FILTER)
    initial_model = textbook.model(tiny_dir, "linear")
    expected = run_full_batch_steps(
        initial_model, train_set.values, train_set.labels, 2, 0.01
    )
    actual = textbook.params_to_arrays(params_df.filter("model = 'linear'").collect())
    assert_close(textbook.flat(actual), textbook.flat(expected))
    other_models_filter = "model != 'linear'"
    assert params_df.filter(other_models_filter).count() == 51
    assert (
        params_df.exceptAll(MODEL_PARAMS.load(spark, tiny_dir))
        .filter(other_models_filter)
        .isEmpty()
    )
    with pytest.raises(ValueError, match="step 3 is due"):
        run_step(4)


def test_learning_rate_sweep_writes_best_model(spark, data_dir, output):
    train_set, test_set = (
        textbook.features(data_dir, predicate)
        for predicate in (textbook.TRAIN_FILTER, textbook.TEST_FILTER)
    )
    initial_model = textbook.model(data_dir, "mlp")
    expected = []
    models = []
    for trial, rate in enumerate([0.01, 0.1, 1], start=1):
        model = run_full_batch_steps(
            initial_model, train_set.values, train_set.labels, 20, rate
        )
        n_correct = (
            textbook.dense_scores(model, test_set.values).argmax(axis=1)
            == test_set.labels
        ).sum()
        losses = (
            textbook.dense_loss(model, split.values, split.labels)
            for split in (train_set, test_set)
        )
        expected.append([trial, rate, *losses, n_correct, False])
        models.append(model)
    best_index = np.argmin([row[3] for row in expected])
    expected[best_index][-1] = True
    assert_close(
        collect_sorted_rows(
            dense_training.sweep_rates(spark, *inputs(data_dir), output)
        ),
        expected,
    )
    saved_model = read_model_arrays(spark, f"{output}/model")
    assert_close(textbook.flat(saved_model), textbook.flat(models[best_index]))


def fit_reference_per_source(data_dir, steps):
    initial_model = textbook.model(data_dir, "linear")
    train_set = textbook.features(data_dir, textbook.TRAIN_FILTER)
    for source in set(train_set.sources):
        mask = [row_source == source for row_source in train_set.sources]
        batch = train_set.values[mask], train_set.labels[mask]
        model = run_full_batch_steps(initial_model, *batch, steps, 0.01)
        losses = (
            textbook.dense_loss(arrays, *batch) for arrays in (initial_model, model)
        )
        yield source, (sum(mask), *losses), textbook.flat(model)


@pytest.mark.parametrize("name", ["linear", "mlp_deep", "mlp_one_bias"])
def test_stacked_training_matches_training_each_group_separately(spark, tiny_dir, name):
    initial_model = load_dense(MODEL_PARAMS.load(spark, tiny_dir), name)
    rng = np.random.default_rng(0)
    group_sizes = np.array([1, 7, 6, 8, 1, 300, 2, 260])
    values = rng.normal(size=(group_sizes.sum(), 25))
    targets = rng.integers(10, size=group_sizes.sum())
    fitted = stacked.fit_groups(
        initial_model, values, targets, group_sizes, steps=3, rate=0.5
    )
    for row, indices in zip(
        fitted, np.split(np.arange(group_sizes.sum()), group_sizes.cumsum())
    ):
        parameters, losses = initial_model.flat(), []
        for rate in (0.5, 0.5, 0.5, 0):
            network = initial_model.with_flat(parameters)
            means = network.loss_and_gradient(values[indices], targets[indices]) / len(
                indices
            )
            parameters = parameters - rate * means[1:]
            losses = [*losses, means[0]]
        assert_close(row, [losses[0], losses[-1], *parameters])


def test_trains_one_model_per_source(spark, data_dir, output, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    configure({"spark.sql.shuffle.partitions": 2})
    metrics_df = dense_training.train_per_source(spark, *inputs(data_dir), output)
    metrics_by_source = {row[0]: row[1:] for row in metrics_df.collect()}
    param_rows = spark.read.parquet(f"{output}/models").collect()
    for source, metrics, model in fit_reference_per_source(data_dir, 20):
        assert_close(metrics_by_source.pop(source), metrics)
        source_params = [row for row in param_rows if row.source_id == source]
        assert_close(textbook.flat(textbook.params_to_arrays(source_params)), model)
    assert not metrics_by_source


@pytest.mark.usefixtures("as_if_large")
def test_training_sources_split_across_tasks_matches_reference(spark, odd_dir):
    train_df = features.load_usable(spark, odd_dir, labels.is_training())
    initial_model = load_dense(MODEL_PARAMS.load(spark, odd_dir), "linear")
    fitted_df = train_per_group(
        train_df,
        "source_id",
        "row_id",
        "features",
        initial_model,
        steps=3,
        rate=0.01,
        values_per_task=75,
    )
    row_by_source = {row.source_id: row for row in fitted_df.collect()}
    for source, metrics, model in fit_reference_per_source(odd_dir, 3):
        row = row_by_source.pop(source)
        assert_close(row[1:4], metrics)
        assert_close(row.parameters, model)
    assert not row_by_source


def test_large_source_training_avoids_one_task_per_shuffle_partition(
    spark, tiny_dir, configure
):
    configure({"spark.sql.shuffle.partitions": 64})
    initial_model = load_dense(MODEL_PARAMS.load(spark, tiny_dir), "linear")
    train_df = spark.range(0, 40, 1, 1).selectExpr(
        "id",
        "1 AS source",
        "array_repeat(float(id / 40), 25) AS x",
        "int(id % 10) AS label",
    )
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "lanes")
    try:
        train_per_group(
            train_df,
            "source",
            "id",
            "x",
            initial_model,
            steps=3,
            rate=0.01,
            values_per_task=500,
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("lanes"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) == 2


def test_feature_classifier_meets_accuracy_threshold(spark, small_dir):
    predictions_df = training.mlp_train_predict(spark, small_dir)
    held_out = textbook.features(small_dir, f"({textbook.TRAIN_FILTER}) IS NOT TRUE")
    assert [row[0] for row in collect_sorted_rows(predictions_df)] == held_out.ids
    assert accuracy(predictions_df) > 0.8


def test_feature_classifier_fits_on_training_rows_only(spark, odd_dir, tmp_path):
    train_only_path = str(tmp_path / "training")
    FEATURE_ROWS.load(spark, odd_dir).filter(labels.is_training()).write.parquet(
        train_only_path
    )
    for run_name, path in [
        ("alone", train_only_path),
        ("among_others", FEATURE_ROWS.path(odd_dir)),
    ]:
        output_dir = f"{tmp_path}/{run_name}"
        predictions_df = dense_training.fit_feature_classifier(
            spark, path, output_dir, epochs=1
        )
    train_only_model = read_model_arrays(spark, f"{tmp_path}/alone/model")
    model = read_model_arrays(spark, f"{tmp_path}/among_others/model")
    assert_close(textbook.flat(model), textbook.flat(train_only_model))
    held_out = textbook.features(odd_dir, f"({textbook.TRAIN_FILTER}) IS NOT TRUE")
    expected = textbook.dense_scores(model, held_out.values).argmax(axis=1)
    assert collect_sorted_rows(predictions_df) == list(
        zip(held_out.ids, held_out.labels, expected)
    )


def test_head_training_meets_accuracy_threshold_with_frozen_conv_layers(
    spark, medium_dir, output
):
    predictions_df = image_training.train_classifier_head(
        spark, *inputs(medium_dir, IMAGES), output
    )
    assert accuracy(predictions_df) > 0.85
    model = read_model_arrays(spark, f"{output}/model")
    initial_model = textbook.model(medium_dir, "cnn")
    np.testing.assert_array_equal(
        textbook.flat(model[:6]), textbook.flat(initial_model[:6])
    )
    held_out = textbook.images(medium_dir, "NOT is_train")
    expected = textbook.cnn_scores(model, held_out.values).argmax(axis=1)
    assert collect_sorted_rows(predictions_df) == list(
        zip(held_out.ids, held_out.labels, expected)
    )
    feature_sizes_df = (
        spark.read.parquet(f"{output}/features").groupBy(F.size("features")).count()
    )
    assert collect_sorted_rows(feature_sizes_df) == [
        (1024, len(textbook.images(medium_dir).ids))
    ]


def test_image_classifier_meets_accuracy_threshold(spark, medium_dir, output):
    predictions_df = image_training.train_image_classifier(
        spark, *inputs(medium_dir, IMAGES), output
    )
    assert accuracy(predictions_df) > 0.65
    epochs, losses = zip(*collect_sorted_rows(spark.read.parquet(f"{output}/losses")))
    assert epochs == tuple(range(1, 21)) and losses[-1] < losses[0] / 2


def test_image_classifier_resumes_and_supports_custom_class_count(
    spark, odd_dir, tmp_path
):
    def train(run_name, **options):
        paths = *inputs(odd_dir, IMAGES), f"{tmp_path}/{run_name}"
        return image_training.train_image_classifier(
            spark, *paths, batch_size=5, class_count=11, epochs=2, **options
        )

    train("unbroken")
    assert train("resumed", should_stop=lambda step: step.epoch == 2) is None
    predictions_df = train("resumed")
    uninterrupted_model = read_model_arrays(spark, f"{tmp_path}/unbroken/model")
    model = read_model_arrays(spark, f"{tmp_path}/resumed/model")
    np.testing.assert_allclose(
        textbook.flat(model), textbook.flat(uninterrupted_model), atol=1e-6
    )
    assert model[-1].shape == (11,)

    held_out = textbook.images(odd_dir, "NOT is_train")
    expected = textbook.cnn_scores(model, held_out.values).argmax(axis=1)
    assert collect_sorted_rows(predictions_df) == list(
        zip(held_out.ids, held_out.labels, expected)
    )
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/resumed/quarantine").groupBy("reason").count()
    )
    assert collect_sorted_rows(reason_counts_df) == [
        ("bad_label", 2),
        ("bad_pixels", 6),
        ("bad_shape", 11),
    ]


@pytest.mark.parametrize(
    "query",
    [
        training.batch_gradients,
        training.cnn_gradients,
        training.train_epochs,
        training.standardize_train_score_job,
        training.learning_rate_sweep,
        training.per_source_training,
        training.mlp_train_predict,
        training.cnn_train,
        training.cnn_head_training,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "model"),
    [(training.train_resume, "mlp"), (training.cnn_sgd_epoch, "cnn")],
)
def test_empty_input_leaves_model_unchanged(spark, empty_dir, query, model):
    initial_params = textbook.flat(textbook.model(empty_dir, model))
    np.testing.assert_array_equal(
        textbook.collect_flat_column(query(spark, empty_dir), "v"), initial_params
    )
