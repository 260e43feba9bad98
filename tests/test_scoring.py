"""Test scoring queries without a SQL equivalent against NumPy, and test model loading."""

import numpy as np
import pytest

from tensortables.networks import parameters
from tensortables.networks.network import Layer
from tensortables.networks.network import Network, random_layers
from tensortables.operators.images import feature_maps
from tensortables.plans import scoring, sql_inputs
from tensortables.sources import images
from tensortables.sources.tables import IMAGES, MODEL_PARAMS
from tests import textbook
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_expected_feature_maps(data_dir) -> dict[int, np.ndarray]:
    kernels, bias, *_ = textbook.model(data_dir, "cnn")
    rgb_images = run_sql(
        f"FROM {sql_inputs.IMAGES} WHERE shape[1] = 3 ORDER BY image_id", data_dir
    )
    return {
        row["image_id"]: textbook.convolve(
            np.reshape(row["pixels"], [1, *row["shape"]]) / 255, kernels, bias
        )[0]
        for row in rgb_images.to_pylist()
    }


def test_feature_maps_support_any_image_size(spark, data_dir):
    layer = Layer(*textbook.model(data_dir, "cnn")[:2])
    rows = collect_sorted_rows(
        feature_maps(
            images.get_usable_images(IMAGES.load(spark, data_dir), shape=None), layer
        )
    )
    expected = compute_expected_feature_maps(data_dir)
    assert [row[0] for row in rows] == list(expected)
    for image_id, shape, maps in rows:
        actual = np.reshape(maps, shape)
        np.testing.assert_allclose(actual, expected[image_id], atol=1e-12, strict=True)


def test_feature_map_summaries(spark, data_dir):
    expected = [
        (
            image_id,
            channel,
            abs(m).sum(),
            m.max(),
            m[0, -1],
            m[len(m) // 2, m.shape[1] // 2],
        )
        for image_id, maps in compute_expected_feature_maps(data_dir).items()
        for channel, m in enumerate(maps)
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(scoring.conv2d(spark, data_dir)), expected, atol=1e-12
    )


def test_image_scores(spark, data_dir):
    valid_images = textbook.images(data_dir)
    expected = textbook.cnn_scores(textbook.model(data_dir, "cnn"), valid_images.values)
    ids, scores, predicted, top_scores = zip(
        *collect_sorted_rows(scoring.cnn_score(spark, data_dir))
    )
    assert (list(ids), list(predicted)) == (
        valid_images.ids,
        expected.argmax(axis=1).tolist(),
    )
    np.testing.assert_allclose(scores, expected, atol=1e-12)
    np.testing.assert_allclose(top_scores, expected.max(axis=1), atol=1e-12)


def test_evaluation_per_source(spark, data_dir):
    test_set = textbook.images(data_dir, textbook.TEST_FILTER)
    scores = textbook.cnn_scores(textbook.model(data_dir, "cnn"), test_set.values)
    is_correct = scores.argmax(axis=1) == test_set.labels
    losses = textbook.losses(scores, test_set.labels)
    metrics_by_source = {
        row[0]: row[1:] for row in scoring.cnn_evaluate(spark, data_dir).collect()
    }
    assert set(metrics_by_source) == set(test_set.sources)
    for source, metrics in metrics_by_source.items():
        mask = np.array([row_source == source for row_source in test_set.sources])
        assert metrics == pytest.approx(
            (mask.sum(), is_correct[mask].sum(), losses[mask].mean())
        )


def test_half_precision_drift(spark, data_dir):
    model = textbook.model(data_dir, "mlp")
    values = textbook.features(data_dir).values
    full_scores = textbook.sigmoid(textbook.dense_scores(model, values))
    half_scores = textbook.sigmoid(
        textbook.dense_scores([np.float16(a) for a in model], values)
    )
    expected = []
    for predicted in np.unique(full_scores.argmax(axis=1)):
        mask = full_scores.argmax(axis=1) == predicted
        n_changed = (half_scores[mask].argmax(axis=1) != predicted).sum()
        expected.append(
            (
                predicted,
                mask.sum(),
                n_changed,
                abs(full_scores - half_scores)[mask].max(),
            )
        )
    np.testing.assert_allclose(
        collect_sorted_rows(scoring.half_precision_drift(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.conv2d,
        scoring.cnn_score,
        scoring.cnn_evaluate,
        scoring.half_precision_drift,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("model", "complaint"),
    [
        ("unheard_of", "there is no model"),
        ("export_1", "one weight and one bias"),
        ("third_name", "one weight and one bias"),
        ("skips_a_layer", "layers 1 to n"),
        ("export_2", "do not fit shape"),
        ("null_axis", "do not fit shape"),
        ("export_3", "not finite"),
        ("null_value", "not finite"),
        ("export_4", "layer 1 .* does not fit"),
        ("export_5", "layer 2 .* does not fit"),
        ("mlp_other_input", "layer 1 .* does not fit"),
        ("cnn", "layer 1 .* does not fit"),
    ],
)
def test_invalid_models_are_rejected(spark, odd_dir, model, complaint):
    with pytest.raises(ValueError, match=complaint):
        parameters.load_dense(MODEL_PARAMS.load(spark, odd_dir), model)


def test_model_size_limit_uses_session_config(spark, odd_dir, configure):
    params_df = MODEL_PARAMS.load(spark, odd_dir)
    configure({parameters.MODEL_LIMIT_SETTING: 586 * 8})
    with pytest.raises(ValueError, match="model 'mlp' takes 4944 bytes"):
        parameters.load_layers(params_df, "linear", "mlp")
    configure({parameters.MODEL_LIMIT_SETTING: 4944})
    assert parameters.load_dense(params_df, "mlp").n_parameters == 586


def test_deep_model_passes_validation_and_loads(spark):
    deep_network = Network(random_layers([(25, 25)] * 40, seed=0), (25,))
    params_df = parameters.parameter_table(spark, deep_network, "deep")
    assert parameters.check_models(params_df).first().status == "ok"
    np.testing.assert_array_equal(
        parameters.load_dense(params_df, "deep").flat(), deep_network.flat()
    )
