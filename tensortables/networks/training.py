"""Synchronous, data-parallel gradient descent on the mean softmax cross-entropy.

Tasks return sums rather than means, so samples are weighted equally regardless of partitioning.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.functions.forward import from_matrix, to_matrix
from tensortables.networks.network import Layer, Network
from tensortables.networks.parameters import unflatten
from tensortables.networks.staging import StagedBatch, StagedBatches, BlockAggregator

# Default number of epochs and learning rate.
EPOCHS = 20
RATE = 0.01

_log = logging.getLogger(__name__)


class Step(NamedTuple):
    """The training state after one update. Epoch and batch numbers are 1-based.

    ``loss`` is the batch's mean loss just before the update. ``running_loss`` is the
    sample-weighted mean of the batch losses so far in the epoch.
    """

    epoch: int
    batch: int
    ends_epoch: bool
    network: Network
    loss: float
    running_loss: float


class Evaluation(NamedTuple):
    """A network's mean loss and number of correct predictions on a set of samples."""

    loss: float
    n_correct: int


def gradient_table(df: DataFrame, samples: str, network: Network) -> DataFrame:
    """Return (layer, name, pos, gradient) of the mean loss over all rows, in a single pass.

    Each task emits one gradient sum, which Spark aggregates by parameter. Empty input returns no rows.
    """

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(1 + network.n_parameters)
        for batch in batches:
            values = to_matrix(batch[samples], network.n_inputs)
            total += network.loss_and_gradient(values, batch["label"].to_numpy())
            n += batch.num_rows
        if n:
            yield pa.record_batch(
                {"n": [n], "total": from_matrix(total[np.newaxis, 1:])}
            )

    return (
        df.select(samples, "label")
        .mapInArrow(sum_gradients, "n bigint, total array<double>")
        .select("n", unflatten(F.col("total"), network))
        .select("n", "layer", "name", F.posexplode("vals").alias("pos", "total"))
        .groupBy("layer", "name", "pos")
        .agg((F.sum("total") / F.sum("n")).alias("gradient"))
    )


def apply_gradients(
    parameters: DataFrame, gradients: DataFrame, learning_rate: float
) -> DataFrame:
    """Apply one gradient descent update to a model. Parameters without gradients are unchanged."""
    # collect_list is bounded by one parameter array of a network that already fit in memory.
    sorted_gradients = F.sort_array(F.collect_list(F.struct("pos", "gradient")))[
        "gradient"
    ]
    gradient_arrays = gradients.groupBy("layer", "name").agg(
        sorted_gradients.alias("gradients")
    )
    updated = F.zip_with(
        "vals", "gradients", lambda value, gradient: value - learning_rate * gradient
    )
    return (
        parameters.join(gradient_arrays, ["layer", "name"], "left")
        .withColumn("vals", F.coalesce(updated, "vals"))
        .select(*parameters.columns)
    )


def train_sgd(
    network: Network,
    batches: StagedBatches,
    epochs: Iterable[int],
    learning_rate: float = RATE,
    momentum: float = 0.0,
    precision: type = np.float64,
) -> Iterator[Step]:
    """Update the network after each batch of each epoch, and yield every step.

    Tasks compute in ``precision``; the parameters themselves are always doubles.
    """
    architecture = _SerialisedNetwork(network)
    velocity = 0.0
    for epoch in epochs:
        loss_total, n_samples = 0.0, 0
        for batch_number, batch in enumerate(batches, start=1):
            parameters = network.flat()
            aggregator = _make_gradient_measure(
                architecture, [parameters.astype(precision)]
            )
            means = batch.mean(aggregator, precision)
            if not np.isfinite(means).all():
                raise FloatingPointError(
                    f"training diverged in epoch {epoch}; lower the rate"
                )
            loss = float(means[0])
            velocity = momentum * velocity + means[1:]
            network = network.with_flat(parameters - learning_rate * velocity)
            loss_total = loss_total + loss * batch.size
            n_samples = n_samples + batch.size
            _log.info(
                "epoch %d, batch %d of %d: loss %.6f",
                epoch,
                batch_number,
                len(batches),
                loss,
            )
            yield Step(
                epoch,
                batch_number,
                batch_number == len(batches),
                network,
                loss,
                loss_total / n_samples,
            )


def train_with_learning_rates(
    network: Network, batch: StagedBatch, learning_rates: Sequence[float], steps: int
) -> list[Network]:
    """Train one network replica per learning rate on a single batch, sharing each data pass."""
    architecture, parameters = _SerialisedNetwork(network), np.tile(
        network.flat(), (len(learning_rates), 1)
    )
    for _ in range(steps):
        means = batch.mean(_make_gradient_measure(architecture, parameters)).reshape(
            len(learning_rates), -1
        )
        parameters = parameters - np.array(learning_rates)[:, np.newaxis] * means[:, 1:]
    return [network.with_flat(flat) for flat in parameters]


def fit_standardized(
    network: Network,
    batches: StagedBatches,
    epochs: int,
    learning_rate: float,
    momentum: float,
) -> Network:
    """Fit a dense network to standardised inputs, and return an equivalent network for raw inputs.

    Every step is a Spark job. With standardisation and momentum, a few dozen steps are enough.
    """
    if not batches:
        return network
    mean, mean_square = batches.whole().mean(_compute_moment_sums).reshape(2, -1)
    variance = mean_square - mean**2
    is_constant = variance <= mean_square * 1e-12
    stddev = np.sqrt(np.where(is_constant, 1.0, variance))
    fitted = replace(network, input_offset=mean, input_divisor=stddev)
    for step in train_sgd(
        fitted, batches, range(1, epochs + 1), learning_rate, momentum
    ):
        fitted = step.network
    first_layer, *other_layers = fitted.layers
    weight = first_layer.weight / stddev
    return replace(
        network, layers=(Layer(weight, first_layer.bias - weight @ mean), *other_layers)
    )


def evaluate(batch: StagedBatch, networks: Sequence[Network]) -> list[Evaluation]:
    """Evaluate several networks in one pass over a batch."""
    means = batch.mean(
        lambda *block: np.hstack([net.loss_and_hits(*block) for net in networks])
    )
    metrics = means.reshape(-1, 2).tolist()
    return [
        Evaluation(loss, round(accuracy * batch.size)) for loss, accuracy in metrics
    ]


class _SerialisedNetwork:
    """A pre-pickled network architecture for closures; it unpickles as a ``Network`` in the task.

    Serialising a network's code takes as long as a small step, so it is done once for all steps.
    """

    def __init__(self, network: Network):
        self._bytes = cloudpickle.dumps(
            network.with_flat(np.zeros(network.n_parameters, bool))
        )

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._bytes,)


def _make_gradient_measure(
    architecture: _SerialisedNetwork, parameter_sets: Sequence[np.ndarray]
) -> BlockAggregator:
    """Return a block aggregator that concatenates the loss and gradient of each parameter set."""
    return lambda *block: np.hstack(
        [
            architecture.with_flat(flat).loss_and_gradient(*block)
            for flat in parameter_sets
        ]
    )


def _compute_moment_sums(samples: np.ndarray, _labels: np.ndarray) -> np.ndarray:
    values = samples.astype(np.float64)
    return np.concatenate([values.sum(axis=0), np.square(values).sum(axis=0)])
