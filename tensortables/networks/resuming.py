"""Training runs that checkpoint every epoch and resume after an interruption."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.networks.batching import BatchedRows
from tensortables.networks.network import Network
from tensortables.networks.parameters import parameter_table
from tensortables.networks.staging import staged
from tensortables.networks.training import Step, train_sgd
from tensortables.sources.storage import in_background
from tensortables.sources.tables import MODEL_PARAMS
from tensortables.sources.versioned import VersionedTable

_CHECKPOINT_SCHEMA = (
    f"{MODEL_PARAMS.schema}, epoch int, mean_loss double, settings string"
)

ShouldStop = Callable[[Step], bool]


@dataclass(frozen=True)
class ResumableRun:
    """A plain SGD run that checkpoints its parameters and progress to ``folder``.

    A checkpoint is committed only once fully written, so a run that fails mid-write repeats only
    that epoch. Checkpoints written with different settings are rejected.
    ``load`` rebuilds a network from a saved parameter table and the model name.
    """

    folder: str
    model: str
    load: Callable[[DataFrame, str], Network]
    data: BatchedRows
    samples: str
    rate: float
    precision: type = np.float64
    other_settings: Mapping[str, int] = field(default_factory=dict)

    def train(
        self,
        init_network: Callable[[], Network],
        epochs: int,
        should_stop: ShouldStop | None = None,
    ) -> Network | None:
        """Run the epochs that have not been checkpointed yet and return the trained network.

        ``init_network`` is called only if there is no checkpoint to resume from. ``should_stop`` is
        called after every batch, e.g. to enforce a deadline; if it stops the run, None is returned.
        """
        last_epoch = max(
            (epoch for epoch in self._saves.versions() if epoch <= epochs), default=0
        )
        network = self._restore(last_epoch) if last_epoch else init_network()
        if last_epoch == epochs:
            return network
        remaining_epochs = range(last_epoch + 1, epochs + 1)
        with (
            staged(self.data, self.samples, network) as batches,
            in_background(self.data.rows.sparkSession) as submit,
        ):
            for step in train_sgd(
                network, batches, remaining_epochs, self.rate, precision=self.precision
            ):
                network = step.network
                if step.ends_epoch:
                    submit(partial(self._save, step))
                if should_stop and should_stop(step):
                    return None
        return network

    def losses(self) -> DataFrame:
        """Return (epoch, mean_loss) for every checkpointed epoch."""
        return self._saves.read().select("epoch", "mean_loss").distinct()

    @property
    def _saves(self) -> VersionedTable:
        return VersionedTable(
            self.data.rows.sparkSession, self.folder, _CHECKPOINT_SCHEMA
        )

    @property
    def _settings(self) -> str:
        settings = {"model": self.model, "rate": self.rate, **self.other_settings}
        batch_sizes = self.data.sizes.values()
        return json.dumps(
            settings | {"rows": sum(batch_sizes), "batch": max(batch_sizes, default=0)}
        )

    def _save(self, step: Step) -> None:
        metadata = {
            "epoch": step.epoch,
            "mean_loss": step.running_loss,
            "settings": self._settings,
        }
        params_df = parameter_table(
            self.data.rows.sparkSession, step.network, self.model
        )
        checkpoint_df = params_df.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )
        self._saves.commit(checkpoint_df, step.epoch)

    def _restore(self, epoch: int) -> Network:
        checkpoint_df = self._saves.read_versions([epoch])
        settings = checkpoint_df.select("settings").first().settings
        if settings != self._settings:
            raise ValueError(
                f"{self.folder} holds a run with {settings}, not {self._settings}"
            )
        return self.load(checkpoint_df, self.model)
