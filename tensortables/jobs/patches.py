"""Jobs that incrementally update tables from new feature rows and element-level patch logs.

Patches can arrive out of order, or before their target row. The original rows and all patches are
therefore retained, bucketed by ``row_id``. A merge replays only the buckets that receive new data
and does not read or write the others. The result always equals a single merge of all inputs, so
merges are idempotent and safe to retry after an interruption.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.networks import scoring
from tensortables.networks.parameters import load_dense
from tensortables.operators import patching
from tensortables.operators.partitioning import shuffle_partitions
from tensortables.sources import features
from tensortables.sources.bucketed import BucketedTables
from tensortables.sources.storage import run_concurrently
from tensortables.sources.tables import CELL_PATCHES, MODEL_PARAMS

_LEDGER_SCHEMA = f"{CELL_PATCHES.schema}, reason string"
_SCORES_SCHEMA = "row_id bigint, predicted_before int, predicted int, top_score double, rescored boolean"


class PatchedTable:
    """A table ``name`` that materializes ``replay(original rows, valid patches)``.

    Stored alongside it are ``originals``, ``patches`` (the full patch history) and ``quarantine``.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        name: str,
        schema: str,
        replay: Callable[[DataFrame, DataFrame], DataFrame],
        width: int,
        n_buckets: int | None,
    ):
        spark = rows.sparkSession
        schemas = {"originals": rows.schema.toDDL(), name: schema}
        schemas |= dict.fromkeys(["patches", "quarantine"], _LEDGER_SCHEMA)
        n_buckets = n_buckets or shuffle_partitions(spark)
        self._tables = BucketedTables(spark, folder, schemas, "row_id", n_buckets)
        self._rows = rows
        self._name = name
        self._replay = replay
        self._width = width
        self.has_unmerged_rows = True

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._tables.read(self._name)

    def merge(self, patch_log: DataFrame) -> None:
        """Merge the new patches in ``patch_log``. The first call also inserts any new rows."""
        tables = self._tables
        rows = self._rows if self.has_unmerged_rows else self._rows.limit(0)
        if tables.is_new:
            new_row_buckets = affected_buckets = range(tables.n_buckets)
        else:
            rows = self._not_yet_in("originals", rows, "row_id")
            patch_log = self._not_yet_in("patches", patch_log, "patch_id")
            new_row_buckets = tables.buckets_of(rows)
            affected_buckets = new_row_buckets | tables.buckets_of(patch_log)
        if affected_buckets:
            self._rewrite(rows, new_row_buckets, patch_log, affected_buckets)
        self.has_unmerged_rows = False

    def _rewrite(
        self,
        rows: DataFrame,
        new_row_buckets: Collection[int],
        patch_log: DataFrame,
        affected_buckets: Collection[int],
    ) -> None:
        """Add new rows and patches, revalidating all patches in the affected buckets."""
        tables = self._tables
        patch_log = (
            tables.read("patches", affected_buckets).drop("reason").union(patch_log)
        )
        targets = tables.read("originals", affected_buckets).union(rows)
        validated_df = patching.validate_patches(patch_log, targets, self._width)
        originals = tables.read("originals", new_row_buckets).union(rows)
        with tables.change() as version:
            run_concurrently(
                tables.spark,
                lambda: tables.replace(
                    "originals", new_row_buckets, originals, version
                ),
                lambda: tables.replace(
                    "patches", affected_buckets, validated_df, version
                ),
            )
            patch_history = tables.read("patches", affected_buckets)
            result = self._replay(
                tables.read("originals", affected_buckets),
                patch_history.filter("reason IS NULL"),
            )
            rejected_df = patch_history.filter("reason IS NOT NULL")
            run_concurrently(
                tables.spark,
                lambda: tables.replace(self._name, affected_buckets, result, version),
                lambda: tables.replace(
                    "quarantine", affected_buckets, rejected_df, version
                ),
            )

    def _not_yet_in(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        existing_df = self._tables.read(name, self._tables.buckets_of(rows))
        return rows.join(existing_df.select(key), key, "left_anti")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Return the patches currently quarantined in ``output``, with their rejection reasons."""
    tables = BucketedTables(
        spark, output, {"quarantine": _LEDGER_SCHEMA}, "row_id", n_buckets=1
    )
    return tables.read("quarantine")


def read_original_rows(
    spark: SparkSession, features_path: str, width: int
) -> DataFrame:
    """Return (row_id, features) for each valid row, with features cast to double for patching."""
    rows = features.usable(features.read_feature_table(spark, features_path), width)
    return rows.selectExpr("row_id", "CAST(features AS array<double>)")


def merge_patches(
    spark: SparkSession,
    features_path: str,
    patches_path: str,
    output: str,
    width: int = features.WIDTH,
    n_buckets: int | None = None,
) -> DataFrame:
    """Merge feature rows and a patch log into the feature table at ``output``, and return it.

    Later runs can add more rows and patches. ``n_buckets`` applies only to the first run and
    defaults to the session's number of shuffle partitions.
    """

    def apply_patches(originals: DataFrame, patches: DataFrame) -> DataFrame:
        return patching.patched_rows(originals, patches, "left")

    rows = read_original_rows(spark, features_path, width)
    schema = "row_id bigint, features array<double>, n_patches bigint"
    table = PatchedTable(
        rows, output, "features", schema, apply_patches, width, n_buckets
    )
    table.merge(CELL_PATCHES.read(spark, patches_path))
    return table.read()


def refresh_scores(
    spark: SparkSession,
    features_path: str,
    patches_path: str,
    parameters_path: str,
    output: str,
    model: str = "mlp",
    width: int = features.WIDTH,
    n_buckets: int | None = None,
) -> DataFrame:
    """Incrementally update one model's score table at ``output``, rescoring only patched rows.

    Each new row is scored once and stored in ``originals``; that prediction becomes its
    ``predicted_before``. Bucketing works as in ``merge_patches``.
    """
    network = load_dense(MODEL_PARAMS.read(spark, parameters_path), model, width)

    def score_rows(rows: DataFrame) -> DataFrame:
        return scoring.classify(rows, scoring.sigmoid_scores(network, "features")).drop(
            "scores"
        )

    def rescore(originals: DataFrame, patches: DataFrame) -> DataFrame:
        rescored_df = score_rows(patching.patched_rows(originals, patches, "inner"))
        new_scores = rescored_df.select(
            "row_id", F.struct("predicted", "top_score").alias("fresh")
        )
        return originals.join(new_scores, "row_id", "left").selectExpr(
            "row_id",
            "predicted AS predicted_before",
            "coalesce(fresh.predicted, predicted) AS predicted",
            "coalesce(fresh.top_score, top_score) AS top_score",
            "fresh IS NOT NULL AS rescored",
        )

    rows = score_rows(read_original_rows(spark, features_path, width))
    table = PatchedTable(
        rows, output, "scores", _SCORES_SCHEMA, rescore, width, n_buckets
    )
    table.merge(CELL_PATCHES.read(spark, patches_path))
    return table.read()
