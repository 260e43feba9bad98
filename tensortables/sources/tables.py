"""The input tables and their declared schemas.

Indices are zero-based, arrays are flattened in row-major order, and ids may have gaps. A row may
be delivered more than once; rows that share a key are exact duplicates.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Approximate micro-batch size for a backlog. Limits how much is reprocessed after a failure.
BYTES_PER_BATCH = 64 * 1024**3


@dataclass(frozen=True)
class Table:
    """A Parquet table, stored in a data directory as the file or directory ``<name>.parquet``."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path in a data directory."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, path: str, required: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table from ``path`` using its declared schema.

        A missing column raises ``ValueError`` if it is ``required`` (all are by default) and is
        read as null otherwise. Arrays stored as ``array<double>`` keep their precision.
        """
        stored_types = {
            name.lower(): dtype for name, dtype in spark.read.parquet(path).dtypes
        }
        declared_types = dict(field.split(" ") for field in self.schema.split(", "))
        if missing := [
            name for name in required or declared_types if name not in stored_types
        ]:
            raise ValueError(
                f"{path} lacks the {self.name} column(s) {', '.join(missing)}"
            )
        overrides = {
            name: dtype
            for name in declared_types
            if (dtype := stored_types.get(name)) == "array<double>"
        }
        schema = ", ".join(map(" ".join, (declared_types | overrides).items()))
        return spark.read.schema(schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory."""
        return self.read(spark, self.path(data_dir))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None
    ) -> DataFrame:
        """Read a directory of incoming files, or a single file, as a stream.

        Micro-batches are limited to ``files_per_batch`` files if set, else to ``BYTES_PER_BATCH``.
        """
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is None:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single file's path, but accepts a glob that matches it.
        parent, slash, basename = path.rstrip("/").rpartition("/")
        return reader.parquet(
            f"{parent}{slash}{{{basename}}}" if basename.endswith(".parquet") else path
        )


IMAGES = Table(
    "images",
    "image_id bigint, source_id bigint, is_train boolean, label int, shape array<int>, "
    "pixels array<smallint>, taken_at timestamp",
)
FEATURE_ROWS = Table(
    "feature_rows",
    "row_id bigint, source_id bigint, is_train boolean, label int, features array<float>, "
    "recorded_at timestamp, arrived_at timestamp",
)
PAIRED_ROWS = Table("paired_rows", "row_id bigint, features array<float>")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label int")
CELL_PATCHES = Table(
    "cell_patches",
    "patch_id bigint, row_id bigint, j int, op string, v double, issued_at timestamp",
)
INDEX_REQUESTS = Table(
    "index_requests", "request_id bigint, list_id bigint, row_id bigint, j int"
)
VECTOR_ENTRIES = Table("vector_entries", "vector string, pos bigint, v double")
MATRIX_CELLS = Table("matrix_cells", "matrix string, i bigint, j bigint, v double")
TENSORS = Table(
    "tensors", "tensor_id bigint, dtype string, shape array<int>, vals array<double>"
)
MATRIX_PAIRS = Table(
    "matrix_pairs",
    "pair_id bigint, left_shape array<int>, left_vals array<float>, right_shape array<int>, "
    "right_vals array<float>",
)
GRID_SPECS = Table(
    "grid_specs",
    "grid_id bigint, x_start double, x_stop double, x_step double, n_points int",
)
MODEL_PARAMS = Table(
    "model_params",
    "model string, layer int, name string, shape array<int>, vals array<double>",
)
