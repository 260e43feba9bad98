"""Jobs that derive new tables from tensors, grids, feature rows and long vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions import scalars
from tensortables.operators import alignment, grids, statistics
from tensortables.sources import features, tensors
from tensortables.sources.storage import write_table, write_tables
from tensortables.sources.tables import GRID_SPECS, PAIRED_ROWS, TENSORS, VECTOR_ENTRIES


def increment_tensors(
    spark: SparkSession, tensors_path: str, output: str, amount: float = 1.0
) -> DataFrame:
    """Add a constant to every element of each well-formed tensor, regardless of rank."""
    validated_df = TENSORS.read(spark, tensors_path).withColumn(
        "reason", tensors.structural_rejection_reason()
    )
    incremented_df = validated_df.filter("reason IS NULL").select(
        "tensor_id",
        "shape",
        F.transform("vals", lambda value: value + amount).alias("vals"),
    )
    quarantine_df = validated_df.filter("reason IS NOT NULL")
    return write_tables(output, tensors=incremented_df, quarantine=quarantine_df)[
        "tensors"
    ]


def sample_curves(spark: SparkSession, grids_path: str, output: str) -> DataFrame:
    """Evaluate the square, sine and cosine on the fixed-step grid of each valid range."""
    specs_df = GRID_SPECS.read(spark, grids_path)
    x = F.col("x")
    curves_df = grids.stepped_grids(specs_df).withColumns(
        {"square": x * x, "sine": F.sin(x), "cosine": F.cos(x)}
    )
    quarantine_df = specs_df.withColumn(
        "reason", grids.stepped_rejection_reason()
    ).filter("reason IS NOT NULL")
    return write_tables(output, curves=curves_df, quarantine=quarantine_df)["curves"]


def match_features(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output: str,
    width: int = features.WIDTH,
) -> DataFrame:
    """Join two feature tables on ``row_id`` and report IDs that are missing or invalid in either.

    Returns the matched rows as (row_id, x, y) for element-wise operations.
    """
    aligned_df = _align(spark, left_path, right_path, width)
    write_table(alignment.unmatched_rows(aligned_df), f"{output}/unmatched")
    return alignment.matched_rows(aligned_df)


def combine_features(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output: str,
    width: int = features.WIDTH,
) -> DataFrame:
    """Concatenate the feature vectors of two tables by ``row_id`` and report unmatched IDs."""
    aligned_df = _align(spark, left_path, right_path, width)
    combined_df = alignment.matched_rows(aligned_df).selectExpr(
        "row_id", "concat(x, y) AS features"
    )
    unmatched_df = alignment.unmatched_rows(aligned_df)
    return write_tables(output, features=combined_df, unmatched=unmatched_df)[
        "features"
    ]


def combine_vectors(
    spark: SparkSession, entries_path: str, output: str, left: str, right: str
) -> DataFrame:
    """Add, subtract, multiply, divide and compare two long vectors wherever both have a value.

    Positions present in only one vector are written to ``unmatched`` with that vector's name.
    """
    aligned_df = alignment.align_vectors(
        VECTOR_ENTRIES.read(spark, entries_path), left, right
    )
    x, y = F.col("x"), F.col("y")
    results_df = aligned_df.filter(x.isNotNull() & y.isNotNull()).select(
        "pos",
        (x + y).alias("total"),
        (x - y).alias("difference"),
        (x * y).alias("product"),
        scalars.divide(x, y).alias("quotient"),
        scalars.equal(x, y).alias("is_equal"),
    )
    only_in = F.when(x.isNotNull(), left).otherwise(right).alias("only_in")
    unmatched_df = aligned_df.filter(x.isNull() != y.isNull()).select("pos", only_in)
    return write_tables(output, results=results_df, unmatched=unmatched_df)["results"]


def standardize_features(
    spark: SparkSession, features_path: str, output: str, width: int = features.WIDTH
) -> DataFrame:
    """Standardize all valid rows using the column moments of the training set.

    The result is also a feature table. The moments are written too, so that new data can be
    scaled consistently. If there are no training rows, both tables are empty.
    """
    raw_df = features.read_feature_table(spark, features_path, "is_train")
    valid_df = features.usable(raw_df, width)
    moments = statistics.column_moments(
        features.usable(raw_df.filter("is_train"), width), "features"
    )
    scaled_df = valid_df.withColumn(
        "features", statistics.standardized(F.col("features"), moments)
    )
    return write_tables(
        output,
        features=scaled_df.filter(F.lit(bool(moments.means))),
        moments=moments.as_table(spark),
        quarantine=features.get_rejected_rows(raw_df, width),
    )["features"]


def _align(
    spark: SparkSession, left_path: str, right_path: str, width: int
) -> DataFrame:
    left_df = PAIRED_ROWS.read(spark, left_path)
    right_df = PAIRED_ROWS.read(spark, right_path)
    return alignment.align_rows(
        left_df, right_df, features.rejection_reason(width).isNull()
    )
