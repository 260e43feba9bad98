"""Feature tables: one feature vector per ``row_id``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.functions import arrays
from tensortables.functions.checks import first_failed_rule
from tensortables.sources.tables import FEATURE_ROWS

WIDTH = 25


def read_feature_table(
    spark: SparkSession, path: str, *extra_required_cols: str
) -> DataFrame:
    """Read any table whose ``row_id`` and ``features`` columns match the feature row schema."""
    return FEATURE_ROWS.read(spark, path, ["row_id", "features", *extra_required_cols])


def rejection_reason(width: int = WIDTH, column: str = "features") -> Column:
    """Return a feature vector's rejection reason, or null if it has ``width`` finite values."""
    features = F.col(column)
    return first_failed_rule(
        no_features=features.isNotNull(),
        bad_width=F.array_size(features) == width,
        not_finite=arrays.all_finite(features),
    )


def filter_usable_with_duplicates(rows: DataFrame, width: int = WIDTH) -> DataFrame:
    """Return valid rows with duplicates, for operators that deduplicate after reducing row size."""
    return rows.filter(rejection_reason(width).isNull())


def usable(rows: DataFrame, width: int = WIDTH) -> DataFrame:
    """Return valid rows, deduplicated by ``row_id``."""
    return filter_usable_with_duplicates(rows, width).dropDuplicates(["row_id"])


def get_rejected_rows(rows: DataFrame, width: int = WIDTH) -> DataFrame:
    """Return invalid rows with a ``reason`` column, deduplicated by ``row_id``."""
    flagged_df = rows.withColumn("reason", rejection_reason(width))
    return flagged_df.filter(F.col("reason").isNotNull()).dropDuplicates(["row_id"])


def get_complete_rows(rows: DataFrame, width: int = WIDTH) -> DataFrame:
    """Return deduplicated rows with ``width`` non-null elements; NaN and infinities are allowed."""
    features = F.col("features")
    is_complete = (F.array_size(features) == width) & arrays.all_non_null(features)
    return rows.filter(is_complete).dropDuplicates(["row_id"])


def load_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid feature rows from ``data_dir`` without deduplicating them."""
    return filter_usable_with_duplicates(FEATURE_ROWS.load(spark, data_dir))


def load_usable(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Load valid, deduplicated feature rows, applying ``predicate`` before the shuffle."""
    rows = FEATURE_ROWS.load(spark, data_dir)
    return usable(rows if predicate is None else rows.filter(predicate))
