"""Label validation and train/test split predicates for feature rows and images."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASS_COUNT = 10


def has_valid_label(class_count: int = CLASS_COUNT) -> Column:
    """Check whether ``label`` is a valid class index."""
    return F.col("label").between(0, class_count - 1)


def is_training(class_count: int = CLASS_COUNT) -> Column:
    """Check whether a row is in the training split and has a valid label."""
    return (F.col("is_train") == F.lit(True)) & has_valid_label(class_count)


def is_held_out() -> Column:
    """Check whether a row is in the test split, regardless of its label."""
    return F.col("is_train") == F.lit(False)


def is_test(class_count: int = CLASS_COUNT) -> Column:
    """Check whether a row is in the test split and has a valid label."""
    return is_held_out() & has_valid_label(class_count)
