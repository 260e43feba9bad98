"""Reproducible sampling with an exact sample size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.functions import draws
from tensortables.operators.numbering import add_row_numbers


def sample_exact(
    df: DataFrame, key: str, size: Callable[[int], int], seed: int
) -> tuple[DataFrame, int]:
    """Sample ``size(n)`` of the n rows uniformly without replacement; return the sample and n.

    Takes the first rows of a seeded random permutation. Only the keys are sorted, to find the
    cutoff; the full rows are then selected with a filter.
    """
    sort_key = draws.shuffle_key(seed, 0, F.col(key))
    ranked_df, n = add_row_numbers(
        df.select(sort_key.alias("ticket")), "place", ["ticket"]
    )
    [cutoff] = ranked_df.filter(F.col("place") < size(n)).agg(F.max("ticket")).first()
    return df.filter(sort_key <= cutoff), n
