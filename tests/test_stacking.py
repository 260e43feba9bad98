"""Test row concatenation with null IDs, duplicate IDs, invalid rows and missing data."""

import math

import pytest
from tensortables.plans.reshaping import concat_rows
from tensortables.sources.storage import create_small_dataframe
from tensortables.sources.tables import FEATURE_ROWS, PAIRED_ROWS
from tests.comparison import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ONES, TWOS = [1.0] * 25, [2.0] * 25


def create_paired_rows_df(spark, *rows):
    return create_small_dataframe(spark, rows, PAIRED_ROWS.schema).repartition(3)


def test_concat_deduplicates_valid_rows_and_sorts_null_ids_first(spark, tmp_path):
    mostly_invalid_rows = [(7, None), (7, [math.nan] * 25)] * 500 + [(7, TWOS)]
    features_df = create_paired_rows_df(
        spark, *mostly_invalid_rows, (None, ONES), (None, ONES), (-2, ONES), (5, [1.0])
    )
    empty_df = create_small_dataframe(spark, [], FEATURE_ROWS.schema)
    empty_df.unionByName(features_df, allowMissingColumns=True).write.parquet(
        FEATURE_ROWS.path(tmp_path)
    )
    create_paired_rows_df(spark, (7, ONES), (7, ONES), (None, TWOS)).write.parquet(
        PAIRED_ROWS.path(tmp_path)
    )
    assert collect_sorted_rows(concat_rows(spark, str(tmp_path))) == [
        (0, "feature_rows", None, ONES),
        (1, "feature_rows", -2, ONES),
        (2, "feature_rows", 7, TWOS),
        (3, "paired_rows", None, TWOS),
        (4, "paired_rows", 7, ONES),
    ]
