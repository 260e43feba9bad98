"""Settings for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use three shuffle partitions to cover cross-partition behaviour while keeping tests fast."""
    configure({"spark.sql.shuffle.partitions": 3})
