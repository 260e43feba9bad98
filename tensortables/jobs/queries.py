"""Job that runs a named query and writes its result."""

import pkgutil

from pyspark.sql import DataFrame, SparkSession

from tensortables.sources.storage import write_table


def run_query(spark: SparkSession, query: str, data_dir: str, output: str) -> DataFrame:
    """Run a query from ``tensortables.plans``, e.g. reductions.sum_axis, and write its result."""
    query_fn = pkgutil.resolve_name(f"tensortables.plans.{query}")
    return write_table(query_fn(spark, data_dir), f"{output}/result")
