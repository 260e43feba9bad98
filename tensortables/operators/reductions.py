"""Reductions along an axis, for row tables, long vectors and tensor tables.

The ``per`` column identifies the axis: 'row', 'column' or 'all'. Every reduction supports partial
aggregation, so a very long column or vector is reduced map-side.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensortables.functions import arrays, scalars
from tensortables.operators.numbering import add_row_numbers


def sum_axes(df: DataFrame, width: int) -> DataFrame:
    """Sum a row table by row (``idx`` is the ``row_id``), by column and overall."""
    row_sums = df.select(F.lit("row"), "row_id", arrays.total(F.col("features")))
    col_sums = df.agg(
        _aggregate_per_column("coalesce(sum(features[{j}]), 0D)", width).alias(
            "columns"
        )
    )
    grand_total = arrays.total(F.col("columns"))
    return row_sums.union(_unpivot_summary(col_sums, grand_total)).toDF(
        "per", "idx", "total"
    )


def mean_axes(df: DataFrame, width: int) -> DataFrame:
    """Average a row table along the same axes as ``sum_axes``. Empty input returns no rows."""
    row_means = df.select(
        F.lit("row"), "row_id", arrays.total(F.col("features")) / width
    )
    col_means = df.agg(
        _aggregate_per_column("avg(features[{j}])", width).alias("columns")
    )
    overall_mean = arrays.total(F.col("columns")) / width
    non_null_means = _unpivot_summary(col_means, overall_mean).filter(
        "result IS NOT NULL"
    )
    return row_means.union(non_null_means).toDF("per", "idx", "mean")


def argmax_axes(df: DataFrame, width: int) -> DataFrame:
    """Find the first maximum of a row table by row, by column and overall.

    Rows are indexed by position in ``row_id`` order, and the full matrix in row-major order.
    Duplicates are ignored.
    """
    return _find_first_extremes(df, width, arrays.argmax, "+").toDF(
        "per", "idx", "max_pos", "max_v"
    )


def argmin_axes(df: DataFrame, width: int) -> DataFrame:
    """Find the first minimum along each axis of a row table, indexed as in ``argmax_axes``."""
    return _find_first_extremes(df, width, arrays.argmin, "-").toDF(
        "per", "idx", "min_pos", "min_v"
    )


def column_totals(df: DataFrame, width: int) -> DataFrame:
    """Return each column's count, sum, mean, maximum and the lowest ``row_id`` with that maximum.

    This is a single aggregation, so it also works on a streaming DataFrame.
    """
    # The bitwise complement reverses the order of the ids and, unlike negation, cannot overflow.
    stats_template = (
        "named_struct('total', sum(features[{j}]),"
        " 'peak', max(named_struct('v', features[{j}], 'reversed', ~row_id)))"
    )
    return (
        df.agg(
            F.count("*").alias("n"),
            _aggregate_per_column(stats_template, width).alias("columns"),
        )
        .filter("n > 0")
        .select("n", F.posexplode("columns").alias("j", "figures"))
        .selectExpr(
            "j",
            "n",
            "figures.total",
            "figures.total / n AS mean",
            "double(figures.peak.v) AS max_v",
            "~figures.peak.reversed AS max_row_id",
        )
    )


def extremes_with_index(entries: DataFrame) -> DataFrame:
    """Return each vector's maximum and minimum with the index of their first occurrence.

    NaN propagates to both the maximum and the minimum. Nulls and duplicates are ignored.
    """
    v, pos = F.col("v"), F.col("pos")

    def max_with_first_index(value: Column) -> Column:
        # NaN sorts above every number, and stays NaN when negated.
        return F.max(F.struct(value.alias("v"), F.bitwise_not(pos).alias("reversed")))

    return (
        entries.filter(v.isNotNull())
        .groupBy("vector")
        .agg(
            max_with_first_index(v).alias("high"), max_with_first_index(-v).alias("low")
        )
        .selectExpr(
            "vector",
            "high.v AS max_v",
            "~high.reversed AS max_pos",
            "-low.v AS min_v",
            "~low.reversed AS min_pos",
        )
    )


def any_all_true(entries: DataFrame) -> DataFrame:
    """Compute the logical any and all of each vector. Nulls and duplicates are ignored."""
    is_true = scalars.to_boolean(F.col("v"))
    return entries.groupBy("vector").agg(
        F.coalesce(F.bool_or(is_true), F.lit(False)).alias("any_true"),
        F.coalesce(F.bool_and(is_true), F.lit(True)).alias("all_true"),
    )


def shape_profile(tensors: DataFrame, is_well_formed: Column) -> DataFrame:
    """Count tensors, malformed tensors, distinct shapes and elements by dtype and rank."""
    shapes_df = tensors.withColumn("sound", is_well_formed).select(
        "dtype",
        F.array_size("shape").alias("n_axes"),
        F.when(F.col("sound"), F.col("shape")).alias("shape"),
        F.when(F.col("sound"), F.array_size("vals").cast("bigint")).alias("size"),
    )
    return shapes_df.groupBy("dtype", "n_axes").agg(
        F.count("*").alias("n_tensors"),
        F.count_if(F.col("size").isNull()).alias("n_malformed"),
        F.count_distinct("shape").alias("n_shapes"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("n_elements"),
        F.max("size").alias("max_elements"),
    )


def _find_first_extremes(
    df: DataFrame, width: int, index_fn: Callable[[Column], Column], sign: str
) -> DataFrame:
    """Return (per, idx, position, value) for the first maxima (``sign`` '+') or minima ('-').

    Each row is reduced to its extremum before row numbering. Column extrema are found by
    ``row_id`` and then joined to their row numbers.
    """
    indexed_df = df.withColumn("j", index_fn(F.col("features")))
    extrema_df = indexed_df.selectExpr(
        "row_id", "j", "features[j] AS v"
    ).dropDuplicates(["row_id"])
    numbered_df, num_rows = add_row_numbers(extrema_df, "i", ["row_id"])
    per_row_df = numbered_df.selectExpr("'row'", "i", "bigint(j)", "v")
    if num_rows == 0:
        return per_row_df

    # The bitwise complement reverses the index order, so ties resolve to the lowest index.
    def build_argmax_sql(value: str, index: str) -> str:
        return f"max(named_struct('v', {sign}{value}, 'reversed', ~({index})))"

    col_extrema_df = df.agg(
        _aggregate_per_column(build_argmax_sql("features[{j}]", "row_id"), width).alias(
            "columns"
        )
    )
    col_extrema_df = col_extrema_df.select(
        F.posexplode("columns").alias("column", "peak")
    )
    per_column_df = numbered_df.join(
        F.broadcast(col_extrema_df), F.expr("row_id = ~peak.reversed")
    )
    overall_df = numbered_df.selectExpr(
        f"{build_argmax_sql('v', f'i * {width} + j')} AS peak"
    )
    return per_row_df.union(
        per_column_df.selectExpr("'column'", "bigint(column)", "i", f"{sign}peak.v")
    ).union(overall_df.selectExpr("'all'", "0L", "~peak.reversed", f"{sign}peak.v"))


def _aggregate_per_column(sql_template: str, width: int) -> Column:
    """Build an array with one SQL aggregate per column ``{j}`` to avoid exploding every row."""
    return F.expr(f"array({', '.join(sql_template.format(j=j) for j in range(width))})")


def _unpivot_summary(summary: DataFrame, overall: Column) -> DataFrame:
    """Unpivot one row of per-column results, plus the overall result, into (per, idx, result)."""
    per_column = F.transform(
        "columns", lambda result, j: _result_struct("column", j, result)
    )
    return summary.select(
        F.inline(F.array_append(per_column, _result_struct("all", F.lit(0), overall)))
    )


def _result_struct(axis: str, idx: Column, result: Column) -> Column:
    return F.struct(
        F.lit(axis).alias("per"), idx.cast("long").alias("idx"), result.alias("result")
    )
