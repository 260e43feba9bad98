"""Validate, load and save networks as parameter tables (model, layer, name, shape, vals)."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tensortables.functions import arrays, shapes
from tensortables.functions.checks import first_failed_rule, status
from tensortables.networks.network import Layer, Network
from tensortables.sources import features, images
from tensortables.sources.storage import create_small_dataframe
from tensortables.sources.tables import MODEL_PARAMS

# Every task receives a copy of the model, so its size is checked against this session config.
MODEL_LIMIT_SETTING = "spark.tensortables.maxModelBytes"
DEFAULT_MODEL_LIMIT = 64 * 1024 * 1024

_BYTES_PER_ARRAY = 64


def check_models(parameters: DataFrame) -> DataFrame:
    """Return (model, status, n_layers, n_parameters); status is the first failed check, or 'ok'.

    ``n_parameters`` counts shared biases at their expanded length, and is null for invalid models.
    """
    name = F.col("name")
    shape = F.col("shape")
    values = F.col("vals")
    layers_df = parameters.groupBy("model", "layer").agg(
        F.max(F.when(name == "weight", shape)).alias("weight"),
        F.max(F.when(name == "bias", shape)).alias("bias"),
        F.bool_and(name.isin("weight", "bias")).alias("names_known"),
        F.bool_and(
            shapes.sizes_at_least(shape, 1) & shapes.matches_value_count(shape, values)
        ).alias("counted"),
        F.bool_and(arrays.all_finite(values)).alias("finite"),
    )
    weight_shape = F.col("weight")
    bias_shape = F.col("bias")
    prev_weight_shape = F.col("previous")
    n_outputs = F.get(weight_shape, 0)
    # Only compare consecutive layers of the same type. The input width of a dense layer that
    # follows a convolution depends on the image size.
    is_same_type = F.array_size(prev_weight_shape).eqNullSafe(
        F.array_size(weight_shape)
    )
    has_valid_shapes = (
        F.array_size(weight_shape).isin(2, 4)
        & ((bias_shape == F.array(F.lit(1))) | (bias_shape == F.array(n_outputs)))
        & (~is_same_type | (F.get(weight_shape, 1) == F.get(prev_weight_shape, 0)))
    )
    failed_rule = first_failed_rule(
        incomplete=(F.min("layer") == 1)
        & (F.max("layer") == F.count("*"))
        & F.bool_and(
            F.col("names_known") & weight_shape.isNotNull() & bias_shape.isNotNull()
        ),
        bad_count=F.bool_and("counted"),
        not_finite=F.bool_and("finite"),
        bad_shape=F.bool_and(has_valid_shapes),
    )
    n_parameters = F.sum(shapes.element_count(weight_shape) + n_outputs)
    layer_order_window = Window.partitionBy("model").orderBy("layer")
    return (
        layers_df.withColumn("previous", F.lag(weight_shape).over(layer_order_window))
        .groupBy("model")
        .agg(
            status(failed_rule).alias("status"),
            F.count("*").cast("int").alias("n_layers"),
            F.when(failed_rule.isNull(), n_parameters).alias("n_parameters"),
        )
    )


def expand_shared_biases(parameters: DataFrame) -> DataFrame:
    """Expand each shared (length-1) bias to one value per layer output. Assumes valid models."""
    name = F.col("name")
    shape = F.col("shape")
    values = F.col("vals")
    layer_window = Window.partitionBy("model", "layer")
    n_outputs = F.max(F.when(name == "weight", F.get(shape, 0))).over(layer_window)
    is_shared = (name == "bias") & (F.array_size(values) == 1)
    return parameters.withColumns(
        {
            "shape": F.when(is_shared, F.array(n_outputs)).otherwise(shape),
            "vals": F.when(is_shared, F.array_repeat(values[0], n_outputs)).otherwise(
                values
            ),
        }
    )


def load_layers(parameters: DataFrame, *models: str) -> list[tuple[Layer, ...]]:
    """Load the layers of each named model; raise ``ValueError`` if one is missing or invalid.

    Models that exceed ``MODEL_LIMIT_SETTING`` are rejected without collecting their values.
    """
    max_bytes = int(
        parameters.sparkSession.conf.get(MODEL_LIMIT_SETTING, str(DEFAULT_MODEL_LIMIT))
    )
    array_bytes = (
        8 * F.zeroifnull(F.array_size("vals")).cast("bigint") + _BYTES_PER_ARRAY
    )
    model_window = Window.partitionBy("model")
    is_within_limit = F.col("bytes") <= max_bytes
    arrow_table = (
        parameters.filter(F.col("model").isin(*models))
        .withColumn("bytes", F.sum(array_bytes).over(model_window))
        .withColumn("place", F.row_number().over(model_window.orderBy("layer")))
        .filter(is_within_limit | (F.col("place") == 1))
        .withColumn(
            "vals", F.coalesce(F.when(is_within_limit, F.col("vals")), F.array())
        )
        .select("model", "layer", "name", "shape", "bytes", "vals")
        .toArrow()
    )
    arrays_by_model = {model: {} for model in models}
    for row, arrow_list in zip(
        arrow_table.drop_columns("vals").to_pylist(), arrow_table["vals"]
    ):
        if row["bytes"] > max_bytes:
            size_message = f"model {row['model']!r} takes {row['bytes']} bytes"
            raise ValueError(
                f"{size_message}, but {MODEL_LIMIT_SETTING} is {max_bytes}"
            )
        arrays_by_model[row["model"]][row["layer"], row["name"]] = _reshape_parameter(
            row, arrow_list.values
        )
    return [_build_layers(model, arrays_by_model[model]) for model in models]


def load_dense(
    parameters: DataFrame, model: str, width: int = features.WIDTH
) -> Network:
    """Load a dense network for feature rows, with sigmoid activations between layers."""
    [layers] = load_layers(parameters, model)
    return Network(layers, (width,))


def load_convolutional(
    parameters: DataFrame, model: str, shape: Sequence[int] = images.SHAPE
) -> Network:
    """Load a network for images. It scales pixels to [0, 1] and has no activation functions."""
    [layers] = load_layers(parameters, model)
    return Network(
        layers, tuple(shape), hidden_sigmoid=False, input_divisor=images.MAX_PIXEL_VALUE
    )


def parameter_table(spark: SparkSession, network: Network, model: str) -> DataFrame:
    """Return a network's parameters as a DataFrame with the parameter table schema."""
    rows = [
        (model, layer_num, name, array.shape, array.ravel())
        for layer_num, name, array in network.named_arrays()
    ]
    return create_small_dataframe(spark, rows, MODEL_PARAMS.schema)


def unflatten(flat_params: Column, network: Network) -> Column:
    """Explode a vector laid out like ``network.flat()`` into (layer, name, shape, vals) rows."""
    structs, start = [], 1
    for layer_num, name, array in network.named_arrays():
        fields = {
            "layer": F.lit(layer_num),
            "name": F.lit(name),
            "shape": arrays.literal(array.shape, "int"),
            "vals": F.slice(flat_params, start, array.size),
        }
        structs.append(
            F.struct(*(column.alias(field) for field, column in fields.items()))
        )
        start += array.size
    return F.inline(F.array(*structs))


def explode_parameters(parameters: DataFrame, value_col: str) -> DataFrame:
    """Explode one model's parameter arrays into one row per value: (layer, name, pos, value)."""
    return parameters.select(
        "layer", "name", F.posexplode("vals").alias("pos", value_col)
    )


def _reshape_parameter(row: dict, arrow_values: pa.Array) -> np.ndarray:
    description = f"the {row['name']} of layer {row['layer']} of model {row['model']!r}"
    shape = row["shape"]
    values = arrow_values.to_numpy(zero_copy_only=False)
    if not all(size and size > 0 for size in shape) or math.prod(shape) != len(values):
        raise ValueError(
            f"{description} has {len(values)} values, which do not fit shape {shape}"
        )
    if not np.isfinite(values).all():
        raise ValueError(f"{description} holds values that are not finite")
    return values.reshape(shape)


def _build_layers(
    model: str, params: dict[tuple[int, str], np.ndarray]
) -> tuple[Layer, ...]:
    if not params:
        raise ValueError(f"there is no model {model!r}")
    layer_nums = range(1, len(params) // 2 + 1)
    if set(params) != {
        (layer_num, name) for layer_num in layer_nums for name in Layer._fields
    }:
        raise ValueError(
            f"model {model!r} needs layers 1 to n, each with one weight and one bias"
        )
    return tuple(
        Layer(params[layer_num, "weight"], params[layer_num, "bias"])
        for layer_num in layer_nums
    )
