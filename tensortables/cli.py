"""Command-line interface: ``python -m tensortables <job> --<argument> <value> ...``.

Each job function is a subcommand, and its parameters are the options. Pass lists as JSON.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tensortables.jobs import (
    arrays,
    dense_training,
    image_training,
    ingestion,
    matrices,
    patches,
    queries,
    scoring,
)
from tensortables.streaming import features as feature_streams
from tensortables.streaming import patches as patch_streams
from tensortables.streaming import training as training_streams

JOBS = (
    ingestion.scan_tensors,
    ingestion.scan_images,
    ingestion.ingest_features,
    ingestion.publish_models,
    arrays.increment_tensors,
    arrays.sample_curves,
    arrays.combine_features,
    arrays.combine_vectors,
    arrays.standardize_features,
    matrices.multiply_sparse,
    matrices.multiply_dense,
    matrices.raise_matrix,
    matrices.transpose_matrices,
    matrices.multiply_chain,
    matrices.transpose_features,
    matrices.multiply_features,
    patches.merge_patches,
    patches.refresh_scores,
    scoring.score_features,
    scoring.score_images,
    scoring.extract_feature_maps,
    scoring.score_reading_pairs,
    dense_training.train_dense,
    dense_training.standardize_train_score,
    dense_training.train_dense_resumably,
    dense_training.step_stored_model,
    dense_training.sweep_rates,
    dense_training.train_per_source,
    dense_training.fit_feature_classifier,
    image_training.train_image_classifier,
    image_training.train_one_image_epoch,
    image_training.train_classifier_head,
    feature_streams.follow_scores,
    feature_streams.follow_hourly_predictions,
    feature_streams.follow_column_totals,
    patch_streams.follow_patches,
    training_streams.follow_training,
    queries.run_query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tensortables").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"tensortables {job.__name__}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    with spark:
        job(spark, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job, derived from the job's signature."""
    parser = argparse.ArgumentParser(prog="tensortables", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    is_required = parameter.default is parameter.empty
    subparser.add_argument(
        f"--{_to_kebab_case(parameter.name)}",
        type=_get_argument_parser(parameter.annotation),
        required=is_required,
        default=argparse.SUPPRESS,
        help=None if is_required else f"default: {json.dumps(parameter.default)}",
    )


def _get_argument_parser(annotation: object) -> Callable[[str], object]:
    for arg_type, converter in {
        str: str,
        int: int,
        float: float,
        datetime: _timestamp,
    }.items():
        if annotation in (arg_type, arg_type | None):
            return converter
    return json.loads


def _timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
