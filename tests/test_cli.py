"""Test the command-line interface."""

import os
import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path

import pytest

import tensortables
from tensortables import cli
from tensortables.sources.tables import FEATURE_ROWS, MODEL_PARAMS
from tests import textbook


def parse_command(command: str) -> dict:
    return vars(cli.build_parser().parse_args(command.split()))


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse_command(f"{job.__name__.replace('_', '-')} --help")
    assert "--output" in capsys.readouterr().out


def test_options_are_parsed_by_type():
    options = parse_command(
        "scan-images --images-path in --output out --shape [1,8,8] --class-count 3"
    )
    assert (options["shape"], options["class_count"]) == ([1, 8, 8], 3)
    assert options["images_path"] == "in"
    options = parse_command(
        "ingest-features --delivery-path in --output out --arrived-before 2025-03-17"
    )
    assert options["arrived_before"] == datetime(2025, 3, 17, tzinfo=UTC)


def test_missing_required_path_is_reported(capsys):
    with pytest.raises(SystemExit, match="2"):
        parse_command("score-features --output out")
    assert "--features-path" in capsys.readouterr().err


def test_job_runs_when_workers_cannot_import_package(odd_dir, tmp_path, spark, output):
    import_root = Path(tensortables.__file__).parents[1]
    script = f"import sys; sys.path += [{str(import_root)!r}]; from tensortables import cli; cli.main()"
    args = ["score-features", "--model", "mlp_deep", "--output", output]
    args += ["--features-path", FEATURE_ROWS.path(odd_dir)]
    args += ["--parameters-path", MODEL_PARAMS.path(odd_dir)]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script, *args]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
    assert spark.read.parquet(f"{output}/scores").count() == len(
        textbook.features(odd_dir).ids
    )
