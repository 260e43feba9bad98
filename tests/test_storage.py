"""Test the shared directory and table consistency across reruns and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tensortables.sources import storage, versioned
from tensortables.sources.versioned import InsertTable, UpsertTable
from tests.comparison import collect_sorted_rows

SCHEMA = "key int, value string"


def create_df(spark, *rows):
    return storage.create_small_dataframe(spark, rows, SCHEMA)


def create_failing_df(spark):
    return spark.range(8).selectExpr(
        "int(id) AS key", "if(id < 7, 'b', raise_error('made-up failure')) AS value"
    )


def stub_session_without_checkpoint_dir(master):
    """Return a stub session, since the real test session already has a checkpoint directory."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert storage.truncate_lineage(spark.range(5)).count() == 5
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert Path(storage.make_unique_path(spark, "result")).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(stub_session_without_checkpoint_dir("yarn"))


def test_local_mode_reuses_one_temp_dir():
    session = stub_session_without_checkpoint_dir("local[2]")
    assert storage.get_shared_dir(session) == storage.get_shared_dir(session)


def test_background_action_propagates_exception(spark):
    with pytest.raises(ZeroDivisionError), storage.in_background(spark) as submit:
        submit(lambda: 1 / 0)


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    spark, configure, output
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    storage.write_table(create_df(spark, (1, "a"), (2, "b")), output, ["value"])
    assert collect_sorted_rows(
        storage.write_table(create_df(spark, (3, "b")), output, ["value"])
    ) == [(3, "b")]


def test_externally_written_dir_is_never_overwritten(spark, output):
    create_df(spark, (1, "theirs")).write.parquet(output)
    for _ in range(2):
        with pytest.raises(FileExistsError):
            storage.write_table(create_df(spark, (2, "ours")), output)
    assert collect_sorted_rows(spark.read.parquet(output)) == [(1, "theirs")]


def test_failed_write_can_be_retried(spark, output):
    with pytest.raises(SparkRuntimeException):
        storage.write_table(create_failing_df(spark), output)
    assert collect_sorted_rows(
        storage.write_table(create_df(spark, (1, "a")), output)
    ) == [(1, "a")]


def test_insert_keeps_first_row_per_key(spark, output):
    table = InsertTable(spark, output, SCHEMA, "key")

    def insert(*rows):
        batch_df = create_df(spark, *rows)
        return collect_sorted_rows(table.insert_new(batch_df, batch_df))

    assert collect_sorted_rows(table.read()) == []
    assert insert((1, "a"), (3, "a"), (9, "a")) == [(1, "a"), (3, "a"), (9, "a")]
    assert insert() == []
    assert insert((1, "b"), (2, "b"), (3, "b")) == [(2, "b")]
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, "a"), (9, "a")]


def test_failed_upsert_leaves_table_unchanged(spark, output):
    table = UpsertTable(spark, output, SCHEMA, ["key"])
    table.upsert(create_df(spark, (1, "a")), 0)
    with pytest.raises(SparkRuntimeException):
        table.upsert(create_failing_df(spark), 1)
    # Simulate a partial file left behind by a killed writer.
    Path(output, "version=1").mkdir(exist_ok=True)
    Path(output, "version=1", "part-0.parquet").write_text("half a file")
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.upsert(create_df(spark, (2, "c")), table.next_version())
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "c")]


def test_upserts_replace_by_key_and_reads_start_at_latest_snapshot(
    spark, output, monkeypatch
):
    monkeypatch.setattr(versioned, "VERSIONS_PER_SNAPSHOT", 3)
    table = UpsertTable(spark, output, SCHEMA, ["key"])
    upserts = [
        (0, (1, "a")),
        (1, (2, "b")),
        (1, (2, "again")),
        (4, (2, "c")),
        (5, (3, "d")),
    ]
    for version, row in upserts:
        table.upsert(create_df(spark, row), version)
    assert collect_sorted_rows(table.read(as_of=3)) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "c"), (3, "d")]
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {"version=4", "version=5"}


@pytest.mark.parametrize("n_buckets", [1, 7])
def test_bucket_keys_map_to_distinct_buckets(spark, tmp_path, n_buckets):
    bucket_keys = storage.find_bucket_keys(spark, n_buckets)
    df = storage.create_small_dataframe(
        spark, enumerate(bucket_keys * 3), "n int, bucket bigint"
    )
    path = str(tmp_path / "it's 100% new")
    storage.write_buckets(df, path, n_buckets)
    bucketed_df = storage.read_buckets(spark, path, "n int, bucket bigint", n_buckets)
    counts_by_partition = bucketed_df.groupBy("bucket").count().rdd.glom().collect()
    assert counts_by_partition == [[(key, 3)] for key in bucket_keys]
    assert spark.catalog.listTables(pattern="tensortables_*") == []


def test_buckets_raise_on_existing_write_path_and_missing_read_path(spark, tmp_path):
    (tmp_path / "taken").write_text("kept")
    with pytest.raises(FileExistsError):
        storage.write_buckets(spark.range(3).toDF("bucket"), str(tmp_path / "taken"), 2)
    assert (tmp_path / "taken").read_text() == "kept"
    with pytest.raises(FileNotFoundError):
        storage.read_buckets(spark, str(tmp_path / "missing"), "bucket bigint", 2)
