"""Tests for table storage and the shared working directory used by jobs."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from pathspan.operators.skew import HotKeys
from pathspan.schemas import LONG, build_schema
from pathspan.sources import tables
from pathspan.sources.exports import export_folder
from pathspan.sources.files import create_text, read_text
from pathspan.sources.tables import Table, unused_folders
from pathspan.workspace import CHECKPOINT_SETTING, get_shared_folder

SCHEMA = build_schema(part=LONG, key=LONG, value=LONG)
ROWS = [(1, 1, 10), (1, 2, 20), (2, 3, 30)]


@pytest.fixture
def table(spark, folder) -> Table:
    partitioned_table = Table(spark, f"{folder}/table", SCHEMA, "part")
    assert partitioned_table.read().isEmpty()
    partitioned_table.append(spark.createDataFrame(ROWS, SCHEMA))
    return partitioned_table


def collect_sorted_rows(table: Table) -> list[tuple]:
    return sorted(table.read().collect())


def test_replace_partitions_overwrites_listed_partitions_even_without_new_rows(
    spark, table
):
    table.replace_partitions(spark.createDataFrame([(3, 4, 40)], SCHEMA), [1])
    assert collect_sorted_rows(table) == [(2, 3, 30), (3, 4, 40)]
    table.replace_partitions(spark.createDataFrame([(2, 5, 50)], SCHEMA))
    assert collect_sorted_rows(table) == [(2, 5, 50), (3, 4, 40)]


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_replace_keys_upserts_and_deletes_rows(
    spark, table, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    keys_df = spark.createDataFrame([(1, 2), (2, 3), (4, 4)], "part long, key long")
    table.replace_keys(spark.createDataFrame([(1, 2, 21), (4, 4, 40)], SCHEMA), keys_df)
    assert collect_sorted_rows(table) == [(1, 1, 10), (1, 2, 21), (4, 4, 40)]


def test_upsert_writes_only_changed_rows_until_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "_MAX_FRAGMENTS", 2)
    for value, expected_stored_count in ((21, 4), (22, 5), (23, 3)):
        update_df = spark.createDataFrame([(1, 2, value)], SCHEMA)
        table.replace_keys(update_df, update_df.select("key"))
        assert collect_sorted_rows(table) == [(1, 1, 10), (1, 2, value), (2, 3, 30)]
        files = [
            file
            for data_dir in table.folders()
            for file in Path(table.path, data_dir).glob("part*")
        ]
        assert (
            sum(pq.read_metadata(file).num_rows for file in files)
            == expected_stored_count
        )


def test_deleted_key_can_be_reinserted(spark, table):
    row_df = spark.createDataFrame([(2, 3, 31)], SCHEMA)
    table.replace_keys(row_df.limit(0), row_df.select("key"))
    table.append(row_df)
    assert collect_sorted_rows(table) == [*ROWS[:2], (2, 3, 31)]


def test_direct_parquet_read_fails_on_table_and_returns_latest_export(
    spark, table, folder
):
    for min_key in (1, 3, 4):
        table.refresh(table.read().filter(F.col("key") >= min_key))
        export_folder(table.read(), folder, "export")
        assert (
            sorted(spark.read.parquet(f"{folder}/export").collect())
            == ROWS[min_key - 1 :]
        )
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.path)
    with pytest.raises(FileExistsError):
        export_folder(table.read(), folder, "table")


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn("value", F.raise_error("lost").cast("long"))
    with pytest.raises(PySparkException):
        table.refresh(failing_df)
    assert collect_sorted_rows(table) == ROWS


def test_refresh_preserves_existing_files_and_reader_snapshots(table):
    unrelated_file = Path(table.path, "notes.txt")
    unrelated_file.write_text("kept")
    snapshot_df = table.read()
    old_folders = table.folders()
    table.refresh(snapshot_df.filter("key = 3"))
    assert collect_sorted_rows(table) == [(2, 3, 30)]
    assert sorted(snapshot_df.collect()) == ROWS
    assert unrelated_file.exists()
    assert unused_folders(table.spark, table.path) == old_folders


def test_replayed_batch_is_skipped_after_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "_MAX_FRAGMENTS", 1)
    batch_df = spark.createDataFrame([(2, 4, 40)], SCHEMA)
    table.append(batch_df, batch_id=0)
    table.compact()
    table.append(batch_df, batch_id=0)
    assert collect_sorted_rows(table) == [*ROWS, (2, 4, 40)]
    assert len(table.folders()) == 2


def test_bucketing_is_preserved_when_shuffle_partitions_change(
    spark, folder, configure
):
    Table.bucketed(spark, folder, SCHEMA, "key").refresh(
        spark.createDataFrame(ROWS, SCHEMA)
    )
    update_df = spark.createDataFrame([(1, 2, 21)], SCHEMA)
    configure("spark.sql.shuffle.partitions", 1)
    reopened_table = Table.bucketed(spark, folder, SCHEMA, "key")
    reopened_table.replace_keys(update_df, update_df.select("key"))
    assert collect_sorted_rows(reopened_table) == [(1, 1, 10), (1, 2, 21), (2, 3, 30)]


def test_clustering_assigns_one_partition_per_bucket(spark, folder):
    table = Table.bucketed(spark, folder, SCHEMA, "key")
    clustered_df = table.cluster(spark.range(1000).toDF("key"), HotKeys(("key",), {}))
    bucket_partitions = (
        clustered_df.select("bucket", F.spark_partition_id()).distinct().collect()
    )
    assert bucket_partitions and all(
        bucket.startswith(f"{partition_id}-of-")
        for bucket, partition_id in bucket_partitions
    )


def test_create_text_does_not_overwrite_existing_file(spark, folder):
    create_text(spark, f"{folder}/list.json", "première")
    with pytest.raises(FileExistsError):
        create_text(spark, f"{folder}/list.json", "second")
    assert read_text(spark, f"{folder}/list.json") == "première"


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
