"""Partitioned Parquet tables with atomic, manifest-based commits.

Each write goes to a new folder under ``_data``, so a plain read of the table path cannot pick up
stale rows. A manifest in ``_published`` then lists the table's active folders and its tombstones
(keys replaced by later writes). As a result, a job that fails mid-write leaves the table unchanged,
a job can read the table it is overwriting, and no job ever deletes a file. Concurrent writers are
not supported. For external readers, see ``exports``.
"""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pathspan.operators.skew import HotKeys, static_partition_count, task_count
from pathspan.sources.files import create_text, list_names, read_text

# Minimum number of shuffle partitions for a write, so that few table partitions share a task.
_MIN_WRITE_SLOTS = 64

# Maximum number of folders per partition, or tombstone folders per table, before compaction
# rewrites the data.
_MAX_FRAGMENTS = 16

_EMPTY_MANIFEST = {
    "version": 0,
    "batch_id": -1,
    "folders": [],
    "replaced": {},
    "properties": {},
}


class Table:
    """A Parquet table at ``path``.

    ``partition_by`` names a date or numeric partition column. If that column is not in ``schema``,
    it is derived from ``partition_value``. Files are sorted by ``sort_by``.

    A write with a ``batch_id`` is skipped if that batch is already committed, which makes
    micro-batch replays idempotent. Set ``clustered`` to skip the shuffle when the rows derive from
    ``cluster`` or all belong to one partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.partition_value = partition_value
        self.sort_by = sort_by

    @classmethod
    def bucketed(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        sort_by: Sequence[str] = (),
    ) -> "Table":
        """Return a table hash-partitioned by ``key``, so that a lookup reads only one bucket.

        A new table takes its bucket count from the session. The count is fixed while it has rows.
        """
        folders = cls(spark, path, schema).folders()
        num_buckets = (
            int(folders[0].split("-of-")[-1])
            if folders
            else static_partition_count(spark)
        )
        bucket = F.concat(
            F.pmod(F.xxhash64(key), F.lit(num_buckets)), F.lit(f"-of-{num_buckets}")
        )
        return cls(spark, path, schema, "bucket", bucket, sort_by)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes are not visible."""
        manifest = _read_latest_manifest(self.spark, self.path)
        folders = manifest["folders"]
        if partitions is not None:
            requested = _format_partition_values(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in requested
            ]
        if not folders:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*nulls).limit(0)

        rows, tombstone_folders_by_key = self._scan(
            folders, self.schema.names
        ), defaultdict(list)
        for folder, key_columns in manifest["replaced"].items():
            tombstone_folders_by_key[tuple(key_columns)].append(folder)
        for key_columns, tombstone_folders in tombstone_folders_by_key.items():
            tombstones = self._scan(tombstone_folders, key_columns)
            key_conditions = [
                rows[name].eqNullSafe(tombstones[name]) for name in key_columns
            ]
            rows = rows.join(
                tombstones,
                [*key_conditions, rows["write"] < tombstones["write"]],
                "anti",
            )
        return rows.select(*self.schema.names)

    def append(
        self, rows: DataFrame, batch_id: int | None = None, clustered: bool = False
    ) -> None:
        """Append ``rows``, leaving existing rows unchanged."""
        self._publish(rows, lambda *_: True, batch_id, clustered)

    def refresh(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        clustered: bool = False,
        **properties,
    ) -> None:
        """Overwrite the table with ``rows`` and record ``properties`` in the manifest."""
        self._publish(rows, lambda *_: False, batch_id, clustered, **properties)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection = (),
        batch_id: int | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others in ``partitions``."""
        requested = _format_partition_values(partitions)

        def should_retain(partition: str, written_partitions: set[str]) -> bool:
            return partition not in requested and partition not in written_partitions

        self._publish(rows, should_retain, batch_id, clustered)

    def replace_keys(
        self,
        rows: DataFrame,
        keys: DataFrame,
        batch_id: int | None = None,
        clustered: bool = False,
        **properties,
    ) -> None:
        """Delete existing rows that match ``keys``, which must be distinct, and insert ``rows``.

        This is a merge-on-read upsert: only ``rows`` and ``keys`` are written, and readers filter
        out the replaced rows until the table is compacted.
        """
        self._publish(rows, lambda *_: True, batch_id, clustered, keys, **properties)
        self.compact()

    def compact(self) -> None:
        """Rewrite data fragmented by many small writes, without changing the table's contents."""
        manifest = _read_latest_manifest(self.spark, self.path)
        folder_counts = Counter(
            _parse_partition_value(folder) for folder in manifest["folders"]
        )
        # Leave folders added by upserts to the full rewrite, which also drops their tombstones.
        max_folders = _MAX_FRAGMENTS + len(manifest["replaced"])
        if len(manifest["replaced"]) > _MAX_FRAGMENTS:
            self.refresh(self.read())
        elif fragmented := [
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        ]:
            self.replace_partitions(self.read(fragmented), fragmented)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``."""
        values = self._with_partition(rows).select(
            F.col(self.partition_by).cast("string")
        )
        return [value for (value,) in values.distinct().collect()]

    def cluster(self, rows: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Repartition ``rows`` by the partition column to reduce the number of output files.

        Adaptive query execution splits partitions by their current size, which is misleading if
        the rows fan out before the write. For a bucketed table, pass ``hot_keys`` instead: those
        keys are salted across tasks, and each bucket gets its own task.
        """
        if self.partition_by is None:
            return rows
        with_partition = self._with_partition(rows)
        num_tasks = task_count(self.spark)
        if hot_keys is None:
            return with_partition.hint(
                "rebalance", max(num_tasks, _MIN_WRITE_SLOTS), self.partition_by
            )
        # Hash partitioning would leave a third of the tasks idle and give some 4-5 buckets.
        bucket = F.substring_index(self.partition_by, "-", 1).cast("int")
        return with_partition.repartitionById(
            num_tasks, bucket + hot_keys.slice_of(rows) if hot_keys else bucket
        )

    def folders(self) -> list[str]:
        """Return the table's active data folders, relative to ``path``."""
        return _read_latest_manifest(self.spark, self.path)["folders"]

    def properties(self) -> dict:
        """Return the table properties recorded by previous writes."""
        return _read_latest_manifest(self.spark, self.path)["properties"]

    def _scan(self, folders: Sequence[str], columns: Sequence[str]) -> DataFrame:
        """Read ``columns`` and each row's ``write`` id. Ids of later writes sort higher."""
        schema = StructType([self.schema[name] for name in columns]).add(
            "write", "string"
        )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/_data")
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        if self.partition_value is None:
            return rows
        return rows.withColumn(self.partition_by, self.partition_value)

    def _publish(
        self,
        rows: DataFrame,
        stays: Callable[[str, set[str]], bool],
        batch_id: int | None,
        clustered: bool,
        keys: DataFrame | None = None,
        **properties,
    ) -> None:
        """Commit ``rows``, retaining folders where ``stays(partition, written_partitions)`` is true."""
        manifest = _read_latest_manifest(self.spark, self.path)
        if batch_id is not None and batch_id <= manifest["batch_id"]:
            return
        version = manifest["version"] + 1
        prefix = f"_data/write={version:012d}-{uuid.uuid4().hex}"
        new_folders = self._write(
            rows if clustered else self.cluster(rows), f"{prefix}-rows"
        )
        written_partitions = {_parse_partition_value(folder) for folder in new_folders}
        retained_folders = [
            folder
            for folder in manifest["folders"]
            if stays(_parse_partition_value(folder), written_partitions)
        ]
        tombstones = manifest["replaced"] if retained_folders else {}
        if retained_folders and keys is not None and not keys.isEmpty():
            # "-keys" sorts before "-rows", so tombstones do not mask rows from the same commit.
            keys.write.parquet(f"{self.path}/{prefix}-keys")
            tombstones = tombstones | {f"{prefix}-keys": keys.columns}
        new_manifest = {
            "version": version,
            "batch_id": manifest["batch_id"] if batch_id is None else batch_id,
            "folders": retained_folders + new_folders,
            "replaced": tombstones,
            "properties": manifest["properties"] | properties,
        }
        manifest_path = f"{self.path}/_published/{version:012d}.json"
        create_text(self.spark, manifest_path, json.dumps(new_manifest, indent=1))

    def _write(self, rows: DataFrame, folder: str) -> list[str]:
        partition_columns = [self.partition_by] if self.partition_by else []
        rows = rows.select(*dict.fromkeys([*self.schema.names, *partition_columns]))
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *self.sort_by)
        rows.write.partitionBy(*partition_columns).parquet(f"{self.path}/{folder}")
        return (
            _list_partition_folders(self.spark, self.path, folder)
            if partition_columns
            else [folder]
        )


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders orphaned by superseded or uncommitted writes, relative to ``path``."""
    manifest = _read_latest_manifest(spark, path)
    writes = [f"_data/{name}" for name in list_names(spark, f"{path}/_data")]
    all_folders = {
        f
        for write in writes
        for f in _list_partition_folders(spark, path, write) or [write]
    }
    return sorted(all_folders - {*manifest["folders"], *manifest["replaced"]})


def _read_latest_manifest(spark: SparkSession, path: str) -> dict:
    manifest_names = list_names(spark, f"{path}/_published")
    return (
        json.loads(read_text(spark, f"{path}/_published/{manifest_names[-1]}"))
        if manifest_names
        else _EMPTY_MANIFEST
    )


def _list_partition_folders(spark: SparkSession, path: str, write: str) -> list[str]:
    return [
        f"{write}/{name}"
        for name in list_names(spark, f"{path}/{write}")
        if "=" in name
    ]


def _format_partition_values(partitions: Collection) -> set[str]:
    """Format partition values as Spark writes them in folder names."""
    return {
        "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        for value in partitions
    }


def _parse_partition_value(folder: str) -> str:
    """Extract the value from ``_data/write=.../column=value``, or ``''`` if unpartitioned."""
    return "".join(folder.split("/")[2:]).partition("=")[2]
