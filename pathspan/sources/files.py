"""File system helpers for listing folders and reading and writing small files."""

import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.operators.skew import task_count
from pathspan.workspace import materialize_to_parquet

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raises ``FileExistsError`` if ``new_path`` already exists."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(new_path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, including empty files that Spark skips."""
    uris = pa.table({"uri": pa.array(df.inputFiles(), pa.string())})
    return df.sparkSession.createDataFrame(uris, "uri string")


def get_arrow_uri(spark: SparkSession, folder: str) -> str | None:
    """Return the Arrow URI for ``folder``, or ``None`` if Spark's readers must be used instead."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    uri = fs.makeQualified(hadoop_path).toUri().toASCIIString()
    try:
        arrow_fs, root = FileSystem.from_uri(uri)
        return uri if arrow_fs.get_file_info(root).type == FileType.Directory else None
    except (pa.ArrowException, OSError):
        return None


def walk_files(spark: SparkSession, uri: str, suffix: str) -> DataFrame:
    """Recursively list the ``path`` of each non-hidden file under ``uri`` ending in ``suffix``.

    ``uri`` comes from ``get_arrow_uri``. Spark's readers hold every file status on the driver.
    Here the listing is distributed and materialized one level at a time, so no task holds more
    than one folder's listing.
    """

    def should_include(entry: FileInfo) -> bool:
        name = entry.base_name
        is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
        is_match = entry.is_file and name.endswith(suffix)
        return not is_hidden and (is_match or entry.type == FileType.Directory)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(uri)
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            entry for path in paths for entry in fs.get_file_info(FileSelector(path))
        )
        included = filter(should_include, entries)
        while chunk := list(islice(included, _NAMES_PER_BATCH)):
            entry_paths = [entry.path for entry in chunk]
            file_flags = [entry.is_file for entry in chunk]
            yield pa.record_batch({"path": entry_paths, "is_file": file_flags})

    _, root = FileSystem.from_uri(uri)
    folders = spark.range(1).select(F.lit(root).alias("path"))
    files_by_level = []
    while folder_count := folders.count():
        repartitioned = folders.repartition(
            min(folder_count, task_count(spark)), "path"
        )
        listing = materialize_to_parquet(
            repartitioned.mapInArrow(list_folders, "path string, is_file boolean"),
            "listing",
        )
        files_by_level.append(listing.filter("is_file").select("path"))
        folders = listing.filter("NOT is_file").select("path")
    return reduce(DataFrame.union, files_by_level)


def read_file_content(uri: str, path: Column) -> Column:
    """Read the bytes of each ``path`` listed by ``walk_files`` under ``uri``; null if empty.

    Files are read only for rows that pass the filters on other columns, and not at all if the
    result column is pruned.
    """

    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, _ = FileSystem.from_uri(uri)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for file_path in paths.to_pylist():
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
                with fs.open_input_file(file_path) as file:
                    content = file.read()
                contents.append(content or None)
                buffered_bytes += len(content)
            yield pa.array(contents, pa.binary())

    return read_files(path)


def is_small_file(spark: SparkSession, path: str, limit: int) -> bool:
    """Return whether ``path`` is a single file smaller than ``limit`` bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path) and fs.getFileStatus(hadoop_path).getLen() < limit


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)
