"""Export plain Parquet folders to a fixed path for reporting tools that cannot read manifests."""

import uuid

from pyspark.sql import DataFrame

from pathspan.sources.files import create_text, exists, rename

_MARKER = "_EXPORTED"


def export_folder(df: DataFrame, destination: str, name: str) -> None:
    """Export ``df`` as Parquet to ``destination/name``, replacing any previous export.

    The data is staged and then renamed into place, so the folder never mixes two exports and is
    missing only between the two renames. The previous export is moved to ``destination/_earlier``.
    If the target exists but is not an export, it is left intact and ``FileExistsError`` is raised.
    """
    spark = df.sparkSession
    destination = destination.rstrip("/")
    path = f"{destination}/{name}"
    backup_path = f"{destination}/_earlier/{name}-{uuid.uuid4().hex}"
    if exists(spark, path) and not exists(spark, f"{path}/{_MARKER}"):
        raise FileExistsError(f"{path} is not an earlier export")
    staging_path = f"{backup_path}-draft"
    df.write.parquet(staging_path)
    create_text(
        spark, f"{staging_path}/{_MARKER}", "The next export replaces this folder.\n"
    )
    if exists(spark, path):
        rename(spark, path, backup_path)
    rename(spark, staging_path, path)
