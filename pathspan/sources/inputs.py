"""Read Parquet input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pathspan.schemas import INPUT_SCHEMAS
from pathspan.sources.tables import Table


def input_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of input table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def get_extract_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> Table:
    """Return the table for the raw database extract ``name``, with open periods left open."""
    return Table(spark, f"{data_dir.rstrip('/')}/{name}_as_pulled", schema)


def read_input(
    spark: SparkSession, data_dir: str, name: str, as_found: bool = False
) -> DataFrame:
    """Read input ``name`` from its extract table, falling back to its Parquet file.

    If ``as_found`` is set, the file is read with its own schema instead of the declared one.
    """
    extract_table = get_extract_table(spark, data_dir, name, INPUT_SCHEMAS[name])
    if extract_table.folders():
        return extract_table.read()
    reader = spark.read if as_found else spark.read.schema(INPUT_SCHEMAS[name])
    return reader.parquet(input_path(data_dir, name))


def is_parquet(path: str) -> bool:
    """Return whether a file or folder path has a ``.parquet`` suffix."""
    return path.rstrip("/").endswith(".parquet")
