"""Read and parse the site list, a headerless file of ``website;view_id`` lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.functions.text import is_blank
from pathspan.operators.ordered import with_row_number
from pathspan.schemas import SITE_LIST_SCHEMA
from pathspan.sources.inputs import is_parquet


def read_site_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file and number its lines from 1, or read a Parquet table of numbered lines."""
    if is_parquet(path):
        return spark.read.schema(SITE_LIST_SCHEMA).parquet(path)
    lines = spark.read.text(path).select(
        F.col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place_in_block"),
    )
    order_by = ["file_path", "file_block_start", "place_in_block"]
    return with_row_number(lines, order_by, "line_no").select(*SITE_LIST_SCHEMA.names)


def parse_site_lines(lines: DataFrame) -> DataFrame:
    """Add ``website``, ``view_id`` (null if missing or empty) and the count of ``extra_fields``.

    Quotes are treated as literal characters and fields are not trimmed.
    """
    fields = F.split("line_text", ";")
    return lines.withColumns(
        {
            "website": F.get(fields, 0),
            "view_id": F.nullif(F.get(fields, 1), F.lit("")),
            "extra_fields": F.greatest(F.size(fields) - 2, F.lit(0)),
        }
    )


def get_listed_sites(lines: DataFrame) -> DataFrame:
    """Return each distinct ``website`` and ``view_id`` pair with its line count as ``listings``."""
    valid_lines = parse_site_lines(lines).filter(F.col("view_id").isNotNull())
    return valid_lines.groupBy("website", "view_id").agg(F.count("*").alias("listings"))


def filter_invalid_site_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that have no view id."""
    is_invalid = F.col("view_id").isNull() & ~is_blank("line_text")
    return parse_site_lines(lines).filter(is_invalid).select(*SITE_LIST_SCHEMA.names)
