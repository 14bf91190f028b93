"""Read and parse saved conversion report pages.

A fetch retrieves one full day for one view as paginated JSON. Every page except the last has a
``nextLink`` whose ``start-index`` is the index of the first row on the next page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from pathspan.functions.paths import NODE_LISTS, node_count
from pathspan.operators.skew import HotKeys, find_hot_keys, null_safe_join, task_count
from pathspan.schemas import (
    LONG,
    MONEY,
    REPORT_PAGES_SCHEMA,
    REPORT_ROW_SCHEMA,
    TEXT,
    build_schema,
)
from pathspan.sources.files import (
    get_arrow_uri,
    read_file_content,
    is_small_file,
    list_input_files,
    walk_files,
)
from pathspan.sources.inputs import is_parquet
from pathspan.workspace import materialize_to_parquet

VIEW_DAY_KEYS = ("view_id", "ga_date")
FETCH_KEYS = (*VIEW_DAY_KEYS, "fetched_at")

UNREADABLE_PAGES_SCHEMA = build_schema(REPORT_PAGES_SCHEMA, reason=TEXT)
PARSED_PAGES_SCHEMA = build_schema(
    UNREADABLE_PAGES_SCHEMA,
    next_index=LONG,
    total_results=LONG,
    paths=ArrayType(REPORT_ROW_SCHEMA),
)

_SPLIT_BYTES = 4 << 20

_CELL_SCHEMA = build_schema(
    conversionPathValue=ArrayType(build_schema(nodeValue=TEXT)), primitiveValue=TEXT
)
_BODY_SCHEMA = build_schema(
    totalResults=LONG,
    itemsPerPage=LONG,
    nextLink=TEXT,
    rows=ArrayType(ArrayType(_CELL_SCHEMA)),
    # VariantType distinguishes an explicit JSON null from a missing field.
    error=VariantType(),
)
_ENVELOPE_SCHEMA = build_schema(bodies=ArrayType(_BODY_SCHEMA), malformed=TEXT)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def read_report_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per saved page from a Parquet table or a folder of JSON files.

    The layout is ``ga_date=.../view_id=.../fetched_at=.../<page id>.json``. To reduce the folder
    count, any of those keys may prefix the file name instead: ``fetched_at=...,<page id>.json``.
    Files are listed and read on executors, and date or view filters skip non-matching files. An
    empty file yields a page with a null body.
    """
    if is_parquet(path):
        pages = spark.read.schema(REPORT_PAGES_SCHEMA).parquet(path)
        cores = spark.sparkContext.defaultParallelism
        # Bodies compress so well that a file too small to split is still slow to parse on one core.
        needs_repartition = is_small_file(spark, path, cores * _SPLIT_BYTES)
        return pages.repartition(cores, "page_id") if needs_repartition else pages
    uri = get_arrow_uri(spark, path)
    if uri is None:
        return _scan_page_files(spark, path)
    listing = walk_files(spark, uri, ".json").select(
        *_parse_page_keys(F.col("path")), "path"
    )
    files = materialize_to_parquet(listing, "page-files").repartition(
        task_count(spark), "path"
    )
    return files.withColumn(
        "body", read_file_content(uri, F.col("path")).cast("string")
    ).drop("path")


def _scan_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from a glob or a file system Arrow cannot open. The driver holds the listing."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.json", recursiveFileLookup=True
    )
    body = F.col("content").cast("string").alias("body")
    non_empty_pages = files.select(
        *_parse_page_keys(_url_decode(F.col("_metadata.file_path"))), body
    )
    page_keys = list_input_files(files).select(
        *_parse_page_keys(_url_decode(F.col("uri")))
    )
    empty_pages = null_safe_join(
        page_keys, non_empty_pages.drop("body"), page_keys.columns, "left_anti"
    )
    return non_empty_pages.unionByName(empty_pages, allowMissingColumns=True)


def _parse_page_keys(path: Column) -> list[Column]:
    """Extract ``page_id`` and the fetch keys from a file path."""

    def extract_key(name: str) -> Column:
        filename_value = F.regexp_extract(path, f"[/,]{name}=([^/,]*),[^/]*$", 1)
        folder_value = F.regexp_extract(path, f"^.*/{name}=([^/]*)/", 1)
        value = _url_decode(
            F.coalesce(F.nullif(filename_value, F.lit("")), folder_value)
        )
        return value.cast(REPORT_PAGES_SCHEMA[name].dataType).alias(name)

    page_id = F.regexp_extract(path, r"([0-9]+)\.json$", 1).try_cast("bigint")
    return [page_id.alias("page_id"), *map(extract_key, FETCH_KEYS)]


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def next_start_index(link: Column | str) -> Column:
    """Extract a link's numeric ``start-index``, or null. The link may contain unescaped spaces."""
    return F.regexp_extract(link, r"[?&]start-index=([0-9]+)(?=[&#\s]|$)", 1).try_cast(
        "bigint"
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each body once into ``next_index``, ``total_results`` and an array of ``paths``.

    Unreadable pages get a failure ``reason`` instead, and only they retain their ``body``.
    """
    # Spark stops parsing after the first JSON value. Wrap the body in an array ending in a null
    # sentinel so that trailing content is also detected as malformed.
    wrapped = F.concat(F.lit('{"bodies":['), "body", F.lit(",null]}"))
    # Parse inside a generator so that predicate pushdown does not duplicate the from_json call.
    parsed = pages.select(
        "*",
        F.inline(F.array(F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))),
    )
    page = F.get("bodies", 0)
    is_single_object = (
        page.isNotNull() & (F.size("bodies") == 2) & F.get("bodies", 1).isNull()
    )
    reason = (
        F.when(F.col("body").isNull(), "missing_body")
        .when(F.col("malformed").isNotNull() | ~is_single_object, "malformed_body")
        .when(page["error"].isNotNull(), "error_response")
    )
    is_readable = F.col("reason").isNull()
    fields = {
        "body": F.when(~is_readable, F.col("body")),
        "next_index": F.when(is_readable, next_start_index(page["nextLink"])),
        "total_results": F.when(is_readable, page["totalResults"]),
        "paths": F.when(is_readable, F.transform(page["rows"], _parse_report_row)),
    }
    return (
        parsed.withColumn("reason", reason)
        .withColumns(fields)
        .drop(*_ENVELOPE_SCHEMA.names)
    )


def _parse_report_row(cells: Column) -> Column:
    """Parse a row's five cells into three node lists, a transaction id and a conversion value."""
    node_lists = [
        F.get(cells, index)["conversionPathValue"]["nodeValue"].alias(name)
        for index, name in enumerate(NODE_LISTS)
    ]
    return F.struct(
        F.get(cells, 3)["primitiveValue"].alias("transaction_id"),
        *node_lists,
        F.get(cells, 4)["primitiveValue"].try_cast(MONEY).alias("conversion_value"),
    )


def filter_unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages to quarantine, with their original columns and failure ``reason``."""
    return parsed_pages.filter(F.col("reason").isNotNull()).select(
        *UNREADABLE_PAGES_SCHEMA.names
    )


def find_hot_fetches(parsed_pages: DataFrame) -> HotKeys:
    """Find the fetch keys that are skewed by a large number of pages or paths."""
    return find_hot_keys(parsed_pages, FETCH_KEYS, weight=node_count("paths") + 1)


def page_order() -> list[Column]:
    """Return the sort keys for a fetch's pages: pagination order, then ``page_id``."""
    return [F.col("next_index").isNull(), F.col("next_index"), F.col("page_id")]


def flatten_pages(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages to one row per path with a 1-based ``row_in_page``, dropping empty pages."""
    exploded = parsed_pages.select(
        "*", F.posexplode("paths").alias("row_in_page", "path")
    )
    numbered = exploded.withColumn("row_in_page", F.col("row_in_page") + 1)
    return numbered.select("*", "path.*").drop(
        "path", "paths", "body", "reason", "total_results"
    )
