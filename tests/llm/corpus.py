"""Helpers for building small test corpora. All words, toxic terms and credentials are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ter un sa re po vin del or us an the ing".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "ONE",
    "é É \u00a0 \u2003 😀 \x00",
    "x" * 50_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size tag node root score key rank row position spans stream group length tokens".split()


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, parts: int = 3
) -> DataFrame:
    """Build a DataFrame with ``parts`` partitions and extra columns that collide with internal ones."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(table).repartition(parts).withColumns(extra_columns)


def documents(
    spark: SparkSession, texts: Iterable[str | None], parts: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id bigint, text string", parts)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def compute_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, using union-find."""
    parents = {node: node for node in ids}

    def find(node: int) -> int:
        return node if parents[node] == node else find(parents[node])

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parents[max_root] = min_root
    return {node: find(node) for node in parents}
