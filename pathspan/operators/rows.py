"""Turning one row into many: by the tokens of a list, by its pairs, or by a count."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathspan.functions.text import split_list
from pathspan.operators.skew import task_count

_COPIES_PER_STEP = 1000
_ITEMS_PER_BLOCK = 128


def split_to_rows(df: DataFrame, column: str, delimiter: str = ",") -> DataFrame:
    """One row per token of a delimited list, with its place ``id`` from 1 and its text ``data``.

    Empty tokens stay, and a null list gives one row with null ``data``.
    """
    tokens = F.posexplode_outer(split_list(column, delimiter)).alias("id", "data")
    return df.select("*", tokens).withColumn(
        "id", F.coalesce(F.col("id") + 1, F.lit(1))
    )


def pairs_within(df: DataFrame, column: str) -> DataFrame:
    """Replace a sorted array of distinct items by one row for each pair ``a < b`` of them.

    The array is cut into blocks, and pairs of blocks are dealt to all tasks before they are
    expanded.
    """
    kept = [name for name in df.columns if name != column]
    size = F.size(column)
    step = F.lit(_ITEMS_PER_BLOCK)
    blocks = (
        df.filter(size > 1)
        .withColumn("_a", F.explode(F.sequence(F.lit(1), size, step)))
        .withColumn("_b", F.explode(F.sequence("_a", size, step)))
        .select(
            *kept, *[F.slice(column, side, step).alias(side) for side in ("_a", "_b")]
        )
    )
    dealt = blocks.repartition(task_count(df.sparkSession), *blocks.columns)
    pairs = dealt.withColumn("a", F.explode("_a")).withColumn("b", F.explode("_b"))
    return pairs.filter("a < b").select(*kept, "a", "b")


def repeat_rows(
    df: DataFrame, copies: str, place: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Repeat each row as often as its column ``copies`` says, and drop that column.

    A row first becomes one distinct row per thousand copies, so no count needs a large array.
    ``place`` may shuffle those rows, for when one of them stands for much of the data.
    """
    countdown = f"sequence(bigint({copies}), 1, -{_COPIES_PER_STEP})"
    counted = df.filter(f"{copies} > 0")
    steps = counted.selectExpr(f"* EXCEPT ({copies})", f"explode({countdown}) AS _left")
    if place:
        steps = place(steps)
    step = f"array_repeat(true, int(least(_left, {_COPIES_PER_STEP})))"
    return steps.selectExpr("*", f"explode({step}) AS _copy").drop("_left", "_copy")
