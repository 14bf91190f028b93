"""Compact summaries of the stay extract: distinct-inmate sketches and an audit sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pathspan.functions.dates import day_of
from pathspan.functions.text import code_label
from pathspan.operators.groups import top_per_key
from pathspan.schemas import DATE, LONG, TEXT, build_schema
from pathspan.sources.tables import Table

INMATE_SKETCHES_SCHEMA = build_schema(
    court=TEXT, month_start=DATE, n_rows=LONG, sketch=BinaryType()
)

# 2^14 registers use at most 16 kB and give a standard error of 0.8%.
_SKETCH_BITS = 14


def refresh_inmate_sketches(stays: DataFrame, folder: str) -> DataFrame:
    """Write and return HyperLogLog sketches of the inmates booked per court and month."""
    by_court_month = stays.dropna(subset=["inmate_number", "in_date"]).groupBy(
        code_label("court_code").alias("court"),
        F.trunc(day_of("in_date"), "month").alias("month_start"),
    )
    sketch = F.hll_sketch_agg("inmate_number", _SKETCH_BITS)
    table = Table(
        stays.sparkSession, f"{folder}/inmate_sketches", INMATE_SKETCHES_SCHEMA
    )
    table.refresh(
        by_court_month.agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
    )
    return table.read()


def estimate_inmates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct inmates over a cube of court and month. Null keys mark subtotals."""
    return sketches.cube("court", "month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_inmates"),
    )


def sample_bookings_for_audit(
    stays: DataFrame, size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample ``size`` bookings per court without replacement, adding a sampling ``weight``.

    Bookings are ranked by a seeded hash, so the sample is unaffected by row order and duplicates.
    """
    valid_stays = stays.dropna(subset="booking_number")
    bookings = valid_stays.select(
        code_label("court_code").alias("court"), "booking_number"
    ).distinct()
    sort_keys = [F.xxhash64(F.lit(seed), "court", "booking_number"), "booking_number"]
    sample = top_per_key(bookings, ["court"], sort_keys, size, "draw_no")
    stratum_sizes = bookings.groupBy("court").agg(F.count("*").alias("population"))
    weight = F.col("population") / F.least("population", F.lit(size))
    return sample.join(stratum_sizes, "court").select(
        "court", "draw_no", "booking_number", "population", weight.alias("weight")
    )
