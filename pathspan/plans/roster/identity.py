"""Identity resolution: linking inmate numbers that belong to the same person."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathspan.functions.text import norm_name
from pathspan.operators.graph import connected_components, link_by_shared_keys
from pathspan.operators.groups import with_group_totals
from pathspan.operators.skew import null_safe_join
from pathspan.plans.roster.current import (
    NAME_COLUMNS,
    is_blocking,
    is_qualifying_sentence,
)


def resolve_identities(roster: DataFrame) -> DataFrame:
    """Map each inmate number to its ``person_id`` (its group's lowest number) and group size."""
    return with_group_totals(
        _assign_person_ids(roster), ["person_id"], group_size=F.count("*")
    )


def transfer_identity_risks(
    roster: DataFrame, courts: str, as_of: datetime
) -> DataFrame:
    """Find inmates who qualify for transfer but are blocked under another inmate number."""
    case_counts = roster.groupBy("inmate_number").agg(
        F.count_if(is_qualifying_sentence(courts, as_of)).alias("wanted_rows"),
        F.count_if(is_blocking(courts, as_of)).alias("blocking_rows"),
    )
    with_person_ids = case_counts.join(_assign_person_ids(roster), "inmate_number")
    is_blocked = F.col("blocking_rows") > 0
    qualifying = with_person_ids.filter(~is_blocked & (F.col("wanted_rows") > 0))
    blocked_by_person = with_person_ids.filter(is_blocked).groupBy("person_id")
    blocking_summary = blocked_by_person.agg(
        F.min("inmate_number").alias("first_blocked_number"),
        F.count("*").alias("blocked_numbers"),
        F.sum("blocking_rows").alias("blocking_rows"),
    )
    return null_safe_join(
        qualifying.select("inmate_number", "person_id"), blocking_summary, ["person_id"]
    )


def _assign_person_ids(roster: DataFrame) -> DataFrame:
    """Assign a ``person_id`` to each inmate number.

    Numbers are linked when their rows share a birth date and two of the three name parts. Rows are
    grouped on a match key for each pair of name parts, which avoids pairwise row comparisons.
    """
    records = roster.dropna(subset="inmate_number").withColumnRenamed(
        "inmate_number", "node"
    )
    normalized_names = [
        F.nullif(norm_name(column), F.lit("")).alias(column) for column in NAME_COLUMNS
    ]
    identities = (
        records.select("node", "bdate", *normalized_names)
        .dropna(subset="bdate")
        .distinct()
    )
    match_keys = [
        F.struct(
            "bdate",
            F.lit(index).alias("pair"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
        )
        for index, (a, b) in enumerate(combinations(NAME_COLUMNS, 2))
    ]
    keyed = identities.select("node", F.explode(F.array(*match_keys)).alias("key"))
    complete_keys = keyed.filter(
        F.col("key.a").isNotNull() & F.col("key.b").isNotNull()
    )
    components = connected_components(link_by_shared_keys(complete_keys))
    inmate_components = (
        records.select("node").distinct().join(components, "node", "left")
    )
    return inmate_components.select(
        F.col("node").alias("inmate_number"),
        F.coalesce("root", "node").alias("person_id"),
    )
