"""Diff two full stay extracts, for sources that provide no change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.operators.groups import with_group_totals
from pathspan.operators.rows import repeat_rows
from pathspan.operators.skew import null_safe_join
from pathspan.plans.custody.corrections import RECORD_KEYS
from pathspan.schemas import STAYS_SCHEMA, TEXT, build_schema
from pathspan.sources.tables import Table
from pathspan.workspace import checkpoint


def get_diff_table(spark: SparkSession, folder: str) -> Table:
    """Return the diff table, which holds new rows for inserts and updates, and keys for deletes."""
    return Table(
        spark,
        f"{folder}/stay_differences",
        build_schema(build_schema(action=TEXT), STAYS_SCHEMA),
    )


def compare_extracts(
    old_stays: DataFrame, new_stays: DataFrame, folder: str
) -> DataFrame:
    """Diff two extracts, overwrite the diff table, and return one row per changed record.

    Records are keyed by booking and offense, with null-safe matching. Values are compared exactly
    and duplicate rows are counted. ``action`` is ``inserted``, ``deleted`` or ``updated``. For
    updates, ``changed_columns`` lists the columns whose set of values differs.
    """
    is_new = F.col("is_new")
    combined = old_stays.withColumn("is_new", F.lit(False)).unionByName(
        new_stays.withColumn("is_new", F.lit(True))
    )
    row_versions = combined.groupBy(*STAYS_SCHEMA.names).agg(
        F.count_if(~is_new).alias("in_old"), F.count_if(is_new).alias("in_new")
    )
    with_totals = with_group_totals(
        row_versions,
        RECORD_KEYS,
        old_rows=F.sum("in_old"),
        new_rows=F.sum("in_new"),
        differs=F.bool_or(F.col("in_old") != F.col("in_new")),
    )
    action = F.when(F.col("old_rows") == 0, "inserted").when(
        F.col("new_rows") == 0, "deleted"
    )
    with_action = with_totals.withColumn("action", action.otherwise("updated"))
    changed_rows = checkpoint(with_action.filter("differs"))
    changed_records = changed_rows.select(
        *RECORD_KEYS, "action", "old_rows", "new_rows"
    ).distinct()

    deleted_records = changed_records.filter("action = 'deleted'")
    diff_rows = repeat_rows(changed_rows, "in_new").unionByName(
        deleted_records, allowMissingColumns=True
    )
    get_diff_table(old_stays.sparkSession, folder).refresh(diff_rows)
    changed_columns = _find_changed_columns(changed_rows.filter("action = 'updated'"))
    return null_safe_join(changed_records, changed_columns, RECORD_KEYS, "left")


def _find_changed_columns(row_versions: DataFrame) -> DataFrame:
    """For each record, list the columns with a value that appears in only one extract."""
    values = F.array(*[F.col(name).cast("string") for name in STAYS_SCHEMA.names])
    unpivoted = row_versions.select("*", F.posexplode(values).alias("place", "value"))
    is_unmatched = (F.max("in_old") == 0) | (F.max("in_new") == 0)
    flagged = unpivoted.groupBy(*RECORD_KEYS, "place", "value").agg(
        is_unmatched.alias("is_one_sided")
    )
    column_indexes = F.sort_array(
        F.collect_set(F.when(F.col("is_one_sided"), F.col("place")))
    )
    column_names = F.transform(
        column_indexes, lambda index: F.lit(STAYS_SCHEMA.names)[index]
    )
    return flagged.groupBy(*RECORD_KEYS).agg(
        F.array_join(column_names, ",").alias("changed_columns")
    )
