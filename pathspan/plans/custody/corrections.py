"""Apply late-arriving corrections to the stay extract.

A change replaces or deletes all rows of one record, keyed by booking and offense. The latest change
per record takes precedence, regardless of out-of-order or duplicate delivery.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.operators.groups import last_per_key
from pathspan.operators.skew import null_safe_join
from pathspan.schemas import STAY_CHANGES_SCHEMA, STAYS_SCHEMA
from pathspan.sources.tables import Table
from pathspan.workspace import checkpoint

RECORD_KEYS = ("booking_number", "offense_number")


def is_deletion() -> Column:
    """Return whether a change is a delete. Any other change is an upsert containing the new row."""
    return F.col("change_type").eqNullSafe("D")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each record. ``changes`` may be a streaming DataFrame."""
    return last_per_key(changes, RECORD_KEYS, F.struct("changed_at", "change_id"))


def apply_stay_changes(stays: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``stays`` with all ``changes`` applied."""
    upserts = (
        get_latest_changes(changes).filter(~is_deletion()).select(*STAYS_SCHEMA.names)
    )
    # Changes never have null keys, so stays with a null key are always kept.
    unchanged = null_safe_join(
        stays, changes.select(*RECORD_KEYS).distinct(), RECORD_KEYS, "left_anti"
    )
    return unchanged.unionByName(upserts)


class StayStore:
    """A persisted copy of the extract that accepts batches of corrections in any order.

    Corrected rows store their change ID and timestamp, and deleted records are kept as tombstones,
    so stale changes that arrive late can be detected and ignored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = Table.bucketed(
            spark, f"{folder}/stays", STAY_CHANGES_SCHEMA, "booking_number"
        )

    def reset(self, stays: DataFrame) -> None:
        """Overwrite the store with a full extract."""
        metadata_fields = [
            field
            for field in STAY_CHANGES_SCHEMA
            if field.name not in STAYS_SCHEMA.names
        ]
        null_metadata = {
            field.name: F.lit(None).cast(field.dataType) for field in metadata_fields
        }
        self._table.refresh(stays.withColumns(null_metadata))

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes, writing only the records that have a newer change."""
        # The base extract's files have no change IDs, so Parquet statistics let the scan skip them.
        applied_changes = self._table.read().filter(F.isnotnull("change_id"))
        latest_changes = get_latest_changes(applied_changes.unionByName(changes))
        new_changes = checkpoint(
            latest_changes.join(applied_changes, "change_id", "left_anti")
        )
        self._table.replace_keys(new_changes, new_changes.select(*RECORD_KEYS))

    def read(self) -> DataFrame:
        """Read the corrected extract, excluding tombstones."""
        return self._table.read().filter(~is_deletion()).select(*STAYS_SCHEMA.names)
