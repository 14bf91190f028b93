"""Maintain running totals of attributed conversions and revenue per day and medium."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructType

from pathspan.functions.credit import STANDARD_WEIGHTS, Weights
from pathspan.operators.groups import filter_by_keys
from pathspan.plans.attribution.credit import PATH_KEY, drop_unset_transactions
from pathspan.plans.marketing.channels import (
    attributed_conversions,
    build_medium_paths,
    aggregate_position_totals,
    attributed_revenue,
)
from pathspan.schemas import DATE, LONG, TEXT, build_schema
from pathspan.sources.tables import Table
from pathspan.streaming.inbox import start_foreach_batch
from pathspan.workspace import checkpoint

_KEY_SCHEMA = build_schema(ga_date=DATE, medium=TEXT)
_MEASURES_SCHEMA = build_schema(
    touches=LONG, conversions=DoubleType(), revenue=DoubleType()
)
_TRANSACTIONS_SCHEMA = build_schema(transaction_id=TEXT, website=TEXT, ga_date=DATE)


def _get_month_partitioned_table(
    spark: SparkSession, path: str, schema: StructType
) -> Table:
    return Table(spark, path, schema, "month", F.trunc("ga_date", "month"))


def _get_totals_table(spark: SparkSession, folder: str) -> Table:
    return _get_month_partitioned_table(
        spark, f"{folder}/medium_revenue", build_schema(_KEY_SCHEMA, _MEASURES_SCHEMA)
    )


def read_medium_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals per day and medium for all paths processed so far."""
    return _get_totals_table(spark, folder).read()


def start_medium_revenue(
    paths: DataFrame, folder: str, weights: Weights = STANDARD_WEIGHTS
) -> StreamingQuery:
    """Add each transaction's first path to the totals. Batches must arrive in ``row_ord`` order.

    Duplicates can arrive arbitrarily late, so processed transactions are tracked in a table rather
    than in streaming state. Each batch reads only the month partitions that its paths belong to.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table = _get_totals_table(batch_df.sparkSession, folder)
        transactions_table = _get_month_partitioned_table(
            batch_df.sparkSession, f"{folder}/seen_transactions", _TRANSACTIONS_SCHEMA
        )
        transactions = checkpoint(batch_df.select(*PATH_KEY).distinct())
        months = transactions_table.partitions_of(transactions)
        duplicates = filter_by_keys(transactions_table.read(months), transactions)
        new_paths = build_medium_paths(batch_df).join(
            duplicates, list(PATH_KEY), "left_anti"
        )
        batch_by_key = aggregate_position_totals(new_paths, _KEY_SCHEMA.names).groupBy(
            *_KEY_SCHEMA.names
        )
        deltas = batch_by_key.agg(
            F.sum("n_touches"),
            attributed_conversions(weights),
            attributed_revenue(weights),
        )
        combined_by_key = (
            totals_table.read(months).union(deltas).groupBy(*_KEY_SCHEMA.names)
        )
        updated_totals = combined_by_key.agg(
            *[F.sum(name).alias(name) for name in _MEASURES_SCHEMA.names]
        )
        # Commit the totals first: a retry after a failure between the writes must not treat this
        # batch's paths as duplicates.
        totals_table.replace_partitions(updated_totals, batch_id=batch_id)
        transactions_table.append(transactions, batch_id)
        transactions_table.compact()

    return start_foreach_batch(
        drop_unset_transactions(paths),
        process_batch,
        f"{folder}/medium_revenue_progress",
    )
