"""File source and checkpointed ``foreachBatch`` sink shared by the streaming jobs."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pathspan.operators.skew import TASK_COUNT_SETTING, static_partition_count
from pathspan.schemas import INPUT_SCHEMAS
from pathspan.workspace import setting

# These streams have no watermark, so their state never expires and must be kept off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, inbox: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``inbox``, using the schema of input ``name``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(inbox)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch id.

    An interrupted batch is replayed with the same id, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_location
    )
    # The query captures these settings at startup, and they are fixed for the life of its state.
    spark = stream.sparkSession
    with ExitStack() as stack:
        partition_settings = {TASK_COUNT_SETTING: str(static_partition_count(spark))}
        for name, value in (_ROCKSDB_STATE_SETTINGS | partition_settings).items():
            stack.enter_context(setting(spark, name, value))
        return writer.foreachBatch(process_batch).start()
