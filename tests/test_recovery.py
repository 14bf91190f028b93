"""Test that jobs return the same rows after losing an executor's shuffle output and cache."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from pathspan.catalog import QUERIES
from pathspan.plain_sql import load_query_sql
from tests.compare import assert_matches_sql

# Spark aborts a stage after four failed attempts.
FAILURE_COUNT = 3
JOBS_BETWEEN_FAILURES = 3


@contextmanager
def losing_the_executor(spark: SparkSession) -> Iterator[list[int]]:
    """Simulate local executor loss by dropping shuffle output and cached blocks every few jobs."""
    jvm_sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    failures = []

    def inject_failures() -> None:
        last_job_count = jvm_sc.dagScheduler().numTotalJobs()
        while len(failures) < FAILURE_COUNT and not stop_event.wait(0.02):
            if (
                job_count := jvm_sc.dagScheduler().numTotalJobs()
            ) >= last_job_count + JOBS_BETWEEN_FAILURES:
                spark_env = jvm_sc.env()
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                failures.append(last_job_count := job_count)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield failures
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "name", ["attribution_load", "hold_days_refresh", "current_roster"]
)
def test_job_recovers_from_executor_loss(
    spark, messy_dir, split_hot_keys, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with losing_the_executor(spark) as failures:
        assert_matches_sql(
            QUERIES[name](spark, messy_dir), load_query_sql(QUERIES[name]), messy_dir
        )
    assert failures
