"""Spark sessions and their settings."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark's default, INT96, has no Parquet statistics, so time filters couldn't skip row groups.
PRUNABLE_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column expression would make plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These let Spark reuse generated code across micro-batches and stream restarts.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    **PRUNABLE_TIMESTAMP_SETTINGS,
}

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "flightlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the launcher sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def use_prunable_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply PRUNABLE_TIMESTAMP_SETTINGS. Streams already have them, so micro-batches skip the lock."""
    is_set = all(
        spark.conf.get(key) == value
        for key, value in PRUNABLE_TIMESTAMP_SETTINGS.items()
    )
    return (
        nullcontext()
        if is_set
        else session_settings(spark, PRUNABLE_TIMESTAMP_SETTINGS)
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with `settings`. They control file splits for its reads, regardless of when the query runs."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def side_by_side(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that none waits while another plans or commits.

    Wait for all actions to finish, then return their results or raise the first error in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
