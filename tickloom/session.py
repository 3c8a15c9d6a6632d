"""Spark session creation and configuration. Results do not depend on the session time zone."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_FILE_LISTING_PARALLELISM_CONF = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# Only a few of a cluster's executors may have registered when a job starts.
_MIN_FILE_LISTING_PARALLELISM = 32

_DEFAULT_SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A few streams in one session are enough to overflow the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**_DEFAULT_SPARK_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in local_defaults(spark).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def unset(spark: SparkSession, settings: Mapping[str, str]) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition and file-listing task per core, not Spark's 200 and 10,000."""
    cores = str(spark.sparkContext.defaultParallelism)
    return (
        unset(
            spark,
            {SHUFFLE_PARTITIONS_CONF: cores, _FILE_LISTING_PARALLELISM_CONF: cores},
        )
        if is_local(spark)
        else {}
    )


def listing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return a default file-listing parallelism based on core count. Spark uses one task per file, up to 10,000."""
    return unset(
        spark,
        {
            _FILE_LISTING_PARALLELISM_CONF: str(
                max(
                    spark.sparkContext.defaultParallelism, _MIN_FILE_LISTING_PARALLELISM
                )
            )
        },
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        return [future.result() for future in futures]
