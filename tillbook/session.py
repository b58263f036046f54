"""SparkSession setup and configuration for cluster and local mode."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.app.name": "tillbook",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Use parallel GC because batch jobs need throughput rather than short pauses. Without its native
# library, Hadoop spawns a process for each local file it creates; vfork is cheaper on Linux.
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC" + (
    " -Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)

LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MIN_LISTING_TASKS = 8


def get_spark_submit_session() -> SparkSession:
    """Return a session whose master and resources come from ``spark-submit``."""
    return SparkSession.builder.config(map=COMMON_SETTINGS).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session sized for ``cores`` threads; ``settings`` override the defaults."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.defaultJavaOptions": LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # On small datasets, query planning and codegen take longer than execution.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Listing local directories on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    merged_settings = COMMON_SETTINGS | local_settings | dict(settings or {})
    return SparkSession.builder.config(map=merged_settings).getOrCreate()


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Scale partition discovery parallelism to the core count, unless it is already configured.

    Spark defaults to one task per directory, and that overhead exceeds the cost of the listing.
    Tables are listed lazily, so the setting must remain in effect after this call.
    """
    if spark.conf.get(LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_SETTING,
            max(spark.sparkContext.defaultParallelism, MIN_LISTING_TASKS),
        )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings and restore the previous values when the context exits."""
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
