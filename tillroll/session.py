"""Spark session factories with the recommended settings for these jobs.

The library works with any session. None of these settings is required for correctness.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    # Listing a few hundred local date partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def get_cluster_session() -> SparkSession:
    """Get or create a cluster session. ``spark-submit`` supplies the master and resources."""
    return SparkSession.builder.appName("tillroll").config(map=SETTINGS).getOrCreate()


def get_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, defaulting to one shuffle partition per core."""
    merged_settings = {
        **SETTINGS,
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("tillroll").master(f"local[{cores}]")
    return builder.config(map=merged_settings).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the settings of ``spark`` but not its temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(key) or key.startswith("spark.tillroll."):
            session.conf.set(key, value)
    return session
