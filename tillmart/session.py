"""SparkSession factories with the configuration that the jobs are tuned for."""

import sys

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so filters on load timestamps can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Dimensions are materialized before joins, so this threshold is compared with their actual size.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # The jobs run many similar stages, whose generated code would not fit the default cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Skip _SUCCESS files because tables have their own commit marker.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_JVM_OPTIONS = ["-XX:+UseParallelGC", "-XX:ReservedCodeCacheSize=512m"]
# Without its native library, Hadoop spawns a process for every local file that it creates.
_LINUX_JVM_OPTIONS = [
    "-XX:+UseTransparentHugePages",
    "-Djdk.lang.Process.launchMechanism=VFORK",
]


def create_cluster_session(app_name: str = "tillmart") -> SparkSession:
    """Create a session that takes its master and resource settings from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def create_local_session(
    cores: int = 8, memory: str = "8g", conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session for development and tests."""
    jvm_options = [
        f"-Xms{memory}",
        *_JVM_OPTIONS,
        *(_LINUX_JVM_OPTIONS if sys.platform == "linux" else []),
    ]
    local_conf = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(jvm_options),
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # On a local disk, listing a year of daily partitions on the driver is faster than launching a job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    }
    builder = SparkSession.builder.appName("tillmart").master(f"local[{cores}]")
    return builder.config(
        map=SPARK_CONF | local_conf | (conf_overrides or {})
    ).getOrCreate()
