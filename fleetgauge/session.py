"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Without this, even a tiny cached micro-batch is spread over every shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A stream reruns a few dozen plans per trigger; cache their generated code to compile it once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes planning a micro-batch much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources are set by ``spark-submit``."""
    builder = SparkSession.builder.appName("fleetgauge")
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    if is_local_mode(spark) and not sc.getConf().contains(_SHUFFLE_PARTITIONS):
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks can access the local filesystem."""
    return spark.sparkContext.master.startswith("local")
