"""SparkSession setup for running jobs in local mode."""

from pyspark.sql import SparkSession


def create_local_session(
    cores: int, driver_memory: str = "8g", **settings: str
) -> SparkSession:
    """Create a local session tuned to use all ``cores``, even on inputs of a few megabytes.

    On a cluster, let ``spark-submit`` configure the session instead.
    """
    defaults = {
        "spark.driver.memory": driver_memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("casetide")
    return builder.config(map=defaults | settings).getOrCreate()
