"""SparkSession setup with defaults tuned for this library. Any other classic session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The generated code for a table with 56 features exceeds the JVM's default method size limit for JIT
# compilation. It takes four times as long when interpreted.
_JIT_HUGE_METHODS_FLAG = "-XX:-DontCompileHugeMethods"

DEFAULT_SPARK_CONF = {
    "spark.driver.defaultJavaOptions": _JIT_HUGE_METHODS_FLAG,
    "spark.executor.defaultJavaOptions": _JIT_HUGE_METHODS_FLAG,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of each Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Folds and micro-batches reuse the same plans, which generate more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Boosting checkpoints its residuals every few trees; let Spark clean them up once a fit completes.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
