"""SparkSession setup for command-line runs, and the library's tuning settings."""

from typing import NamedTuple

from pyspark.sql import SparkSession

# These configs must be set before the session starts.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing a Python call site for every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache holds, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With an isolated class loader, a restarted stream could not reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
}
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default INT96 timestamps have no statistics, which prevents file skipping for time filters on stored state.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state never expires here, so it must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


class Setting(NamedTuple):
    """A size setting, tunable per session with ``--conf``. It controls how work or lists are split and never drops data."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.name, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.name} must be positive, not {value}")
        return value


# Minimum row count at which a key may be worth splitting across tasks.
HOT_KEY_ROWS = Setting("spark.custory.hotKeyRows", 100_000)
# Maximum number of history or holder list entries per stored row.
PAGE_SIZE = Setting("spark.custory.pageSize", 5_000)
# Maximum number of candidates per string in a similarity join bucket before the bucket is split.
BUCKET_SIZE = Setting("spark.custory.bucketSize", 400)
# Maximum number of strings from one bucket that a similarity join sends to a single task for splitting.
TASK_BUCKET_SIZE = Setting("spark.custory.taskBucketSize", 500_000)
# Number of incremental commits to a stored table that are compacted into one.
COMPACT_AFTER = Setting("spark.custory.compactAfter", 32)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a session, applying each recommended config unless `settings` or ``spark-submit`` already sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_CONF | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
