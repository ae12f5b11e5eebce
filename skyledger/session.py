"""Spark session configuration."""

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

TUNING_SETTINGS = {
    # Streaming state has one row per city, or per country and hour, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression dominates planning time for wide parsers.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the library requires. Parsers and writers call this automatically."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "skyledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. The master and cluster size come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=TUNING_SETTINGS | (settings or {})
    )
    return configure(builder.getOrCreate())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
