"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# DataFrame debugging captures each expression's Python call site, more than doubling the JVM calls to build a plan.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The streaming jobs keep state without a watermark, so use RocksDB to store it off-heap.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str) -> SparkSession:
    """Get or create a Spark session. Settings passed to `spark-submit` override `DEFAULTS`."""
    spark = (
        SparkSession.builder.appName(app_name).config(map=STARTUP_CONFIG).getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark
