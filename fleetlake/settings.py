"""Library-specific Spark settings. They tune how work is distributed across tasks and never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Target number of rows per task for a single key.
SLICE_ROWS = Setting("spark.fleetlake.sliceRows", 100_000)

# Target number of rows per task, across all keys, for operations on sorted data.
TASK_ROWS = Setting("spark.fleetlake.taskRows", 500_000)

# A lookup table is broadcast only if its size on disk is below this threshold.
MAX_BROADCAST_BYTES = Setting("spark.fleetlake.broadcastBytes", 8 * 2**20)

# A bucket of a streaming table is compacted once it has this many more files than its size requires.
SPARE_FILES = Setting("spark.fleetlake.spareFiles", 64)
