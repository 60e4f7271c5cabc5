"""HyperLogLog sketches of active devices per arrival date, for approximate distinct counts over any date range."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hll_sketch_estimate, hll_union_agg, trunc

from fleetlake.operators import estimates
from fleetlake.sources.partitioned import KeyedTable


@dataclass(frozen=True)
class SketchTable(KeyedTable):
    """A Parquet table with one sketch per day, partitioned by month."""

    schema: str = "dt date, sketch binary, month date"
    partition: str = "month"
    key: tuple[str, ...] = ("dt",)

    def update(self, readings_df: DataFrame) -> None:
        """Upsert the sketch for each day in `readings_df`, which must contain all readings for those days."""
        self.upsert(
            estimates.build_device_sketches(readings_df).withColumn(
                "month", trunc("dt", "month")
            )
        )

    def devices_between(self, start_date: date, end_date: date) -> int:
        """Estimate the number of distinct devices active between `start_date` and `end_date`, inclusive."""
        sketches_df = self.read().filter(col("dt").between(start_date, end_date))
        return sketches_df.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[0]
