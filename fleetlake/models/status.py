"""Classifier for a reading's device-reported status, which is not stored in the lake."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    greatest,
    lit,
    pmod,
    stddev_samp,
    timestamp_micros,
    try_divide,
    when,
)

from fleetlake.functions import times
from fleetlake.functions.values import is_finite, is_plausible
from fleetlake.operators.lookups import look_up
from fleetlake.operators.rollup import filter_with_device_id
from fleetlake.storage import local_frame

STATUSES = ("ok", "warn", "error")

# Band boundaries as z-scores (standard deviations from the device's mean).
BAND_EDGES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 4.0, 6.0)

# Prior strength: the pseudo-count used to smooth a cell's probabilities towards those of its band.
PRIOR_RECORDS = 100

_BANDS = (
    "negative",
    "zero",
    "implausible",
    "unknown",
    *map(str, range(len(BAND_EDGES) + 1)),
)
_QUARTERS, _NO_TIME = 4, -1

_BASELINES_SCHEMA = "device_id string, mean double, sd double"
_CELL_KEY = ["band", "quarter"]
_PROBABILITIES_SCHEMA = "band string, quarter bigint, " + ", ".join(
    f"p_{status} double" for status in STATUSES
)


def get_labelled_records(records: DataFrame) -> DataFrame:
    """Return the log records usable for training, with `ts` parsed as a timestamp (null if unparseable)."""
    valid_records = filter_with_device_id(records).filter(
        is_finite("value") & col("status").isin(*STATUSES)
    )
    ts = timestamp_micros(times.parse_iso_micros(col("ts")))
    return valid_records.select(
        "record_id", "device_id", ts.alias("ts"), "value", "status"
    )


@dataclass(frozen=True)
class StatusModel:
    """A lookup table of status probabilities, saved as Parquet under `path` with the per-device baselines.

    Readings are bucketed into cells by z-score band (relative to the device's baseline) and quarter of the day.
    Each cell's probabilities are shrunk towards its band's, and those towards the overall distribution, which
    keeps estimates for sparse cells stable. Training takes two aggregations, regardless of the size of the log.
    """

    spark: SparkSession
    path: str

    def train(self, records: DataFrame) -> "StatusModel":
        """Fit on the output of `get_labelled_records` and save the model. `path` must not already contain one."""
        baseline_records = records.filter(is_plausible("value") & (col("value") > 0))
        baselines = baseline_records.groupBy("device_id").agg(
            avg("value").alias("mean"),
            when(count("*") >= 5, stddev_samp("value")).alias("sd"),
        )
        baselines.write.parquet(f"{self.path}/baselines")

        # Include cells with no training records, so that they fall back to their band's probabilities.
        all_cells = [
            {"band": band, "quarter": quarter}
            for band in _BANDS
            for quarter in range(_NO_TIME, _QUARTERS)
        ]
        placeholders = local_frame(
            self.spark, all_cells, "band string, quarter bigint, status string"
        )
        counts = (
            self._in_cells(records)
            .select(placeholders.columns)
            .unionByName(placeholders)
            .groupBy(*_CELL_KEY)
            .agg(
                *(
                    count_if(col("status") == status).alias(status)
                    for status in STATUSES
                )
            )
        )
        total = sum(col(status) for status in STATUSES)
        global_window = Window.partitionBy()
        band_window = Window.partitionBy("band")

        def smoothed_probability(status: str) -> Column:
            p_global = (F.sum(status).over(global_window) + 1) / (
                F.sum(total).over(global_window) + len(STATUSES)
            )
            p_band = (F.sum(status).over(band_window) + len(STATUSES) * p_global) / (
                F.sum(total).over(band_window) + len(STATUSES)
            )
            return (
                (col(status) + PRIOR_RECORDS * p_band) / (total + PRIOR_RECORDS)
            ).alias(f"p_{status}")

        counts.select(*_CELL_KEY, *map(smoothed_probability, STATUSES)).write.parquet(
            f"{self.path}/shares"
        )
        return self

    def score(self, readings: DataFrame) -> DataFrame:
        """Add `predicted`, `p_ok`, `p_warn` and `p_error` to rows with `device_id`, `ts` and `value`."""
        # Safe to broadcast: the table has one row per cell, fewer than 100 in total.
        probabilities = broadcast(
            self.spark.read.schema(_PROBABILITIES_SCHEMA).parquet(f"{self.path}/shares")
        )
        prob_cols = [f"p_{status}" for status in STATUSES]
        argmax = array_position(array(*prob_cols), greatest(*prob_cols)).cast("int")
        return (
            self._in_cells(readings)
            .join(probabilities, _CELL_KEY)
            .select(
                *readings.columns,
                element_at(lit(list(STATUSES)), argmax).alias("predicted"),
                *prob_cols,
            )
        )

    def _in_cells(self, readings: DataFrame) -> DataFrame:
        baselines = self.spark.read.schema(_BASELINES_SCHEMA).parquet(
            f"{self.path}/baselines"
        )
        value = col("value")
        z_score = try_divide(value - col("mean"), "sd")
        band = (
            when(value < 0, "negative")
            .when(value == 0, "zero")
            .when(~is_plausible(value), "implausible")
            .when(z_score.isNull(), "unknown")
            .otherwise(
                sum((z_score >= edge).cast("int") for edge in BAND_EDGES).cast("string")
            )
        )
        quarter = coalesce(
            pmod(
                times.period_index("ts", times.MICROS_PER_DAY // _QUARTERS), _QUARTERS
            ),
            lit(_NO_TIME),
        )
        return look_up(readings, baselines, ["device_id"], "left").withColumns(
            {"band": band, "quarter": quarter}
        )


def held_out_predictions(
    records: DataFrame, model: StatusModel, num_folds: int = 5
) -> DataFrame:
    """Split the log into `num_folds` folds by `record_id`, train `model` on all but one and score the held-out fold."""
    examples = get_labelled_records(records)
    is_held_out = col("record_id") % num_folds == 0
    return model.train(examples.filter(~is_held_out)).score(
        examples.filter(is_held_out)
    )
