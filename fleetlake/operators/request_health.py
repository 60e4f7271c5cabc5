"""Reports on data that ingest rejects, drops or duplicates. `validated_df` is the output of `requests.validate`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    forall,
    inline,
    lit,
    map_contains_key,
    octet_length,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from fleetlake.functions import json_values, times
from fleetlake.functions.times import MICROS_PER_SECOND, floor_div
from fleetlake.operators.lines import READING_FIELDS
from fleetlake.operators.lookups import look_up
from fleetlake.operators.requests import (
    EMPTY,
    INVALID,
    accepted_readings,
    coerce_readings,
    decode,
    flatten,
    is_accepted,
    is_valid,
    validate,
)
from fleetlake.operators.sequences import Sequences, values_at_ranks
from fleetlake.storage import materialize


def _error_struct(pos: Column, field: str, error: Column | str) -> Column:
    return struct(
        pos.alias("pos"), lit(field).alias("field"), lit(error).alias("error")
    )


def _element_errors(fields: Column, pos: Column) -> Column:
    def check_field(name: str) -> Column:
        error = when(map_contains_key(fields, name), INVALID).otherwise("missing")
        return when(
            col("readings")[pos][name].isNull(), _error_struct(pos, name, error)
        )

    field_errors = array_compact(array(*map(check_field, READING_FIELDS)))
    return when(
        fields.isNull(), array(_error_struct(pos, "reading", INVALID))
    ).otherwise(field_errors)


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return rejected requests with their validation errors in `faults`, an array of `(pos, field, error)`.

    `pos` is null for request-level errors.
    """

    def build_request_error(field: str, error: str) -> Column:
        return array(_error_struct(lit(None).cast("int"), field, error))

    errors = (
        when(~col("is_object"), build_request_error("body", INVALID))
        .when(~col("has_metrics"), build_request_error("metrics", "missing"))
        .when(col("all_fields").isNull(), build_request_error("metrics", INVALID))
        .when(col("status") == EMPTY, build_request_error("metrics", EMPTY))
        # If all readings are valid, the only possible cause is a malformed earlier `metrics` entry in the same body.
        .when(forall("readings", is_valid), build_request_error("metrics", INVALID))
        .otherwise(F.flatten(transform("all_fields", _element_errors)))
    )
    # Decoding the few rejected bodies again is cheaper than keeping these details for every request.
    rejected_df = validated_df.filter(~is_accepted()).select(
        "batch_id", "received_at", "body", "status"
    )
    return coerce_readings(decode(rejected_df)).select(
        "batch_id", "received_at", "body", errors.alias("faults")
    )


def explode_errors(rejected_df: DataFrame) -> DataFrame:
    """Explode the output of `get_rejected_requests` into one row per validation error."""
    return rejected_df.select("batch_id", inline("faults"))


def get_recoverable_readings(validated_df: DataFrame) -> DataFrame:
    """Return the valid readings from requests that were rejected because of other readings."""
    return (
        flatten(validated_df.filter(~is_accepted()))
        .dropna(subset=list(READING_FIELDS))
        .drop("received_at")
    )


def unknown_field_stats(validated_df: DataFrame) -> DataFrame:
    """Profile undeclared fields in accepted readings by name and JSON type, with counts and first and last seen times."""
    accepted_df = validated_df.filter(is_accepted()).select(
        "batch_id", "received_at", inline(arrays_zip("readings", "all_fields"))
    )
    return (
        accepted_df.select(
            "batch_id",
            "received_at",
            "readings.device_id",
            explode("all_fields").alias("field", "content"),
        )
        .filter(~col("field").isin(*READING_FIELDS))
        .groupBy("field", json_values.json_type(col("content")).alias("json_type"))
        .agg(
            count("*").alias("readings"),
            count_distinct("batch_id").alias("requests"),
            count_distinct("device_id").alias("devices"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def find_duplicate_batches(requests_df: DataFrame) -> DataFrame:
    """Find accepted requests that duplicate an earlier body, numbering each duplicate and linking it to the original.

    Bodies are grouped by SHA-256, and only the first request for each duplicated body is validated.
    """
    digests_df = requests_df.select(
        unhex(sha2("body", 256)).alias("digest"), "received_at", "batch_id"
    )
    batches_df = materialize(digests_df.dropna(), "sends")
    first_request = F.min(struct("received_at", "batch_id")).alias("first")
    groups_df = batches_df.groupBy("digest").agg(
        first_request, count("*").alias("sends")
    )
    duplicate_groups_df = materialize(
        groups_df.filter(col("sends") > 1).select("digest", "first", "first.batch_id"),
        "repeated",
    )
    accepted_df = validate(requests_df.join(duplicate_groups_df, "batch_id")).filter(
        is_accepted()
    )
    originals_df = materialize(
        accepted_df.select("digest", "first", "count"), "first-sends"
    )
    duplicates_df = look_up(batches_df, originals_df, ["digest"]).filter(
        col("batch_id") != col("first.batch_id")
    )
    enriched_df = duplicates_df.select(
        "batch_id",
        "received_at",
        col("first.batch_id").alias("first_batch_id"),
        (
            times.micros_between("first.received_at", "received_at") / MICROS_PER_SECOND
        ).alias("delay_seconds"),
        (times.utc_day("first.received_at") != times.utc_day("received_at")).alias(
            "other_day"
        ),
        col("count").alias("readings"),
    )
    return (
        Sequences(enriched_df, ["first_batch_id"], ["received_at", "batch_id"])
        .with_running_sum(lit(1), "copy_no", "copies")
        .select(
            "batch_id",
            "first_batch_id",
            "copy_no",
            "delay_seconds",
            "other_day",
            "readings",
        )
    )


def clock_offsets(validated_df: DataFrame) -> DataFrame:
    """Compute the min, max and exact median of arrival time minus device time for each device, in seconds.

    An offset combines delivery latency and clock skew. A negative offset proves that the device clock is ahead.
    """
    offset = times.micros_between("ts", "received_at").alias("offset")
    offsets_df = materialize(
        accepted_readings(validated_df).select("device_id", offset), "offsets"
    )
    median_bounds_df = values_at_ranks(
        offsets_df,
        ["device_id"],
        "offset",
        lambda size: {"low": floor_div(size + 1, 2), "high": floor_div(size + 2, 2)},
    )
    stats_df = offsets_df.groupBy("device_id").agg(
        count_if(col("offset") < 0).alias("future_readings"),
        (F.min("offset") / MICROS_PER_SECOND).alias("min_offset"),
        (F.max("offset") / MICROS_PER_SECOND).alias("max_offset"),
    )
    return median_bounds_df.join(stats_df, "device_id").select(
        "device_id",
        col("size").alias("readings"),
        "future_readings",
        "min_offset",
        ((col("low") + col("high")) / (2 * MICROS_PER_SECOND)).alias("median_offset"),
        "max_offset",
    )


def hourly_health(validated_df: DataFrame) -> DataFrame:
    """Aggregate request counts, outcomes and volume per UTC hour of arrival."""
    return validated_df.groupBy(
        times.hour_start("received_at").alias("hour_start")
    ).agg(
        count("*").alias("requests"),
        count_if(is_accepted()).alias("accepted"),
        count_if(col("status") == EMPTY).alias("empty"),
        count_if(col("status") == INVALID).alias("invalid"),
        F.sum("count").alias("readings"),
        F.max("count").alias("largest_batch"),
        F.sum(coalesce(octet_length("body"), lit(0))).alias("body_bytes"),
    )
