"""Parse and validate ingestion request bodies into typed readings.

A request is a row `(batch_id, received_at, body)` whose body should be `{"metrics": [reading, ...]}`. It is
accepted or rejected as a whole. Every transformation is row-wise, so there is no shuffle and the same code
works for batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    lit,
    md5,
    posexplode,
    struct,
    substring,
    transform,
    when,
)

from fleetlake.functions import oversized_json, times
from fleetlake.functions.json_values import JSON_NUMBER_PATTERN
from fleetlake.functions.values import is_finite
from fleetlake.operators.lines import DEFAULT_PREFIX, READING_FIELDS
from fleetlake.operators.parsing import (
    with_json_fields,
    with_json_views,
    with_pushdown_barrier,
)

OK, EMPTY, INVALID = "ok", "empty", "invalid"

# Only a JSON string converts to binary, which distinguishes the numeric id 7 from the string id "7".
_BODY_SCHEMA = "metrics: array<struct<device_id: binary, ts: string, value: string>>"


def decode(requests: DataFrame) -> DataFrame:
    """Parse each request body and add these columns:

    - `is_object`: whether the body is exactly one strict JSON object;
    - `has_metrics`: whether that object has a `metrics` field of any type;
    - `metrics`: the raw text of each element's three schema fields; null unless the field is an array;
    - `all_fields`: the same elements as maps from field name to variant value.

    An element that isn't an object is null in both arrays.
    """
    parsed_df = with_json_views(
        requests,
        "body",
        # Readings are nested three levels deep: body object, metrics array, reading object.
        lambda body: oversized_json.prune_json(body, 3, READING_FIELDS),
        outline="struct<metrics: variant>",
        declared=f"struct<{_BODY_SCHEMA}>",
        complete="struct<metrics: array<map<string, variant>>>",
    )
    return parsed_df.select(
        *requests.columns,
        col("declared").isNotNull().alias("is_object"),
        col("outline.metrics").isNotNull().alias("has_metrics"),
        col("declared.metrics").alias("metrics"),
        col("complete.metrics").alias("all_fields"),
    )


def _with_metrics(requests: DataFrame) -> DataFrame:
    return with_json_fields(requests, "body", "declared", _BODY_SCHEMA).select(
        *requests.columns, "declared.metrics"
    )


def _cast_element(element: Column) -> Column:
    ts, value = element["ts"], element["value"]
    return struct(
        element["device_id"].cast("string").alias("device_id"),
        coalesce(times.parse_iso_micros(ts), times.parse_epoch_micros(ts)).alias(
            "micros"
        ),
        when(value.rlike(rf"^{JSON_NUMBER_PATTERN}\z"), value.try_cast("double")).alias(
            "value"
        ),
    )


def _check_ranges(converted: Column) -> Column:
    return struct(
        converted["device_id"].alias("device_id"),
        times.micros_to_timestamp(converted["micros"]).alias("ts"),
        when(is_finite(converted["value"]), converted["value"]).alias("value"),
    )


def coerce_readings(decoded_df: DataFrame) -> DataFrame:
    """Add `readings`, the elements of `metrics` cast to typed fields. Missing or invalid fields become null.

    `device_id` must be a string, `ts` an ISO timestamp or an epoch number, and `value` a finite number. Either
    number may be quoted.
    """
    readings = transform(transform("metrics", _cast_element), _check_ranges)
    return with_pushdown_barrier(decoded_df, "readings", readings)


def is_valid(reading: Column) -> Column:
    """Return whether all three fields of a coerced reading are non-null."""
    has_device_id, has_ts, has_value = (
        reading[field].isNotNull() for field in READING_FIELDS
    )
    return has_device_id & has_ts & has_value


def arrival_day() -> Column:
    """Return a request's partition date: the UTC day it arrived, regardless of its readings' event times."""
    return times.utc_day("received_at")


def validate(requests: DataFrame, *, in_full: bool = False) -> DataFrame:
    """Parse and coerce each request, then add its `status`, arrival day `dt` and the `count` of readings to store.

    By default only `metrics` is parsed, which needs no Python worker. With `in_full`, all `decode` columns are added.
    """
    num_readings = array_size("readings")
    status = (
        when(num_readings == 0, EMPTY)
        .when(forall("readings", is_valid), OK)
        .otherwise(INVALID)
    )
    return (
        coerce_readings(decode(requests) if in_full else _with_metrics(requests))
        .withColumns({"status": status, "dt": arrival_day()})
        .withColumn(
            "count", when(is_accepted(), num_readings).otherwise(0).cast("long")
        )
    )


def is_accepted() -> Column:
    """Return whether a request passed validation, meaning that its readings are stored."""
    return col("status") == OK


def flatten(validated_df: DataFrame) -> DataFrame:
    """Explode requests into one row per reading, with a zero-based `pos`. Fields outside the schema are dropped."""
    exploded_df = validated_df.select(
        "batch_id", "received_at", "dt", posexplode("readings").alias("pos", "reading")
    )
    return exploded_df.select("batch_id", "received_at", "pos", "reading.*", "dt")


def accepted_readings(validated_df: DataFrame) -> DataFrame:
    """Return the flattened readings of accepted requests, including negative, late and duplicate readings."""
    return flatten(validated_df.filter(is_accepted()))


def batch_key(prefix: str = DEFAULT_PREFIX) -> Column:
    """Build a request's logical object key. The suffix is a hash of `batch_id`, so a retry gets the same key."""
    stem = concat_ws(
        "-",
        lit("metrics"),
        times.format_compact_timestamp("received_at"),
        substring(md5("batch_id"), 1, 8),
    )
    return concat(
        lit(f"{prefix}/dt="),
        arrival_day().cast("string"),
        lit("/"),
        stem,
        lit(".jsonl"),
    )


def receipts(validated_df: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return one row per request with its status. A rejected request has a null key and a count of zero."""
    return validated_df.select(
        "batch_id",
        "status",
        when(is_accepted(), batch_key(prefix)).alias("key"),
        "count",
    )
