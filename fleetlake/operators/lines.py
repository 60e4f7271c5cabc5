"""The lake's file format: object keys, line splitting, and parsing and serialization of readings.

An object is a row `(object_key, written_at, content)`. It is a lake file if its key starts with
`<prefix>/dt=YYYY-MM-DD/`. Lines end with LF or CRLF. A line is valid if it is exactly one strict JSON object
whose `device_id`, `ts` and `value`, unless null or absent, are a string, a timestamp string and a number.
Blank lines count as neither valid nor invalid.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    format_string,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    replace,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)

from fleetlake.functions import json_values, times
from fleetlake.functions.values import is_finite
from fleetlake.operators.parsing import with_json_fields, with_pushdown_barrier

DEFAULT_PREFIX = "raw"
READING_FIELDS = ("device_id", "ts", "value")

# Matches a line exactly as ingest writes it, provided the device id needs no escaping.
_CANONICAL_LINE_PATTERN = (
    r'^\{"device_id":"[^"\\\x00-\x1f]*+",'
    rf'"ts":"{times.DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d++)?\+00:00",'
    rf'"value":{json_values.JSON_NUMBER_PATTERN}\}}\z'
)


def relative_key(prefix: str) -> Column:
    """Return the object key relative to `<prefix>/`, or null for objects outside the prefix."""
    key = col("object_key")
    return when(key.startswith(f"{prefix}/"), substr(key, lit(len(prefix) + 2)))


def parse_partition_day(prefix: str) -> Column:
    """Parse the partition date from the object key. Returns null if the object is not a lake file."""
    return times.parse_date(regexp_extract(relative_key(prefix), "^dt=([^/]*)/", 1))


def filter_lake_files(objects_df: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Keep only lake files and add their partition date as `dt`."""
    return objects_df.withColumn("dt", parse_partition_day(prefix)).filter(
        col("dt").isNotNull()
    )


def split_content() -> Column:
    """Split `content` into lines without line endings, keeping blank lines. There is always at least one."""
    return split(replace("content", lit("\r\n"), lit("\n")), "\n")


def is_filled(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and tabs."""
    return ltrim(line, lit(" \t")) != ""


def explode_lines(files_df: DataFrame) -> DataFrame:
    """Explode `content` into one row per non-blank `line`. `line_no` is 1-based and counts blank lines."""
    lines_df = files_df.select(
        "*", posexplode(split_content()).alias("line_no", "line")
    ).drop("content")
    return lines_df.filter(is_filled(col("line"))).withColumn(
        "line_no", col("line_no").cast("long") + 1
    )


def object_lines(objects_df: DataFrame) -> DataFrame:
    """Replace `content` with its size in `bytes` and one row per `line`, including blank lines, in a single `split`.

    This matches the schema that `Lake.object_lines` returns for real files, which may be too large for one row.
    """
    sized_df = objects_df.withColumns(
        {"bytes": octet_length("content").cast("long"), "split": lit(0).cast("long")}
    )
    return sized_df.withColumn("line", explode(split_content())).drop("content")


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse object lines, which must still be in file order, and add `is_bad` and `pos`, a counter within each split."""
    parsed_df = parse_lines(lines_df.withColumn("pos", monotonically_increasing_id()))
    return parsed_df.withColumn(
        "is_bad", ~is_valid_line() & is_filled(col("line"))
    ).drop("written_at", "bytes", "is_plain")


def number_bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their 1-based `line_no` in the file, counting blank lines.

    `validated_df` must be the cached output of `validate_lines`.
    """
    splits_df = validated_df.groupBy("object_key", "split").agg(
        count("*").alias("lines"),
        F.max("pos").alias("last_pos"),
        bool_or("is_bad").alias("has_bad"),
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("object_key").orderBy("split")
    )
    offsets_df = splits_df.withColumn("shift", last_line_no - col("last_pos")).filter(
        "has_bad"
    )
    invalid_df = validated_df.filter("is_bad").join(offsets_df, ["object_key", "split"])
    return invalid_df.select(
        "object_key", (col("pos") + col("shift")).alias("line_no"), "dt", "line"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line` into a typed `reading` struct, which is null unless the line is valid.

    Nearly all lines are in the canonical format that ingest writes, flagged by `is_plain`. Their fields are
    extracted by position, which takes half as long as parsing. Only the remaining lines go through the JSON parser.
    """
    line = col("line")
    is_canonical = col("is_plain")
    flagged_df = lines_df.withColumn(
        "is_plain", line.rlike(_CANONICAL_LINE_PATTERN)
    ).withColumn("_foreign", when(~is_canonical, line))
    parsed_df = _with_parsed_reading(flagged_df, "_foreign").withColumn(
        "_cut", when(is_canonical, _extract_canonical_reading(line))
    )
    reading = when(col("_cut.ts").isNotNull(), col("_cut")).otherwise(col("reading"))
    return with_pushdown_barrier(parsed_df, "reading", reading).select(
        *lines_df.columns, "reading", "is_plain"
    )


def _extract_canonical_reading(canonical_line: Column) -> Column:
    device_id = substring_index(substring_index(canonical_line, '"', 4), '"', -1)
    naive_ts = substring_index(substring_index(canonical_line, '"', -4), "+", 1)
    value = substring_index(substring_index(canonical_line, ":", -1), "}", 1)
    return struct(
        device_id.alias("device_id"),
        times.parse_utc_timestamp(naive_ts).alias("ts"),
        value.try_cast("double").alias("value"),
    )


def _with_parsed_reading(lines_df: DataFrame, json_col: str) -> DataFrame:
    untyped = col("_untyped")
    typed = col("reading")
    fields = (
        json_values.as_string(untyped["device_id"]).alias("device_id"),
        times.micros_to_timestamp(col("_micros")).alias("ts"),
        json_values.as_number(untyped["value"]).alias("value"),
    )
    converted_df = (
        with_json_fields(
            lines_df,
            json_col,
            "_untyped",
            "device_id: variant, ts: variant, value: variant",
        )
        .withColumn("_ts_text", json_values.as_string(untyped["ts"]))
        .withColumn("_micros", times.parse_iso_micros(col("_ts_text")))
        .withColumn("reading", struct(*fields))
    )
    is_valid = untyped.isNotNull()
    for field in READING_FIELDS:
        is_valid &= typed[field].isNotNull() | json_values.is_null_or_missing(
            untyped[field]
        )
    return converted_df.withColumn("reading", when(is_valid, typed))


def is_valid_line() -> Column:
    """Check whether a parsed line contains a reading."""
    return col("reading").isNotNull()


def get_valid_readings(parsed_df: DataFrame) -> DataFrame:
    """Build the raw table from parsed lines, skipping invalid ones."""
    return parsed_df.filter(is_valid_line()).select("reading.*", "dt")


def get_readings_strict(parsed_df: DataFrame) -> DataFrame:
    """Build the raw table from parsed lines. An invalid line fails the query, even if a later filter would drop it."""
    error_message = format_string(
        "bad line in dt=%s: %s", col("dt").cast("string"), "line"
    )
    checked_df = with_pushdown_barrier(
        parsed_df, "reading", coalesce("reading", raise_error(error_message))
    )
    return checked_df.select("reading.*", "dt")


def stored_fields() -> list[Column]:
    """Return a reading's fields in storage format. NaN and infinite values are omitted, as JSON can't represent them."""
    value = when(is_finite("value"), col("value"))
    return [
        col("device_id"),
        times.format_iso_timestamp("ts").alias("ts"),
        value.alias("value"),
    ]


def encode_line() -> Column:
    """Serialize a reading as one compact line of JSON."""
    return to_json(struct(*stored_fields()))
