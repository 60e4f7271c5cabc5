"""Parse, format and bucket timestamps in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    regexp_extract,
    replace,
    rpad,
    substring,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    when,
)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Inclusive bounds of the years 1 to 9999, in microseconds since the Unix epoch.
MIN_EPOCH_MICROS = -62_135_596_800 * MICROS_PER_SECOND
MAX_EPOCH_MICROS = 253_402_300_800 * MICROS_PER_SECOND - 1

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOURS_MINUTES_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"^({DATE_PATTERN}[T ]{_HOURS_MINUTES_PATTERN}:[0-5]\d(?:\.\d+)?)(?:Z|[+-]{_HOURS_MINUTES_PATTERN})?\z"
_EPOCH_PATTERN = r"^-?\d{1,15}(?:\.\d{1,38})?(?:[eE][+-]?\d{1,3})?\z"


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity, without the precision loss of `/`."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def period_index(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`, counted from the epoch."""
    return floor_div(unix_micros(timestamp), width_micros)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return timestamp_micros(period_index(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_index(timestamp, MICROS_PER_DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, which are negative if `end` is before `start`."""
    return unix_micros(end) - unix_micros(start)


def parse_date(text: Column) -> Column:
    """Parse a strict `YYYY-MM-DD` date, returning null if it is invalid."""
    return when(text.rlike(rf"^{DATE_PATTERN}\z"), text.try_cast("date"))


def has_date_prefix(text: Column) -> Column:
    """Check cheaply for a date-like prefix, to avoid the exception overhead of a failed cast on other strings."""
    return (substring(text, 5, 1) == "-") & (substring(text, 8, 1) == "-")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp without a time zone as UTC, returning null if invalid. The caller must validate the format."""
    return timestamp_seconds(
        (text.try_cast("timestamp_ntz") - _epoch_ntz()).cast("decimal(18,6)")
    )


def parse_iso_micros(text: Column) -> Column:
    """Parse an ISO 8601 timestamp into epoch microseconds, returning null if it is invalid.

    The format is `YYYY-MM-DD`, `T` or a space, `HH:MM:SS`, an optional fraction (truncated to microseconds) and
    an optional `Z`, `+HH:MM` or `-HH:MM` offset (UTC if omitted). Spark's built-in cast is far more lenient, and
    would interpret timestamps without an offset in the session time zone.
    """
    local_time_as_utc = parse_utc_timestamp(
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1)
    )
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("long") * 60 + substring(
        text, -2, 2
    ).try_cast("long")
    offset_minutes = (
        when(text.endswith("Z"), 0)
        .when(sign == "+", minutes)
        .when(sign == "-", -minutes)
        .otherwise(0)
    )
    return when(
        has_date_prefix(text),
        unix_micros(local_time_as_utc) - offset_minutes * MICROS_PER_MINUTE,
    )


def parse_epoch_micros(text: Column) -> Column:
    """Parse epoch seconds (milliseconds if the magnitude exceeds 2e10) into microseconds, or null if invalid."""
    epoch_value = text.try_cast("decimal(24,9)")
    micros_per_unit = when(
        F.abs(epoch_value) > 20_000_000_000, MICROS_PER_SECOND // 1000
    ).otherwise(MICROS_PER_SECOND)
    return when(
        text.rlike(_EPOCH_PATTERN),
        F.round(epoch_value * micros_per_unit).try_cast("long"),
    )


def micros_to_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, returning null outside the years 1 to 9999.

    Pass a column rather than an expensive expression, which would be evaluated three times.
    """
    return when(
        micros.between(MIN_EPOCH_MICROS, MAX_EPOCH_MICROS), timestamp_micros(micros)
    )


def _format_utc(timestamp: Column | str) -> Column:
    """Format as `YYYY-MM-DDTHH:MM:SS` in UTC, followed by any fractional seconds without trailing zeros."""
    since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)
    return replace((_epoch_ntz() + since_epoch).cast("string"), lit(" "), lit("T"))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format in the lake's ISO 8601 format: UTC with `+00:00`, and either six fractional digits or none."""
    width = when(unix_micros(timestamp) % MICROS_PER_SECOND == 0, 19).otherwise(26)
    return concat(rpad(_format_utc(timestamp), width, "0"), lit("+00:00"))


def format_compact_timestamp(timestamp: Column | str) -> Column:
    """Format as `YYYYMMDDTHHMMSSZ`, as used in object names."""
    return concat(
        translate(substring(_format_utc(timestamp), 1, 19), "-:", ""), lit("Z")
    )
