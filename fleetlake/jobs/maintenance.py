"""Maintenance jobs that write a compacted or cleaned copy of a lake without modifying the source."""

from datetime import date

from pyspark.sql import DataFrame

from fleetlake import schemas, storage
from fleetlake.errors import SettingError, VerificationError
from fleetlake.operators import lines as line_format
from fleetlake.sources.lake import Lake
from fleetlake.sources.partitioned import KeyedTable


def require_separate_lakes(source: Lake, target: Lake) -> None:
    """Raise `SettingError` if `source` and `target` resolve to the same path."""
    if storage.qualify_path(source.spark, source.path) == storage.qualify_path(
        target.spark, target.path
    ):
        raise SettingError(
            f"{target.path} is the source lake; choose another folder for the copy"
        )


def compact(lines: DataFrame, target: Lake) -> dict[date, int]:
    """Compact complete days of `(dt, line)` rows, valid or not, into a few large files each; return daily line counts.

    Days already in `target` are skipped, so reruns are idempotent. Line counts for all days are then reconciled
    with the source. A mismatch, for example from files that arrived after the copy, raises `VerificationError`.
    """
    target.add_days(lines)
    expected = _count_lines_per_day(lines)
    actual = _count_lines_per_day(target.lines(expected))
    if mismatched_days := [
        str(day) for day in sorted(expected) if expected[day] != actual.get(day)
    ]:
        raise VerificationError(
            f"line counts differ after compaction on {', '.join(mismatched_days)}"
        )
    return actual


def _count_lines_per_day(lines: DataFrame) -> dict[date, int]:
    return dict(lines.groupBy("dt").count().collect())


def quarantine_bad_lines(
    lines: DataFrame, target: Lake, quarantine_path: str
) -> KeyedTable:
    """Copy the valid `lines` of a lake's objects unchanged to `target`, and upsert the rest into a quarantine table.

    `lines` must cover complete days, which are copied and verified by `compact`. The returned quarantine table is
    keyed by source object and line number, so reruns create no duplicates in either output.
    """
    quarantine = KeyedTable(
        lines.sparkSession,
        quarantine_path,
        schemas.BAD_LINES,
        "dt",
        ("object_key", "line_no"),
    )
    validated = (
        line_format.validate_lines(lines)
        .withColumn("good", line_format.is_valid_line())
        .drop("reading")
    )
    with storage.cached(validated) as cached_lines:
        quarantine.upsert(line_format.number_bad_lines(cached_lines))
        compact(cached_lines.filter("good"), target)
    return quarantine
