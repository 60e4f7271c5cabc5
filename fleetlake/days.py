"""Helpers for parsing and resolving the dates that a job processes."""

import re
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from fleetlake.errors import SettingError, UnboundedReadError

# Some lakes have a placeholder line in this date's partition so that they stay readable when otherwise empty.
PLACEHOLDER_DAY = date(1970, 1, 1)


def try_parse_day(text: str) -> date | None:
    """Parse a strict `YYYY-MM-DD` date, returning None if it is invalid."""
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_day(text: str) -> date:
    """Parse a strict `YYYY-MM-DD` date, raising `SettingError` if it is invalid."""
    day = try_parse_day(text)
    if day is None:
        raise SettingError(f"{text!r} is not a date of the form YYYY-MM-DD")
    return day


def resolve_day(setting: str | date | None, now: datetime) -> date:
    """Return the date to process, defaulting to the UTC day before `now` if `setting` is unset or empty."""
    if not setting:
        return now.astimezone(UTC).date() - timedelta(days=1)
    return parse_day(setting) if isinstance(setting, str) else setting


def day_range(first: date | None, last: date | None) -> list[date]:
    """Return the dates from `first` to `last`, inclusive. Both bounds are required."""
    if first is None or last is None:
        raise UnboundedReadError("a range of days needs a first and a last day")
    if last < first:
        raise SettingError(f"the last day {last} is before the first day {first}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def require_days(days: date | Iterable[date] | None) -> list[date]:
    """Return the sorted, distinct dates to read. None is rejected because the raw data is too large for a full scan."""
    if days is None:
        raise UnboundedReadError(
            "raw readings can only be read for a day or a range of days"
        )
    return [days] if isinstance(days, date) else sorted(set(days))
