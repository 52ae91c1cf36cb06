"""Zone-less time handling.

Source times are wall-clock UTC values without a zone (``timestamp_ntz``).
Literals are therefore built from text cast to ``timestamp_ntz``; a Python
``datetime`` passed through ``lit`` would be read in the session time zone
and shift the comparison.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def as_utc_naive(value: str | datetime | date) -> datetime:
    """Parse a run time given as text or datetime; aware values are moved to UTC."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", TS_FORMAT, "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a time: {value!r}")


def ts_text(value: str | datetime | date) -> str:
    """Canonical text of a time, with microseconds only when present."""
    moment = as_utc_naive(value)
    if moment.microsecond:
        return moment.strftime("%Y-%m-%d %H:%M:%S.%f")
    return moment.strftime(TS_FORMAT)


def date_text(value: str | datetime | date) -> str:
    return as_utc_naive(value).strftime("%Y-%m-%d")


def whole_seconds(value: str | datetime | date) -> datetime:
    return as_utc_naive(value).replace(microsecond=0)


def ntz(value: str | datetime | date | None) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on the session time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(ts_text(value)).cast("timestamp_ntz")


def local_bound(moment: str | datetime | date, zone: str) -> tuple[datetime, bool]:
    """The last local time that counts as at or before a UTC time, and whether it is itself included.

    Where clocks are set back, an hour of local times comes twice and can't be told apart.  These rows count as
    written in the second pass: none is overtaken by a run between the passes, so none is missed, and
    each local time lies on one side of every bound, so none is read twice.
    """
    from zoneinfo import ZoneInfo

    place = ZoneInfo(zone)
    at = as_utc_naive(moment).replace(tzinfo=timezone.utc)
    local = at.astimezone(place)
    ahead = local.utcoffset() - local.replace(fold=1).utcoffset()
    if local.fold or not ahead:
        return local.replace(tzinfo=None, fold=0), True
    # In the first pass: find when the clocks are set back, to the second.
    low, high = 0, int(ahead.total_seconds())
    while low < high:
        middle = (low + high) // 2
        if (at + timedelta(seconds=middle)).astimezone(place).utcoffset() == local.utcoffset():
            low = middle + 1
        else:
            high = middle
    return (at + timedelta(seconds=low)).astimezone(place).replace(tzinfo=None, fold=0, microsecond=0), False


def at_or_before(column: Column, moment: str | datetime | date, zone: str | None = None) -> Column:
    """Whether a stored time, in UTC or local to ``zone``, is at or before a UTC time."""
    if zone is None:
        return column <= ntz(moment)
    bound, included = local_bound(moment, zone)
    return column <= ntz(bound) if included else column < ntz(bound)


def after(column: Column, moment: str | datetime | date, zone: str | None = None) -> Column:
    """Whether a stored time, in UTC or local to ``zone``, is after a UTC time."""
    if zone is None:
        return column > ntz(moment)
    bound, included = local_bound(moment, zone)
    return column > ntz(bound) if included else column >= ntz(bound)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, computed without any time zone."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = micros_between(start, end)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def epoch_micros(moment: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less time."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), moment)
