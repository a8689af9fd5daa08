"""Column expressions for headways, time bands, peak periods and dates.

"Wait" in this package is the headway itself, the gap between vehicles, not
a passenger's expected wait.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headwise.schema import EVENING, MIDDAY, MORNING, PEAK_AM, PEAK_PM, WEEKDAYS

SECOND = "stop_departure_sec"


def null_nan(c: Column) -> Column:
    """The value, with NaN turned into NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def effective_headway(branch: str = "headway_branch_seconds",
                      trunk: str = "headway_trunk_seconds") -> Column:
    """Branch headway, else trunk headway; NaN counts as missing.

    Zero (bunching) and negative (clock skew) gaps are values and are kept.
    """
    return F.coalesce(null_nan(F.col(branch)), null_nan(F.col(trunk)))


def _in_range(s: Column, bounds: tuple[int, int]) -> Column:
    return (s >= bounds[0]) & (s < bounds[1])


def band_predicate(band: str, second: str = SECOND) -> Column | None:
    """Predicate of one time-of-day band, or None for an unknown band.

    Seconds are never reduced modulo a day, so 86400 and later is night.
    A NULL second is in no band.
    """
    s = F.col(second)
    if band == "morning":
        return _in_range(s, MORNING)
    if band == "midday":
        return _in_range(s, MIDDAY)
    if band == "evening":
        return _in_range(s, EVENING)
    if band == "night":
        return (s >= EVENING[1]) | (s < MORNING[0])
    return None


def time_band(second: str = SECOND) -> Column:
    """Name of the row's time-of-day band; NULL when the second is NULL."""
    s = F.col(second)
    return (F.when(_in_range(s, MORNING), "morning")
            .when(_in_range(s, MIDDAY), "midday")
            .when(_in_range(s, EVENING), "evening")
            .when(s.isNotNull(), "night"))


def is_peak(second: str = SECOND) -> Column:
    """Peak: 25200..32400 or 57600..68400, both ends included; never NULL."""
    s = F.col(second)
    return F.coalesce(s.between(*PEAK_AM) | s.between(*PEAK_PM), F.lit(False))


def is_offpeak(second: str = SECOND) -> Column:
    """Off-peak: before 25200 or after 68400; never NULL.

    Between 32401 and 57599 a departure is neither peak nor off-peak.
    """
    s = F.col(second)
    return F.coalesce(~s.between(PEAK_AM[0], PEAK_PM[1]), F.lit(False))


def weekday_name(date: str = "service_date") -> Column:
    """Full English weekday name of the operating day, such as Monday."""
    return F.element_at(F.array(*[F.lit(name) for name in WEEKDAYS]), F.weekday(F.col(date)) + 1)


def departure_epoch_seconds(date: str = "service_date",
                            second: str = SECOND) -> Column:
    """Departure instant in epoch seconds: the operating day at 00:00 UTC
    plus the departure second, independent of the session time zone."""
    return F.unix_date(F.col(date)).cast("long") * 86400 + F.col(second)


def departure_instant(date: str = "service_date", second: str = SECOND) -> Column:
    """Departure instant as a timestamp; after-midnight trips fall on the
    next calendar day."""
    return F.timestamp_seconds(departure_epoch_seconds(date, second))


def utc_date(ts: str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))
