"""Calendar buckets of epoch times, as native Spark column expressions.

A store partitions rows by the calendar interval that holds their time. The shipped
calendar starts a bucket at local midnight on days 1, 11, 21 and 31 of every month
(days a month lacks are skipped), so a bucket lasts ten days, or the rest of the month,
and day 31 is a one-day bucket.

Every expression here is independent of the session time zone: local dates come from
shifting the instant by the zone's offset, never from casting a timestamp.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TZ = "Europe/Moscow"

# The boundary days of the shipped ten-day calendar (cron day-of-month field "1/10").
TEN_DAY_CALENDAR = (1, 11, 21, 31)

LABEL_COLUMNS = ("_year", "_month", "_day", "_time_range")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(epoch_seconds: Column | str) -> Column:
    """Floor an epoch time in seconds (possibly fractional) to whole seconds, as bigint."""
    return F.floor(_col(epoch_seconds)).cast("bigint")


def local_date(epoch_seconds: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """The calendar date in ``tz`` of an epoch time in seconds."""
    secs = whole_seconds(epoch_seconds)
    wall = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(secs), tz))
    return F.date_from_unix_date(F.floor(wall / F.lit(86400)).cast("int"))


def local_midnight(date: Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds of midnight in ``tz`` at the start of ``date``."""
    wall = F.timestamp_seconds(F.unix_date(date).cast("bigint") * F.lit(86400))
    return F.unix_seconds(F.to_utc_timestamp(wall, tz))


def ten_day_bounds(epoch_seconds: Column | str, tz: str = DEFAULT_TZ) -> tuple[Column, Column]:
    """Local dates ``lo`` and ``hi`` of the ten-day bucket holding the time: ``lo <= t < hi``."""
    d = local_date(epoch_seconds, tz)
    month_start = F.trunc(d, "month")
    lo = F.date_add(month_start, (F.floor((F.dayofmonth(d) - 1) / 10) * 10).cast("int"))
    hi = F.least(F.date_add(lo, 10), F.add_months(month_start, 1))
    return lo, hi


def _pair(a: Column, b: Column) -> Column:
    # concat, unlike concat_ws, keeps NULL for a row without a time.
    return F.concat(a.cast("string"), F.lit("-"), b.cast("string"))


def labels_from_bounds(lo: Column, hi: Column, tz: str = DEFAULT_TZ, time_unit: str = "s") -> list[Column]:
    """The four partition labels of a bucket given its local boundary dates."""
    scale = {"s": 1, "ms": 1000}[time_unit]
    lo_epoch = local_midnight(lo, tz) * F.lit(scale)
    hi_epoch = local_midnight(hi, tz) * F.lit(scale)
    return [
        _pair(F.year(lo), F.year(hi)).alias("_year"),
        _pair(F.month(lo), F.month(hi)).alias("_month"),
        _pair(F.dayofmonth(lo), F.dayofmonth(hi)).alias("_day"),
        _pair(lo_epoch, hi_epoch).alias("_time_range"),
    ]


@dataclass(frozen=True)
class Calendar:
    """How a store buckets time: boundary days (a Quartz cron expression), zone, and the unit of its epoch times."""

    cron: str = "0 0 0 1/10 * ?"
    tz: str = DEFAULT_TZ
    time_unit: str = "s"

    def labels(self, epoch_seconds: Column | str) -> list[Column]:
        """The four partition labels of the bucket holding a time."""
        if self.cron == Calendar.cron:
            return bucket_labels(epoch_seconds, self.tz, self.time_unit)
        return labels_from_bounds(*boundary_dates(epoch_seconds, days_from_cron(self.cron), self.tz), self.tz, self.time_unit)

    def time(self, epoch_seconds: Column) -> Column:
        """A time in whole units of the store."""
        return F.floor(epoch_seconds * F.lit({"s": 1, "ms": 1000}[self.time_unit])).cast("bigint")


def bucket_labels(epoch_seconds: Column | str, tz: str = DEFAULT_TZ, time_unit: str = "s") -> list[Column]:
    """``_year``, ``_month``, ``_day`` and ``_time_range`` of the ten-day bucket of a time.

    Years, months and days are unpadded (``12-1``); ``_time_range`` holds both
    boundaries as epoch seconds, or milliseconds with ``time_unit="ms"``.
    """
    lo, hi = ten_day_bounds(epoch_seconds, tz)
    return labels_from_bounds(lo, hi, tz, time_unit)


def with_bucket_labels(df: DataFrame, epoch_seconds: Column | str, tz: str = DEFAULT_TZ,
                       time_unit: str = "s") -> DataFrame:
    """Add (or replace) the four bucket label columns."""
    labels = bucket_labels(epoch_seconds, tz, time_unit)
    keep = [F.col(f"`{c}`") for c in df.columns if c not in LABEL_COLUMNS]
    return df.select(*keep, *labels)


def days_from_cron(cron: str) -> list[int]:
    """Boundary days of a month from the day-of-month field of a Quartz cron expression.

    Accepts ``a/step``, ``a-b``, ``a-b/step``, lists ``a,b`` and ``*``, for example
    ``0 0 0 1/10 * ?`` (days 1, 11, 21, 31) or ``0 0 0 1,16 * ?`` (days 1 and 16).
    """
    fields = cron.split()
    if len(fields) < 6:
        raise ValueError(f"not a Quartz cron expression: {cron!r}")
    if fields[:3] != ["0", "0", "0"]:
        raise ValueError(f"calendar boundaries must fall on midnight: {cron!r}")
    if any(f not in ("*", "?") for f in fields[4:]):
        raise ValueError(f"a day-of-month calendar can't limit months, weekdays or years: {cron!r}")
    days: set[int] = set()
    for part in fields[3].split(","):
        m = re.fullmatch(r"(\*|\d+)(?:-(\d+))?(?:/(\d+))?", part.strip())
        if not m:
            raise ValueError(f"unsupported day-of-month field: {fields[3]!r}")
        start = 1 if m.group(1) == "*" else int(m.group(1))
        end = int(m.group(2)) if m.group(2) else (31 if (m.group(3) or m.group(1) == "*") else start)
        step = int(m.group(3)) if m.group(3) else 1
        days.update(range(start, end + 1, step))
    out = sorted(d for d in days if 1 <= d <= 31)
    if not out:
        raise ValueError(f"no boundary day in {cron!r}")
    return out


def _greatest(cols: list[Column]) -> Column:
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def _least(cols: list[Column]) -> Column:
    return cols[0] if len(cols) == 1 else F.least(*cols)


def calendar_bounds(epoch_seconds: Column | str, days: Sequence[int], tz: str = DEFAULT_TZ) -> tuple[Column, Column]:
    """Epoch seconds of the last boundary at or before the time and the first one after it."""
    lo, hi = boundary_dates(epoch_seconds, days, tz)
    return local_midnight(lo, tz), local_midnight(hi, tz)


def boundary_dates(epoch_seconds: Column | str, days: Sequence[int], tz: str = DEFAULT_TZ) -> tuple[Column, Column]:
    """Local dates of the last boundary at or before the time and the first one after it.

    ``days`` are the boundary days of every month at local midnight; a month without
    such a day skips it. Built from per-day comparisons, so it stays in generated code.
    """
    days = sorted(set(days))
    d = local_date(epoch_seconds, tz)
    if days == list(range(1, 32)):
        return d, F.date_add(d, 1)
    dom = F.dayofmonth(d)
    month_start = F.trunc(d, "month")

    def month_len(ms: Column) -> Column:
        return F.dayofmonth(F.last_day(ms))

    # Latest boundary in this month at or before today, else in an earlier month.
    lo_candidates = [F.date_add(month_start, _greatest([F.when(F.lit(b) <= dom, F.lit(b)) for b in days]) - 1)]
    # Earliest boundary in this month after today, else in a later month.
    hi_candidates = [F.date_add(month_start, _least(
        [F.when((F.lit(b) > dom) & (F.lit(b) <= month_len(month_start)), F.lit(b)) for b in days]) - 1)]
    # A day-of-month set that exists in some month recurs within three months.
    for k in (1, 2, 3):
        prev = F.add_months(month_start, -k)
        nxt = F.add_months(month_start, k)
        lo_candidates.append(F.date_add(prev, _greatest([F.when(F.lit(b) <= month_len(prev), F.lit(b)) for b in days]) - 1))
        hi_candidates.append(F.date_add(nxt, _least([F.when(F.lit(b) <= month_len(nxt), F.lit(b)) for b in days]) - 1))
    return F.coalesce(*lo_candidates), F.coalesce(*hi_candidates)
