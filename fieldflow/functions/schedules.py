"""Bucket times by full cron schedules, which may limit every field down to the second.

A schedule fires on certain days and, on those, at certain times of day. The days come
from a calendar table with one row per day, so it is small whatever the data's size; the
times of day are found with lookups of at most 60 entries per field.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.functions.buckets import DEFAULT_TZ, whole_seconds

YEARS = (1970, 2099)
"""First and last year that schedules know."""

# Each field's name and its least and greatest value; weekday 1 is Sunday.
FIELDS = (("second", 0, 59), ("minute", 0, 59), ("hour", 0, 23), ("day of month", 1, 31), ("month", 1, 12), ("weekday", 1, 7),
          ("year", *YEARS))


def _values(text: str, name: str, low: int, high: int) -> tuple[int, ...]:
    """The values a field allows: ``*``, ``?``, ``a``, ``a-b``, either with ``/step``, and lists of these."""
    if text == "?" and name in ("day of month", "weekday"):
        return tuple(range(low, high + 1))
    found: set[int] = set()
    for part in text.split(","):
        m = re.fullmatch(r"(?:\*|(\d+)(?:-(\d+))?)(?:/(\d+))?", part)
        if not m:
            raise ValueError(f"{name} {text!r} is not supported")
        start = int(m[1] or low)
        end = int(m[2]) if m[2] else start if m[1] and not m[3] else high
        step = int(m[3] or 1)
        if not (low <= start <= end <= high and step):
            raise ValueError(f"{name} {text!r} is not within {low} to {high}")
        found.update(range(start, end + 1, step))
    return tuple(sorted(found))


@dataclass(frozen=True)
class Schedule:
    """The allowed values of each field, in order."""

    seconds: tuple[int, ...]
    minutes: tuple[int, ...]
    hours: tuple[int, ...]
    days: tuple[int, ...]
    months: tuple[int, ...]
    weekdays: tuple[int, ...]
    years: tuple[int, ...]

    @classmethod
    def parse(cls, text: str) -> "Schedule":
        """Read ``second minute hour day-of-month month weekday [year]``; anything unsupported is an error."""
        fields = text.split()
        if len(fields) not in (6, 7):
            raise ValueError(f"a schedule has six or seven fields: {text!r}")
        return cls(*[_values(value, *field) for value, field in zip([*fields, "*"], FIELDS)])


def firing_days(schedule: Schedule) -> pa.Table:
    """Per day since 1970-01-01: whether the schedule fires, and the nearest firing days before and after it."""
    dates = np.arange(f"{YEARS[0]}-01-01", f"{YEARS[1] + 1}-01-01", dtype="datetime64[D]")
    months, day = dates.astype("datetime64[M]"), dates.astype(int)
    fires = (np.isin((dates - months).astype(int) + 1, schedule.days) & np.isin(months.astype(int) % 12 + 1, schedule.months)
             & np.isin((day + 4) % 7 + 1, schedule.weekdays)
             & np.isin(dates.astype("datetime64[Y]").astype(int) + 1970, schedule.years))
    none_before, none_after = day[0] - 1, day[-1] + 1
    before = np.maximum.accumulate(np.concatenate([[none_before], np.where(fires, day, none_before)]))[:-1]
    after = np.minimum.accumulate(np.concatenate([np.where(fires, day, none_after), [none_after]])[::-1])[::-1][1:]
    return pa.table({"_day": day, "_fires": fires, "_before": pa.array(before, mask=before == none_before),
                     "_after": pa.array(after, mask=after == none_after)})


def _at_or_before(values: tuple[int, ...], size: int, at: Column) -> Column:
    return F.get(F.array(*[F.lit(max((v for v in values if v <= x), default=None)).cast("int") for x in range(size)]), at)


def _at_or_after(values: tuple[int, ...], size: int, at: Column) -> Column:
    return F.get(F.array(*[F.lit(min((v for v in values if v >= x), default=None)).cast("int") for x in range(size)]), at)


def _neighbours(s: Schedule, time: Column) -> tuple[Column, Column]:
    """Seconds of the day of the last firing at or before ``time`` and of the first one after it."""
    hour, minute, second = [c.cast("int") for c in (F.floor(time / 3600), F.floor(time / 60) % 60, time % 60)]
    in_hour = hour.isin(*s.hours)
    in_minute = in_hour & minute.isin(*s.minutes)
    at = lambda h, m, sec: h * 3600 + m * 60 + sec
    last = F.coalesce(F.when(in_minute, at(hour, minute, _at_or_before(s.seconds, 60, second))),
                      F.when(in_hour, at(hour, _at_or_before(s.minutes, 60, minute - 1), F.lit(s.seconds[-1]))),
                      at(_at_or_before(s.hours, 24, hour - 1), F.lit(s.minutes[-1]), F.lit(s.seconds[-1])))
    first = F.coalesce(F.when(in_minute, at(hour, minute, _at_or_after(s.seconds, 60, second + 1))),
                       F.when(in_hour, at(hour, _at_or_after(s.minutes, 60, minute + 1), F.lit(s.seconds[0]))),
                       at(_at_or_after(s.hours, 24, hour + 1), F.lit(s.minutes[0]), F.lit(s.seconds[0])))
    return last, first


def with_schedule_bounds(df: DataFrame, epoch_seconds: str, schedule: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Add ``lo`` and ``hi``: the schedule's last firing at or before a time and its first one after it.

    Both are epoch seconds; the schedule is in the local time of ``tz``. A bound is null
    where the schedule has no such firing within ``YEARS``, and for a null time.
    """
    s = Schedule.parse(schedule)
    wall = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(whole_seconds(epoch_seconds)), tz))
    calendar = F.broadcast(df.sparkSession.createDataFrame(firing_days(s)))  # one row per day of YEARS
    dated = df.withColumn("_wall", wall).withColumn("_day", F.floor(F.col("_wall") / 86400)).join(calendar, "_day", "left")
    last, first = _neighbours(s, F.col("_wall") - F.col("_day") * 86400)
    end_of_day = s.hours[-1] * 3600 + s.minutes[-1] * 60 + s.seconds[-1]
    start_of_day = s.hours[0] * 3600 + s.minutes[0] * 60 + s.seconds[0]
    epoch = lambda local: F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(local), tz))
    lo = F.coalesce(F.when(F.col("_fires"), F.col("_day") * 86400 + last), F.col("_before") * 86400 + end_of_day)
    hi = F.coalesce(F.when(F.col("_fires"), F.col("_day") * 86400 + first), F.col("_after") * 86400 + start_of_day)
    return dated.select(*[df[c] for c in df.columns], epoch(lo).alias("lo"), epoch(hi).alias("hi"))
