"""Buckets of full cron schedules."""

import pytest

from fieldflow.functions.schedules import Schedule, with_schedule_bounds


def test_known_firings(spark):
    # Friday 2019-12-06 12:00 in Moscow, a firing itself, the second before it, and no time.
    df = spark.createDataFrame([(1575622800,), (1575577380,), (1575577379,), (None,)], "t long")
    rows = with_schedule_bounds(df, "t", "0 23 * ? * 1-5 *").collect()
    assert {r["t"]: (r["lo"], r["hi"]) for r in rows} == {
        1575622800: (1575577380, 1575753780), 1575577380: (1575577380, 1575753780), 1575577379: (1575573780, 1575577380),
        None: (None, None)}


def test_every_field_limits(spark):
    # 29 February, 06:30:10 and 06:30:40, in 2020 and 2024 only; 1582947010 is 2020-02-29 06:30:10 in Moscow.
    df = spark.createDataFrame([(1582947010 + k,) for k in (-1, 0, 29, 30)], "t long")
    rows = with_schedule_bounds(df, "t", "10/30 30 6 29 2 ? 2020,2024").collect()
    first, second, later = 1582947010, 1582947040, 1709177410
    assert [(r["lo"], r["hi"]) for r in sorted(rows)] == [(None, first), (first, second), (first, second), (second, later)]


@pytest.mark.parametrize("text", ["0 0 0 * *", "0 60 0 * * ?", "0 0 0 L * ?", "0 0 0 ? * MON", "0 0 0 5-2 * ?", "? 0 0 * * ?", "0 0 0 1/0 * ?"])
def test_unsupported_schedules_are_refused(text):
    with pytest.raises(ValueError):
        Schedule.parse(text)
