"""Ten-day calendar buckets and configurable calendars."""

import pytest
from pyspark.sql import functions as F

from fieldflow.functions.buckets import bucket_labels, calendar_bounds, days_from_cron

# Epoch seconds and the expected Europe/Moscow ten-day labels (year, month, day, range).
VECTORS = [
    (1608017702.553158, "2020-2020", "12-12", "11-21", "1607634000-1608498000"),
    (1605593222.887706, "2020-2020", "11-11", "11-21", "1605042000-1605906000"),
    (1607634000.0, "2020-2020", "12-12", "11-21", "1607634000-1608498000"),
    (1607633999.5, "2020-2020", "12-12", "1-11", "1606770000-1607634000"),
    (1608886800.0, "2020-2020", "12-12", "21-31", "1608498000-1609362000"),
    (1609405200.0, "2020-2021", "12-1", "31-1", "1609362000-1609448400"),
    (1606726800.0, "2020-2020", "11-12", "21-1", "1605906000-1606770000"),
    (1709197200.0, "2024-2024", "2-3", "21-1", "1708462800-1709240400"),
    (1269763200.0, "2010-2010", "3-3", "21-31", "1269118800-1269979200"),
    (1577800000.0, "2019-2020", "12-1", "31-1", "1577739600-1577826000"),
]


@pytest.mark.parametrize("session_tz", ["UTC", "America/New_York"])
def test_labels_match_vectors_in_any_session_zone(spark, session_tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        df = spark.createDataFrame([(v[0],) for v in VECTORS], "ts double")
        got = {r[0]: tuple(r[1:]) for r in df.select("ts", *bucket_labels("ts")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for ts, *labels in VECTORS:
        assert got[ts] == tuple(labels), ts


def test_null_time_gives_null_labels(spark):
    df = spark.createDataFrame([(None,)], "ts double")
    assert df.select(*bucket_labels("ts")).first() == (None, None, None, None)


def test_millisecond_labels(spark):
    df = spark.createDataFrame([(1608017702.5,)], "ts double")
    assert df.select(*bucket_labels("ts", time_unit="ms")).first()[3] == "1607634000000-1608498000000"


def test_days_from_cron():
    assert days_from_cron("0 0 0 1/10 * ?") == [1, 11, 21, 31]
    assert days_from_cron("0 0 0 1,16 * ?") == [1, 16]
    assert days_from_cron("0 0 0 5-20/5 * ?") == [5, 10, 15, 20]
    with pytest.raises(ValueError):
        days_from_cron("0 30 0 1 * ?")
    with pytest.raises(ValueError):
        days_from_cron("0 0 0 1 6 ?")


def test_ten_day_calendar_equals_labels_over_years(spark):
    # Every 7 hours and 13 minutes across several years, daylight-saving years included.
    df = spark.range(0, 20000).select((F.lit(946684800) + F.col("id") * 26000).alias("t"))
    lo, hi = calendar_bounds("t", [1, 11, 21, 31])
    labels = bucket_labels("t")
    bad = (df.select("t", lo.alias("lo"), hi.alias("hi"), labels[3].alias("r"))
           .where((F.concat_ws("-", "lo", "hi") != F.col("r")) | ~((F.col("lo") <= F.col("t")) & (F.col("t") < F.col("hi")))))
    assert bad.count() == 0


def test_calendar_skips_missing_days(spark):
    # Boundaries on day 31 only: from 2021-03-15 the previous boundary is 2021-01-31.
    df = spark.createDataFrame([(1615766400,)], "t long")
    lo, hi = calendar_bounds("t", [31])
    row = df.select(lo, hi).first()
    assert row[0] == 1612040400  # 2021-01-31 00:00 Moscow
    assert row[1] == 1617138000  # 2021-03-31 00:00 Moscow
