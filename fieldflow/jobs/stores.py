"""Jobs over the well and collector stores (tables shaped as a store scan returns them)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.buckets import TEN_DAY_CALENDAR, bucket_labels, calendar_bounds, days_from_cron
from fieldflow.functions.schedules import with_schedule_bounds
from fieldflow.jobs import table
from fieldflow.operators.observations import align_types, collapse_max
from fieldflow.operators.predicates import address_filter, selector_filter, time_window
from fieldflow.plans import wells as W
from fieldflow.plans.read_store import Term, TypeStore, read_raw, read_store

# Address columns of each store, in directory-level order.
WELL_KEYS = ("_time_range", "_year", "_month", "_day", "_department_num", "_deposit", "_pad_num", "_object",
             "_sourcename", "_well_num", "_storage")
COLLECTOR_KEYS = ("_time_range", "_year", "_month", "_day", "_department_num", "_deposit", "_pad_num", "_object",
                  "_sourcename")


def well_store(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "well_store")


def collector_store(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "collector_store")


def water_cut_monthly(spark: SparkSession, tables: str) -> DataFrame:
    return W.water_cut_monthly(well_store(spark, tables))


def top_wells_by_liquid(spark: SparkSession, tables: str) -> DataFrame:
    return W.top_wells_by_liquid(well_store(spark, tables))


def deposit_object_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return W.deposit_object_inventory(well_store(spark, tables), collector_store(spark, tables))


def pad_hourly_liquid_total(spark: SparkSession, tables: str) -> DataFrame:
    return W.pad_hourly_liquid_total(well_store(spark, tables))


def collector_pressure_daily(spark: SparkSession, tables: str) -> DataFrame:
    return W.collector_pressure_daily(collector_store(spark, tables))


def well_collector_pressure_drop(spark: SparkSession, tables: str) -> DataFrame:
    return W.well_collector_pressure_drop(well_store(spark, tables), collector_store(spark, tables))


def status_daily_uptime(spark: SparkSession, tables: str) -> DataFrame:
    return W.status_daily_uptime(well_store(spark, tables))


def source_merge_hourly(spark: SparkSession, tables: str) -> DataFrame:
    return W.source_merge_hourly(well_store(spark, tables))


def pressure_outliers(spark: SparkSession, tables: str) -> DataFrame:
    return W.pressure_outliers(well_store(spark, tables))


def approx_pressure_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return W.approx_pressure_quantiles(well_store(spark, tables))


def hourly_well_peaks(spark: SparkSession, tables: str) -> DataFrame:
    return W.hourly_well_peaks(well_store(spark, tables))


def well_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    return W.well_daily_summary(well_store(spark, tables))


def well_latest_state(spark: SparkSession, tables: str) -> DataFrame:
    return W.well_latest_state(well_store(spark, tables))


def well_status_intervals(spark: SparkSession, tables: str) -> DataFrame:
    return W.well_status_intervals(well_store(spark, tables))


def sensor_fault_counts(spark: SparkSession, tables: str) -> DataFrame:
    return W.sensor_fault_counts(well_store(spark, tables))


def late_arrival_summary(spark: SparkSession, tables: str) -> DataFrame:
    return W.late_arrival_summary(well_store(spark, tables), collector_store(spark, tables))


def duplicate_stored_rows(spark: SparkSession, tables: str) -> DataFrame:
    return W.duplicate_stored_rows(well_store(spark, tables), collector_store(spark, tables))


def collapse_ratio(spark: SparkSession, tables: str) -> DataFrame:
    return W.collapse_ratio(well_store(spark, tables), collector_store(spark, tables))


def well_reading_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return W.well_reading_gaps(well_store(spark, tables))


def well_daily_volume(spark: SparkSession, tables: str) -> DataFrame:
    return W.well_daily_volume(well_store(spark, tables))


def well_interference(spark: SparkSession, tables: str) -> DataFrame:
    return W.well_interference(well_store(spark, tables))


def hourly_resample_ffill(spark: SparkSession, tables: str) -> DataFrame:
    return W.hourly_resample_ffill(well_store(spark, tables))


# Store reads -----------------------------------------------------------------------------

def read_store_having(spark: SparkSession, tables: str) -> DataFrame:
    """Abnormal well states on pad 17а: status other than 1 with inlet pressure above 50."""
    stores = {"well": TypeStore(well_store(spark, tables), WELL_KEYS)}
    out = read_store(stores, address="*_pad_num=17а", metrics="adkuWellStatus,adkuWellInputP",
                     having="adkuWellStatus <> 1 AND adkuWellInputP > 50")
    return out.select(*WELL_KEYS, "_time", "adkuWellStatus", "adkuWellInputP")


def read_store_all_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Every collector metric on pad 17а, partial rows collapsed."""
    stores = {"collector": TypeStore(collector_store(spark, tables), COLLECTOR_KEYS)}
    return read_store(stores, address="*_pad_num=17а", metrics="*")


def read_raw_query(spark: SparkSession, tables: str) -> DataFrame:
    """Stored well rows by contains, comparison, value-list and time terms, uncollapsed."""
    terms = [Term("_object", "contains", "скважина_1"), Term("adkuWellInputP", ">=", 40.0),
             Term("adkuWellStatus", "in", [2.0, 3.0]), Term("_sourcename", "!=", "oilwellop")]
    return read_raw(well_store(spark, tables), terms, tws=1575147600000, keys=WELL_KEYS)


def read_raw_exclusion_list(spark: SparkSession, tables: str) -> DataFrame:
    """Well rows of one deposit outside an excluded status list and object text, counted."""
    terms = [Term("adkuWellStatus", "not in", [1.0, 0.0]), Term("_object", "not contains", "скважина_4"),
             Term("_deposit", "=", "Тихоозёрное")]
    rows = read_raw(well_store(spark, tables), terms, metrics="*", keys=WELL_KEYS)
    return rows.groupBy("_pad_num", "_object", "adkuWellStatus").agg(F.count(F.lit(1)).alias("rows"))


def partition_selector_read(spark: SparkSession, tables: str) -> DataFrame:
    """Rows under department 4, pads 17а or 07, any deposit, counted per object."""
    rows = well_store(spark, tables).where(selector_filter("/_department_num=4/_deposit=*/_pad_num=17а,07/**"))
    return rows.groupBy("_deposit", "_pad_num", "_object").agg(F.count(F.lit(1)).alias("rows"))


def address_substring_read(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose partition path contains both address fragments, counted per pad and object."""
    rows = well_store(spark, tables).where(address_filter("*_pad_num=1*скважина_4", WELL_KEYS))
    return rows.groupBy("_pad_num", "_object").agg(F.count(F.lit(1)).alias("rows"))


PAD_LEVEL = ["_department_num", "_deposit", "_pad_num"]


def pad_type_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Collector pressure beside the pad's peak well inlet pressure per minute, one week."""
    window = time_window(1575147600000, 1575752400000 - 1)
    w = collapse_max(well_store(spark, tables).where(window), PAD_LEVEL, ["adkuWellInputP"])
    c = collapse_max(collector_store(spark, tables).where(window), PAD_LEVEL, ["adkuVrbPcollector"])
    out = align_types([w.withColumnRenamed("adkuWellInputP", "well_input_p"),
                       c.withColumnRenamed("adkuVrbPcollector", "collector_p")], [*PAD_LEVEL, "_time"])
    return out.select(*PAD_LEVEL, "_time", "well_input_p", "collector_p")


# Calendar buckets -------------------------------------------------------------------------

def observation_seconds(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct observation times of both stores in whole epoch seconds."""
    t = lambda df: df.select(F.floor(F.col("_time") / 1000).cast("bigint").alias("t"))
    return t(well_store(spark, tables)).unionByName(t(collector_store(spark, tables))).distinct()


def time_bucket_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The four ten-day bucket labels of every distinct observation second."""
    return observation_seconds(spark, tables).select("t", *bucket_labels("t"))


# Calendars by name: the shipped ten-day schedule and a half-month one.
CALENDARS = {"days_1_11_21_31": "0 0 0 1/10 * ?", "days_1_16": "0 0 0 1,16 * ?"}


def calendar_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Bucket bounds of every distinct observation second on each configured calendar."""
    secs = observation_seconds(spark, tables)
    frames = []
    for name, cron in CALENDARS.items():
        days = days_from_cron(cron)
        lo, hi = calendar_bounds("t", days)
        frames.append(secs.select(F.lit(name).alias("calendar"), "t", lo.alias("lo"), hi.alias("hi")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


assert tuple(days_from_cron(CALENDARS["days_1_11_21_31"])) == TEN_DAY_CALENDAR


# Weekday hours of the shipped job schedule, quarters, and shifts.
SCHEDULES = ("0 23 * ? * 1-5 *", "0 0 0 1 1/3 ?", "0 0 8,20 * * ?")


def schedule_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """The firings around every distinct observation second, for each of the schedules."""
    seconds = observation_seconds(spark, tables)
    frames = [with_schedule_bounds(seconds, "t", s).select(F.lit(s).alias("schedule"), "t", "lo", "hi") for s in SCHEDULES]
    return reduce(DataFrame.unionByName, frames)


def pad_store_stacked(spark: SparkSession, tables: str) -> DataFrame:
    """Wells and collectors of pad 17а read together: each type collapsed on its own
    address, metrics prefixed with the type, rows stacked by column name."""
    stores = {"well": TypeStore(well_store(spark, tables), WELL_KEYS),
              "collector": TypeStore(collector_store(spark, tables), COLLECTOR_KEYS)}
    out = read_store(stores, address="*_pad_num=17а", metrics="adkuWellInputP,adkuVrbPcollector", sep="_")
    return out.select(*WELL_KEYS, "_time", "collector_adkuVrbPcollector", "well_adkuWellInputP")


def well_downtime_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Each well's shutdowns with the liquid production lost."""
    return W.well_downtime_losses(well_store(spark, tables))
