"""Analytics over the well and collector stores.

Most reports start from *readings*: an object's value of each metric at an instant
is the maximum non-NULL value over all its stored rows there (any source, storage,
repeat or late re-send). That is one ``groupBy`` that combines map-side; everything
after it works on far fewer rows.

Sensor fault codes (-9999.0) and NaN are kept as values unless a report says
otherwise; ``clean`` turns them into NULL where a report must ignore them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.functions.buckets import DEFAULT_TZ, local_date, local_midnight
from fieldflow.operators.observations import readings
from fieldflow.operators.sequences import last_known, runs, spans, with_previous

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
FAULT_CODE = -9999.0
DAY_LABELS = ("_year", "_month", "_day")

# The seven sensor metrics of a well.
WELL_SENSOR_METRICS = (
    "adkuWellInputP", "adkuWellZatrubP", "adkuWellBufferP", "adkuWellStatus",
    "adkuWellLiquidDebit", "adkuWellInputT", "adkuWellUstT",
)


def clean(c: str | Column) -> Column:
    """The value, or NULL when it is a fault code or NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col) & (col != F.lit(FAULT_CODE)), col)


def hour_of(time_col: str = "_time") -> Column:
    return (F.floor(F.col(time_col) / F.lit(HOUR_MS)) * F.lit(HOUR_MS)).cast("bigint")


def water_cut_monthly(wells: DataFrame) -> DataFrame:
    """Monthly mean operator water cut per well, each instant counted once."""
    r = readings(wells.where(F.col("_sourcename") == "oilwellop"), ["oilWellopVolumeWater"],
                 carry=["_year", "_month"])
    return (r.where(F.col("oilWellopVolumeWater").isNotNull())
            .groupBy("_object", F.concat("_year", F.lit("-"), "_month").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("oilWellopVolumeWater").alias("avg_water_cut")))


def top_wells_by_liquid(wells: DataFrame, n: int = 5) -> DataFrame:
    """Per deposit, the ``n`` wells with the highest mean liquid rate (ties by name)."""
    r = readings(wells, ["adkuWellLiquidDebit"], carry=["_deposit"])
    per_well = (r.where(F.col("adkuWellLiquidDebit").isNotNull())
                .groupBy("_deposit", "_object").agg(F.avg("adkuWellLiquidDebit").alias("avg_liquid")))
    # One row per well: the ranking window is bounded by the number of wells in a deposit.
    w = Window.partitionBy("_deposit").orderBy(F.desc("avg_liquid"), F.asc("_object"))
    return (per_well.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("_deposit", "rank", "_object", "avg_liquid"))


def deposit_object_inventory(wells: DataFrame, collectors: DataFrame) -> DataFrame:
    """Per deposit: distinct pads, wells and collectors reporting, and the time span."""
    both = (wells.select("_deposit", "_pad_num", "_object", "_time", F.lit("well").alias("_store"))
            .unionByName(collectors.select("_deposit", "_pad_num", "_object", "_time",
                                           F.lit("collector").alias("_store"))))
    return both.groupBy("_deposit").agg(
        F.count_distinct("_pad_num").alias("pads"),
        F.count_distinct(F.when(F.col("_store") == "well", F.col("_object"))).alias("wells"),
        F.count_distinct(F.when(F.col("_store") == "collector", F.col("_object"))).alias("collectors"),
        F.min("_time").alias("first_time"), F.max("_time").alias("last_time"))


def pad_hourly_liquid_total(wells: DataFrame) -> DataFrame:
    """Hourly pad liquid rate: the sum over wells of each well's hourly peak."""
    peaks = (wells.groupBy("_deposit", "_pad_num", "_object", hour_of().alias("hour"))
             .agg(F.max("adkuWellLiquidDebit").alias("well_peak")))
    return (peaks.where(F.col("well_peak").isNotNull())
            .groupBy("_deposit", "_pad_num", "hour")
            .agg(F.sum("well_peak").alias("total_liquid"), F.count(F.lit(1)).alias("wells")))


def collector_pressure_daily(collectors: DataFrame) -> DataFrame:
    """Daily readings, minimum, maximum and mean pressure per collector."""
    r = readings(collectors, ["adkuVrbPcollector"], carry=list(DAY_LABELS))
    return (r.where(F.col("adkuVrbPcollector").isNotNull())
            .groupBy("_object", *DAY_LABELS)
            .agg(F.count(F.lit(1)).alias("readings"), F.min("adkuVrbPcollector").alias("min_p"),
                 F.max("adkuVrbPcollector").alias("max_p"), F.avg("adkuVrbPcollector").alias("avg_p")))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the key columns come from ``left``."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    condition = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, condition, how).drop(*[f"_right_{k}" for k in keys])


PAD_KEYS = ("_deposit", "_pad_num", "_time")


def well_collector_pressure_drop(wells: DataFrame, collectors: DataFrame) -> DataFrame:
    """Collector pressure minus the pad's peak well inlet pressure where both report."""
    w = (wells.groupBy(*PAD_KEYS).agg(F.max(clean("adkuWellInputP")).alias("well_input_p"))
         .where(F.col("well_input_p").isNotNull()))
    c = (collectors.groupBy(*PAD_KEYS).agg(F.max("adkuVrbPcollector").alias("collector_p"))
         .where(F.col("collector_p").isNotNull()))
    return (null_safe_join(c, w, PAD_KEYS)
            .select(*PAD_KEYS, "collector_p", "well_input_p",
                    (F.col("collector_p") - F.col("well_input_p")).alias("drop")))


def status_daily_uptime(wells: DataFrame, running_status: float = 1.0) -> DataFrame:
    """Per well and day: status readings, readings with the running status, and their share."""
    r = readings(wells, ["adkuWellStatus"], carry=list(DAY_LABELS))
    return (r.where(F.col("adkuWellStatus").isNotNull())
            .groupBy("_object", *DAY_LABELS)
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("adkuWellStatus") == running_status, 1)).alias("running"))
            .withColumn("uptime", (F.col("running") / F.col("readings")).cast("double")))


def source_merge_hourly(wells: DataFrame) -> DataFrame:
    """Sensor and operator liquid rates side by side per well and hour."""
    src = F.col("_sourcename")
    return (wells.groupBy("_object", hour_of().alias("hour"))
            .agg(F.max(F.when(src == "adku", F.col("adkuWellLiquidDebit"))).alias("sensor_liquid"),
                 F.max(F.when(src == "oilwellop", F.col("oilWellopAverageLiquidDebit"))).alias("operator_liquid"))
            .where(F.col("sensor_liquid").isNotNull() | F.col("operator_liquid").isNotNull()))


def pressure_outliers(wells: DataFrame, k: float = 3.0) -> DataFrame:
    """Inlet pressure readings more than ``k`` population standard deviations from the well's mean."""
    r = readings(wells, ["adkuWellInputP"]).select("_object", "_time", clean("adkuWellInputP").alias("v"))
    r = r.where(F.col("v").isNotNull())
    stats = r.groupBy("_object").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))
    # The statistics table has one row per well; AQE broadcasts it when it is small and
    # splits a hot well's partition otherwise.
    z = (F.col("v") - F.col("mean")) / F.col("std")
    return (null_safe_join(r, stats, ["_object"])
            .where((F.col("std") > 0) & (F.abs(F.col("v") - F.col("mean")) > k * F.col("std")))
            .select("_object", "_time", F.col("v").alias("input_p"), z.alias("z")))


def approx_pressure_quantiles(wells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile of stored inlet pressures per well."""
    v = clean("adkuWellInputP")
    q = F.percentile_approx(v, [0.5, 0.95], accuracy)
    return (wells.where(v.isNotNull())
            .groupBy("_object", *DAY_LABELS)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("_object", *DAY_LABELS, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def hourly_well_peaks(wells: DataFrame, min_input_p: float | None = 55.0) -> DataFrame:
    """Peak inlet pressure and liquid rate per well and hour (optionally above a threshold)."""
    out = wells.groupBy("_deposit", "_pad_num", "_object", hour_of().alias("hour")).agg(
        F.max("adkuWellInputP").alias("max_input_p"), F.max("adkuWellLiquidDebit").alias("max_liquid"))
    if min_input_p is not None:
        out = out.where(F.col("max_input_p") > min_input_p)
    return out


def well_daily_summary(wells: DataFrame) -> DataFrame:
    """Per well and day: readings with a liquid rate, and their least, greatest and mean rate."""
    r = readings(wells, ["adkuWellLiquidDebit"], carry=list(DAY_LABELS))
    return (r.where(F.col("adkuWellLiquidDebit").isNotNull())
            .groupBy("_object", *DAY_LABELS)
            .agg(F.count(F.lit(1)).alias("readings"), F.min("adkuWellLiquidDebit").alias("min_liquid"),
                 F.max("adkuWellLiquidDebit").alias("max_liquid"), F.avg("adkuWellLiquidDebit").alias("avg_liquid")))


def well_latest_state(wells: DataFrame) -> DataFrame:
    """The status of each well's latest reading that has one, with that reading's inlet pressure."""
    r = readings(wells, ["adkuWellStatus", "adkuWellInputP"]).where(F.col("adkuWellStatus").isNotNull())
    # max_by combines map-side: no window over a well's whole history.
    latest = F.max_by(F.struct("adkuWellStatus", "adkuWellInputP"), "_time")
    return (r.groupBy("_object").agg(F.max("_time").alias("last_time"), latest.alias("_s"))
            .select("_object", "last_time", F.col("_s.adkuWellStatus").alias("status"),
                    F.col("_s.adkuWellInputP").alias("input_p")))


def well_status_intervals(wells: DataFrame) -> DataFrame:
    """Maximal runs of unchanged status per well, from its status readings in time order."""
    r = readings(wells, ["adkuWellStatus"]).where(F.col("adkuWellStatus").isNotNull())
    out = runs(r, ["_object"], "_time", "adkuWellStatus")
    return out.select("_object", F.col("adkuWellStatus").alias("status"), F.col("start").alias("start_time"),
                      F.col("end").alias("end_time"), F.col("length").alias("readings"))


def sensor_fault_counts(wells: DataFrame, metrics: Sequence[str] = WELL_SENSOR_METRICS) -> DataFrame:
    """Per well and sensor metric: non-NULL rows, fault-code rows and NaN rows, where faulty."""
    aggs = []
    for m in metrics:
        aggs += [F.count(m).alias(f"{m}__rows"),
                 F.count(F.when(F.col(m) == FAULT_CODE, 1)).alias(f"{m}__fault"),
                 F.count(F.when(F.isnan(m), 1)).alias(f"{m}__nan")]
    # Aggregate first (map-side), then turn the narrow per-well result into rows.
    wide = wells.groupBy("_object").agg(*aggs)
    entries = ", ".join(f"'{m}', `{m}__rows`, `{m}__fault`, `{m}__nan`" for m in metrics)
    long = wide.selectExpr("_object", f"stack({len(metrics)}, {entries}) as (metric, rows, fault_rows, nan_rows)")
    return long.where((F.col("fault_rows") + F.col("nan_rows")) > 0)


def _stores(wells: DataFrame, collectors: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (wells.select(F.lit("well").alias("store"), *columns)
            .unionByName(collectors.select(F.lit("collector").alias("store"), *columns)))


def late_arrival_summary(wells: DataFrame, collectors: DataFrame, late_ms: int = DAY_MS) -> DataFrame:
    """Per store, source and day: rows, rows received more than a day late, rows without receipt time."""
    both = _stores(wells, collectors, ["_sourcename", *DAY_LABELS, "_time", "_real_time"])
    day = F.concat_ws("-", *DAY_LABELS)
    return both.groupBy("store", "_sourcename", day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when((F.col("_real_time") - F.col("_time")) > late_ms, 1)).alias("late_rows"),
        F.count(F.when(F.col("_real_time").isNull(), 1)).alias("no_receipt"))


def duplicate_stored_rows(wells: DataFrame, collectors: DataFrame) -> DataFrame:
    """Per store and object: stored rows, distinct rows and exact repeats, where repeated."""
    def per_object(df: DataFrame, store: str) -> DataFrame:
        # Grouping treats NULLs as equal and NaN as equal to NaN.
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return distinct.groupBy("_object").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")) \
            .select(F.lit(store).alias("store"), "_object", "rows", "distinct_rows")
    out = per_object(wells, "well").unionByName(per_object(collectors, "collector"))
    return (out.withColumn("repeats", F.col("rows") - F.col("distinct_rows")).where(F.col("repeats") > 0))


def address_columns(df: DataFrame) -> list[str]:
    """A store table's address: its string columns."""
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def collapse_ratio(wells: DataFrame, collectors: DataFrame) -> DataFrame:
    """Per store and source: stored rows, observations and the most rows in one observation."""
    def per_source(df: DataFrame, store: str) -> DataFrame:
        obs = df.groupBy(*address_columns(df), "_time").agg(F.count(F.lit(1)).alias("_n"))
        return obs.groupBy("_sourcename").agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("observations"),
            F.max("_n").alias("max_rows_per_observation")).select(F.lit(store).alias("store"), "*")
    return per_source(wells, "well").unionByName(per_source(collectors, "collector"))


def well_reading_gaps(wells: DataFrame, min_gap_ms: int = 3 * HOUR_MS, source: str = "adku") -> DataFrame:
    """Gaps longer than ``min_gap_ms`` between consecutive sensor reading times of each well."""
    times = wells.where(F.col("_sourcename") == source).select("_object", "_time").distinct()
    prev = with_previous(times, ["_object"], "_time", [])
    gap = F.col("_time") - F.col("prev__time")
    return (prev.where(gap > min_gap_ms)
            .select("_object", F.col("prev__time").alias("gap_start"), F.col("_time").alias("gap_end"),
                    (gap / 60000).cast("bigint").alias("gap_minutes")))


def hourly_resample_ffill(wells: DataFrame) -> DataFrame:
    """Each well's inlet pressure on a regular hourly grid, the last known value carried forward.

    The grid has one row per well and hour of its span, so the window that carries
    values forward is bounded by the span in hours, not by the number of stored rows.
    """
    r = readings(wells, ["adkuWellInputP"]).where(F.col("adkuWellInputP").isNotNull())
    hourly = (r.groupBy("_object", hour_of().alias("hour"))
              .agg(F.max_by("adkuWellInputP", "_time").alias("_last")))
    span = hourly.groupBy("_object").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = span.select("_object", F.explode(F.sequence("lo", "hi", F.lit(HOUR_MS))).alias("hour"))
    w = Window.partitionBy("_object").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (null_safe_join(grid, hourly, ["_object", "hour"], "left")
            .select("_object", "hour", F.last("_last", ignorenulls=True).over(w).alias("input_p"),
                    F.col("_last").isNotNull().alias("fresh")))


def well_daily_volume(wells: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Liquid volume per well and local day: each rate holds until the well's next one.

    A rate that holds across midnight counts in every day it covers.
    """
    r = readings(wells, ["adkuWellLiquidDebit"]).select("_object", "_time", clean("adkuWellLiquidDebit").alias("rate"))
    held = with_previous(r.where("rate IS NOT NULL"), ["_object"], "_time", ["rate"]).where("prev__time IS NOT NULL")
    day = lambda c: local_date(F.floor(c / 1000), tz)
    midnight = lambda c: local_midnight(c, tz) * 1000
    days = F.sequence(day(F.col("prev__time")), day(F.col("_time") - 1))
    spans = held.select("_object", "prev_rate", "prev__time", "_time", F.explode(days).alias("d"))
    covered = F.least("_time", midnight(F.date_add("d", 1))) - F.greatest("prev__time", midnight(F.col("d")))
    return (spans.select("_object", F.col("d").cast("string").alias("day"), "prev_rate", covered.alias("ms"))
            .groupBy("_object", "day")
            .agg((F.sum(F.col("prev_rate") * F.col("ms")) / DAY_MS).alias("volume"), (F.sum("ms") / HOUR_MS).alias("covered_hours")))


def well_interference(wells: DataFrame, min_shared_hours: int = 2) -> DataFrame:
    """Correlation of the hourly peak inlet pressures of every two wells on one pad.

    Wells meet per pad and hour, so a pad with a long history is spread over all tasks,
    and the correlations combine map-side. It is null where either well's peaks never vary.
    """
    pressure, well = clean("adkuWellInputP"), ["_deposit", "_pad_num", "_object"]
    peaks = (wells.where(pressure.isNotNull()).dropna(subset=well)
             .groupBy(*well, hour_of().alias("hour")).agg(F.max(pressure).alias("peak")))
    of = lambda side: peaks.withColumnsRenamed({"_object": f"well_{side}", "peak": f"peak_{side}"})
    pairs = of("a").join(of("b"), ["_deposit", "_pad_num", "hour"]).where("well_a < well_b")
    varies = (F.min("peak_a") < F.max("peak_a")) & (F.min("peak_b") < F.max("peak_b"))
    # F.corr divides by zero for constant peaks, which is an error in ANSI mode.
    correlation = F.try_divide(F.covar_pop("peak_a", "peak_b"), F.stddev_pop("peak_a") * F.stddev_pop("peak_b"))
    return (pairs.groupBy("_deposit", "_pad_num", "well_a", "well_b")
            .agg(F.count(F.lit(1)).alias("shared_hours"), F.when(varies, correlation).alias("correlation"))
            .where(F.col("shared_hours") >= min_shared_hours))


def well_downtime_losses(wells: DataFrame, running_status: float = 1.0) -> DataFrame:
    """Each well's shutdowns, and the liquid it would have produced at its last rate before.

    A shutdown lasts from the first reading with another status to the next running one; one that has
    not ended, or has no earlier rate, has no known loss.
    """
    r = readings(wells, ["adkuWellStatus", "adkuWellLiquidDebit"])
    r = r.select("_object", "_time", (clean("adkuWellStatus") != running_status).alias("stopped"),
                 clean("adkuWellLiquidDebit").alias("rate")).where(F.col("stopped").isNotNull())
    r = last_known(r, ["_object"], "_time", F.when(~F.col("stopped"), F.col("rate")), "last_rate")
    found = spans(r, ["_object"], "_time", "stopped", rate=F.when(F.col("_time") == F.col("start"), F.col("last_rate")))
    return found.select("_object", F.col("start").alias("start_time"), F.col("end").alias("end_time"), "rate",
                        (F.col("rate") * (F.col("end") - F.col("start")) / DAY_MS).alias("lost_volume"))


def well_pressures(wells: DataFrame) -> DataFrame:
    """Each well's inlet pressure per instant, fault codes and missing values left out."""
    return (wells.select("_object", "_time", clean("adkuWellInputP").alias("pressure")).where(F.col("pressure").isNotNull())
            .groupBy("_object", "_time").agg(F.max("pressure").alias("pressure")))


def pressure_alarms(pressures: DataFrame, above: float = 60.0, below: float = 50.0) -> DataFrame:
    """Alarms that open above one pressure and close below another, with the greatest pressure of each."""
    # Pressures between the two limits change nothing, and none of them is an alarm's greatest.
    telling = pressures.where((F.col("pressure") > above) | (F.col("pressure") < below)).withColumn("high", F.col("pressure") > above)
    found = spans(telling, ["_object"], "_time", "high", peak=F.col("pressure"))
    return found.select("_object", F.col("start").alias("start_time"), F.col("end").alias("end_time"), "peak")
