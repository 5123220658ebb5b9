"""Models against brute-force versions and held-out checks."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldflow.jobs import models

FEATURES_SQL = """
WITH r AS (SELECT _object, _time, max(adkuWellInputP) AS a, max(adkuWellZatrubP) AS b, max(adkuWellLiquidDebit) AS c
           FROM read_parquet('{path}') GROUP BY _object, _time),
m AS (SELECT _object,
             avg(CASE WHEN NOT isnan(a) AND a <> -9999.0 THEN a END) AS a,
             avg(CASE WHEN NOT isnan(b) AND b <> -9999.0 THEN b END) AS b,
             avg(CASE WHEN NOT isnan(c) AND c <> -9999.0 THEN c END) AS c
      FROM r GROUP BY _object)
SELECT _object, a, b, c FROM m WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL ORDER BY _object
"""


def _lloyd(x: np.ndarray, k: int = 4):
    centres = x[:k].copy()
    assign = None
    while True:
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        new = d.argmin(1)  # ties go to the lower cluster
        if assign is not None and (new == assign).all():
            return new, np.sqrt(d[np.arange(len(x)), new])
        assign = new
        for c in range(k):
            if (assign == c).any():
                centres[c] = x[assign == c].mean(0)


def test_profile_clustering_matches_brute_force(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = duckdb.connect().execute(FEATURES_SQL.format(path=f"{tables}/well_store.parquet")).fetchall()
    names = [r[0] for r in rows]
    x = np.array([r[1:] for r in rows], dtype=float)
    std = x.std(0)
    z = np.where(std > 0, (x - x.mean(0)) / np.where(std > 0, std, 1), 0.0)
    want, dist = _lloyd(z)
    got = {r["_object"]: (r["cluster"], r["distance"]) for r in models.well_profile_clustering(spark, tables).collect()}
    assert sorted(got) == names
    for n, c, d in zip(names, want, dist):
        assert got[n][0] == c
        assert abs(got[n][1] - d) < 1e-6


def test_status_classifier_predicts_unseen_and_unknown_readings(spark):
    from fieldflow.plans.models import status_classifier

    # Made-up readings: the status raises the inlet pressure; every well has its own level.
    rng = np.random.default_rng(8)
    rows = []
    for t in range(3000):
        status, well = int(rng.integers(0, 3)), int(rng.integers(0, 5))
        value = [20.0 * status + 7.0 * well + rng.normal(), 5.0, -9999.0, float("nan") if t % 50 == 0 else 30.0, None]
        rows.append((f"w{well}" if well else None, t, None if t % 5 == 0 else float(status), *value, float(status)))
    df = spark.createDataFrame(rows, "_object string, _time long, adkuWellStatus double, adkuWellInputP double, adkuWellZatrubP double, "
                                     "adkuWellBufferP double, adkuWellInputT double, adkuWellUstT double, truth double")
    out = status_classifier(df, held_out_from=2000).join(df.select("_time", "truth"), "_time").collect()
    assert len(out) == 3000
    unseen = [r for r in out if r["_time"] >= 2000]
    assert all(r["held_out"] for r in unseen)
    assert np.mean([r["predicted"] == r["truth"] for r in unseen]) > 0.9


def test_forecast_recovers_a_linear_trend(spark):
    from fieldflow.plans.models import liquid_forecast

    # Made-up wells whose daily liquid rate grows by a fixed step each day.
    rows = []
    for w, (base, step) in enumerate([(10.0, 1.0), (50.0, 2.0), (30.0, 0.5)]):
        for day in range(1, 29):
            rows.append((f"w{w}", "2020", "01" if day <= 31 else "02", f"{day:02d}",
                         1577836800000 + day * 86_400_000, base + step * day))
    df = spark.createDataFrame(rows, "_object string, _year string, _month string, _day string, _time long, adkuWellLiquidDebit double")
    got = {r["_object"]: r["forecast_liquid"] for r in liquid_forecast(df).collect()}
    # A persistence forecast would be off by the daily step (0.5 to 2).
    assert abs(got["w0"] - 39.0) < 0.05 and abs(got["w1"] - 108.0) < 0.05 and abs(got["w2"] - 44.5) < 0.05


def test_forecast_beats_persistence_on_held_out_days(spark, data_dir):
    from fieldflow.plans.models import daily_liquid, liquid_forecast

    wells = spark.read.parquet(os.path.join(data_dir, "sf0.01", "well_store.parquet"))
    daily = daily_liquid(wells)
    last = daily.groupBy("_object").agg(F.max("day").alias("d"))
    held = daily.join(last, "_object").where(F.col("day") == F.col("d")).select("_object", "day", F.col("liquid").alias("actual"))
    day = F.make_date(F.col("_year").cast("int"), F.col("_month").cast("int"), F.col("_day").cast("int"))
    history = wells.join(last, "_object").where(day < F.col("d")).drop("d")
    fc = liquid_forecast(history).withColumnRenamed("forecast_day", "day")
    r = fc.join(held, ["_object", "day"]).agg(
        F.avg(F.abs(F.col("forecast_liquid") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("last_liquid") - F.col("actual"))).alias("persistence"), F.count(F.lit(1)).alias("n")).first()
    assert r["n"] > 10
    assert r["model"] < r["persistence"]


def test_interference_on_made_up_wells(spark):
    from fieldflow.plans.wells import HOUR_MS, well_interference

    rows = [("d", "1", well, hour * HOUR_MS + 5, value) for well, values in {
        "a": [1.0, 2.0, 3.0, -9999.0], "b": [2.0, 4.0, 6.0, 9.0], "c": [5.0, 5.0, 5.0, 5.0], "e": [7.0]}.items()
        for hour, value in enumerate(values)]
    rows += [rows[0], ("d", "2", "a", 5, 1.0), ("d", None, "b", 5, 1.0), ("d", "1", "a", 7, 0.5)]
    df = spark.createDataFrame(rows, "_deposit string, _pad_num string, _object string, _time long, adkuWellInputP double")
    got = {(r["well_a"], r["well_b"]): (r["shared_hours"], r["correlation"]) for r in well_interference(df).collect()}
    assert got == {("a", "b"): (3, pytest.approx(1.0)), ("a", "c"): (3, None), ("b", "c"): (4, None)}
