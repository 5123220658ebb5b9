"""Tables that are kept current: the schema catalog, merged observations and pressure alarms."""

import os
import random

from pyspark.sql import functions as F
from fieldflow.operators.sequences import last_known, spans
from fieldflow.plans import catalog_refresh as refresh
from fieldflow.streaming.pressure_alarms import current_alarms, run_pressure_alarms


def test_spans_and_last_known_equal_a_plain_loop(spark):
    rng = random.Random(9)
    rows = [(key, t, rng.random() < 0.5, rng.choice([None, t % 17])) for key in ("a", "b", None)
            for t in rng.sample(range(400), 60)]
    df = spark.createDataFrame(rows, "k string, t long, on boolean, v long")
    chunk = F.floor(F.col("t") / 50)
    known, expected = {}, []
    for key in ("a", "b", None):
        last = begun = best = None
        for _, t, on, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            last = v if v is not None else last
            known[key, t] = last
            if on and begun is None:
                begun, best = t, None
            if not on and begun is not None:
                expected.append((key, begun, t, best))
                begun = None
            if on:
                best = max((x for x in (best, v) if x is not None), default=None)
        if begun is not None:
            expected.append((key, begun, None, best))
    found = last_known(df, ["k"], "t", F.col("v"), "last", chunk)
    assert {(r["k"], r["t"]): r["last"] for r in found.collect()} == known
    # The default chunk is a day, so stretch the times to cross many of them.
    long = df.withColumn("t", F.col("t") * 10_000_000)
    got = {(r["k"], r["start"], r["end"], r["best"]) for r in spans(long, ["k"], "t", "on", best=F.col("v")).collect()}
    assert got == {(k, s * 10_000_000, e and e * 10_000_000, b) for k, s, e, b in expected}


def test_a_refresh_never_broadcasts_a_listing(spark):
    files = "path string, length long, modification_time timestamp"
    saved, current = (spark.createDataFrame([(f"k={k}/a.parquet", 1, None)], files) for k in (1, 2))
    columns = spark.createDataFrame([(f"k={k}/a.parquet", f"c{k}") for k in (1, 2)], "path string, column_name string")
    found = refresh.leaf_changes(saved, current, columns)
    assert {(r["leaf"], r["change"], *r["new_columns"], *r["lost_columns"]) for r in found.collect()} == {("k=1", "removed", "c1"), ("k=2", "added", "c2")}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_late_readings_correct_alarms(spark, scratch):
    # Made-up pressures of one well, hours apart; the last file holds late ones.
    source, target, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    schema = "_object string, _time long, adkuWellInputP double"
    hour = 3_600_000

    def arrive(number, readings):
        spark.createDataFrame([("w", t * hour, p) for t, p in readings], schema).coalesce(1).write.parquet(f"{source}/wave={number}")
        run_pressure_alarms(spark, f"{source}/*", schema, target, ckpt).awaitTermination()
        return sorted((r["start_time"] // hour, r["end_time"] and r["end_time"] // hour, r["peak"]) for r in current_alarms(spark, target).collect())

    assert arrive(1, [(0, 40.0), (1, 61.0), (5, 55.0), (30, 70.0), (60, -9999.0)]) == [(1, None, 70.0)]
    assert arrive(2, [(70, 45.0), (80, 65.0)]) == [(1, 70, 70.0), (80, None, 65.0)]
    # A late low reading splits the first alarm, and a late high one at the same instant withdraws nothing.
    assert arrive(3, [(20, 49.0), (80, 45.0)]) == [(1, 20, 61.0), (30, 70, 70.0), (80, None, 65.0)]
    assert arrive(4, [(0, 90.0)]) == [(0, 20, 90.0), (30, 70, 70.0), (80, None, 65.0)]
