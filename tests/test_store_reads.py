"""Store reads, predicates, chunked sequences and models on small hand-made rows."""

import os
import random
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldflow.operators.observations import align_types, collapse_max
from fieldflow.operators.predicates import address_filter, selector_filter
from fieldflow.operators.sequences import runs, with_previous
from fieldflow.plans.models import kmeans
from fieldflow.sources.store import read_store_root, scan_store, write_store


def test_collapse_merges_partial_rows(spark):
    df = spark.createDataFrame([("a", 1, 1.0, None), ("a", 1, None, 5.0), ("a", 1, 3.0, 2.0)], "k string, _time long, p double, q double")
    assert collapse_max(df, ["k"], ["p", "q"]).select("p", "q").collect() == [(3.0, 5.0)]


def test_address_substring_and_exact_selector(spark):
    df = spark.createDataFrame([("1", "a"), ("10", "b")], "x string, v string")
    assert df.where(address_filter("*x=1", ["x"])).count() == 2
    assert df.where(selector_filter("/x=1/**")).count() == 1
    assert df.where(address_filter("*", ["x"])).count() == 2


def test_null_key_leaf_is_still_addressed(spark):
    df = spark.createDataFrame([("01", None, 1)], "d string, e string, v int")
    assert df.where(address_filter("*d=01", ["d", "e"])).count() == 1


def test_align_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1, 1.0)], "k string, _time long, x double")
    b = spark.createDataFrame([(None, 1, 2.0)], "k string, _time long, y double")
    assert align_types([a, b], ["k", "_time"]).count() == 1


def _brute_runs(rows):
    out, by = [], {}
    for k, t, s in sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1])):
        by.setdefault(k, []).append((t, s))
    for k, seq in by.items():
        start = seq[0]
        prev = seq[0]
        n = 1
        for t, s in seq[1:]:
            if s == prev[1]:
                n += 1
            else:
                out.append((k, start[1], start[0], prev[0], n))
                start, n = (t, s), 1
            prev = (t, s)
        out.append((k, start[1], start[0], prev[0], n))
    return sorted(out, key=lambda r: (r[0] or "", r[2]))


def test_runs_and_previous_match_brute_force_across_chunks(spark):
    rnd = random.Random(5)
    rows = []
    for k in ["hot", "a", None]:
        n = 600 if k == "hot" else 40
        times = sorted(rnd.sample(range(100000), n))
        rows += [(k, t, float(rnd.choice([0, 1, 1, 1]))) for t in times]
    df = spark.createDataFrame(rows, "k string, t long, s double")
    chunk = F.floor(F.col("t") / 997)  # many small chunks, so values cross chunk edges
    key = lambda r: (r[0] or "", r[2])
    got = sorted(((r["k"], r["s"], r["start"], r["end"], r["length"]) for r in runs(df, ["k"], "t", "s", chunk).collect()),
                 key=key)
    assert got == sorted(_brute_runs(rows), key=key)
    prev = {(r["k"], r["t"]): r["prev_t"] for r in with_previous(df, ["k"], "t", [], chunk).collect()}
    for k in ["hot", "a", None]:
        ts = sorted(t for kk, t, _ in rows if kk == k)
        assert [prev[(k, t)] for t in ts] == [None] + ts[:-1]


def test_kmeans_matches_lloyd_by_hand(spark):
    import numpy as np
    rnd = np.random.default_rng(3)
    pts = np.vstack([rnd.normal(c, 0.3, size=(15, 2)) for c in ([0, 0], [5, 5], [0, 5], [5, 0])])
    names = [f"w{i:02d}" for i in range(len(pts))]
    df = spark.createDataFrame([(n, float(x), float(y)) for n, (x, y) in zip(names, pts)], "_object string, a double, b double")
    centres = pts[:4].copy()
    assign = None
    for _ in range(100):
        d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        new_assign = d.argmin(1)
        if assign is not None and (new_assign == assign).all():
            break
        assign = new_assign
        for c in range(4):
            if (assign == c).any():
                centres[c] = pts[assign == c].mean(0)
    got = {r["_object"]: r["cluster"] for r in kmeans(df, ["a", "b"], 4).collect()}
    assert [got[n] for n in names] == list(assign)


def test_root_with_two_depths_reads_both(spark, scratch):
    root = os.path.join(scratch, "root")
    wells = spark.createDataFrame([("p1", "w1", 1, 2.0)], "_pad string, _well string, _time long, p double")
    pads = spark.createDataFrame([("07", 1, 3.0)], "_pad string, _time long, q double")
    wells.write.partitionBy("_pad", "_well").parquet(root)
    pads.write.mode("append").partitionBy("_pad").parquet(root)
    rows = read_store_root(spark, root)
    got = sorted((r["_pad"], r["_well"], r["p"], r["q"]) for r in rows.collect())
    assert got == [("07", None, None, 3.0), ("p1", "w1", 2.0, None)]


def test_selector_reaches_the_scan(spark, scratch):
    root = os.path.join(scratch, "store")
    spark.createDataFrame([("4", "17а", 1), ("4", "7", 2), ("12", "17а", 3)], "d string, p string, _time long") \
        .write.partitionBy("d", "p").parquet(root)
    rows = scan_store(spark, root, ["d", "p"], "_time long").where(selector_filter("/d=4/p=17а,07/**"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan
    assert [r["_time"] for r in rows.collect()] == [1]


def test_a_local_store_is_written_by_the_tasks_themselves(spark, tmp_path):
    rows = [("07", "a b/c=%", 1, 1.5), ("07", None, 2, None), ("07", "", 3, 2.5), ("08", "17а", 4, 3.5), ("08", "17а", 4, 3.5)]
    df = spark.createDataFrame(rows, "day string, pad string, _time long, p double")
    ours, spark_written = str(tmp_path / "root" / "ours"), str(tmp_path / "plain")
    write_store(df.withColumn("day", F.lit("old")), ours, ["day", "pad"])
    write_store(df, ours, ["day", "pad"])
    df.write.partitionBy("day", "pad").parquet(spark_written)
    leaves = lambda root: {str(f.parent.relative_to(root)) for f in Path(root).rglob("*.parquet")}
    assert leaves(ours) == leaves(spark_written)
    # Hadoop's writer leaves a checksum beside each file, and starts processes for both.
    assert not [f for f in Path(ours).rglob("*.parquet.crc")]
    assert [f.name for f in (tmp_path / "root").iterdir()] == ["ours"]
    read = lambda root: sorted(map(str, scan_store(spark, root, ["day", "pad"], "_time long, p double").collect()))
    assert read(ours) == read(spark_written) and len(read(ours)) == 5


def test_a_store_can_be_replaced_by_rows_read_from_it(spark, tmp_path):
    path = str(tmp_path / "store")
    write_store(spark.createDataFrame([("07", 1), ("08", 2)], "day string, _time long"), path, ["day"])
    write_store(scan_store(spark, path, ["day"], "_time long").where("_time = 2"), path, ["day"])
    assert [tuple(r) for r in scan_store(spark, path, ["day"], "_time long").collect()] == [("08", 2)]
    assert [f.name for f in tmp_path.iterdir()] == ["store"]


def test_a_store_of_many_leaves_reads_like_a_small_one(spark, tmp_path, monkeypatch):
    from fieldflow.sources import store

    root = str(tmp_path / "day=none" / "a b+c")
    rows = [("07", "a b/c=%+", 1, 1.5), ("07", None, 2, None), ("08", "17а", 4, 3.5), ("08", "17а", 4, 3.5), ("09", "%41", 5, 0.5)]
    spark.createDataFrame(rows, "day string, pad string, _time long, p double").write.partitionBy("day", "pad").parquet(root)
    reads = lambda: [scan_store(spark, root, ["day", "pad"], *more) for more in (
        [], ["p double, _time long"], [None, [f"{root}/day=0[78]/pad=*"]], [None, None, {"day": T.IntegerType()}])]
    small = reads()
    monkeypatch.setattr(store, "PARTITIONED_FILES", 2)
    for few, many in zip(small, reads()):
        assert many.dtypes == few.dtypes and sorted(map(str, many.collect())) == sorted(map(str, few.collect()))
    (leaf,) = (tmp_path / "day=none" / "a b+c" / "day=09").rglob("*.parquet")
    leaf.write_bytes(b"made up for the test: no Parquet file")
    leaf.with_name(f".{leaf.name}.crc").unlink()
    assert scan_store(spark, root, ["day", "pad"], "_time long").where("day = '08'").count() == 2
