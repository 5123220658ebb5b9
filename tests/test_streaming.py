"""Structured Streaming jobs: incremental ingest and continuously updated hourly peaks."""

import os

from pyspark.sql import functions as F
from fieldflow.plans.wells import hourly_well_peaks
from fieldflow.streaming.hourly_peaks import current_peaks, run_hourly_peaks


def _write(root, name, lines):
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


# Made-up deliveries: two files, then a third after a restart; one malformed line, one reject.
WAVE1 = {"1605593222.5.jsonl": ['{"omds_uid": "a", "omds_hash": 1}', '{"omds_uid": " ", "omds_hash": 2}'],
         "1605593300.5.jsonl": ['{"omds_uid": "b", "omds_ts": 1605590000}', '{"omds_uid": "c"']}
WAVE2 = {"1605600000.5.jsonl": ['{"omds_uid": "a", "omds_hash": 1}', '{"omds_uid": "d", "pressure": 5.5}']}


def test_stream_peaks_equal_batch_peaks_with_late_rows(spark, scratch):
    hour = 3_600_000
    # Made-up well rows; the last wave holds a row five days late for an early hour.
    rows = [("d", "p", "w1", t * hour + 60_000 * k, float(k), float(10 + k)) for t in range(0, 48) for k in range(3)]
    late = [("d", "p", "w1", 2 * hour + 5, 99.0, None)]
    schema = "_deposit string, _pad_num string, _object string, _time long, adkuWellInputP double, adkuWellLiquidDebit double"
    source, target, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(os.path.join(source, "wave=1"))
    run_hourly_peaks(spark, f"{source}/*", schema, target, ckpt, max_files_per_trigger=2).awaitTermination()
    spark.createDataFrame(late, schema).write.parquet(os.path.join(source, "wave=2"))
    run_hourly_peaks(spark, f"{source}/*", schema, target, ckpt).awaitTermination()
    got = current_peaks(spark, target)
    want = hourly_well_peaks(spark.createDataFrame(rows + late, schema), None)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where((F.col("hour") == 2 * hour)).first()["max_input_p"] == 99.0
