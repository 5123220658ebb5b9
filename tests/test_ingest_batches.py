"""Batches own what they wrote; landing files may leave; ingested stores are read back by type."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from fieldflow.sources.store import read_store_root

# Made-up lines: one file per entry, named by its landing time.
DAY = {"1605593222.5.jsonl": ['{"omds_uid": "a", "omds_ts": 1605593000.7, "object_type": "well", "site": "n", "pressure": 10}',
                              '{"omds_uid": "b", "omds_ts": 1605593000, "object_type": "pump", "site": "n", "pressure": 70, "valve": [1]}', "", "{bad"],
       "1605593322.5.jsonl": ['{"omds_uid": "c", "omds_ts": 1605593001, "object_type": "Well", "site": "s/1", "pressure": 20, "valve": "x"}'],
       "1605593422.5.jsonl": []}


def land(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write("".join(line + "\n" for line in DAY[name]))


def test_address_and_window_reduce_the_files_of_a_root_with_mixed_depths(spark, scratch):
    day = F.concat_ws("-", F.col("id") * 100, F.col("id") * 100 + 100)
    pads = spark.range(6).select(day.alias("_time_range"), F.lit("7+а").alias("_pad"), F.col("id").alias("flow"))
    wells = pads.select("_time_range", "_pad", F.lit("w 1").alias("_object"), F.col("flow").alias("pressure"))
    pads.write.partitionBy("_time_range", "_pad").parquet(scratch, mode="append")
    wells.write.partitionBy("_time_range", "_pad", "_object").parquet(scratch, mode="append")
    whole, pruned = read_store_root(spark, scratch), read_store_root(spark, scratch, address="*_object=w", tws=150, twf=260)
    assert len(whole.inputFiles()) == 12 and len(pruned.inputFiles()) == 2
    same = whole.where("_object = 'w 1' AND flow IS NULL AND pressure IN (1, 2)")
    assert pruned.columns == whole.columns and pruned.exceptAll(same).count() == same.exceptAll(pruned).count() == 0
    assert len(read_store_root(spark, scratch, twf=99).inputFiles()) == 2
    assert read_store_root(spark, scratch, address="*_pad=8").count() == 0
