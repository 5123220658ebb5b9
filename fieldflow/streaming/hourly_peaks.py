"""Hourly well peaks kept current while stored rows arrive as a stream.

Each micro-batch is reduced to its own peaks per well and hour, and these are written to
an updates table under the batch's stream and epoch. A peak of peaks is the peak of all
rows, so ``current_peaks`` only takes the maximum over the updates. Rows count however
late they arrive, in whatever order files come, and no state has to be kept or bounded. A
replayed epoch overwrites its own partition.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldflow.plans.wells import hour_of
from fieldflow.sources.store import append_partitions, path_exists

KEYS = ("_deposit", "_pad_num", "_object")
EPOCH = "_epoch"


SCHEMA = "_deposit string, _pad_num string, _object string, hour bigint, max_input_p double, max_liquid double"


def hourly_peaks(rows: DataFrame) -> DataFrame:
    """Peaks of inlet pressure and liquid rate per well and hour."""
    return rows.groupBy(*KEYS, hour_of().alias("hour")).agg(
        F.max("adkuWellInputP").alias("max_input_p"), F.max("adkuWellLiquidDebit").alias("max_liquid"))


def run_hourly_peaks(spark: SparkSession, source: str, schema: T.StructType | str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the stream from Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Epochs restart with a new checkpoint, so updates are kept apart by checkpoint, too.
    stream = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]

    def write(batch: DataFrame, epoch_id: int) -> None:
        append_partitions(hourly_peaks(batch).withColumn(EPOCH, F.lit(f"{stream}-{epoch_id}")), target, [EPOCH])

    writer = reader.parquet(source).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_peaks(spark: SparkSession, target: str) -> DataFrame:
    """The peak of every well and hour over everything consumed so far."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], SCHEMA)
    return (spark.read.schema(f"{SCHEMA}, {EPOCH} string").parquet(target).groupBy(*KEYS, "hour")
            .agg(F.max("max_input_p").alias("max_input_p"), F.max("max_liquid").alias("max_liquid")))
