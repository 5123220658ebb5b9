"""Pressure alarms per well, correct at any time while readings arrive as a stream.

The stream keeps a table of each well's pressure at every instant, merging new rows into the
days they belong to. Alarms follow from that table, so a late reading opens, moves, closes or
withdraws an alarm just as if it had come in time. Merging the same rows again changes nothing,
so a micro-batch that is repeated after a stop is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldflow.plans.observation_table import read_observations, update_observations
from fieldflow.plans.wells import DAY_MS, pressure_alarms, well_pressures

SCHEMA = "_object string, _time bigint, pressure double, _day string"


def run_pressure_alarms(spark: SparkSession, source: str, schema: T.StructType | str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the stream from Parquet files of stored well rows arriving under ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        day = F.floor(F.col("_time") / DAY_MS).cast("string")
        update_observations(well_pressures(batch).withColumn("_day", day), target, ["_object", "_day"], "_day")

    writer = reader.parquet(source).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alarms(spark: SparkSession, target: str) -> DataFrame:
    """The alarms of every well over everything consumed so far."""
    return pressure_alarms(read_observations(spark.createDataFrame([], SCHEMA), target, "_day"))
