"""Model jobs over the well store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldflow.jobs import table
from fieldflow.jobs.stores import well_store
from fieldflow.plans import models as M


def well_profile_clustering(spark: SparkSession, tables: str) -> DataFrame:
    return M.well_profiles(well_store(spark, tables))


HELD_OUT_FROM = 1577826000000
"""2020-01-01 00:00 Europe/Moscow in epoch milliseconds: later readings test the status classifier."""


def well_status_classifier(spark: SparkSession, tables: str) -> DataFrame:
    return M.status_classifier(table(spark, tables, "well_status_readings"), HELD_OUT_FROM)


def liquid_rate_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return M.liquid_forecast(well_store(spark, tables))
