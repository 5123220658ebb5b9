"""Approximate reports stay within their stated error against exact answers."""

import os

from pyspark.sql import functions as F
from pyspark.sql import Window
from fieldflow.jobs import stores
from fieldflow.plans.wells import clean


def test_quantiles_rank_within_one_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    keys = ["_object", "_year", "_month", "_day"]
    est = stores.approx_pressure_quantiles(spark, tables)
    vals = (stores.well_store(spark, tables).select(*keys, clean("adkuWellInputP").alias("v"))
            .where(F.col("v").isNotNull()))
    joined = vals.join(est, keys)
    ranks = joined.groupBy(*keys, "n", "p50", "p95").agg(
        F.count(F.when(F.col("v") < F.col("p50"), 1)).alias("lt50"), F.count(F.when(F.col("v") <= F.col("p50"), 1)).alias("le50"),
        F.count(F.when(F.col("v") < F.col("p95"), 1)).alias("lt95"), F.count(F.when(F.col("v") <= F.col("p95"), 1)).alias("le95"))
    tol = F.greatest(F.lit(1.0), F.col("n") * 0.01)

    def off(lt, le, q):
        target = F.col("n") * q
        return F.when(target < F.col(lt), F.col(lt) - target).when(target > F.col(le), target - F.col(le)).otherwise(0)

    bad = ranks.where((off("lt50", "le50", 0.5) > tol) | (off("lt95", "le95", 0.95) > tol))
    assert bad.count() == 0
