"""Models over well readings: operating-profile clusters, a status classifier and a
next-day liquid-rate forecast.

Features come from readings (per well and instant, the maximum of each metric), so
the heavy step is one map-side-combined aggregation. The models then work on one
row per well (clustering), per reading (classifier, trained with Spark ML) or per
well and day (forecast), never collecting data rows to the driver: only cluster
centres, feature statistics and model coefficients come back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.operators.observations import readings
from fieldflow.plans.wells import DAY_LABELS, clean, null_safe_join

PROFILE_FEATURES = ("adkuWellInputP", "adkuWellZatrubP", "adkuWellLiquidDebit")
STATUS_FEATURES = ("adkuWellInputP", "adkuWellZatrubP", "adkuWellBufferP", "adkuWellInputT", "adkuWellUstT")


# Operating profiles ------------------------------------------------------------------------

def profile_features(wells: DataFrame, metrics: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """Per well, the mean of each metric over its readings, ignoring NULL, NaN and fault codes.
    Wells lacking any of the features are left out."""
    r = readings(wells, list(metrics))
    means = r.groupBy("_object").agg(*[F.avg(clean(m)).alias(m) for m in metrics])
    return means.dropna(subset=list(metrics))


def _sq_dist(cols: Sequence[str], centre: Sequence[float]) -> Column:
    total = F.lit(0.0)
    for c, v in zip(cols, centre):
        total = total + (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
    return total


def _assign(cols: Sequence[str], centres: list[list[float]]) -> tuple[Column, Column]:
    """Nearest centre (ties to the lower index) and the squared distance to it."""
    best = _sq_dist(cols, centres[0])
    cluster = F.lit(0)
    for i in range(1, len(centres)):
        d = _sq_dist(cols, centres[i])
        cluster = F.when(d < best, F.lit(i)).otherwise(cluster)
        best = F.least(best, d)
    return cluster, best


def kmeans(points: DataFrame, cols: Sequence[str], k: int = 4, key: str = "_object") -> DataFrame:
    """Lloyd's k-means with the first ``k`` points by ``key`` as initial centres.

    Each round assigns points to the nearest centre and moves each centre to its
    members' mean (an empty cluster keeps its centre), until no assignment changes.
    The centres are literals in the expressions, so no join or cross product is built.
    Returns ``key``, ``cluster`` and ``distance``.
    """
    cols = list(cols)
    pts = points.select(key, *cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = [[float(r[c]) for c in cols] for r in pts.orderBy(key).limit(k).collect()]
        changed = 1
        while changed:
            cluster, _ = _assign(cols, centres)
            means = pts.groupBy(cluster.alias("c")).agg(*[F.avg(c).alias(c) for c in cols]).collect()
            new = [list(c) for c in centres]
            for r in means:
                new[r["c"]] = [float(r[c]) for c in cols]
            moved, _ = _assign(cols, new)
            changed = pts.where(cluster != moved).limit(1).count()
            centres = new
    finally:
        pts.unpersist()
    cluster, dist = _assign(cols, centres)
    return points.select(key, cluster.cast("int").alias("cluster"), F.sqrt(dist).alias("distance"))


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Scale each column to mean 0 and population standard deviation 1 (0 when constant)."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) if s else F.lit(0.0).alias(c))
    return df.select(*[x for x in df.columns if x not in cols], *out)


def well_profiles(wells: DataFrame, k: int = 4) -> DataFrame:
    """Cluster wells into ``k`` operating profiles by standardized mean pressures and liquid rate."""
    feats = profile_features(wells)
    return kmeans(standardize(feats, PROFILE_FEATURES), PROFILE_FEATURES, k)


# Status classifier ---------------------------------------------------------------------------

def status_readings(rows: DataFrame, features: Sequence[str] = STATUS_FEATURES) -> DataFrame:
    """One row per well and instant with its status and features; faults and NaN become missing values.

    ``<feature>_d`` is a feature's distance from its well's own mean, as each well has its own level.
    """
    r = readings(rows, ["adkuWellStatus", *features]).select(
        "_object", "_time", F.nanvl("adkuWellStatus", F.lit(None)).alias("status"), *[clean(f).alias(f) for f in features])
    means = r.groupBy("_object").agg(*[F.avg(f).alias(f"{f}_m") for f in features])
    return null_safe_join(r, means, ["_object"]).select(
        "_object", "_time", "status", *features, *[(F.col(f) - F.col(f"{f}_m")).alias(f"{f}_d") for f in features])


def status_classifier(rows: DataFrame, held_out_from: int, features: Sequence[str] = STATUS_FEATURES,
                      seed: int = 7, trees: int = 40, depth: int = 10) -> DataFrame:
    """Predict the status of every reading, also where it is unknown.

    A random forest learns from readings before ``held_out_from`` (epoch milliseconds) whose
    status is known; missing features take the training medians. Accuracy on unseen readings is
    ``avg(predicted = status)`` where ``held_out``.
    """
    inputs = [*features, *[f"{f}_d" for f in features]]
    data = status_readings(rows, features).withColumn("held_out", F.col("_time") >= held_out_from).persist(StorageLevel.DISK_ONLY)
    known = F.col("status").isNotNull() & ~F.col("held_out")
    medians = data.where(known).agg(*[F.percentile_approx(f, 0.5).alias(f) for f in inputs]).first().asDict()
    filled = data.fillna({f: 0.0 if m is None else m for f, m in medians.items()})
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_features"),
        RandomForestClassifier(featuresCol="_features", labelCol="status", predictionCol="predicted",
                               numTrees=trees, maxDepth=depth, seed=seed),
    ]).fit(filled.where(known))
    return model.transform(filled).select("_object", "_time", "status", "held_out", "predicted")


# Next-day liquid rate -------------------------------------------------------------------------

def daily_liquid(wells: DataFrame) -> DataFrame:
    """Per well and local day, the mean liquid rate of its readings."""
    r = readings(wells, ["adkuWellLiquidDebit"], carry=list(DAY_LABELS))
    day = F.make_date(F.col("_year").cast("int"), F.col("_month").cast("int"), F.col("_day").cast("int"))
    return (r.where(F.col("adkuWellLiquidDebit").isNotNull())
            .groupBy("_object", day.alias("day")).agg(F.avg("adkuWellLiquidDebit").alias("liquid")))


def lag_features(daily: DataFrame) -> DataFrame:
    """Today's rate, the means of the last three and seven days, and tomorrow's rate (label).

    The window runs over one well's days, so it is bounded by the history's length.
    """
    w = Window.partitionBy("_object").orderBy("day")
    return daily.select(
        "_object", "day", "liquid",
        F.avg("liquid").over(w.rowsBetween(-2, 0)).alias("mean3"),
        F.avg("liquid").over(w.rowsBetween(-6, 0)).alias("mean7"),
        F.count("liquid").over(w.rowsBetween(-6, 0)).alias("history"),
        F.when(F.lead("day").over(w) == F.date_add("day", 1), F.lead("liquid").over(w)).alias("label"))


def liquid_forecast(wells: DataFrame) -> DataFrame:
    """Forecast each well's next-day mean liquid rate with a linear model on recent days.

    Trained on every (well, day) with seven days of history whose next day is known, so
    all training rows mean the same thing; the forecast is for the day after each well's
    last day.
    """
    feats = lag_features(daily_liquid(wells))
    assembler = VectorAssembler(inputCols=["liquid", "mean3", "mean7"], outputCol="_features")
    train = assembler.transform(feats.where(F.col("label").isNotNull() & (F.col("history") == 7)))
    # Recent means move together; a tiny ridge term keeps the normal equations solvable
    # when they are (nearly) collinear, as on a steady trend.
    model = LinearRegression(featuresCol="_features", labelCol="label", predictionCol="forecast_liquid",
                             solver="normal", regParam=1e-6).fit(train)
    last = Window.partitionBy("_object")
    latest = feats.withColumn("_last", F.max("day").over(last)).where(F.col("day") == F.col("_last"))
    scored = model.transform(assembler.transform(latest))
    return scored.select("_object", F.col("day").alias("last_day"), F.date_add("day", 1).alias("forecast_day"),
                         F.col("liquid").alias("last_liquid"), "forecast_liquid")
