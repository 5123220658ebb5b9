"""Keep a store's schema catalog current from one file listing to the next.

A catalog folder holds one listing of data files per refresh, and the footer columns of the
files that each refresh found new. Files of a store are never rewritten in place, so what was
read from a footer stays true: a refresh reads the footers of new files only, and the records
of unchanged leaves are left as they are.

Listings are far larger than their Parquet files, so they are joined by merging (``hint("merge")``):
Spark would judge them by those files and copy them whole to the driver and into every task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.plans.catalog import data_files, footer_columns
from fieldflow.sources.store import list_files, path_exists

_LISTING = "path string, length bigint, modification_time timestamp, leaf string"
_COLUMNS = "path string, position int, column_name string, column_type string"


def leaf_changes(saved: DataFrame, current: DataFrame, columns: DataFrame) -> DataFrame:
    """Leaves whose data files differ between two listings, and which columns came or went.

    ``columns`` holds the footer columns of the files of both. Per leaf: ``change`` (``added``,
    ``removed`` or ``changed``), ``files_added``, ``files_removed``, and the sorted names in
    ``new_columns`` and ``lost_columns``.
    """
    listed = lambda listing, was, is_now: data_files(listing).select("leaf", "path", F.lit(was).alias("was"), F.lit(is_now).alias("is_now"))
    either = [F.max(flag).alias(flag) for flag in ("was", "is_now")]
    files = listed(saved, True, False).union(listed(current, False, True)).groupBy("leaf", "path").agg(*either)
    leaves = files.groupBy("leaf").agg(F.count_if(~F.col("was")).alias("files_added"), F.count_if(~F.col("is_now")).alias("files_removed"),
                                       *either).where("files_added + files_removed > 0")
    change = F.when(~F.col("was"), "added").when(~F.col("is_now"), "removed").otherwise("changed")
    names = (files.join(leaves.select("leaf").hint("merge"), "leaf", "left_semi")
             .join(columns.select("path", "column_name").distinct().hint("merge"), "path")
             .groupBy("leaf", "column_name").agg(*either))
    moved = names.where("was <> is_now").groupBy("leaf").agg(
        *[F.sort_array(F.collect_set(F.when(F.col(flag), F.col("column_name")))).alias(f"{name}_columns")
          for name, flag in (("new", "is_now"), ("lost", "was"))])
    none = F.array().cast("array<string>")
    return leaves.join(moved.hint("merge"), "leaf", "left").select(
        "leaf", change.alias("change"), "files_added", "files_removed", *[F.coalesce(c, none).alias(c) for c in ("new_columns", "lost_columns")])


def _refreshes(spark: SparkSession, catalog: str) -> int:
    done = 0
    while path_exists(spark, f"{catalog}/listings/{done + 1}/_SUCCESS"):
        done += 1
    return done


def saved_catalog(spark: SparkSession, catalog: str) -> tuple[DataFrame, DataFrame]:
    """The last saved listing of data files, and the footer columns of all files seen so far."""
    done = _refreshes(spark, catalog)
    if not done:
        return spark.createDataFrame([], _LISTING), spark.createDataFrame([], _COLUMNS)
    return (spark.read.schema(_LISTING).parquet(f"{catalog}/listings/{done}"),
            spark.read.schema(_COLUMNS).parquet(*[f"{catalog}/columns/{k}" for k in range(1, done + 1)]))


def update_catalog(listing: DataFrame, catalog: str, read_columns: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Save ``listing`` for the next refresh and return the ``leaf_changes`` since the last one.

    ``read_columns`` gives the footer columns of a listing's files; it is asked for new files only.
    A refresh counts once its listing is written, and one that failed before is simply repeated.
    """
    spark = listing.sparkSession
    saved, columns = saved_catalog(spark, catalog)
    number = _refreshes(spark, catalog) + 1
    current = data_files(listing).select("path", "length", F.col("modification_time").cast("timestamp"), "leaf")
    unseen = current.join(columns.select("path").hint("merge"), "path", "left_anti")
    (read_columns(unseen).select("path", F.col("position").cast("int"), "column_name", "column_type")
     .write.mode("overwrite").parquet(f"{catalog}/columns/{number}"))
    current.write.mode("overwrite").parquet(f"{catalog}/listings/{number}")
    return leaf_changes(saved, *saved_catalog(spark, catalog))


def refresh_catalog(spark: SparkSession, root: str, catalog: str) -> DataFrame:
    """Bring the catalog of the store below ``root`` up to date; returns the leaves that changed."""
    return update_catalog(list_files(spark, root), catalog, lambda files: footer_columns(spark, root, files))
