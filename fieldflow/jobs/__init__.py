"""Jobs over a folder of Parquet tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one ``<name>.parquet`` per table (``landing_lines``,
``well_store``, ``collector_store``, ``store_files``, ``file_columns``,
``ingest_rules``). Jobs that must write (ingest, maintenance) write below the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL that states what some jobs return, keyed by job name.

    Each ``<job>.sql`` file beside the job modules reads the tables as views named
    after them (``well_store``, ``landing_lines``, ...). Used to test the jobs.
    """
    from pathlib import Path

    here = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(here.glob("*.sql"))}
