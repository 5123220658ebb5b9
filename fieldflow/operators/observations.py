"""Collapsing partial stored rows into observations, and combining object types.

A store may hold several partial rows for one address and instant (one per source,
late re-sends, exact repeats). An observation takes, per metric, the maximum of the
non-NULL stored values, which merges sparse rows; NaN ranks above every number. The
aggregation is a plain ``groupBy``: Spark combines map-side first, so a hot address
shuffles one partial row per task, not its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str):
    return F.col(f"`{name}`")


def collapse_max(df: DataFrame, keys: Sequence[str], metrics: Sequence[str], time_col: str = "_time") -> DataFrame:
    """One row per address and instant; each metric is its maximum non-NULL value."""
    group = [*keys, time_col] if time_col else list(keys)
    return df.groupBy(*[_q(k) for k in group]).agg(*[F.max(_q(m)).alias(m) for m in metrics])


def readings(df: DataFrame, metrics: Sequence[str], entity: str = "_object", time_col: str = "_time",
             carry: Sequence[str] = ()) -> DataFrame:
    """An object's reading at each instant: per metric the maximum over all its stored rows.

    ``carry`` names columns that are fixed for an object and instant (labels such as
    ``_year``/``_month``/``_day``, or ``_deposit``) and are kept as grouping keys.
    """
    return collapse_max(df, [entity, *carry], metrics, time_col)


def metric_columns(columns: Sequence[str], keys: Sequence[str], time_col: str = "_time") -> list[str]:
    """Stored columns other than the address keys and the time."""
    return [c for c in columns if c not in keys and c != time_col]


def select_metrics(available: Sequence[str], wanted: str | Sequence[str] | None, type_name: str = "") -> list[str]:
    """Metrics to read, in schema order: all when ``wanted`` is None or ``*``.

    Unknown names are ignored, but a type that has none of the requested metrics is an
    error naming the type.
    """
    if wanted is None or wanted == "*" or wanted == ["*"]:
        return list(available)
    if isinstance(wanted, str):
        wanted = [w.strip() for w in wanted.split(",") if w.strip()]
    chosen = [m for m in available if m in set(wanted)]
    if not chosen:
        raise ValueError(f"object type {type_name!r} has none of the metrics {list(wanted)}")
    return chosen


def prefix_metrics(df: DataFrame, metrics: Sequence[str], type_name: str, sep: str = ".") -> DataFrame:
    """Rename each metric to ``<type><sep><metric>``."""
    return df.select(*[_q(c).alias(f"{type_name}{sep}{c}") if c in set(metrics) else _q(c) for c in df.columns])


def stack_types(frames: Sequence[DataFrame]) -> DataFrame:
    """Combine per-type results by stacking them by column name (missing columns NULL)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def align_types(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine per-type results with a full outer join on shared keys, NULL-safe.

    Each result row is one key combination present in any type; a type without a row
    there contributes NULLs. Join keys are coalesced into one column each.
    """
    out = frames[0]
    for f in frames[1:]:
        left, right = out.alias("l"), f.alias("r")
        cond = None
        for k in keys:
            c = F.col(f"l.`{k}`").eqNullSafe(F.col(f"r.`{k}`"))
            cond = c if cond is None else cond & c
        joined = left.join(right, cond, "full")
        others_l = [c for c in out.columns if c not in keys]
        others_r = [c for c in f.columns if c not in keys]
        out = joined.select(
            *[F.coalesce(F.col(f"l.`{k}`"), F.col(f"r.`{k}`")).alias(k) for k in keys],
            *[F.col(f"l.`{c}`").alias(c) for c in others_l],
            *[F.col(f"r.`{c}`").alias(c) for c in others_r],
        )
    return out
