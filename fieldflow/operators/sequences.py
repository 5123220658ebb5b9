"""Ordered operations per entity that stay parallel when one entity is huge.

A window ``partitionBy(entity).orderBy(time)`` sends every row of an entity to one
task; an entity holding a third of the data would then be one task. Here each entity's
history is cut into chunks (days, by default) and windows run per ``(entity, chunk)``.
What a chunk needs from its past (the previous row, the last value so far) comes from
a per-chunk summary table, one row per entity and chunk, whose own window is bounded
by the number of chunks, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _entity(keys: Sequence[str]) -> Column:
    """One never-NULL column for the entity: a struct of its keys. Struct equality treats
    NULL fields as equal, so windows, per-chunk tables and the join back can all use the
    same plain key, and the rows keep one partitioning through the whole operator."""
    return F.struct(*[F.col(k) for k in keys])


def day_chunk(time_col: str = "_time", size: int = DAY_MS) -> Column:
    """The chunk of an epoch time: ``floor(time / size)``."""
    return F.floor(F.col(time_col) / F.lit(size)).cast("bigint")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                  chunk: Column | None = None, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<value>``: the values of the preceding row of the
    same entity in ``order`` (NULL for its first row).

    ``order`` must be unique within an entity (e.g. distinct readings per instant).
    """
    chunk = chunk if chunk is not None else day_chunk(order)
    cols = [order, *values]
    w = Window.partitionBy("_key", "_chunk").orderBy(order)
    staged = (df.withColumn("_key", _entity(keys)).withColumn("_chunk", chunk)
              .select("*", *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in cols]))
    # Last row of each non-empty chunk (same partitioning as the window), then the one before it.
    last = staged.groupBy("_key", "_chunk").agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_last"))
    carry = last.select("_key", "_chunk", F.lag("_last").over(Window.partitionBy("_key").orderBy("_chunk")).alias("_carry"))
    joined = staged.join(carry, ["_key", "_chunk"], "left")
    first = F.col(f"{prefix}{order}").isNull()
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(first, F.col("_carry").getField(c)).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
          for c in cols])


def runs(df: DataFrame, keys: Sequence[str], order: str, value: str, chunk: Column | None = None) -> DataFrame:
    """Maximal runs of equal ``value`` in ``order`` per entity.

    One row per run: keys, ``value``, ``start``/``end`` (first and last ``order``) and
    ``length``. ``order`` must be unique within an entity.

    One window pass per (entity, chunk) finds run starts after each chunk's first row and
    their running maximum. A per-chunk summary (first row, last value, latest inner start)
    goes through one small window per entity, which decides whether each chunk's first row
    starts a run and which run start carries in from earlier chunks. One join brings that
    back, so every row learns the start of its run.
    """
    chunk = chunk if chunk is not None else day_chunk(order)
    v, t = F.col(value), F.col(order)
    w = Window.partitionBy("_key", "_chunk").orderBy(order)
    staged = (df.select(*keys, order, value).withColumn("_key", _entity(keys)).withColumn("_chunk", chunk)
              .withColumn("_prev", F.lag(value).over(w))
              .withColumn("_pos", F.row_number().over(w)))
    inner_start = F.when((F.col("_pos") > 1) & ~F.col("_prev").eqNullSafe(v), t)
    staged = staged.withColumn("_inner", F.max(inner_start).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = staged.groupBy("_key", "_chunk").agg(
        F.min(F.struct(t.alias("t"), v.alias("v"))).alias("_first"),
        F.max(F.struct(t.alias("t"), v.alias("v"))).alias("_last"),
        F.max("_inner").alias("_chunk_inner"))
    wc = Window.partitionBy("_key").orderBy("_chunk")
    prev_last = F.lag(F.col("_last.v")).over(wc)
    has_prev = F.lag(F.col("_last.t")).over(wc).isNotNull()
    first_starts = ~has_prev | ~prev_last.eqNullSafe(F.col("_first.v"))
    chunks = summary.select("_key", "_chunk", "_first", "_chunk_inner", first_starts.alias("_first_starts"))
    chunk_max = F.greatest(F.col("_chunk_inner"), F.when(F.col("_first_starts"), F.col("_first.t")))
    carry = chunks.select("_key", "_chunk", "_first_starts", F.col("_first.t").alias("_first_t"),
                          F.max(chunk_max).over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    joined = staged.join(carry, ["_key", "_chunk"], "left")
    run_start = F.greatest(F.col("_inner"), F.when(F.col("_first_starts"), F.col("_first_t")), F.col("_carry"))
    return joined.withColumn("_run", run_start).groupBy("_key", *keys, "_run").agg(
        F.max(value).alias(value), F.min(order).alias("start"), F.max(order).alias("end"),
        F.count(F.lit(1)).alias("length")).drop("_run", "_key")


def last_known(df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str, chunk: Column | None = None) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of the same entity, up to and including each row."""
    chunk = chunk if chunk is not None else day_chunk(order)
    so_far = Window.partitionBy("_key", "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    staged = (df.withColumn("_key", _entity(keys)).withColumn("_chunk", chunk).withColumn("_value", value)
              .withColumn("_inner", F.last("_value", ignorenulls=True).over(so_far)))
    last = staged.groupBy("_key", "_chunk").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(order))).alias("_last"))
    before = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select("_key", "_chunk", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    return staged.join(carry, ["_key", "_chunk"], "left").select(
        *[F.col(f"`{c}`") for c in df.columns], F.coalesce("_inner", "_carry").alias(name))


def spans(df: DataFrame, keys: Sequence[str], order: str, on: str, **found: Column) -> DataFrame:
    """Maximal runs of rows in which the boolean column ``on`` holds, per entity.

    One row per run: keys, ``start`` (its first ``order``), ``end`` (the next ``order`` at which
    ``on`` does not hold, NULL if none follows) and the greatest value of each column in ``found``
    over the run's own rows, which may refer to ``start``. ``on`` must not be NULL.
    """
    marked = with_previous(df, keys, order, [on])
    first = F.when(F.col(on) & ~F.coalesce(F.col(f"prev_{on}"), F.lit(False)), F.col(order))
    marked = last_known(marked, keys, order, first, "start").where(F.col("start").isNotNull())
    return marked.groupBy(*keys, "start").agg(F.min(F.when(~F.col(on), F.col(order))).alias("end"),
                                              *[F.max(F.when(F.col(on), value)).alias(name) for name, value in found.items()])
