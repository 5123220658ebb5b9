"""Landing and ingest jobs over a lines table (one row per landed text line)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.buckets import Calendar
from fieldflow.jobs import table
from fieldflow.operators.rules import load_rule_set, reject_counts
from fieldflow.plans import landing_reports as reports
from fieldflow.plans.ingest import (
    file_date_batch,
    IngestTarget,
    ingest_lines,
    input_batch_id,
    read_ingested,
    read_quarantine,
    store_keys,
    valid_rows,
)
from fieldflow.plans.read_store import read_store_path
from fieldflow.session import work_path
from fieldflow.sources.landing import TELEMETRY_FIELDS, landing_lines_in_files, parse_landing

LANDING_COLUMNS = sorted(TELEMETRY_FIELDS)
ENRICH_COLUMNS = ["_type", "_site", "_uid"]
LABELS = ["_year", "_month", "_day", "_time_range"]
INGESTED_COLUMNS = [*LANDING_COLUMNS, *ENRICH_COLUMNS, *LABELS]


def landing_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The lines of the landing files proper: ``*.jsonl`` directly in the landing directory."""
    return landing_lines_in_files(table(spark, tables, "landing_lines"))


def landing_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed landing rows, fields unioned by name, event time filled from the file name."""
    return parse_landing(landing_lines(spark, tables))


def landing_malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    return reports.malformed_report(landing_lines(spark, tables))


def landing_file_stats(spark: SparkSession, tables: str) -> DataFrame:
    return reports.file_stats(landing_lines(spark, tables))


def landing_redelivered_lines(spark: SparkSession, tables: str) -> DataFrame:
    return reports.redelivered_lines(landing_lines(spark, tables))


def landing_late_rows(spark: SparkSession, tables: str) -> DataFrame:
    return reports.late_rows(landing_lines(spark, tables))


def device_activity(spark: SparkSession, tables: str) -> DataFrame:
    return reports.device_activity(landing_lines(spark, tables))


def landing_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    return reports.schema_drift(landing_lines(spark, tables))


def landing_delivery_lag_daily(spark: SparkSession, tables: str) -> DataFrame:
    return reports.delivery_lag_daily(landing_lines(spark, tables))


def approx_daily_devices(spark: SparkSession, tables: str) -> DataFrame:
    return reports.approx_daily_devices(landing_lines(spark, tables))


def load_rules(spark: SparkSession, tables: str, name: str):
    """The named rule set of the folder's ``ingest_rules`` table."""
    return load_rule_set(table(spark, tables, "ingest_rules"), name)


def valid_landing_rows(spark: SparkSession, tables: str, rule_set: str = "telemetry") -> DataFrame:
    """Valid rows of an ingest with the named rule set, computed without writing."""
    return valid_rows(landing_rows(spark, tables), load_rules(spark, tables, rule_set))


def landing_type_site_counts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.type_site_counts(valid_landing_rows(spark, tables))


def landing_hourly_peaks(spark: SparkSession, tables: str) -> DataFrame:
    return reports.hourly_peaks(valid_landing_rows(spark, tables))


def quarantine_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows each telemetry validate rule rejects, plus rows without an event time."""
    return reject_counts(landing_rows(spark, tables), load_rules(spark, tables, "telemetry"), time_col="omds_ts")


def _ingest(spark: SparkSession, tables: str, rule_set: str) -> tuple[IngestTarget, DataFrame]:
    rules = load_rules(spark, tables, rule_set)
    lines = landing_lines(spark, tables)
    target = IngestTarget(work_path(spark, "store"), work_path(spark, "quarantine"))
    key_types = ingest_lines(lines, rules, target, input_batch_id(lines))
    row_schema = valid_rows(parse_landing(lines), rules).schema
    return target, read_ingested(spark, target, rules, row_schema, key_types)


def ingest_landing_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the landing files with the telemetry rules; returns the store read back."""
    _, store = _ingest(spark, tables, "telemetry")
    return store.select(*INGESTED_COLUMNS)


def ingest_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest with the telemetry rules; returns the quarantined rejects read back."""
    target, _ = _ingest(spark, tables, "telemetry")
    return read_quarantine(spark, target).select(*INGESTED_COLUMNS)


SITE, WINDOW = "брусничное", (1574154000, 1576832400)
"""Site and time window (epoch seconds) of the report on an ingested store."""


def ingested_store_read(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest into daily buckets, then read one site's pressures and temperatures back by address and window."""
    target = IngestTarget(work_path(spark, "store"), work_path(spark, "quarantine"))
    lines, rules = landing_lines(spark, tables), load_rules(spark, tables, "telemetry")
    ingest_lines(lines, rules, target, input_batch_id(lines), calendar=Calendar("0 0 0 * * ?"))
    found = read_store_path(spark, target.store, address=f"*_site={SITE}", metrics="pressure,temperature", tws=WINDOW[0], twf=WINDOW[1],
                            sep="_", prefix=True)
    metrics = [f"{kind}_{metric}" for kind in ("collector", "pump", "well") for metric in ("pressure", "temperature")]
    # A type that has never sent a valid row is not in the store.
    return found.select(*store_keys(rules), "_time", *[F.col(m) if m in found.columns else F.lit(None).cast("double").alias(m) for m in metrics])


CHANGED_RULES = {"known_type": "_type IN ('well', 'collector', 'pump', 'flowmeter')",
                 "pressure_range": "pressure IS NULL OR pressure BETWEEN 0 AND 60"}
CHANGED_BEFORE = "2019-12-15"


def ingest_rule_change(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest every daily batch, then the earlier ones again under changed rules; rows stored and quarantined per batch and type."""
    rules, lines, batch = load_rules(spark, tables, "telemetry"), landing_lines(spark, tables), file_date_batch("file_name")
    target = IngestTarget(work_path(spark, "store"), work_path(spark, "quarantine"))
    ingest_lines(lines, rules, target, batch)
    changed = replace(rules, validate=tuple((name, CHANGED_RULES.get(name, rule)) for name, rule in rules.validate))
    ingest_lines(lines.where(batch < CHANGED_BEFORE), changed, target, batch)
    count = lambda rows, name: rows.groupBy("_batch", "_type").agg(F.count(F.lit(1)).alias(name))
    schema = valid_rows(parse_landing(lines), rules).schema
    counts = count(read_ingested(spark, target, rules, schema), "stored").unionByName(
        count(read_quarantine(spark, target, by_batch=True, row_schema=schema), "quarantined"), allowMissingColumns=True)
    return counts.groupBy("_batch", "_type").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("stored", "quarantined")])


def demo_ingest_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest with the demo rules and count the rows of every written leaf partition."""
    rules = load_rules(spark, tables, "demo")
    _, store = _ingest(spark, tables, "demo")
    keys = store_keys(rules)
    return store.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def ingest_replay_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest every daily batch, replay the first and the last, count the store per batch.

    All batches go in one write (each row carries its file's batch id, and dynamic
    partition overwrite keeps batches apart), then the replays rewrite only their own
    partitions. The result shows that replays neither double nor drop rows.
    """
    rules = load_rules(spark, tables, "telemetry")
    lines = landing_lines(spark, tables)
    target = IngestTarget(work_path(spark, "store"), work_path(spark, "quarantine"))
    batch = file_date_batch("file_name")
    key_types = ingest_lines(lines, rules, target, batch)
    dates = sorted(r["b"] for r in lines.select(batch.alias("b")).distinct().collect() if r["b"] is not None)
    if dates:
        replay = lines.where(batch.isin(dates[0], dates[-1]))
        ingest_lines(replay, rules, target, batch)
    row_schema = valid_rows(parse_landing(lines), rules).schema
    store = read_ingested(spark, target, rules, row_schema, key_types)
    return store.groupBy("_batch", "_time_range", "_type", "_site").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest every daily batch twice; returns the malformed lines the quarantine then holds."""
    rules = load_rules(spark, tables, "telemetry")
    target = IngestTarget(work_path(spark, "store"), work_path(spark, "quarantine"))
    for _ in range(2):
        ingest_lines(landing_lines(spark, tables), rules, target, file_date_batch("file_name"))
    return read_quarantine(spark, target, "malformed")
