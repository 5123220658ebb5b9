"""fieldflow: ingest and query layer for oil-field telemetry on Spark.

The package maps DataFrames to DataFrames. Landing JSON Lines files are parsed,
enriched and validated with Spark SQL rules, bucketed by a calendar and appended
to Hive-partitioned Parquet stores. Store reads select by address, time window
and metric, merge partial observations and combine object types. Catalog jobs
describe a store's partitions and schemas from a file listing.
"""

__version__ = "0.1.0"
