"""The store: Hive-partitioned Parquet, one directory level per partition key.

Writers cluster rows on the partition columns before writing, so each leaf gets few
files, and use AQE's rebalance so that one hot leaf is split over several tasks
instead of landing in one. Readers declare partition columns as strings, so labels
such as ``07`` or ``01`` keep their text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import contextmanager
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fieldflow.operators.predicates import HIVE_NULL, address_filter, time_partition_filter

BATCH_LEVEL, TIME_LEVEL = "_batch", "_time_range"
PARTITIONED_FILES = 5_000
"""Files up to which a scan leaves the partition columns to Spark."""


def _clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Rebalance (not repartition): AQE splits a skewed leaf into several tasks.
    return df.hint("rebalance", *keys) if keys else df


@contextmanager
def many_tasks(spark: SparkSession):
    """Let small writes use all cores: leaves cost time per file, however few bytes they hold.

    Writes that run at the same time need this around them all, as each puts the setting back.
    """
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "32k")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_leaves(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Add ``df`` to the store at ``path``, one file per leaf and task, in the folders that Spark would use.

    Without its native library, Hadoop's local file system starts a process for every folder and file
    that Spark writes, which takes far longer than the rows of a leaf. Here each task writes its own
    leaves, one open file at a time. A repeated task replaces its files.
    """
    base, name = qualified(df.sparkSession, path), uuid.uuid4().hex
    levels = [f"_level_{i}" for i in range(len(keys))]

    def write(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyarrow import fs
        from pyspark import TaskContext

        filesystem, top = fs.FileSystem.from_uri(base)
        task = TaskContext.get()
        file = f"part-{task.partitionId():05d}-{name}.snappy.parquet"
        escaped = lambda text: re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", text)
        leaf = folder = writer = None
        held, size = [], 0

        def flush():
            nonlocal size
            if held:
                writer.write_table(pa.Table.from_batches(held))
            held.clear()
            size = 0

        def close():
            flush()
            writer.close()
            filesystem.move(f"{folder}/.{file}.{task.taskAttemptId()}", f"{folder}/{file}")

        for batch in batches:
            rows, runs, start = batch.drop_columns([*levels, "_leaf"]), pc.run_end_encode(batch["_leaf"]), 0
            for end, value in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                if value != leaf:
                    if writer:
                        close()
                    values = [batch[level][start].as_py() for level in levels]
                    folder = "/".join([top, *[f"{escaped(k)}={HIVE_NULL if v is None else escaped(v)}" for k, v in zip(keys, values)]])
                    filesystem.create_dir(folder)
                    leaf, writer = value, pq.ParquetWriter(f"{folder}/.{file}.{task.taskAttemptId()}", rows.schema, filesystem=filesystem)
                held.append(rows.slice(start, end - start))
                size += held[-1].nbytes
                if size > 64 << 20:
                    flush()
                start = end
        if writer:
            close()
        yield pa.RecordBatch.from_pydict({"done": pa.array([True])})

    texts = [F.col(f"`{k}`").cast("string") for k in keys]
    texts = [F.when(~text.isin("", HIVE_NULL), text) for text in texts]  # these share the folder of NULL
    stored = [F.col(f"`{c}`") for c in df.drop(*keys).columns]
    (df.select(*stored, *[text.alias(level) for text, level in zip(texts, levels)], F.to_json(F.array(*texts)).alias("_leaf"))
     .sortWithinPartitions("_leaf").mapInArrow(write, "done boolean").agg(F.count("done")).collect())


def write_store(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Replace the whole target with ``df`` partitioned by ``keys``; returns an empty frame.

    Static overwrite: partitions that only the previous content had are removed too. On a local or
    mounted file system the new leaves are written beside the target and moved there once complete.
    """
    spark = df.sparkSession
    overwrite = lambda rows: (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
                              .partitionBy(*keys).parquet(path))
    with many_tasks(spark):
        if not keys or not qualified(spark, path).startswith("file:"):
            overwrite(_clustered(df, keys))
        else:
            hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
            target = hadoop.Path(qualified(spark, path))
            staged = hadoop.Path(target.getParent(), f"_staged-{uuid.uuid4().hex}")  # readers pass over such names
            files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            files.mkdirs(staged)
            try:
                write_leaves(_clustered(df, keys), staged.toString(), keys)
                overwrite(df.limit(0))
                for folder in files.listStatus(staged):
                    if not files.rename(folder.getPath(), hadoop.Path(target, folder.getPath().getName())):
                        raise OSError(f"cannot move {folder.getPath().toString()} to {path}")
            finally:
                files.delete(staged, True)
    return spark.createDataFrame([], df.schema)


def append_partitions(df: DataFrame, path: str, keys: Sequence[str], max_records: int = 0) -> None:
    """Write ``df`` into ``path`` replacing only the partitions it holds rows for.

    No file gets more than ``max_records`` rows, unless that is 0.
    """
    with many_tasks(df.sparkSession):
        (_clustered(df, keys).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_records)
         .partitionBy(*keys).parquet(path))


def replace_batches(df: DataFrame, path: str, keys: Sequence[str], batches: Sequence[str | None]) -> None:
    """Write ``df`` partitioned by ``keys``, of which the first names each row's batch.

    Everything that the table held of ``batches`` goes, also in partitions that ``df`` does not
    fill, and other batches stay as they are. Batches the table lacks, as in every first ingest,
    cost nothing; one it holds is emptied by a static overwrite of its folder before the write.
    """
    spark, (batch, *below) = df.sparkSession, keys
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    folders = [f"{path}/{batch}={HIVE_NULL if name is None else escape(name)}" for name in batches]
    nothing = df.drop(batch).limit(0)

    def clear(folder: str) -> None:
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*below).parquet(folder)

    if path_exists(spark, path):
        with ThreadPool(8) as pool:
            pool.map(clear, [folder for folder in folders if path_exists(spark, folder)])
    append_partitions(df, path, keys)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def string_keys_schema(data_schema: T.StructType, keys: Sequence[str],
                       key_types: Mapping[str, T.DataType] | None = None) -> T.StructType:
    """A read schema with ``keys`` as partition columns (strings unless typed) after the stored columns."""
    key_types = key_types or {}
    fields = [f for f in data_schema.fields if f.name not in keys]
    return T.StructType(fields + [T.StructField(k, key_types.get(k, T.StringType())) for k in keys])


def scan_store(spark: SparkSession, root: str, keys: Sequence[str], data_schema: T.StructType | str | None = None,
               paths: Sequence[str] | None = None, key_types: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Read a store (or some of its leaves) with ``keys`` as partition columns, strings by default.

    Without ``data_schema`` the stored columns come from merging the Parquet footers.
    ``paths`` narrows the read to globs or leaf directories below ``root``.
    """
    targets = list(paths) if paths else [root]
    by_path = _has_many_leaves(spark, root, keys, targets)
    reader = spark.read.option("recursiveFileLookup", "true") if by_path else spark.read.option("basePath", root)
    if data_schema is None:
        data_schema = reader.option("mergeSchema", "true").parquet(*targets).schema
    elif isinstance(data_schema, str):
        data_schema = T._parse_datatype_string(data_schema)
    schema = string_keys_schema(data_schema, keys, key_types)
    stored = [f for f in schema.fields if f.name not in keys]
    if not by_path:
        return reader.schema(schema).parquet(*targets).select(*keys, *[f.name for f in stored])
    path, top = _decoded(F.col("_metadata.file_path")), _path_in_file_system(spark, root)
    below = F.substring(path, F.locate(top, path) + F.lit(len(top)), F.lit(1 << 30))
    levels = [value.cast(schema[key].dataType).alias(key) for key, value in zip(keys, path_keys(below, keys, is_uri=False))]
    return reader.schema(T.StructType(stored)).parquet(*targets).select(*levels, *[F.col(f"`{f.name}`") for f in stored])


def _path_in_file_system(spark: SparkSession, path: str) -> str:
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(qualified(spark, path)).toUri().getPath()


def _has_many_leaves(spark: SparkSession, root: str, keys: Sequence[str], targets: Sequence[str]) -> bool:
    """Whether a scan should take its ``keys`` from the files' paths.

    The time that Spark takes to find the partition columns grows with the square of the number of
    leaves. Filters on keys taken from the paths leave out files just as well. Stores of a single
    level have few leaves, and are not listed for this.
    """
    if len(keys) < 2:
        return False
    files = spark.read.option("recursiveFileLookup", "true").schema("_time bigint").parquet(*targets)._jdf.inputFiles()
    if len(files) <= PARTITIONED_FILES:
        return False
    below = unquote(files[0]).split(_path_in_file_system(spark, root), 1)[-1]
    return {level.split("=", 1)[0] for level in below.split("/")[:-1] if "=" in level} == set(keys)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as ``path`` (relative, '/'-separated), ``length`` and ``modification_time``.

    The listing is a ``binaryFile`` scan that never reads file contents. A missing root
    gives zero rows.
    """
    schema = "path string, length bigint, modification_time timestamp"
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(root).select("path", "length", "modificationTime"))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
    # Paths come back as qualified URIs (file:/..., hdfs://...); keep the part below the root.
    prefix = qualified(spark, root).rstrip("/") + "/"
    rel = F.when(F.col("path").startswith(prefix), F.substring("path", len(prefix) + 1, 1 << 30))
    return files.select(rel.alias("path"), "length", F.col("modificationTime").alias("modification_time"))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as Spark's file sources report it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def _key_names() -> Column:
    dirs = F.slice(F.split("path", "/"), 1, F.size(F.split("path", "/")) - 1)
    # The level that tells ingest batches apart is no key of the data.
    return F.filter(F.transform(dirs, lambda d: F.substring_index(d, "=", 1)), lambda name: name != BATCH_LEVEL)


def key_sequences(listing: DataFrame) -> list[list[str]]:
    """The distinct sequences of partition key names above the data files of a listing.

    A store whose object types nest to different depths has several; the result is
    a handful of short lists, so it is collected.
    """
    data = listing.where(F.col("path").endswith(".parquet"))
    rows = data.select(_key_names().alias("keys")).distinct().collect()
    return sorted([list(r["keys"]) for r in rows], key=lambda ks: (len(ks), ks))


def _all_keys(sequences: list[list[str]]) -> list[str]:
    return list(dict.fromkeys(key for sequence in reversed(sequences) for key in sequence))


def _decoded(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))  # a plus sign is no blank in a path


def path_keys(path: Column, keys: Sequence[str], is_uri: bool = True) -> list[Column]:
    """The value of each ``key=value`` directory in a file's path, as written text; NULL where the path has none.

    ``is_uri`` says that the path is encoded once more, as ``_metadata.file_path`` is.
    """
    out = []
    for key in keys:
        value = F.regexp_extract(_decoded(path) if is_uri else path, f"(?:^|/){re.escape(key)}=([^/]*)/", 1)
        out.append(F.when((value != "") & (value != HIVE_NULL), _decoded(value)).alias(key))
    return out


def read_store_root(spark: SparkSession, root: str, listing: DataFrame | None = None, address: str | None = None,
                    tws: int | None = None, twf: int | None = None, data_schema: T.StructType | None = None) -> DataFrame:
    """Read the stored rows under a root that holds several object types and leaf schemas.

    One recursive scan reads the leaves, whatever their depth, with their schemas merged
    by name. Partition keys are text taken from each file's path, so ``07`` stays ``07``.
    ``address`` and the window of ``_time_range`` labels choose leaves from the file listing
    before anything is read, so the files of other leaves are never opened; with
    ``data_schema`` not even their footers are.
    """
    listing = (listing if listing is not None else list_files(spark, root)).where(F.col("path").endswith(".parquet"))
    keys = _all_keys(key_sequences(listing))
    if not keys and listing.isEmpty():
        return spark.createDataFrame([], "_time bigint")
    chosen = address_filter(address, keys)
    if TIME_LEVEL in keys and (tws or twf):
        chosen = chosen & time_partition_filter(tws, twf, TIME_LEVEL)
    reader = spark.read.option("recursiveFileLookup", "true")
    schema = data_schema or reader.option("mergeSchema", "true").parquet(root).schema
    paths = [root]
    if address or tws or twf:
        leaf = F.regexp_extract("path", "^(.*)/", 1).alias("leaf")
        leaves = listing.select(leaf, *path_keys(F.col("path"), keys, is_uri=False)).where(chosen).select("leaf").distinct()
        paths = [f"{root.rstrip('/')}/{literal_path(r['leaf'])}" for r in leaves.collect()]  # Spark lists them on the driver, too
        if not paths:
            return spark.createDataFrame([], T.StructType([*[T.StructField(k, T.StringType()) for k in keys], *schema.fields]))
    rows = reader.schema(schema).parquet(*paths)
    rows = rows.select(*path_keys(F.col("_metadata.file_path"), keys), *[F.col(f"`{c}`") for c in rows.columns])
    return rows.where(chosen)  # a chosen leaf may have others below it


def literal_path(path: str) -> str:
    """A path in which no character is a wildcard."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def object_types(spark: SparkSession, root: str, type_key: str = "_type") -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """The object types stored below ``root``: their rows and partition keys.

    A type is a value of the partition key ``type_key``, at whatever level it is, or else a
    folder directly below the root. Every type keeps its own keys and stored columns. Filters
    on the keys prune its scan, unless its leaves lie at different depths.
    """
    listing = list_files(spark, root).where(F.col("path").endswith(".parquet"))
    level = F.regexp_extract("path", f"(?:^|/)({re.escape(type_key)}=[^/]*)/", 1)
    kinds = [r[0] for r in listing.select(level).where(level != "").distinct().collect()]
    if not kinds:
        level = F.substring_index("path", "/", 1)
        kinds = [r[0] for r in listing.where(~level.contains("=") & F.col("path").contains("/")).select(level).distinct().collect()]
    found = {}
    for kind in kinds:
        below, base = listing.where(level == kind), root.rstrip("/")
        if "=" in kind:
            above = [r[0] for r in below.select(F.size(F.split(F.substring_index("path", kind, 1), "/")) - 1).distinct().collect()]
            paths = ["/".join([base, *["*"] * depth, literal_path(kind)]) for depth in above]
            name = unquote(kind.split("=", 1)[1])
        else:
            below = below.withColumn("path", F.substring("path", len(kind) + 2, 1 << 30))
            base, paths, name = f"{base}/{kind}", None, kind
        sequences = key_sequences(below)
        if len(sequences) == 1:
            found[name] = scan_store(spark, base, sequences[0], paths=paths), tuple(sequences[0])
        else:
            found[name] = read_store_root(spark, base, below), tuple(_all_keys(sequences))
    return found
