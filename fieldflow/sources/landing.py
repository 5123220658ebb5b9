"""The landing zone: JSON Lines files named ``<epoch seconds>.jsonl``.

Two shapes of input are supported. A landing *directory* is read with one text scan
(``read_landing_text``); a *lines table* has one row per line with ``file_name``,
``line_no`` and ``line``. Both go through the same parser.

Parsing is a single ``from_json`` per line against a schema in which every scalar
field is a string, so a value of an unexpected type never rejects its line. A line
counts as well formed only when it holds exactly one JSON object: the text is parsed
as the two-element array ``[<line>, null]``, which fails on trailing text such as an
extra brace, a second object or bare words. Typed columns are then cast from the
decoded text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fieldflow.sources.store import list_files, literal_path

# Fields of the telemetry feed and their types; any other field is read as a string.
TELEMETRY_FIELDS: dict[str, str] = {
    "firmware": "string",
    "geo": "struct<lat:double,lon:double>",
    "note": "string",
    "object": "string",
    "object_type": "string",
    "omds_hash": "bigint",
    "omds_status": "string",
    "omds_ts": "double",
    "omds_uid": "string",
    "pad": "string",
    "pressure": "double",
    "site": "string",
    "status_code": "bigint",
    "tags": "array<string>",
    "temperature": "double",
}

TIME_FIELD = "omds_ts"
UNDECLARED = "_undeclared"
"""Column that keeps a row's fields outside the declared ones."""

_WRAP_SUFFIX = ",null]"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def landing_file_filter(file_name: Column | str = "file_name") -> Column:
    """True for names directly in the landing directory that end in ``.jsonl``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return (~c.contains("/")) & c.endswith(".jsonl")


def file_time(file_name: Column | str = "file_name") -> Column:
    """The landing time carried in a file name: the stem of ``<epoch seconds>.jsonl`` as double."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    base = F.regexp_extract(c, r"([^/]*)$", 1)
    return F.regexp_extract(base, r"^(.*)\.jsonl$", 1).try_cast("double")


def _text_struct(fields: list[str]) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))


def classify_lines(lines: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add ``_kind`` ('blank', 'malformed' or 'row') and ``_j``, the line's fields as text.

    ``lines`` needs a ``line`` column; all other columns pass through.
    """
    fields = sorted(fields or TELEMETRY_FIELDS)
    arr = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit(_WRAP_SUFFIX)), _text_struct(fields), _STRICT)
    # A one-row generator evaluates the parse once; later filters and field reads reuse it.
    parsed = lines.select("*", F.inline_outer(F.array(F.struct(arr.getItem(0).alias("_j"), F.size(arr).alias("_n")))))
    blank = F.trim(F.col("line"), F.lit(" \t\r\n")) == F.lit("")
    # The object's own brace must close the line, or text like {"a":1},null] would pass in the wrapping array.
    ok = (F.col("_n") == 2) & F.col("_j").isNotNull() & F.col("line").rlike(r"(?s)^\s*\{.*\}\s*$")
    kind = (F.when(blank, F.lit("blank"))
            .when(F.coalesce(ok, F.lit(False)), F.lit("row"))
            .otherwise(F.lit("malformed")))
    return parsed.withColumn("_kind", kind).drop("_n")


def undeclared_fields(line: Column | str, declared: Iterable[str]) -> Column:
    """The fields of a line's object that are not ``declared``, as JSON text; NULL if it has no other.

    Each value is kept as the text that a declared string field would hold, so ``read_undeclared``
    gives what declaring the field from the start would have given.
    """
    fields = F.map_filter(F.from_json(line, "map<string,string>", _STRICT), lambda name, value: ~name.isin(*declared) & value.isNotNull())
    return F.when(F.size(fields) > 0, F.to_json(fields))


def read_undeclared(rows: DataFrame, field_types: Mapping[str, str], column: str = UNDECLARED) -> DataFrame:
    """``rows`` with columns for fields that were stored before anyone declared them."""
    text = T.StructType([T.StructField(name, T.StringType()) for name in field_types])
    parsed = rows.withColumn("_parsed", F.from_json(column, text))
    others = [F.col(f"`{c}`") for c in rows.columns if c not in field_types]
    return parsed.select(*others, *typed_fields(field_types, "_parsed"))


def typed_fields(field_types: Mapping[str, str], source: str = "_j") -> list[Column]:
    """Cast each text field of ``source`` to its declared type, in name order."""
    out = []
    for name in sorted(field_types):
        dtype = field_types[name]
        raw = F.col(source).getField(name)
        if dtype == "string":
            c = raw
        elif dtype.startswith(("struct", "array", "map")):
            c = F.from_json(raw, dtype)
        else:
            c = raw.try_cast(dtype)
        out.append(c.alias(name))
    return out


def fill_event_time(time_value: Column, file_name: Column | str = "file_name") -> Column:
    """The row's own event time when present and not NULL, else the time in its file name."""
    return F.coalesce(time_value, file_time(file_name))


def parse_landing(lines: DataFrame, field_types: Mapping[str, str] | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed rows of well-formed lines, columns ordered by name, event time filled.

    ``keep`` names input columns (such as ``file_name``, ``line_no``) to carry in front.
    """
    field_types = dict(field_types or TELEMETRY_FIELDS)
    parsed = classify_lines(lines, list(field_types)).where(F.col("_kind") == "row")
    typed = [
        fill_event_time(col, "file_name").alias(name) if name == TIME_FIELD else col
        for name, col in zip(sorted(field_types), typed_fields(field_types))
    ]
    return parsed.select(*[F.col(k) for k in keep], *typed)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not blank and do not hold exactly one JSON object."""
    kept = [c for c in lines.columns if c != "line"]
    return (classify_lines(lines, ["_"])  # structure check only
            .where(F.col("_kind") == "malformed")
            .select(*kept, "line"))


def landing_lines_in_files(lines: DataFrame) -> DataFrame:
    """Restrict a lines table to the landing files proper (``*.jsonl`` directly in the directory)."""
    return lines.where(landing_file_filter("file_name"))


def read_landing_text(spark: SparkSession, path: str, skip_unreadable: bool = False,
                      files: Iterable[str] | None = None) -> DataFrame:
    """One text scan of ``<path>/*.jsonl``; other files and subdirectories are not read.

    With ``files`` only the files of these names are read, and each of them must exist.

    With ``skip_unreadable`` files that vanish or cannot be read end early instead of
    failing the job (off by default, so a lost file is never silent). Lines read before
    the fault are still there; ``landing_files`` tells which files are whole.

    Returns ``file_name``, ``line`` and two columns that locate a line inside its file,
    ``_block`` (the split's byte offset) and ``_rid`` (a row id that increases along a
    split). ``number_lines`` turns them into line numbers. A missing or empty directory
    gives zero rows.
    """
    schema = "file_name string, line string, _block bigint, _rid bigint"
    folder = path.rstrip("/")
    paths = [f"{folder}/*.jsonl"] if files is None else [f"{folder}/{literal_path(name)}" for name in files]
    try:
        reader = spark.read.option("lineSep", "\n")
        if skip_unreadable:
            reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
        raw = reader.text(paths)
    except AnalysisException as e:
        if files is None and ("PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e)):
            return spark.createDataFrame([], schema)
        raise
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )


def line_offsets(text: DataFrame) -> DataFrame:
    """Per file and split: the number of lines in earlier splits and the split's first row id.

    The table has one row per split, so it stays small however large the files are.
    """
    from pyspark.sql import Window

    blocks = text.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_rid0"))
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))


def number_lines(rows: DataFrame, text: DataFrame) -> DataFrame:
    """Attach the 1-based ``line_no`` to rows taken from ``text`` (e.g. only malformed lines).

    Only the selected rows meet the per-split offsets, so numbering a few lines does
    not shuffle the whole landing zone.
    """
    offsets = line_offsets(text).select("file_name", "_block", "_before", "_rid0")
    return (rows.join(offsets, ["file_name", "_block"], "left")
            .withColumn("line_no", (F.col("_before") + F.col("_rid") - F.col("_rid0") + 1).cast("int"))
            .drop("_before", "_rid0"))


def landing_fields(lines: DataFrame) -> dict[str, str]:
    """Name and type of every top-level field in the well-formed lines, besides those of the feed.

    Fields that the feed does not declare are strings. Of names that differ only in case,
    Spark tells one from another only with ``spark.sql.caseSensitive``; else the first is read.
    """
    rows = classify_lines(lines, ["_"]).where(F.col("_kind") == "row")
    names = rows.select(F.explode(F.json_object_keys("line")).alias("name")).distinct()
    exact = lines.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    taken = {name if exact else name.lower() for name in TELEMETRY_FIELDS}
    fields = dict(TELEMETRY_FIELDS)
    for name in sorted(r["name"] for r in names.collect()):  # as many as the result has columns
        key = name if exact else name.lower()
        if key not in taken:
            taken.add(key)
            fields[name] = "string"
    return fields


def landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Every landing file that is not empty: ``file_name``, ``skipped`` if it can't be read to its end, and its ``rows``.

    A file is whole when its lines add up to its size. ``rows`` counts well-formed lines
    and is null for skipped files.
    """
    lines = classify_lines(read_landing_text(spark, path, skip_unreadable=True), ["_"])
    read = lines.groupBy("file_name").agg(F.sum(F.octet_length("line") + 1).alias("_bytes"),
                                          F.count_if(F.col("_kind") == "row").alias("rows"))
    files = list_files(spark, path).where(landing_file_filter("path")).select(F.col("path").alias("file_name"), "length")
    missing = F.col("length") - F.coalesce("_bytes", F.lit(0))
    # The last line may lack its line break (-1), and a byte order mark (3) is no part of the text.
    skipped = ~missing.isin(0, -1, 3, 2)
    return files.join(read, "file_name", "left").select(
        "file_name", skipped.alias("skipped"), F.when(~skipped, F.coalesce("rows", F.lit(0))).alias("rows"))


def read_landing(spark: SparkSession, path: str, field_types: Mapping[str, str] | None = None,
                 skip_unreadable: bool = False) -> DataFrame:
    """All rows of the landing directory's JSON Lines files, unioned by field name.

    Without ``field_types`` the columns are the feed's fields and any other that a line
    holds. With ``skip_unreadable`` a file that can't be read whole gives no rows.
    """
    text = read_landing_text(spark, path, skip_unreadable)
    if skip_unreadable:
        text = text.join(landing_files(spark, path).where(~F.col("skipped")), "file_name", "left_semi")
    return parse_landing(text, field_types or landing_fields(text))
