"""Landing parsing, directory reads, rules and the ingest round trip."""

import os

import pytest
from pyspark.sql import functions as F
from fieldflow.sources.landing import TELEMETRY_FIELDS, landing_files, malformed_lines, parse_landing, read_landing, read_landing_text

# Made-up landing lines for the tests.
LINES = [
    ("1605593222.887706.jsonl", 1, '{"omds_uid": "dev-a", "omds_hash": 71, "omds_ts": 1605593000}'),
    ("1605593222.887706.jsonl", 2, '{"omds_uid": "dev-b", "omds_hash": -8, "omds_ts": null}'),
    ("1605593222.887706.jsonl", 3, '{"omds_uid": "dev-c", "omds_hash": 15}'),
    ("1605593222.887706.jsonl", 4, '   '),
    ("1605593222.887706.jsonl", 5, '{"omds_uid": "trunc'),
    ("1605593222.887706.jsonl", 6, '{"omds_uid": "x"}}'),
    ("1605593222.887706.jsonl", 7, 'hello'),
    ("1605593222.887706.jsonl", 8, '{"site": "\\u0401\\u043b\\u043a\\u0438\\u043d\\u0441\\u043a\\u043e\\u0435", "omds_ts": 0}'),
    ("1605593222.887706.jsonl", 9, '{"site": "Ёлкинское", "pressure": "not a number"}'),
]


def lines_df(spark, rows=LINES):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_event_time_is_filled_from_file_name(spark):
    rows = {r["omds_uid"]: r["omds_ts"] for r in parse_landing(lines_df(spark)).collect() if r["omds_uid"]}
    assert rows == {"dev-a": 1605593000.0, "dev-b": 1605593222.887706, "dev-c": 1605593222.887706}


def test_malformed_lines_are_set_aside(spark):
    bad = {r["line_no"] for r in malformed_lines(lines_df(spark)).collect()}
    assert bad == {5, 6, 7}
    parsed = parse_landing(lines_df(spark))
    assert parsed.count() == 5  # blank and malformed lines give no row


def test_escaped_and_raw_text_decode_alike_and_zero_time_stays(spark):
    rows = parse_landing(lines_df(spark)).where(F.col("site").isNotNull()).collect()
    assert {r["site"] for r in rows} == {"Ёлкинское"}
    assert 0.0 in {r["omds_ts"] for r in rows}
    assert {r["pressure"] for r in rows} == {None}  # a wrong type nulls the field, not the line


def test_columns_are_sorted_by_name(spark):
    cols = parse_landing(lines_df(spark)).columns
    assert cols == sorted(TELEMETRY_FIELDS)


def write_files(root, files):
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)


def test_directory_read_ignores_other_files_and_numbers_malformed_lines(spark, scratch):
    write_files(scratch, {
        "1605593222.887706.jsonl": '{"a": 1}\n{"omds_uid": "x", "omds_hash": 1}\n{"bad\n',
        "1605593300.1.jsonl": '{"omds_uid": "y", "note": "n"}\n',
        "1605593400.2.txt": '{"omds_uid": "ignored"}\n',
        "k=1/1605593500.3.jsonl": '{"omds_uid": "nested"}\n',
    })
    rows = read_landing(spark, scratch)
    assert sorted(r["omds_uid"] or "-" for r in rows.collect()) == ["-", "x", "y"]
    from fieldflow.sources.landing import number_lines
    text = read_landing_text(spark, scratch)
    bad = number_lines(malformed_lines(text), text).select("file_name", "line_no", "line").collect()
    assert [(r["file_name"], r["line_no"], r["line"]) for r in bad] == [("1605593222.887706.jsonl", 3, '{"bad')]


def test_missing_directory_gives_zero_rows(spark, scratch):
    assert read_landing(spark, os.path.join(scratch, "nothing-here")).count() == 0


def test_line_numbers_are_exact_when_files_are_split(spark, scratch):
    from fieldflow.sources.landing import number_lines

    # Made-up file: every seventh line is truncated, so its number can be checked.
    lines = [('{"omds_uid": "dev-%04d", "omds_hash": %d, "note": "%s"}' % (i, i, "x" * (i % 50)))
             if i % 7 else '{"omds_uid": "dev-%04d", "omds_h' % i for i in range(1, 801)]
    write_files(scratch, {"1605593222.5.jsonl": "\n".join(lines) + "\n"})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        text = read_landing_text(spark, scratch)
        assert text.rdd.getNumPartitions() > 5
        bad = number_lines(malformed_lines(text), text).select("line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r["line_no"], r["line"]) for r in bad) == [(i, lines[i - 1]) for i in range(7, 801, 7)]


def test_json_is_taken_strictly(spark):
    lines = ["{'a':1}", '{"a": NaN}', '{"a":1},null]', '{"a":1}}', '{"a":1} {"b":2}', ' {"a":{"b":[1]}} \t', '{}', '[1]']
    df = spark.createDataFrame([("1605593222.5.jsonl", n, t) for n, t in enumerate(lines)], "file_name string, line_no int, line string")
    assert sorted(r["line_no"] for r in malformed_lines(df).collect()) == [0, 1, 2, 3, 4, 7]


def test_unreadable_files_are_skipped_whole_and_only_when_asked(spark, scratch):
    # Made-up files; the third one has a checksum that does not fit after its first part.
    long = "".join('{"omds_uid": "dev-%05d"}\n' % i for i in range(20_000))
    write_files(scratch, {"1605593222.5.jsonl": '{"omds_uid": "a"}\n\n{bad\n', "1605593223.5.jsonl": '{"omds_uid": "b"}', "1605593224.5.jsonl": long,
                          "1605593225.5.jsonl": ""})
    import zlib
    sums = [zlib.crc32(long.encode()[at:at + 512]) for at in range(0, len(long), 512)]
    sums[-5] ^= 1
    with open(os.path.join(scratch, ".1605593224.5.jsonl.crc"), "wb") as file:
        file.write(b"crc\0" + (512).to_bytes(4, "big") + b"".join(s.to_bytes(4, "big") for s in sums))
    with pytest.raises(Exception, match="error while reading file"):
        read_landing_text(spark, scratch).count()
    report = {r["file_name"]: (r["skipped"], r["rows"]) for r in landing_files(spark, scratch).collect()}
    assert report == {"1605593222.5.jsonl": (False, 1), "1605593223.5.jsonl": (False, 1), "1605593224.5.jsonl": (True, None)}
    assert sorted(r["omds_uid"] for r in read_landing(spark, scratch, skip_unreadable=True).collect()) == ["a", "b"]


def test_small_writes_use_several_tasks(spark, scratch):
    from fieldflow.sources.store import append_partitions

    df = spark.range(200_000).selectExpr("id % 50 AS leaf", "uuid() AS value")
    append_partitions(df, scratch, ["leaf"])
    files = [name for _, _, names in os.walk(scratch) for name in names if name.endswith(".parquet")]
    assert len(files) == 50  # one per leaf
    assert len({name.split("-")[1] for name in files}) > 3  # the writing tasks
