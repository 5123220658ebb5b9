"""Pseudonyms keep their format, link equal values and leave other text alone."""

import datetime as dt
import ipaddress
import re

from pyspark.sql import functions as F

from fieldflow.llm.pseudonyms import pseudonym, pseudonymize

# Personal data made up for this test.
VALUES = ["anna.K7@mail.example.com", "10.20.30.255", "2019-02-28", "+1 (017) 555-7713", "4111 1111 1111 1111", "9807915762804490", "123-45-6789"]


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, found string")
    rows = pseudonymize(docs, key).orderBy("doc_id").collect()
    assert [(r.doc_id, r.found) for r in rows] == [(k, "x") for k in range(len(texts))]
    return [r.text for r in rows]


def test_values_keep_their_format_and_stay_linked(spark):
    first, second = replaced(spark, ["See " + ", ".join(VALUES) + "!", "\n".join(reversed(VALUES))])
    new = second.split("\n")[::-1]
    assert first == "See " + ", ".join(new) + "!"
    for old, value in zip(VALUES, new):
        assert value != old and ("." in old and "@" not in old or shape(value) == shape(old))
    assert new[0].endswith("@mail.example.com") and all(0 <= int(p) <= 255 for p in new[1].split("."))
    digits = [int(d) for d in new[4] if d.isdigit()][::-1]
    assert sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0
    assert replaced(spark, VALUES, key="other") != replaced(spark, VALUES)


def test_other_text_stays(spark):
    texts = [None, "", "In 2019 well 42 gave 1234.5 m3, 99.8 %", "1.2.3 and 256.1.1.1", "2019-02-31", "deadbeef12345678901234", "a@b", "x" * 100_000, "é1234567890123é" * 0]
    assert replaced(spark, texts) == texts
    assert pseudonymize(spark.createDataFrame([], "text string"), "k").count() == 0


def test_different_values_stay_different(spark):
    days = spark.range(3000).select(F.date_add(F.lit("2015-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("v"))
    numbers = spark.range(1000).select(F.format_string("%03d-00-0000", "id").alias("v"))
    for values in (days, numbers):
        assert values.select(pseudonym(F.col("v"), "k")).distinct().count() == values.count()


def test_further_formats_are_replaced_within_their_format(spark):
    # Personal data made up for this test.
    values = ["555-123-4567", "555.123.4567", "+1.555.123.4567", "1-555-123-4567", "12/31/1999", "31/12/1999", "31.12.1999", "12.31.1999", "31-12-1999",
              "+33 6 12 34 56 78", "0171-1234567", "030 12345678", "555 123 4567", "1999/12/31",
              "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "3782 822463 10005"]
    new = replaced(spark, ["\n".join(values)])[0].split("\n")
    assert all(a != b and shape(a) == shape(b) for a, b in zip(values, new)), new
    for old, value in zip(values[4:9], new[4:9]):
        first, second, year = map(int, re.split("[./-]", value))
        month, day = (first, second) if old.startswith("12") else (second, first)
        dt.date(year, month, day)
    for iban in (v.replace(" ", "") for v in new[14:16]):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert [v[:2] for v in new[14:16]] == ["DE", "GB"]
    digits = [int(d) for d in new[16] if d.isdigit()][::-1]
    assert sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0
    name, domain = replaced(spark, ["andré.k@example.org"])[0].split("@")
    assert domain == "example.org" and name[4:6] == "é." and name[:4] != "andr"
    stamp, day = replaced(spark, ["1999-12-31T23:59:58Z", "1999-12-31"])
    assert stamp == day + "T23:59:58Z" and day != "1999-12-31"
    same = ["31.02.1999", "13/13/1999", "DE00370400440532013000", "version 1.12.2019.4"]
    assert replaced(spark, same) == same


def test_written_dates_stay_different(spark):
    day = F.date_add(F.lit("2015-01-01").cast("date"), F.col("id").cast("int"))
    days = spark.range(1000).select(F.explode(F.array(F.date_format(day, "MM/dd/yyyy"), F.date_format(day, "dd/MM/yyyy"))).alias("v")).distinct()
    assert days.select(pseudonym(F.col("v"), "k")).distinct().count() == days.count()


def test_short_and_named_dates_and_network_addresses(spark):
    # Personal data made up for this test.
    values = ["31.12.99", "12/31/99", "31/12/99", "29.02.00", "12 March 1999", "March 12, 1999", "12 Mar 1999", "Mar 12 1999",
              "2001:db8::8a2e:370:7334", "fe80:0:0:0:1ff:fe23:4567:890a", "5551234567", "0171234567", "123 45 6789", "j@example.org"]
    new = replaced(spark, ["\n".join(values)])[0].split("\n")
    assert all(a != b for a, b in zip(values, new)), new
    assert all(shape(a) == shape(b) for a, b in zip(values[:4] + values[10:], new[:4] + new[10:])), new
    for value, form in zip(new[:8], ["%d.%m.%y", "%m/%d/%y", "%d/%m/%y", "%d.%m.%y", "%d %B %Y", "%B %d, %Y", "%d %b %Y", "%b %d %Y"]):
        dt.datetime.strptime(value, form)
    day = dt.datetime.strptime(new[4], "%d %B %Y")
    assert [dt.datetime.strptime(v, f) for v, f in zip(new[5:8], ["%B %d, %Y", "%d %b %Y", "%b %d %Y"])] == [day] * 3
    for old, value in zip(values[8:10], new[8:10]):
        assert ipaddress.ip_address(value) and value[:5] == old[:5] and re.sub("[0-9a-f]", "x", value) == re.sub("[0-9a-f]", "x", old)
    same = ["31.02.99", "31 February 1999", "version 1.12.20", "10.12.14.300", "1573000000", "0.2345678901", "std::abc::def", "12:30:45", "March 2019", "in May 12 wells"]
    assert replaced(spark, same) == same


def test_short_dates_stay_different(spark):
    day = F.date_add(F.lit("2015-01-01").cast("date"), F.col("id").cast("int"))
    days = spark.range(1000).select(F.explode(F.array(F.date_format(day, "MM/dd/yy"), F.date_format(day, "dd/MM/yy"))).alias("v")).distinct()
    assert days.select(pseudonym(F.col("v"), "k")).distinct().count() == days.count()
