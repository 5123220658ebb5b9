"""Training-data jobs over a folder of tables: each takes ``(spark, tables_dir)``.

They apply this package's operators to ``documents``, ``pages``, ``labels``, ``embeddings``
and ``benchmark`` and add digests, so that runs can be compared without their bulk.
Vocabularies are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets as secret_keys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.jobs import table
from fieldflow.llm import (byte_bpe, exact_duplicates, lm_scores, near_duplicates, packing, pseudonyms, quality_rules, ranked_search,
                           secrets, token_counts, url_filters, vector_search)
from fieldflow.llm.common import free_name, materialize
from fieldflow.llm.word_tokens import WordTokenizer

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
"""Verdict and the host and path it holds for; the longest fitting rule decides."""


def pseudonym_key(spark: SparkSession) -> str:
    """The session's ``spark.fieldflow.pseudonymKey``.

    Without it every call draws a key and forgets it, so nobody can trace the pseudonyms back.
    """
    return spark.conf.get("spark.fieldflow.pseudonymKey", None) or secret_keys.token_hex(32)


def tokenizer_file(name: str) -> str:
    """Path of a public vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, all spans as text, and a digest of the pattern spans."""
    ranks = secrets.read_word_ranks(tokenizer_file("word_bpe_49k.json"))
    found = secrets.scan_secrets(table(spark, tables_dir, "documents"), ranks)
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def piece_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram-model tokens of every document."""
    scores = token_counts.read_piece_scores(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), scores)


def domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document resembles the other texts labelled good than the rest of the corpus."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    tokenizer = WordTokenizer.load(tokenizer_file("word_bpe_49k.json"))
    encoded = lm_scores.encode_documents(docs, tokenizer)
    # Labels grow with the corpus, so they are shuffled at every size, never broadcast.
    labelled = labels.where("quality = 1 AND toxic = 0").select("doc_id", F.lit(True).alias("target")).distinct().hint("merge")
    return lm_scores.score_documents(encoded.join(labelled, "doc_id", "left").withColumn("background", F.lit(True)))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, both as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(table(spark, tables_dir, "documents"), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which one to keep."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), shingle_size=3, percent=85)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filters.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, their personal values replaced by linked pseudonyms."""
    return pseudonyms.pseudonymize(table(spark, tables_dir, "documents"), pseudonym_key(spark))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed and learned rules keep it."""
    return _judged(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")


def _judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return quality_rules.judge_quality(materialize(quality_rules.text_statistics(docs), "statistics"), labels)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return vector_search.search(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and which one to keep."""
    return exact_duplicates.exact_duplicates(table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    return ranked_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns.

    Each row is judged by its own text, also where ids are null or repeated.
    """
    statistics = materialize(quality_rules.text_statistics(docs), "statistics")
    return quality_rules.keep_good(docs, quality_rules.failed_rule(statistics, labels))


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without further near copies: of each group, one with the least ``doc_id`` stays.

    Rows are told apart by a key of their own, so those with null or repeated ids are compared, too.
    """
    rows, key = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(key), F.col("component_id").alias("group"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key]
    kept = rows.select(key, "doc_id").join(groups, key).groupBy("group").agg(first.alias(key))
    return rows.join(kept, key, "left_semi").select(*_names(docs))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms for personal values; where a text changes, ``n_chars`` is counted anew."""
    before = free_name(docs, "before")
    after = pseudonyms.pseudonymize(docs.withColumn(before, F.col("text")), key)
    length = F.when(F.col("text") != F.col(before), F.length("text")).otherwise(F.col("n_chars"))
    return after.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*_names(docs))


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for each row, and the key's name. Written once, as keys could differ from read to read."""
    key = free_name(docs, "row")
    return materialize(docs.withColumn(key, F.monotonically_increasing_id()), "rows"), key


def _names(docs: DataFrame) -> list:
    return [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]
