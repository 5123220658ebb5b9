"""Groups equal those of a plain dictionary, whatever share of the rows one text has."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from fieldflow.llm.exact_duplicates import FrequentItems, exact_duplicates, frequent_digests


def test_groups_equal_a_dictionary(spark):
    rng = random.Random(2)
    texts = ["the same text"] * 300 + [f"text {k // 2}" for k in range(200)] + ["a  b", "a\t\nb", " a b", None, "", "", "x" * 100_000, "a b"]
    ids = [*range(len(texts) - 4), 5, None, None, 3]
    rng.shuffle(texts)
    rows = [(i, text, 1) for i, text in zip(ids, texts)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, digest int").repartition(5)).collect()

    sha = lambda text: hashlib.sha256(re.sub("[ \t-\r]+", " ", text or "").encode()).hexdigest()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[sha(text)].append(i)
    least = {key: min((i for i in group if i is not None), default=None) for key, group in groups.items()}
    expected = Counter((i, least[key], len(group), key) for key, group in groups.items() for i in group)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len({r["text_sha256"] for r in kept}) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_summary_error_is_bounded():
    rng = random.Random(4)
    items = [rng.choice([1, 2, 3]) if rng.random() < 0.5 else rng.randint(10, 5000) for _ in range(20_000)]
    summary, exact = FrequentItems(50), Counter(items)
    for at in range(0, len(items), 777):
        summary.add(items[at:at + 777])
    assert len(summary.counts) <= 50
    assert all(exact[i] - len(items) / 51 <= summary.counts[i] <= exact[i] for i in exact)


def test_frequent_digests_are_few_and_complete(spark):
    rows = [(b"hot",)] * 400 + [(b"warm",)] * 60 + [(str(k).encode(),) for k in range(540)]
    found = {bytes(r[0]) for r in frequent_digests(spark.createDataFrame(rows, "digest binary").repartition(7), 40).collect()}
    assert {b"hot", b"warm"} <= found and len(found) <= 40


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
