"""Text statistics against plain counting, and rules learned from labelled rows."""

import random

from fieldflow.llm.quality_rules import judge_quality, text_statistics

WORDS = "[^\x20\x09-\x0d]+"


def plain(text):
    import re

    text = text or ""
    words = re.findall(WORDS, text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORDS, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_counting(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a a a a", "a b c a b c", "é\x1cx\x85y ##", "x\r\nx\r\nx\n\n y\ny ", "<a> | b & c", "\x0b\x0ca"]
    texts += [" ".join(rng.choice("ab\nc") for _ in range(n)) for n in (5, 50, 200)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(None, "a", 1)], "doc_id long, text string, n_words int")
    for r in text_statistics(docs).collect():
        expected = plain(texts[r.doc_id] if r.doc_id is not None else "a")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_rules_hold_on_unseen_texts(spark):
    # Junk made up for this test: words followed by symbols, or in capitals.
    rng = random.Random(6)

    def text(bad):
        words = ["".join(rng.choice("aeinrstlo") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(60, 200))]
        return " ".join(words) if not bad else " ".join(w + "$$" for w in words) if bad == 1 else " ".join(words).upper()

    kinds = [rng.choice([0, 0, 1, 2]) for _ in range(400)]
    docs = spark.createDataFrame([(k, text(b)) for k, b in enumerate(kinds)] + [(900, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(not b), "x") for k, b in enumerate(kinds[:250])] + [(None, 0, "x"), (399, None, "x")],
                                   "doc_id long, quality int, kept string")
    judged = judge_quality(text_statistics(docs), labels).collect()
    assert len(judged) == 402
    unseen = [r.kept == (not kinds[r.doc_id]) for r in judged if r.doc_id is not None and 250 <= r.doc_id < 400]
    assert sum(unseen) >= 0.97 * len(unseen)
    assert [(r.base_failed, r.kept) for r in judged if r.doc_id in (900, None)] == [(True, False)] * 2
    only_base = judge_quality(text_statistics(docs), labels.limit(0)).where("NOT kept").collect()
    assert {r.doc_id for r in only_base} == {900, None}
    assert judge_quality(text_statistics(docs.limit(0)), labels).count() == 0
