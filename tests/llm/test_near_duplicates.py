"""Near-duplicate groups against all pairs compared one by one."""

import random

import pytest

from fieldflow.llm.near_duplicates import band_shape, least_matches, near_duplicates


def by_all_pairs(texts, size, percent):
    sets = {}
    for doc, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {d: d for d in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in texts}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80), (3, 70), (2, 50)])
def test_groups_match_all_pairs(spark, size, percent):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeinrst") for _ in range(5))
    texts = {}
    for _ in range(12):
        base = [word() for _ in range(rng.choice([20, 60, 150]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts[len(texts)] = " ".join(copy)
    chain = [word() for _ in range(100)]
    for k in range(12):  # each text resembles its neighbours, but not those further on
        texts[len(texts)] = " ".join(chain[3 * k:] + [f"w{k}x{j}" for j in range(3 * k)][::-1])
    for odd in (None, "", "  ", "One", "one", "one two", "One TWO", "ÉTÉ", "été", texts[0], "a " * 3000, "a " * 4000):
        texts[len(texts)] = odd
    docs = spark.createDataFrame([(d, t, 1) for d, t in texts.items()], "doc_id long, text string, component_id int").repartition(4)
    rows = near_duplicates(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == by_all_pairs(texts, size, percent)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None), (2, "a b c"), (2, "a b c")], "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (0, 0, True), (2, 2, True), (2, 2, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_pruning_keeps_similar_pairs():
    assert all(least < 0.85 * n for least, n in zip(least_matches(0.85, 1e-6), (32, 64, 96, 128)))


def test_bands_miss_no_pair_at_any_threshold():
    assert band_shape(85) == (40, 7)
    for percent in range(5, 101, 5):
        bands, rows = band_shape(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 1e-6
