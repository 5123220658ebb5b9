"""Allow or block URLs: fixed host and path rules first, mined token combinations after.

URLs are mined for token combinations that go with a blocked label.
Combinations with enough support and confidence are matched through an inverted index.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKED = "label=block"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z lower-cased, and path; both empty for null and for URLs without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def match_rules(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null where none fits.

    A rule is ``(verdict, "host/path")``. It fits its host and every subdomain, if the
    path begins with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, start = text.split("/", 1)
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens of a URL: host labels, path segments with digits folded, query keys."""
    tagged = lambda tag, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(tag), x))
    fold = F.regexp_replace(path, r"[0-9]+", "0")
    keys = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), 1)
    return F.array_distinct(F.concat(tagged("host:", F.split(host, r"\.")), tagged("path:", F.split(fold, "/")), tagged("query:", keys)))


def mine_combinations(labelled: DataFrame, min_support: float, min_confidence: float) -> list[frozenset[str]]:
    """Token combinations that go with blocked URLs, from ``tokens`` and ``blocked`` of ``labelled``.

    Their number is bounded by the support, not by the rows: every combination takes its
    share of all URLs. Those that contain a shorter one are dropped, as they add nothing.
    """
    items = labelled.select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0] == BLOCKED).select("antecedent").collect()
    found = {frozenset(r["antecedent"]) for r in rules}
    return [c for c in found if not any(frozenset(part) in found for n in range(1, len(c)) for part in combinations(c, n))]


def matches_any(tokens: Column, found: list[frozenset[str]]) -> Column:
    """Whether ``tokens`` holds all of some combination, looked up by one token of each."""
    index = defaultdict(list)
    for combination in found:
        # The longest token tends to be the rarest, so few URLs look at the combination.
        index[max(combination, key=lambda t: (len(t), t))].append(F.array(*map(F.lit, sorted(combination))))
    if not index:
        return F.lit(False)
    lookup = F.create_map(*[x for token, group in index.items() for x in (F.lit(token), F.array(*group))])
    return F.exists(tokens, lambda t: F.coalesce(
        F.exists(F.element_at(lookup, t), lambda c: F.size(F.array_except(c, tokens)) == 0), F.lit(False)))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], min_support: float = 0.01, min_confidence: float = 0.8,
               labels: DataFrame | None = None) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``) as ``allow`` or ``block``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest fitting one, else null)
    and ``verdict``: the rule's, else ``block`` where a mined combination matches. The
    combinations are mined from ``labels`` (``url``, ``blocked``) or, without them, from all pages,
    of which those that the rules block count as blocked. Null URLs and those without ``://`` have an empty host and path, and are allowed.
    With nothing blocked, nothing is mined. Repeated rows and null ids stay; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = match_rules(F.col("host"), F.col("path"), rules)
    parts = parts.select("*", rule.alias("rule"), verdict.alias("decided"), url_tokens(F.col("host"), F.col("path"), F.col("url")).alias("tokens"))
    if labels is None:
        # Pages that no rule decides count as not blocked, so a combination common among them is not mined.
        labelled = parts.select("tokens", F.coalesce(F.col("decided") == "block", F.lit(False)).alias("blocked"))
    else:
        host, path = url_parts(F.col("url"))
        labelled = labels.select(url_tokens(host, path, F.col("url")).alias("tokens"), F.coalesce("blocked", F.lit(False)).alias("blocked"))
    mined = matches_any(F.col("tokens"), mine_combinations(labelled, min_support, min_confidence))
    return parts.select("page_id", "host", "path", "rule",
                        F.coalesce("decided", F.when(mined, "block").otherwise("allow")).alias("verdict"))
