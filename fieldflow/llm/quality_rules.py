"""Learn readable quality rules from labelled text statistics.

Sequential covering: grow a conjunction of thresholds that singles out bad texts, prune
it on rows held back for that, keep it if it is precise enough, take the rows it covers
away, and repeat. The ordered rules become one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.common import free_worker_memory, window_hashes, word_hashes

TRAINING_ROWS = 20_000
"""Most labelled rows that the rules are learned from; they are picked by a hash of their id."""

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_distinct_words")
_SYMBOLS, _SPACES = b"#*$%&|<>", b" \t\n\v\f\r"


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all are 0 for null and empty texts."""
    if not text:
        return (0,) * len(COUNTS)
    raw = text.encode()
    words = raw.split()
    values = word_hashes(words)
    windows = window_hashes(values, 3)
    repeated = np.zeros(len(words), bool)
    if len(windows):
        order = np.argsort(windows, kind="stable")
        same = windows[order][1:] == windows[order][:-1]
        starts = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        for k in range(3):
            repeated[starts + k] = True
    lines = [line for line in raw.split(b"\n") if line.strip()]
    letters = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return (len(words), len(text) - int(letters[list(_SPACES)].sum()), int(letters[list(_SYMBOLS)].sum()),
            len(lines) - len(set(lines)), int(repeated.sum()), len(lines), int(letters[65:91].sum()), int(letters[48:58].sum()),
            len(np.unique(values)))


def _count_rows(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` for each text."""
    return np.array([text_counts(text.as_py()) for text in texts], np.int64).reshape(-1, len(COUNTS))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every text of ``docs``; rows with null or repeated ids stay."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, _count_rows(batch.column(1)).T)], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


SHARES = {
    "n_words": "n_words",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "distinct_words": "try_divide(n_distinct_words, n_words)",
    "capitals": "try_divide(n_upper, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
}
"""What rules may look at, as Spark SQL over the counts; null for texts without words."""


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(SHARES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


def _covered(rule: list[Condition], table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(table)
    return rows


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, min_rows: int = 5,
                max_conditions: int = 4) -> list[list[Condition]]:
    """Ordered conjunctions that single out ``bad`` rows; none if nothing is precise enough.

    Every third row is held back to prune and judge the rules.
    """
    held = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    options = [Condition(name, above, float(t)) for name, values in table.items() if np.isfinite(values).any()
               for t in np.unique(np.nanquantile(values, np.linspace(0.01, 0.99, 50))) for above in (True, False)]
    masks = [o.holds(table) for o in options]
    while (left & ~held & bad).sum() >= min_rows:
        rule, rows = [], left & ~held
        while len(rule) < max_conditions and (rows & ~bad).any():
            share = np.log2((rows & bad).sum() / rows.sum())
            hits = np.array([(rows & mask & bad).sum() for mask in masks])
            total = np.array([(rows & mask).sum() for mask in masks])
            gain = np.where(hits >= min_rows, hits * (np.log2(np.maximum(hits, 1) / np.maximum(total, 1)) - share), -np.inf)
            best = int(np.argmax(gain))
            if gain[best] <= 0:
                break
            rule.append(options[best])
            rows = rows & masks[best]

        def worth(part: list[Condition]) -> float:
            covered = _covered(part, table, left & held)
            return ((covered & bad).sum() + 1) / (covered.sum() + 2)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        covered = _covered(rule, table, left)
        if not rule or (covered & bad).sum() < min_precision * covered.sum() or worth(rule) < min_precision / 2:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def as_column(rules: list[list[Condition]]) -> Column:
    """The first rule that a row meets, as text; null for rows that meet none."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        meets = F.lit(True)
        for condition in rule:
            meets = meets & condition.column()
        verdict = F.when(meets, F.lit(" and ".join(map(str, rule)))).otherwise(verdict)
    return verdict


def _fails_base() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def failed_rule(statistics: DataFrame, labels: DataFrame) -> Column:
    """The first rule learned from ``labels`` that a row of statistics meets, as text; null for rows that meet none."""
    taught = (statistics.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id").where(~_fails_base())
              .select("doc_id", "quality", *[F.expr(e).cast("double").alias(n) for n, e in SHARES.items()])
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS).toArrow())
    table = {name: taught[name].to_numpy().astype(float) for name in SHARES}
    return as_column(learn_rules(table, taught["quality"].to_numpy() == 0) if len(taught) else [])


def judge_quality(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``failed_rule`` and ``kept`` to rows of text statistics.

    A text fails the base rule with under 50 words, or with over half of them in repeated
    three-word windows. The others are judged by rules learned from ``labels`` (``doc_id``,
    ``quality`` 1 or 0): at most ``TRAINING_ROWS`` labelled rows, picked by a hash of their
    id. Null labels and ids teach nothing; without labels only the base rule decides.
    ``statistics`` is read twice: pass a written table.
    """
    return (statistics.withColumn("base_failed", _fails_base()).withColumn("failed_rule", failed_rule(statistics, labels))
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()))


def keep_good(docs: DataFrame, rule: Column) -> DataFrame:
    """The rows of ``docs`` whose text meets neither the base rule nor ``rule`` (see ``failed_rule``).

    Every row is measured where it is, so no text is shuffled and ids play no part.
    """
    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([*map(pa.array, _count_rows(texts).T)], [*COUNTS])

    whole = F.struct(*[F.col(f"`{name.replace('`', '``')}`") for name in docs.columns])
    return (docs.select(whole.alias("doc"), counts("text").alias("counts")).select("doc", "counts.*")
            .where(~_fails_base() & rule.isNull()).select("doc.*"))
