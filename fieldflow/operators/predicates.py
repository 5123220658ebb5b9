"""Row and partition predicates for store reads.

Predicates on partition columns (address, selector, time-bucket overlap) become
partition filters of a Parquet scan, so pruned leaves are never listed or opened.
Predicates on stored columns are pushed to the scan where Parquet can use them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def partition_path(keys: Sequence[str]) -> Column:
    """A row's leaf path below the root: ``k1=v1/k2=v2/...`` over its partition keys.

    A NULL key is written as Spark writes it, so a NULL does not drop the row.
    """
    parts = [F.concat(F.lit(f"{k}="), F.coalesce(_q(k).cast("string"), F.lit(HIVE_NULL))) for k in keys]
    return F.concat_ws("/", *parts)


def address_filter(address: str | None, keys: Sequence[str]) -> Column:
    """Select leaves by a wildcard address ``prefix*fragment*fragment``.

    The text before the first ``*`` is a directory prefix of the leaf path (ending on a
    level boundary; a leading '/' is ignored). Every later fragment must occur as literal
    text anywhere in the path, in any order. No address, or ``*``, selects everything.
    """
    if not address or address.strip() in ("*", "/"):
        return F.lit(True)
    head, *frags = address.split("*")
    path = partition_path(keys)
    cond = F.lit(True)
    head = head.strip("/")
    if head:
        cond = cond & ((path == F.lit(head)) | path.startswith(F.lit(head + "/")))
    for frag in frags:
        if frag:
            cond = cond & path.contains(F.lit(frag))
    return cond


def parse_selector(selector: str) -> dict[str, list[str]]:
    """Parse an exact per-level selector such as ``/a=1/b=*/c=1,2/**``.

    Each ``key=value`` level constrains one key to a value or a comma list of values; a
    level containing ``*`` is free, as is any key not named.
    """
    out: dict[str, list[str]] = {}
    for level in selector.strip("/").split("/"):
        if not level or "*" in level or "=" not in level:
            continue
        key, values = level.split("=", 1)
        out[key] = values.split(",")
    return out


def selector_filter(selector: str | Mapping[str, Sequence[str]]) -> Column:
    """An AND of exact value-list tests on partition columns (exact text, no wildcards)."""
    spec = parse_selector(selector) if isinstance(selector, str) else selector
    cond = F.lit(True)
    for key, values in spec.items():
        cond = cond & _q(key).isin(list(values))
    return cond


def time_range_bounds(col: str = "_time_range") -> tuple[Column, Column]:
    """The start and end of a ``<start>-<end>`` bucket label as bigints."""
    parts = F.split(_q(col), "-")
    return parts.getItem(0).try_cast("bigint"), parts.getItem(1).try_cast("bigint")


def time_partition_filter(tws: int | None, twf: int | None, col: str = "_time_range") -> Column:
    """Keep buckets that overlap the inclusive window [tws, twf]; 0 or None is unbounded.

    True interval overlap, so a window strictly inside a bucket keeps it; a bucket
    label that cannot be read is kept, so pruning never changes a result.
    """
    lo, hi = time_range_bounds(col)
    cond = F.lit(True)
    if twf:
        cond = cond & F.coalesce(lo <= F.lit(twf), F.lit(True))
    if tws:
        cond = cond & F.coalesce(hi >= F.lit(tws), F.lit(True))
    return cond


def time_window(tws: int | None, twf: int | None, col: str = "_time") -> Column:
    """Inclusive bounds on the observation time; 0 or None leaves a side open."""
    cond = F.lit(True)
    if tws:
        cond = cond & (_q(col) >= F.lit(tws))
    if twf:
        cond = cond & (_q(col) <= F.lit(twf))
    return cond


_OPS = {
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
}


# Row terms are used as filters, where a NULL result drops the row just as false does, so a
# comparison with NULL fails. They are left unwrapped so that Parquet can take them as
# pushed filters (comparisons, IN, StringContains).


def compare(field: str, op: str, value: Any) -> Column:
    """Compare a column with a typed literal; as a filter, NULL fails the test."""
    return _OPS[op](_q(field), F.lit(value))


def in_list(field: str, values: Sequence[Any], negate: bool = False) -> Column:
    """Value-list test. Negated, a value passes only if it differs from every listed value."""
    c = _q(field).isin(list(values))
    return ~c if negate else c


def contains_text(field: str, text: str, negate: bool = False) -> Column:
    """Literal substring test (no wildcards: '_' and '%' are plain characters)."""
    c = _q(field).contains(F.lit(text))
    return ~c if negate else c


def all_of(conds: Sequence[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out
