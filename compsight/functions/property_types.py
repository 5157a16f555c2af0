"""Property type aliases and fuzzy matching against canonical types."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import strip

# Canonical property types, in the order that breaks ties in fuzzy matching.
CANONICAL_TYPES = (
    "Townhouse", "Detached", "Condominium", "Semi Detached",
    "High Rise Apartment", "Low Rise Apartment", "Duplex", "Triplex", "Fourplex",
)

# Normalised raw type -> canonical type.  A hit is final, even when the value
# is NULL ("not a residential property") or the empty string.
TYPE_ALIASES = {
    "rural resid": "Detached",
    "rural residential": "Detached",
    "single family": "Detached",
    "single family residence": "Detached",
    "mobiletrailer": "Detached",
    "mobile home": "Detached",
    "mobile": "Detached",
    "farm": "Detached",
    "condo apt": "Condominium",
    "condo apartment": "Condominium",
    "condo/apt unit": "Condominium",
    "common element condo": "Condominium",
    "row unit": "Townhouse",
    "row unit 2 storey": "Townhouse",
    "row unit 3 storey": "Townhouse",
    "stacked": "Townhouse",
    "duplex": "Duplex",
    "overunder": "Duplex",
    "over under": "Duplex",
    "triplex": "Triplex",
    "4 plex": "Fourplex",
    "link": "Semi Detached",
    "residential": "",
    "vacant land": None,
    "residential land": None,
    "locker": None,
    "other": None,
    "": None,
    "null": None,
}

FUZZY_THRESHOLD = 80


def normalise_type(raw: Column) -> Column:
    """Lower-case, trim, delete commas and turn hyphens into spaces."""
    t = strip(F.lower(raw))
    return F.translate(F.translate(t, ",", ""), "-", " ")


def _alias_map() -> Column:
    pairs = []
    for k, v in TYPE_ALIASES.items():
        pairs += [F.lit(k), F.lit(v).cast("string")]
    return F.create_map(*pairs)


def alias_lookup(norm: Column) -> tuple[Column, Column]:
    """``(matched, type)`` for a normalised type; NULL input counts as matched."""
    m = _alias_map()
    matched = norm.isNull() | F.map_contains_key(m, norm)
    return matched, F.when(norm.isNotNull(), F.element_at(m, norm))


def _process(s: str) -> str:
    """Lower-case, non-alphanumerics to spaces, trimmed (default fuzzy processor)."""
    return "".join(ch if ch.isalnum() else " " for ch in s.lower()).strip()


def _lcs(a: str, b: str) -> int:
    prev = np.zeros(len(b) + 1, dtype=np.int32)
    bb = np.frombuffer(b.encode("utf-32-le"), dtype=np.uint32)
    for ch in a:
        eq = bb == ord(ch)
        cur = np.zeros_like(prev)
        diag = prev[:-1] + 1
        for j in range(1, len(b) + 1):
            cur[j] = diag[j - 1] if eq[j - 1] else max(prev[j], cur[j - 1])
        prev = cur
    return int(prev[-1])


def partial_ratio(a: str, b: str) -> int:
    """Best similarity, 0 to 100, of the shorter string to any window of the longer.

    Each window is scored ``2 * LCS / (len_a + len_b)``, the indel similarity.
    """
    if not a or not b:
        return 0
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    best = 0.0
    for start in range(0, len(long) - len(short) + 1):
        window = long[start:start + len(short)]
        r = 2.0 * _lcs(short, window) / (len(short) + len(window))
        if r > 0.995:
            return 100
        best = max(best, r)
    return int(round(100 * best))


def best_canonical_type(norm: str | None, threshold: int = FUZZY_THRESHOLD) -> str | None:
    """Most similar canonical type scoring at least ``threshold``; ties go to the earlier type."""
    if norm is None:
        return None
    q = _process(norm)
    best, best_score = None, -1
    for cand in CANONICAL_TYPES:
        s = partial_ratio(q, _process(cand))
        if s > best_score:
            best, best_score = cand, s
    return best if best_score >= threshold else None


@F.pandas_udf(T.StringType())
def fuzzy_canonical_type(norms: pd.Series) -> pd.Series:
    """Vectorised wrapper of :func:`best_canonical_type` for distinct values."""
    return norms.map(lambda v: best_canonical_type(v) if isinstance(v, str) else None)
