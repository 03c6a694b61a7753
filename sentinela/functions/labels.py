"""Labels and ratios used by the reports."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The closed-as-severe field counts as severe when it contains "sim" in any case.
SEVERE_PATTERN = "(?i)sim"
SEVERE = "grave"
NOT_SEVERE = "nao grave"


def flag_label(c: Column | str, pattern: str, yes: str, no: str) -> Column:
    """``yes`` where the text matches ``pattern`` anywhere, else ``no`` (NULL included)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(pattern), F.lit(yes)).otherwise(F.lit(no))


def severity_label(c: Column | str = "ds_encerramento_grave") -> Column:
    """'grave' or 'nao grave' from the cleaned closed-as-severe field."""
    return flag_label(c, SEVERE_PATTERN, SEVERE, NOT_SEVERE)


def is_severe(c: Column | str = "ds_encerramento_grave") -> Column:
    """True when the closed-as-severe field says severe; never NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(SEVERE_PATTERN), F.lit(False))


def token_pattern(tokens: list[str], regex: bool = False) -> str | None:
    """One alternation matching any token; tokens are trimmed and escaped.

    Returns None for an empty list, which must match nothing.
    """
    parts = [t.strip() for t in tokens]
    parts = [p for p in parts if p]
    if not parts:
        return None
    if not regex:
        parts = [re.escape(p) for p in parts]
    return "|".join(parts)


def percent_share(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` as a double; NULL when either is NULL or whole is 0."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))
