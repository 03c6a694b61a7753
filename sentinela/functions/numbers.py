"""Numbers that the register holds as text.

The extract carries counts as text such as ``34``, ``34.0``, ``-1``, ``NA``,
``1,5`` or ``trinta``.  These helpers read them without ever raising, so bad
values become NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: Java's $ would also accept a trailing line break.
# Optional sign, digits, optional point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Decimal text whose fraction is all zeros: a whole number.
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0+)?\z"
# Tests a CSV reader applies when inferring types.
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"
FLOAT_TOKEN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    return F.trim(_col(c))


def decimal_value(c: Column | str) -> Column:
    """Trimmed decimal text as a double; anything else is NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def whole_number(c: Column | str) -> Column:
    """Trimmed text holding a whole number within the int range, as an int.

    ``34`` and ``34.0`` give 34; ``34.5``, ``NA``, ``1,5`` and values beyond
    the int range give NULL.
    """
    t = trim_spaces(c)
    integer_part = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(WHOLE_TEXT), integer_part.try_cast("int"))


def age_years(c: Column | str, low: int = 0, high: int = 120) -> Column:
    """A plausible age in whole years, NULL when unreadable or out of range."""
    age = whole_number(c)
    return F.when(age.between(low, high), age)
