"""Text cleaning: fold to ASCII and strip punctuation, entirely JVM-side.

Cleaning a value means: decompose it by Unicode NFKD, drop every non-ASCII
character, then drop every character that is not an ASCII letter, digit,
underscore or white space.  White space is the ASCII set that Python's ``\\s``
matches: space, tab, line feed, vertical tab, form feed, carriage return and
U+001C to U+001F.  Nothing is trimmed and case is kept.

Cleaning acts on each code point independently, so Latin-1 text (all the
register's extracts hold) is cleaned by one ``translate`` that folds and
deletes in a single pass, from a table generated here by ``unicodedata``;
``translate`` is about three times cheaper than a deleting ``regexp_replace``
on long text.  Values holding a character above U+00FF, or one of the three
fractions that expand to two digits, take the general path: ICU's NFKD
decomposition (shipped with Spark) through ``reflect``.  Both paths stay in
the JVM; no Python worker is involved.
"""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII characters that survive cleaning: letters, digits, underscore and the
# white space that Python's regex class \s matches in ASCII.
KEPT_ASCII = frozenset(
    string.ascii_letters + string.digits + "_" + " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"
)

# Java regex that deletes everything outside KEPT_ASCII.
NOT_KEPT_PATTERN = r"[^A-Za-z0-9_ \t\n\x0B\f\r\x1C-\x1F]"


def clean_text_python(value: str | None) -> str | None:
    """Cleaning in plain Python: the definition the Spark paths must match."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")
    return "".join(ch for ch in folded if ch in KEPT_ASCII)


def _latin1_fold_table() -> tuple[str, str, dict[str, str]]:
    """Translate strings and multi-character expansions for U+0000..U+00FF.

    ``source[i]`` becomes ``target[i]``; characters of ``source`` past the end
    of ``target`` are deleted (Spark's ``translate`` semantics).  The three
    fractions that clean to two digits are returned as expansions.
    """
    mapped, deleted, expand = [], [], {}
    for code in range(0x100):
        ch = chr(code)
        out = clean_text_python(ch)
        if out == ch:
            continue
        if len(out) == 1:
            mapped.append((ch, out))
        elif out:
            expand[ch] = out
        else:
            deleted.append(ch)
    source = "".join(ch for ch, _ in mapped) + "".join(deleted)
    target = "".join(out for _, out in mapped)
    return source, target, expand


LATIN1_SOURCE, LATIN1_TARGET, LATIN1_EXPANSIONS = _latin1_fold_table()


def _latin1_clean(c: Column, expand: bool = True) -> Column:
    if expand:
        for ch, out in LATIN1_EXPANSIONS.items():
            c = F.replace(c, F.lit(ch), F.lit(out))
    return F.translate(c, LATIN1_SOURCE, LATIN1_TARGET)


def _decompose(c: Column) -> Column:
    """ICU's NFKD decomposition; the caller keeps NULL away from it."""
    return F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"),
                           c, F.lit(True))


def nfkd(c: Column) -> Column:
    """Unicode NFKD decomposition (ICU, JVM-side); NULL stays NULL."""
    return F.when(c.isNotNull(), _decompose(c))


def clean_text(c: Column | str, latin1_only: bool = False) -> Column:
    """Fold a text column to ASCII and delete punctuation.

    ``latin1_only=True`` skips the check for characters above U+00FF; use it
    only when the input is known to be Latin-1.
    """
    c = F.col(c) if isinstance(c, str) else c
    if latin1_only:
        return _latin1_clean(c)
    # The three fractions that expand to two digits are not in the translate
    # table, so they survive it as non-ASCII and take the general path.
    fast = _latin1_clean(c, expand=False)
    general = F.regexp_replace(_decompose(c), NOT_KEPT_PATTERN, "")
    # The Latin-1 pass leaves only ASCII unless the value held a character
    # above U+00FF; equal byte and character lengths prove it is ASCII.
    # NULL takes the first branch, so the decomposition never sees NULL.
    return F.when(c.isNull() | (F.octet_length(fast) == F.length(fast)), fast).otherwise(general)


def strip_punctuation(c: Column | str) -> Column:
    """Delete every character except ASCII letters, digits, underscore and white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, NOT_KEPT_PATTERN, "")


def ascii_fold(c: Column | str) -> Column:
    """NFKD-decompose and drop every non-ASCII character; punctuation stays."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(nfkd(c), "[^\\x00-\\x7F]", "")


# White space that surrounds values: the ASCII set that cleaning keeps.
WHITESPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"


def strip_whitespace(c: Column | str) -> Column:
    """Trim surrounding white space (not only spaces) from both ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITESPACE))
