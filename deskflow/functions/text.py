"""Text expressions: whitespace trimming and the application's LIKE search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters JavaScript's String.trim removes: ASCII whitespace, line
# terminators and the Unicode space separators.
JS_WHITESPACE = (
    "\\t\\n\\u000B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF"
)
_TRIM_PATTERN = f"^[{JS_WHITESPACE}]+|[{JS_WHITESPACE}]+$"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def js_trim(col: Column | str) -> Column:
    """Strip leading and trailing whitespace, Unicode spaces and line breaks.

    Spark's ``trim`` strips only the space character, so a regex is used.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def is_blank(col: Column | str) -> Column:
    """True when the value is null or empty after trimming."""
    t = js_trim(col)
    return t.isNull() | (t == "")


def fold_ascii(col: Column | str) -> Column:
    """Lower-case A-Z only; accented and other letters keep their case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _UPPER, _LOWER)


def fold_ascii_text(text: str) -> str:
    return text.translate(str.maketrans(_UPPER, _LOWER))


def contains_pattern(text: str) -> str:
    """The ``%text%`` LIKE pattern for ``text``, with A-Z folded.

    ``%`` and ``_`` in the text stay wildcards; a backslash is doubled so it
    matches itself under Spark's default LIKE escape character.
    """
    return "%" + fold_ascii_text(text).replace("\\", "\\\\") + "%"


def like_contains(col: Column | str, text: str) -> Column:
    """``col LIKE %text%`` with ASCII-only case folding; null never matches."""
    return F.coalesce(fold_ascii(col).like(contains_pattern(text)), F.lit(False))
