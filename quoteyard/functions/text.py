"""String expressions: blanks, whitespace, exact formats and previews.

All are built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the feed's consumers understand it (Python's str.isspace):
# tab, line feed, vertical tab, form feed, carriage return, the separators
# \x1c-\x1f, space, next line, no-break space, ogham space mark, the spaces
# U+2000-U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space. Spark's trim() only
# strips ASCII spaces.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE_CHARS) + "]"
_WS_RUN = WHITESPACE_CLASS + "+"

# Code formats, anchored on the whole string (\A...\z: no trailing newline).
SHORT_CODE_PATTERN = r"\A[A-Z0-9]{6}\z"
ISIN_PATTERN = r"\A[A-Z]{2}[A-Z0-9]{9}[0-9]\z"

PREVIEW_LENGTH = 200


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace (a character-set trim, no regex)."""
    return F.trim(c, F.lit(WHITESPACE_CHARS))


def is_blank(c: Column) -> Column:
    """True when the value is null or holds only whitespace."""
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def one_line_preview(c: Column, length: int = PREVIEW_LENGTH) -> Column:
    """Collapse whitespace runs to one space, trim, cut to ``length`` characters
    and append '...' when cut. A null input gives ''."""
    flat = strip_ws(F.regexp_replace(F.coalesce(c, F.lit("")), _WS_RUN, " "))
    return F.when(F.length(flat) > length, F.concat(F.substring(flat, 1, length), F.lit("..."))).otherwise(flat)
