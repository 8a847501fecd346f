"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text: every code point with the
# Unicode White_Space property plus the information separators U+001C-U+001F
# (the same set as Python's str.isspace).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Unquoted CSV field values read as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "None", "nan")


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null and
    text of only white space becomes the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def null_tokens_to_null(col: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null for the placeholder tokens a CSV writer uses for missing values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)
