"""String cleaning for user-entered names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, expr, lit, ltrim, nullif, when

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def fast_strip(column: str) -> Column:
    """Apply ``strip`` with a fast path for visit columns, where stripping every value would cost more than the scan.

    Values whose first and last bytes are visible ASCII characters are returned unchanged.
    """
    ends_with_visible_ascii = expr(
        f"substring(binary({column}), -1) BETWEEN binary('!') AND binary('~')"
    )
    return when(
        _starts_with_visible_ascii(column) & ends_with_visible_ascii, col(column)
    ).otherwise(strip(column))


def has_text(column: str) -> Column:
    """Return true if the value has a non-whitespace character. Most values short-circuit on the first byte."""
    return _starts_with_visible_ascii(column) | (ltrim(column, lit(WHITE_SPACE)) != "")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean_name(text: Column | str) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return null_if_empty(strip(text))


def _starts_with_visible_ascii(column: str) -> Column:
    return expr(f"{column} BETWEEN '!' AND '~'")
