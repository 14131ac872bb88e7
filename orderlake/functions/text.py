"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, replace, upper, url_decode

# The characters with the Unicode White_Space property. Spark's built-in trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Blank strings become empty, not null."""
    return btrim(text, lit(WHITE_SPACE))


def clean_code(text: Column | str) -> Column:
    """Normalize a currency or country code by trimming and uppercasing it."""
    return upper(strip(text))


def clean_email(text: Column | str) -> Column:
    """Normalize an email address for comparison by trimming and lowercasing it."""
    return lower(strip(text))


def percent_decode(text: Column) -> Column:
    """Percent-decode a file URI component. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
