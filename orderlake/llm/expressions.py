"""Column expressions that the corpus operators use to split text into words and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_extract_all, split

# ASCII whitespace characters that delimit words. Equivalent to \s in Java regular expressions.
WHITE_SPACE = " \t\n\x0b\x0c\r"
_WORD_PATTERN = r"\S+"


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(_WORD_PATTERN)).cast("long")


def lines(text: Column) -> Column:
    """Split text on line feeds. An empty text yields one empty line."""
    return split(text, "\n")
