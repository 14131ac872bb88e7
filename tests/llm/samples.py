"""Helpers for building small document tables. All texts are synthetic test data."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlake.operators.frames import create_small_dataframe
from orderlake.schemas import LONG, STRING, schema

DOCUMENTS = schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003space is\x1cno separator\x85here",
    "ÉCOLE école İstanbul ΟΔΟΣ straße e\u0301 \u0301x",
    "emoji 🙂🙂 and\x00nul \x00 <|endoftext|> it's 12.50€",
    "windows line\r\nWindows Line\r\n",
]

# Column names the operators use internally, including case variants, and names that need SQL quoting.
CLASHING_NAMES = (
    "doc variant Key part batch line number lost stream position place label fingerprint"
    " anchor start end term whole cleaned new_text input_0 input_1 page a.b `quoted`"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    full_rows = [
        (
            doc_id,
            text,
            text and "en",
            *(source or ["web"]),
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENTS).repartition(
        num_partitions
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def passed_through(row) -> bool:
    return all(row[name] == name for name in CLASHING_NAMES)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, vocabulary: int = 5_000, words_per_line: int = 30
) -> str:
    """Generate random text with ten words per sentence and ``words_per_line`` words per line."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "etaonrishd")
    parts = []
    for position in range(1, num_words + 1):
        parts.append(str(rng.randrange(vocabulary) + 100).translate(digits_to_letters))
        parts.append("." * (position % 10 == 0 or position == num_words))
        parts.append(
            "" if position == num_words else " " if position % words_per_line else "\n"
        )
    return "".join(parts)


def get_plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
