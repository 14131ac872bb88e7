"""Rule-based quality filtering: drop failing lines, then reject documents that lose too much text.

Runs as a single projection of built-in functions, with no shuffle and no Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from orderlake.functions.binding import expand_struct_once, let
from orderlake.llm.corpus import Corpus
from orderlake.llm.expressions import lines, split_words

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Link and button labels, matched only against a whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|\z)|[。！？]"""
_MENU_SEPARATOR_PATTERN = "[|›·•]"
_NOISY_PUNCTUATION_PATTERN = "[#*$%&<>!?=~^]"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_mark_share: float = 0.1
    menu_entry_chars: int = 30
    notice_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return every document with its cleaned ``text``, quality metrics and a ``kept`` flag.

    A line is removed, and counted in ``n_<rule>_lines``, by the first rule that it fails:

    - ``navigation``: it is a link label, or short entries between separators such as ``|``.
    - ``boilerplate``: it is a short notice containing a boilerplate phrase.
    - ``punctuation``: it has no sentence terminator, or too many symbols and exclamation marks.

    The other metrics describe the original text: ``n_words``; ``word_chars``; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words covered by repeated trigrams. ``base_failed`` flags a text that is too short or too
    repetitive. ``kept`` also requires ``lost_share``, the fraction of characters removed, to be
    within its limit.

    Blank lines are preserved. A null or empty text has all-zero counts and is rejected. Rows are
    evaluated independently, so duplicates get the same result. See ``corpus`` for how extra columns
    are handled.
    """
    corpus = Corpus(docs)
    evaluated = _evaluate_corpus(corpus, rules)
    metric_columns = [
        name
        for name in evaluated.columns
        if name not in (*corpus.rows.columns, "cleaned")
    ]
    return corpus.rewritten(
        evaluated, col("cleaned"), **{name: col(name) for name in metric_columns}
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the cleaned documents that pass ``evaluate_documents``, with their input columns."""
    corpus = Corpus(docs)
    return corpus.rewritten(
        _evaluate_corpus(corpus, rules).filter("kept"), col("cleaned")
    )


def _evaluate_corpus(corpus: Corpus, rules: QualityRules) -> DataFrame:
    with_counts = corpus.rows.select("*", expand_struct_once(_text_counts(corpus.text)))
    cleaned = with_counts.select(
        "*", expand_struct_once(_clean_lines(corpus.text, rules))
    )
    removed_chars = F.length(corpus.text) - F.length("cleaned")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    with_metrics = cleaned.withColumns(
        {
            "lost_share": removed_chars / greatest(F.length(corpus.text), lit(1)),
            "base_failed": (col("n_words") < rules.min_words) | is_repetitive,
        }
    )
    passes_checks = ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
    return with_metrics.withColumn("kept", passes_checks)


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        return struct(line.alias("line"), _first_failed_rule(line, rules).alias("rule"))

    def summarise(results: Column) -> Column:
        def count_failures(rule: str) -> Column:
            failures = F.filter(
                results["rule"], lambda failed_rule: failed_rule == rule
            )
            return size(failures).cast("long").alias(f"n_{rule}_lines")

        valid_lines = F.filter(results, lambda entry: entry["rule"].isNull())["line"]
        return struct(
            array_join(valid_lines, "\n").alias("cleaned"),
            *map(count_failures, LINE_RULES),
        )

    return let(transform(lines(text), evaluate_line), summarise)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    length = F.length(line)
    is_menu = let(
        _count_matches(line, _MENU_SEPARATOR_PATTERN),
        lambda count: (count >= 2) & (length <= (count + 1) * rules.menu_entry_chars),
    )
    is_label = line.rlike(
        rf"\A\W*+{_build_phrase_pattern(rules.navigation_labels)}\W*+\z"
    )
    is_boilerplate = (length <= rules.notice_chars) & line.rlike(
        _build_phrase_pattern(rules.boilerplate_phrases)
    )
    is_symbol_heavy = let(
        _count_matches(line, _NOISY_PUNCTUATION_PATTERN),
        lambda count: (count >= 4) & (count > length * rules.max_mark_share),
    )
    return (
        when(~line.rlike(r"\S"), lit(None))
        .when(is_menu | is_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END_PATTERN) | is_symbol_heavy, "punctuation")
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _text_counts(text: Column) -> Column:
    non_blank_lines = F.filter(lines(text), lambda line: line.rlike(r"\S"))
    num_duplicate_lines = let(
        non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
    )

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": _count_matches(text, _SYMBOL_PATTERN),
            "n_dup_lines": num_duplicate_lines,
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(split_words(text), build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Return the exact number of words covered by repeated n-grams, in O(n log n).

    Each n-gram is first sorted as one long, with its hash in the high bits and its position in the
    low bits. Only n-grams with a duplicate hash are then sorted by their text.
    """

    def encode_ngram(_: Column, start: Column) -> Column:
        digest = xxhash64(*(words[start + offset] for offset in range(_REPEAT_WINDOW)))
        return digest.bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(_POSITION_MASK).cast("int")
        ngram = array_join(F.slice(words, start + 1, _REPEAT_WINDOW), " ")
        return struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(lit(_REPEAT_WINDOW), start - get(starts, index - 1))

        return aggregate(
            transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
        )

    start_words = F.slice(words, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0)))
    candidates = _items_with_duplicate_keys(
        transform(start_words, encode_ngram),
        lambda encoded: encoded.bitwiseAND(~_POSITION_MASK),
    )
    duplicates = _items_with_duplicate_keys(
        transform(candidates, decode_ngram), lambda entry: entry["window"]
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, has_adjacent_duplicate)

    return let(sort_array(items), keep_duplicates)
