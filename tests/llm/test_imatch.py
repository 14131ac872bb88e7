"""Tests for I-Match fingerprinting."""

from __future__ import annotations

import struct
from collections import Counter
from math import ceil, inf, log

import pytest
import regex
from pyspark.sql.functions import array, col, lit
from xxhash import xxh64_intdigest

from orderlake.llm.imatch import Lexicon, format_signatures, signature_similarity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    passed_through,
    get_plan_text,
    generate_text,
    with_clashing_columns,
)

TEXTS = [
    *(f"The {generate_text(seed, 300)}" for seed in range(60)),
    *EDGE_CASE_TEXTS,
    generate_text(99, 50_000),
]
IDF_RANGE = (log(len(TEXTS) / 20.5), log(len(TEXTS) / 1.5))

# These texts and their modified copies below are synthetic test data.
UNRELATED_TEXTS = [generate_text(seed, 120, vocabulary=8_000) for seed in range(400)]
DUPLICATED_TEXT = generate_text(400, 120, vocabulary=8_000)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def extract_terms(text: str | None) -> set[int]:
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {to_signed_int64(xxh64_intdigest(term.encode(), 42)) for term in tokens}


def hash_term(term: int) -> int:
    seed = xxh64_intdigest(struct.pack("<i", 0), 42)
    return to_signed_int64(xxh64_intdigest(struct.pack("<q", term), seed))


def hash_term_set(terms: list[int]) -> int | None:
    digest = 42
    for term in terms:
        digest = xxh64_intdigest(struct.pack("<q", term), digest)
    return to_signed_int64(digest) if terms else None


@pytest.fixture(scope="module")
def lexicon(spark) -> Lexicon:
    return Lexicon(documents(spark, enumerate(TEXTS)), IDF_RANGE)


@pytest.mark.parametrize("broadcast_terms", [1_000_000, 0])
def test_signatures_match_reference_with_and_without_broadcast(spark, broadcast_terms):
    docs = documents(spark, enumerate(TEXTS))
    lexicon = Lexicon(docs, IDF_RANGE, broadcast_terms=broadcast_terms)
    doc_freqs = Counter(term for text in set(TEXTS) for term in extract_terms(text))
    term_codes = dict(lexicon.terms.collect())
    assert term_codes.keys() == {
        term for term, count in doc_freqs.items() if 2 <= count <= 20
    }

    signatures_df = lexicon.fingerprint(docs)
    assert "Python" not in get_plan_text(signatures_df)
    for row in signatures_df.collect():
        terms = extract_terms(row.text)
        doc_codes = [term_codes[term] for term in terms & term_codes.keys()]
        fallback_terms = sorted(
            (doc_freqs[term] if doc_freqs[term] > 20 else inf, hash_term(term))
            for term in terms - term_codes.keys()
        )
        n_missing = max(0, 8 - len(doc_codes), ceil(len(terms) / 3) - len(doc_codes))
        doc_codes = sorted(doc_codes + [code for _, code in fallback_terms[:n_missing]])
        masks = [
            2**steps - 1 << 10 * chain for chain in range(6) for steps in range(1, 11)
        ]
        subset_hashes = [
            hash_term_set([code for code in doc_codes if code & mask == mask])
            for mask in masks
        ]
        text_hash = to_signed_int64(xxh64_intdigest((row.text or "").encode(), 42))
        assert row.signatures == [hash_term_set(doc_codes) or text_hash, *subset_hashes]


def test_similarity_decreases_with_edit_size(spark, lexicon):
    words = TEXTS[0].split()
    variants = [
        " ".join([*reversed(words), "THE", "neverseenbefore"]),
        " ".join(words[:-6]),
        " ".join(words[:200]),
        TEXTS[1],
        "",
    ]
    original = lexicon.fingerprint(documents(spark, [(0, TEXTS[0])])).first().signatures
    original_col = array(*(lit(value).cast("long") for value in original))
    signatures_df = lexicon.fingerprint(documents(spark, enumerate(variants))).orderBy(
        "doc_id"
    )
    scores = [
        row[0]
        for row in signatures_df.select(
            signature_similarity(col("signatures"), original_col)
        ).collect()
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] == scores[4] == 0


def compute_similarities(
    spark, lexicon: Lexicon, text: str, variants: list[str]
) -> list[float]:
    signatures_df = lexicon.fingerprint(documents(spark, enumerate([text, *variants])))
    original_df = signatures_df.filter("doc_id = 0").select(
        col("signatures").alias("known")
    )
    pairs_df = (
        signatures_df.filter("doc_id > 0").crossJoin(original_df).orderBy("doc_id")
    )
    return [
        row[0]
        for row in pairs_df.select(
            signature_similarity(col("signatures"), col("known"))
        ).collect()
    ]


def test_exact_duplicates_do_not_change_lexicon(spark):
    without_duplicates = Lexicon(
        documents(spark, enumerate([*UNRELATED_TEXTS, DUPLICATED_TEXT]))
    )
    with_duplicates = Lexicon(
        documents(spark, enumerate([*UNRELATED_TEXTS, *[DUPLICATED_TEXT] * 200]))
    )
    assert dict(with_duplicates.terms.collect()) == dict(
        without_duplicates.terms.collect()
    )


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_near_duplicates_match_when_cluster_is_one_third_of_corpus(spark, ending):
    cluster = [
        DUPLICATED_TEXT + ending.format(i) for i in range(len(UNRELATED_TEXTS) // 2)
    ]
    lexicon = Lexicon(documents(spark, enumerate([*UNRELATED_TEXTS, *cluster])))
    words = cluster[0].split()
    variants = [
        "  ".join(words).upper(),
        cluster[1],
        " ".join(words[3:]),
        UNRELATED_TEXTS[0],
    ]
    uppercased, same_cluster, truncated, unrelated = compute_similarities(
        spark, lexicon, cluster[0], variants
    )
    assert uppercased == 1 and unrelated == 0
    assert same_cluster > 0.5 and truncated > 0.5


def test_out_of_vocabulary_text_matches_near_duplicates(spark, lexicon):
    words = [f"unseen{i}" for i in range(90)]
    variants = [", ".join(words).upper(), " ".join(words[1:]), "likewise unheard"]
    uppercased, truncated, unrelated = compute_similarities(
        spark, lexicon, " ".join(words), variants
    )
    assert uppercased == 1 and truncated > 0.5 and unrelated == 0


def test_long_texts_sharing_one_lexicon_term_have_low_similarity(spark, lexicon):
    term_codes = dict(lexicon.terms.collect())
    shared_word = next(
        word for word in TEXTS[0].split() if extract_terms(word) <= term_codes.keys()
    )
    left, right = (
        " ".join([shared_word, *(f"{prefix}{n}" for n in range(90))]) for prefix in "xy"
    )
    assert compute_similarities(spark, lexicon, left, [right])[0] < 0.1


def test_duplicate_and_unique_rows_get_same_fallback_terms(spark, lexicon):
    text = " ".join(f"unseen{i}" for i in range(90))
    actual = lexicon.fingerprint(
        documents(spark, [(1, text)] * 3 + [(2, text)])
    ).collect()
    assert len(actual) == 4 and len({tuple(row.signatures) for row in actual}) == 1


def test_handles_edge_case_rows_and_column_collisions(spark, lexicon):
    rows = [(None, None), (1, ""), (1, ""), (1, "?"), (2, "!")]
    docs = with_clashing_columns(documents(spark, rows))
    actual = (
        lexicon.fingerprint(docs)
        .withColumn("printed", format_signatures(col("signatures")))
        .collect()
    )
    assert all(map(passed_through, actual))
    assert sorted(Counter(row.printed for row in actual).values()) == [1, 1, 3]
    assert Lexicon(docs.limit(0)).fingerprint(docs.limit(0)).collect() == []
