"""Tests for the co-trained quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from orderlake.llm.corpus import read_table
from orderlake.llm.cotraining import (
    CoTrainingConfig,
    score_quality,
    train_quality_model,
)
from orderlake.llm.logistic import LogisticModel
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    passed_through,
    generate_text,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_scores_are_accurate_and_calibrated_on_held_out_labels(spark, exports):
    docs, labels = (
        read_table(spark, f"{exports}/sf0.1", name) for name in ("documents", "labels")
    )
    scores = score_quality(docs, labels.where("doc_id % 4 = 0"))
    held_out = scores.join(labels.where("doc_id % 4 > 0"), "doc_id").toPandas()
    assert scores.count() == docs.count()
    for _, rows in held_out.groupby("quality"):
        assert (rows["kept"] == rows["quality"]).mean() > 0.95
    assert ((held_out["score"] - held_out["quality"]) ** 2).mean() < 0.02
    for score_col in ("text_score", "page_score"):
        assert held_out[score_col].mean() == pytest.approx(
            held_out["quality"].mean(), abs=0.03
        )


def test_text_view_learns_unlabeled_spam_type_from_page_view_pseudo_labels(spark):
    def make_page(seed: int, corrupt=str) -> str:
        return f"{generate_text(seed, 10)}\n{corrupt(generate_text(-seed, 90))}"

    def to_uppercase_spam(text: str) -> str:
        return text.upper().replace(".", "!")

    def to_numeric_spam(text: str) -> str:
        return text.translate(str.maketrans("eta", "123"))

    rows = [(n, make_page(n), "library") for n in range(1, 200)]
    rows += [
        (
            n,
            make_page(n, to_uppercase_spam if n < 240 else to_numeric_spam),
            "spam-farm",
        )
        for n in range(200, 400)
    ]
    labels = make_labels_df(spark, [(n, int(n < 200)) for n in range(160, 240)])
    test_doc = documents(
        spark, [(1_000, make_page(1_000, to_numeric_spam), "elsewhere")]
    )

    def train_model(exchanges: int):
        config = CoTrainingConfig(exchanges=exchanges, per_exchange=100)
        return train_quality_model(documents(spark, rows), labels, config)

    baseline = train_model(0)
    cotrained = train_model(2)
    assert baseline.taught == {"text": 0, "page": 0}
    assert all(100 < count <= 200 for count in cotrained.taught.values())
    assert (
        cotrained.score(test_doc).first().text_score
        < 0.5
        < baseline.score(test_doc).first().text_score
    )


def test_logistic_fit_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(3, [1, 5], (20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [1.0, -0.4] - 2)))
    model = LogisticModel.fit(features, labels.astype(float))
    assert [*model.weights, model.bias] == pytest.approx([1.0, -0.4, -2], abs=0.15)


def test_handles_edge_case_rows_labels_and_column_names(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x", None),
        (4, "one"),
        (50, generate_text(1, 50_000)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    config = CoTrainingConfig(exchanges=1)
    single_class_model = train_quality_model(
        docs, make_labels_df(spark, [(4, 1), (4, 1), (5, 1)]), config
    )
    scored = single_class_model.score(docs).collect()
    assert Counter(row.doc_id for row in scored) == Counter(row[0] for row in rows)
    assert all(passed_through(row) and 0 <= row.score <= 1 for row in scored)

    invalid_labels = make_labels_df(
        spark, [(4, 0), (4, 1), (5, None), (None, 1), (777, 0)]
    )
    assert {row.score for row in score_quality(docs, invalid_labels).collect()} == {0.5}
    assert score_quality(docs.limit(0), invalid_labels.limit(0)).collect() == []
