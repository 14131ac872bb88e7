"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses text features and the other page metadata. In each round both score all
unlabelled documents, and each one's most confident predictions become pseudo-labels for the other.
Both are then calibrated on held-out labels and combined assuming conditional independence.

Features and scores are computed in Spark over the whole corpus. Only model fitting runs locally,
on a training set whose size is bounded by ``CoTrainingConfig``.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from orderlake.llm.corpus import Corpus
from orderlake.llm.logistic import LogisticModel, sigmoid
from orderlake.llm.quality_views import page_view, text_view
from orderlake.operators.lookup import join_lookup
from orderlake.scratch import stored, written_once
from orderlake.session import run_concurrently

PEER_VIEW = {"text": "page", "page": "text"}
_FOLDS = 5


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Up to ``max_labelled`` labelled texts are sampled by hash. In each of ``exchanges`` rounds, a
    view pseudo-labels up to ``per_exchange`` texts that meet the ``confidence`` threshold, in the
    class ratio of the labelled data. ``categories`` and ``numbers`` list the categorical and
    numeric metadata columns.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    per_exchange: int = 2_000
    confidence: float = 0.95
    categories: tuple[str, ...] = ("source", "lang")
    numbers: tuple[str, ...] = ("n_chars",)


@dataclass(frozen=True)
class QualityModel:
    """The calibrated model and pseudo-label count for each view, plus the prior log-odds."""

    settings: CoTrainingConfig
    views: dict[str, LogisticModel]
    prior: float
    taught: dict[str, int]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the ``score_quality`` output columns to any documents, without a shuffle."""
        corpus = Corpus(docs)
        return corpus.result(
            _with_feature_views(corpus, self.settings), **self.scores()
        )

    def scores(self) -> dict[str, Column]:
        log_odds = {
            view: (
                self.views[view].log_odds(col(view)) if self.views else lit(self.prior)
            )
            for view in PEER_VIEW
        }
        combined = log_odds["text"] + log_odds["page"] - self.prior
        return {
            "text_score": sigmoid(log_odds["text"]),
            "page_score": sigmoid(log_odds["page"]),
            "score": sigmoid(combined),
            "kept": combined >= 0,
        }


def score_quality(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and score every row of ``docs``.

    Returns ``doc_id``, each view's probability that the document is high quality, the combined
    ``score``, and ``kept``, which is true when the score is at least 0.5.

    Null, conflicting and unmatched labels are ignored. Texts are deduplicated before training, so
    duplicates neither dominate the fit nor leak into calibration. A null text is scored as empty,
    null metadata is treated as a separate value, and duplicate rows get the same score. Without
    any valid labels, every score is 0.5. Extra columns are ignored, and empty input gives no rows.
    """
    features = _materialize_features(docs, settings)
    scores = _co_train(features, labels, settings).scores()
    return features.select(
        "doc_id", *(value.alias(name) for name, value in scores.items())
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train the same model as ``score_quality`` and return it for scoring other documents."""
    return _co_train(_materialize_features(docs, settings), labels, settings)


def _with_feature_views(corpus: Corpus, settings: CoTrainingConfig) -> DataFrame:
    categories = [corpus[name] for name in settings.categories]
    page_features = page_view(
        corpus.text, categories, [corpus[name] for name in settings.numbers]
    )
    return corpus.rows.withColumns(
        {"text": text_view(corpus.text), "page": page_features}
    )


def _materialize_features(docs: DataFrame, settings: CoTrainingConfig) -> DataFrame:
    corpus = Corpus(docs)
    features = _with_feature_views(corpus, settings)
    return stored(
        features.select(corpus["doc_id"].alias("doc_id"), "variant", *PEER_VIEW),
        "views",
    )


def _co_train(
    features: DataFrame, labels: DataFrame, settings: CoTrainingConfig
) -> QualityModel:
    with written_once(features.sparkSession, _deduplicate_texts(features, labels)) as [
        texts
    ]:
        labelled = texts.where(col("label").isNotNull())
        seed_set = (
            labelled.orderBy("variant")
            .limit(settings.max_labelled)
            .toArrow()
            .to_pandas()
        )
        if seed_set.empty:
            return QualityModel(settings, {}, 0.0, dict.fromkeys(PEER_VIEW, 0))
        positive_rate = (seed_set["label"].sum() + 1) / (len(seed_set) + 2)

        pseudo_labels = dict.fromkeys(PEER_VIEW, seed_set[:0])
        unlabelled = texts.where(col("label").isNull())
        for _ in range(settings.exchanges):
            models = {
                view: _fit(view, seed_set, rows) for view, rows in pseudo_labels.items()
            }
            pseudo_labels = _exchange_pseudo_labels(
                unlabelled, models, pseudo_labels, positive_rate, settings
            )

    models = {
        view: _fit_calibrated(view, seed_set, rows)
        for view, rows in pseudo_labels.items()
    }
    counts = {view: len(rows) for view, rows in pseudo_labels.items()}
    return QualityModel(
        settings, models, log(positive_rate / (1 - positive_rate)), counts
    )


def _deduplicate_texts(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per distinct text, with a null ``label`` if labels are missing or conflict."""
    valid_labels = (
        labels.where(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    consensus_label = when(
        F.min("quality") == F.max("quality"), F.min("quality").cast("int")
    )
    return (
        join_lookup(features, valid_labels, "doc_id")
        .groupBy("variant")
        .agg(
            *(F.min(view).alias(view) for view in PEER_VIEW),
            consensus_label.alias("label"),
        )
    )


def _exchange_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, LogisticModel],
    pseudo_labels: dict[str, pd.DataFrame],
    positive_rate: float,
    settings: CoTrainingConfig,
) -> dict[str, pd.DataFrame]:
    """Extend each view's pseudo-labels with the other view's most confident new predictions.

    A text is skipped if the student confidently predicts the opposite label, since either view
    could be wrong.
    """

    def select_most_confident(request: tuple[str, int]) -> pd.DataFrame:
        teacher, label = request
        student = PEER_VIEW[teacher]
        teacher_log_odds, student_log_odds = (
            models[view].log_odds(col(view)) * (1 if label else -1)
            for view in (teacher, student)
        )
        candidates = unlabelled.where(sigmoid(-student_log_odds) < settings.confidence)
        if seen_variants := ",".join(map(str, pseudo_labels[student]["variant"])):
            candidates = candidates.where(f"variant NOT IN ({seen_variants})")
        quota = round(
            settings.per_exchange * (positive_rate if label else 1 - positive_rate)
        )
        ranked = candidates.withColumn("odds", teacher_log_odds).orderBy(
            desc("odds"), "variant"
        )
        confident = (
            ranked.limit(quota)
            .where(sigmoid(col("odds")) >= settings.confidence)
            .drop("odds")
        )
        return confident.withColumn("label", lit(label)).toArrow().to_pandas()

    requests = [(teacher, label) for teacher in PEER_VIEW for label in (0, 1)]
    selected = dict(
        zip(
            requests,
            run_concurrently(unlabelled.sparkSession, select_most_confident, requests),
        )
    )
    return {
        student: pd.concat(
            [pseudo_labels[student], selected[teacher, 0], selected[teacher, 1]]
        )
        for teacher, student in PEER_VIEW.items()
    }


def _fit(
    view: str, seed_set: pd.DataFrame, pseudo_labels: pd.DataFrame
) -> LogisticModel:
    return LogisticModel.fit(
        *_to_training_arrays(pd.concat([seed_set, pseudo_labels]), view)
    )


def _fit_calibrated(
    view: str, seed_set: pd.DataFrame, pseudo_labels: pd.DataFrame
) -> LogisticModel:
    """Fit on all rows, then calibrate on out-of-fold predictions for the labelled seed set."""
    model = _fit(view, seed_set, pseudo_labels)
    features, labels = _to_training_arrays(seed_set, view)
    if min(labels.sum(), len(labels) - labels.sum()) < _FOLDS:
        return model
    folds = seed_set.groupby("label").cumcount().to_numpy() % _FOLDS
    log_odds = np.empty(len(seed_set))
    for held_out in (folds == fold for fold in range(_FOLDS)):
        fold_model = _fit(view, seed_set[~held_out], pseudo_labels)
        log_odds[held_out] = features[held_out] @ fold_model.weights + fold_model.bias
    return model.calibrated(log_odds, labels)


def _to_training_arrays(rows: pd.DataFrame, view: str) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(rows[view].to_numpy()).astype(float), rows["label"].to_numpy(float)
