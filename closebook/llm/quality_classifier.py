"""Score document quality with pooled random-indexing word vectors and a small calibrated network.

Word vectors are learned from all documents, while the network is trained on a labelled sample.
Scoring requires no shuffle, and the broadcast model has a fixed size (16 MB by default).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.expressions import text_or_empty
from closebook.llm.network import Network, calibrate, train
from closebook.llm.tasks import map_values
from closebook.llm.word_vectors import RandomIndex, pool_word_vectors

MAX_LABELLED = 20_000
THRESHOLD = 0.3
CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    index: RandomIndex
    vectors: Broadcast[np.ndarray]
    network: Network

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 given only the text. Null text is treated as empty."""
        vectors, network = self.vectors, self.network

        def predict_proba(word_ids: pa.ListScalar) -> float:
            return float(
                network.probabilities(
                    pool_word_vectors(vectors.value, word_ids.values.to_numpy())
                )
            )

        word_ids = self.index.word_rows(F.coalesce(text, F.lit("")))
        return map_values(word_ids, lambda: predict_proba, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    index: RandomIndex = RandomIndex(),
) -> QualityModel:
    """Fit a model on ``docs`` using ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1.

    Samples up to ``max_labelled`` labelled documents by id hash, using 80% to train the network
    and 20% for temperature scaling. Null labels and labels with no matching document are ignored,
    and multiple labels for an id are averaged. With no labels, every score is 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(
        index.learn(docs, text_or_empty())
    )

    def extract_features(word_ids: pa.ListScalar) -> np.ndarray:
        return pool_word_vectors(vectors.value, word_ids.values.to_numpy()).astype(
            np.float32
        )

    text = F.col("text")
    features = map_values(
        index.word_rows(text), lambda: extract_features, "array<float>"
    )
    example = F.struct(
        F.xxhash64(text).alias("text_hash"), "label", features.alias("features")
    )
    sample = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(_sample_labels(docs, labels, max_labelled)), "doc_id")
        .select("doc_id", example.alias("example"))
        .groupBy("doc_id")
        .agg(F.min("example").alias("example"))
        .select("example.*")
        .toArrow()
        .sort_by([("text_hash", "ascending"), ("label", "ascending")])
    )
    inputs = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, index.n_features)
    )
    targets = sample["label"].to_numpy()
    # Split by text hash so duplicates of a training document cannot leak into the calibration set.
    is_holdout = sample["text_hash"].to_numpy() % CALIBRATION_FOLDS == 0
    network = train(inputs[~is_holdout], targets[~is_holdout], index.seed)
    return QualityModel(
        index, vectors, calibrate(network, inputs[is_holdout], targets[is_holdout])
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= threshold, else 0)."""
    scored = docs.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_scores(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at or above the threshold."""
    return docs.where(model.score(text_or_empty()) >= threshold)


def _sample_labels(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    label = F.col("quality").cast("double")
    return (
        labels.where(label.between(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
