import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm.network import calibrate, train
from closebook.llm.quality_classifier import (
    drop_low_scores,
    fit_quality_model,
    score_quality,
)
from closebook.llm.word_vectors import RandomIndex, pool_word_vectors
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_by_id, prose
from tests.support import create_df, values

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_corrupted_text(seed):
    """Generate text that is deliberately corrupted in one of three ways."""
    words = prose(seed).split()
    repeated_words = [word for word in words[:6] for _ in range(20)]
    return ("!! ".join(words).upper(), " | ".join(words), " ".join(repeated_words))[
        seed % 3
    ]


def test_model_trained_on_capped_sample_classifies_unseen_documents(spark):
    true_labels = [int(i % 4 > 0) for i in range(600)]
    texts = [
        prose(i) if is_clean else make_corrupted_text(i)
        for i, is_clean in enumerate(true_labels)
    ]
    docs_df = documents(spark, [*texts, *EDGE_CASE_TEXTS, texts[1]])
    label_rows = [
        *enumerate(true_labels[:400]),
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    model = fit_quality_model(
        docs_df.union(docs_df),
        create_df(spark, label_rows, LABELS_SCHEMA),
        max_labelled=300,
    )
    scored_rows = collect_sorted_by_id(score_quality(docs_df, model))
    assert (
        np.mean(
            [row.predicted == true_labels[row.doc_id] for row in scored_rows[400:600]]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert (
        scored_rows[-1].score == scored_rows[1].score
        and scored_rows[600].score == scored_rows[601].score
    )
    retained_ids = values(drop_low_scores(docs_df, model), "doc_id")
    assert sorted(retained_ids) == [row.doc_id for row in scored_rows if row.predicted]


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(0, 1), (1, 1), (2, 1)], 0.6, 1)]
)
def test_scoring_handles_insufficient_labels(spark, labels, low, high):
    docs_df = documents(spark, map(prose, range(3)))
    model = fit_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    assert all(
        low <= score <= high for score in values(score_quality(docs_df, model), "score")
    )


def test_word_vectors_reflect_context_and_are_independent_of_partitioning(spark):
    texts = [
        "the cat sat down",
        "the dog sat down",
        "buy cheap pills now",
        *map(prose, range(20)),
    ]
    index = RandomIndex()
    docs_df = documents(spark, texts)
    vectors = index.learn(docs_df.coalesce(1), F.col("text"))
    assert np.array_equal(vectors, index.learn(docs_df.repartition(5), F.col("text")))
    word_indices = (
        spark.range(1).select(index.word_rows(F.lit("cat dog pills"))).first()[0]
    )
    cat, dog, pills = vectors[word_indices]
    assert cat @ dog > 0.99 and cat @ pills < 0.5


def test_pooling_does_not_truncate_long_text():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 4))
    word_indices = np.sort(rng.integers(50, size=20_000))
    embeddings = vectors[word_indices]
    rms_diffs = np.sqrt(
        ((embeddings[2:] - embeddings[:-2]) ** 2).sum(axis=0) / len(word_indices)
    )
    assert pool_word_vectors(vectors, word_indices) == pytest.approx(
        [*embeddings.mean(axis=0), *embeddings.std(axis=0), *rms_diffs]
    )


def test_temperature_scaling_calibrates_overfitted_network():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 20))
    true_probs = 1 / (1 + np.exp(-2 * features[:, 0]))
    labels = (rng.random(6000) < true_probs).astype(float)
    uncalibrated = train(features[:300], labels[:300])
    calibrated = calibrate(uncalibrated, features[300:2000], labels[300:2000])
    errors = [
        np.mean((network.probabilities(features[2000:]) - true_probs[2000:]) ** 2)
        for network in (uncalibrated, calibrated)
    ]
    assert calibrated.temperature > 1.5 and errors[1] < 0.6 * errors[0]
