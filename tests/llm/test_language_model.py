"""Test token counts against a Python reference, and check the model's normalisation and held-out likelihood."""

import math
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, edge_case_rows, generate_text
from tickloom.llm.language_model import (
    ModelSettings,
    Predictor,
    score_documents,
    train_language_model,
)
from tickloom.llm.maxent import ClassFactoredSoftmax

SMALL_MODEL_SETTINGS = ModelSettings(
    branching=8, levels=2, table_bits=14, head_words=50
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_factored_softmax_starts_at_prior_and_stays_normalised():
    prior_counts = np.arange(1.0, 65)
    outcomes = np.arange(64)
    softmax = ClassFactoredSoftmax(prior_counts, np.zeros((256, 4), np.float32))
    context = np.tile([[3], [90]], 64)
    assert softmax.log_gain(context, outcomes) == pytest.approx(0, abs=1e-5)
    update_counts = np.zeros(256)
    for _ in range(50):
        softmax.learn(context, np.full(64, 7), update_counts, 0.5)
    probabilities = (
        np.exp(softmax.log_gain(context, outcomes)) * prior_counts / prior_counts.sum()
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5) and probabilities[7] > 0.5


@pytest.mark.parametrize("branching", [3, 16])
def test_gradient_step_accumulates_updates_for_unique_and_repeated_rows(branching):
    rng = np.random.default_rng(branching)
    weights = rng.normal(size=(128, branching)).astype(np.float32)
    features = rng.integers(128, size=(3, 50))
    outcomes = rng.integers(branching, size=50)
    update_counts = np.zeros(128)
    softmax = ClassFactoredSoftmax(np.ones(branching), weights.copy())
    rows = next(softmax._steps(features, outcomes))[0]
    softmax.learn(features, outcomes, update_counts, 0.5)
    expected = weights.copy()
    for active_rows, outcome in zip(rows.T, outcomes):
        exp_logits = np.exp(weights[active_rows].sum(axis=0))
        for row in active_rows:
            expected[row] -= (
                0.5
                / (rows == row).sum()
                * (exp_logits / exp_logits.sum() - np.eye(branching)[outcome])
            )
    assert {0, 1, 2} <= set(update_counts) and softmax.weights == pytest.approx(
        expected, abs=1e-5
    )


def test_unique_rows_are_updated_as_whole_cache_lines(monkeypatch):
    softmax = ClassFactoredSoftmax(np.ones(16), np.zeros((1 << 14, 16), np.float32))
    monkeypatch.setattr(np, "subtract", subtract_spy := Mock(wraps=np.subtract))
    softmax.learn(
        np.array([[0, *range(99)]]), np.arange(100) % 16, np.zeros(1 << 14), 0.5
    )
    assert sum(len(call.args[1]) for call in subtract_spy.at.call_args_list) <= 2 * 16
    assert (
        softmax.weights.any(axis=1).sum() == 99
        and softmax.weights.ctypes.data % 64 == 0
    )


def test_scorer_loads_weights_once_and_scores_texts_independently(monkeypatch):
    weights = np.random.default_rng(0).normal(size=(256, 8)).astype(np.float16)
    predictor = Predictor(
        SMALL_MODEL_SETTINGS,
        pa.array(["th"]),
        np.array([5]),
        1,
        np.ones(64),
        weights,
        np.zeros(256),
    )
    monkeypatch.setattr(
        "tickloom.llm.language_model.ClassFactoredSoftmax",
        softmax_spy := Mock(wraps=ClassFactoredSoftmax),
    )
    score = predictor.scorer()
    texts = ["", "th", " th  he ", generate_text(1, 5000), ""]
    assert score(pa.array(texts)).to_pylist() == [
        score(pa.array([text]))[0].as_py() for text in texts
    ]
    assert softmax_spy.call_count == 1


@pytest.mark.parametrize("settings", [SMALL_MODEL_SETTINGS, ModelSettings()])
def test_counts_and_base_scores_match_reference(spark, settings):
    train_rows = [
        (n, generate_text(n, 5 * n).title()) for n in range(40)
    ] + edge_case_rows()
    rows = train_rows + [
        (100 + n, generate_text(-n, 30, lang))
        for n, lang in enumerate(["en", "de", "fr"])
    ]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    model = train_language_model(documents(spark, train_rows), settings)
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    assert len(model.predictor.head) <= settings.head_words

    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (str(doc_id), len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    actual = sorted(
        (str(row.doc_id), *row[1:])
        for row in score_documents(documents(spark, rows), model).collect()
    )
    assert [row[:3] for row in actual] == [row[:3] for row in sorted(expected)]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in sorted(expected)], rel=1e-10
    )
    assert all(
        -math.inf < score < 0 and perplexity > 1 for *_, score, perplexity in actual
    )


@pytest.mark.parametrize("distance", [1, 2])
def test_ngram_and_skip_features_predict_held_out_text(spark, distance):
    rng = random.Random(distance)

    def sample_markov_chain():
        words = rng.sample(range(23), distance)
        while len(words) < 200:
            words.append((words[-distance] * 5 + rng.randrange(2)) % 23)
        return [f"w{word}" for word in words]

    model = train_language_model(
        documents(spark, [(n, " ".join(sample_markov_chain())) for n in range(900)]),
        SMALL_MODEL_SETTINGS,
    )
    words = sample_markov_chain()
    held_out = [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    original, shuffled = (
        score_documents(documents(spark, held_out), model).orderBy("doc_id").collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        shuffled.score < original.base_score < original.score
        and original.perplexity < 12
    )


def test_handles_empty_inputs(spark):
    model = train_language_model(documents(spark, []), SMALL_MODEL_SETTINGS)
    actual = score_documents(documents(spark, [(1, "two words")]), model).first()
    assert actual == (1, 3, 0, 0, pytest.approx(-3 * math.log10(64)), pytest.approx(64))
    assert score_documents(documents(spark, []), model).collect() == []
