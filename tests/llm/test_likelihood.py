"""Test the GRU language model against a token-by-token reference and on held-out documents."""

import math
import re
from collections import Counter
from dataclasses import replace

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tablewright.llm import gru, jobs, likelihood
from tablewright.llm.gru import END, Network
from tablewright.llm.likelihood import (
    TrainingConfig,
    score_likelihood,
    train_and_score,
    train_text_model,
)
from tests.llm.corpus import ascii_lower, prose


def make_random_network(units=3):
    network = Network.from_counts(np.array([9.0, 30, 8, 5, 2, 2, 1]), units, classes=3)
    return replace(
        network, weights=np.random.default_rng(1).normal(0, 0.7, len(network.weights))
    )


def reference_log_probability(network, symbols):
    """Return the log probability of one text, using the standard GRU equations."""
    layers, state, prev_symbol, total = (
        network.layers(),
        np.zeros(network.units),
        END,
        0.0,
    )

    def log_softmax(layer):
        logits = layer @ np.append(state, 1)
        return logits - np.logaddexp.reduce(logits)

    for symbol in symbols:
        input_proj = (
            layers.entry @ layers.embedding[prev_symbol] + layers.bias[:, 0]
        ).reshape(3, -1)
        hidden_proj = (layers.recurrent @ state).reshape(3, -1)
        update, reset = np.exp(-np.logaddexp(0, -input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(network.classes, symbol, "right") - 1
        start, end = network.classes[class_id : class_id + 2]
        total += log_softmax(layers.class_output)[class_id]
        total += log_softmax(layers.symbol_output[start:end])[symbol - start]
        prev_symbol = symbol
    return total


def test_batching_and_windowing_preserve_likelihoods(monkeypatch):
    monkeypatch.setattr(gru, "_SYMBOLS_PER_WINDOW", 20)
    rng = np.random.default_rng(2)
    network = make_random_network()
    texts = [
        [*rng.integers(1, 7, size), END] for size in (0, 300, 5, 0, 41, 41, 120, 280)
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), np.array([len(t) for t in texts])
    )
    assert actual == pytest.approx(
        [reference_log_probability(network, text) for text in texts]
    )


def test_large_weights_do_not_overflow():
    network = make_random_network()
    text = [3, 1, 6, 2, END]
    scaled_network = replace(
        network, weights=(150 * network.weights).astype(np.float32)
    )
    actual = scaled_network.log_likelihoods(np.array(text), np.array([len(text)]))
    assert actual == pytest.approx(
        [reference_log_probability(scaled_network, text)], rel=1e-4
    )


def test_factored_softmax_sums_to_one():
    network = make_random_network()
    probs = [
        math.exp(reference_log_probability(network, [3, 1, symbol]))
        for symbol in range(7)
    ]
    assert sum(probs) == pytest.approx(
        math.exp(reference_log_probability(network, [3, 1]))
    )


def test_gradient_matches_finite_differences():
    network = make_random_network()
    streams = [[[2, 6, 1, END], [4, END]], [[1, 1, 5, 3, 2, END]]]
    batch = np.array([[END, *np.concatenate(texts)] for texts in streams]).T
    gradient, _ = network.gradient(batch, np.zeros((3, 2)))

    def loss(delta):
        perturbed = replace(network, weights=network.weights + delta)
        return -sum(
            reference_log_probability(perturbed, text)
            for texts in streams
            for text in texts
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_training_learns_dependency_that_requires_hidden_state():
    # Each text ends with its first symbol, with the same three filler symbols in between.
    first_symbols = np.random.default_rng(3).integers(2, 4, 4_000)
    symbols = np.concatenate([[first, 1, 1, 1, first, END] for first in first_symbols])
    network = Network.from_counts(
        np.bincount(symbols).astype(float), units=8, classes=2
    )
    for _ in range(6):
        network = network.trained(symbols, window=8, rate=0.03)
    assert reference_log_probability(network, [2, 1, 1, 1, 2, END]) > math.log(0.4)
    assert reference_log_probability(network, [2, 1, 1, 1, 3, END]) < math.log(0.02)


def reference_tokenize(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or "")), ""]


def test_scores_match_token_by_token_reference(docs, monkeypatch):
    monkeypatch.setattr(likelihood, "_TOKENS_PER_REPLICA", 100)
    monkeypatch.setattr(likelihood, "_REPLICAS_PER_MEAN", 2)
    train_rows = [
        (n, f"The cat É sat\ton  {prose(30, n % 9)} {'x' * 60}") for n in range(20)
    ]
    train_rows += [(20, None), (20, None)]
    long_text = " ".join(["the cat", prose(30, 1), "unheard-of"] * 600)
    rows = [
        *train_rows[:2],
        (1, ""),
        (None, None),
        (None, " \n"),
        (7, long_text),
        (8, "é b"),
        (1, ""),
    ]
    model = train_text_model(
        docs(*train_rows), TrainingConfig(symbols=5, common_words=12)
    )

    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    vocab = ["", *model.words.common["word"].to_pylist()[:5]]

    def to_symbol(token):
        suffix_bucket = int.from_bytes(token.encode()[-2:], "little") % 251
        return vocab.index(token) if token in vocab else len(vocab) + suffix_bucket

    symbol_counts = Counter(range(len(vocab), len(vocab) + 251))
    for token, count in counts.items():
        symbol_counts[to_symbol(token)] += count + 1

    def expected_row(doc_id, text):
        tokens = reference_tokenize(text)
        base_score = sum(
            math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t in tokens
        )
        emission_score = sum(
            math.log10((counts[t] + 1) / symbol_counts[to_symbol(t)]) for t in tokens
        )
        score = emission_score + reference_log_probability(
            model.network, map(to_symbol, tokens)
        ) / math.log(10)
        return doc_id, len(tokens), sum(t in counts for t in tokens), base_score, score

    def to_sorted_array(records):
        return np.array(sorted(records, key=lambda record: str(record[:2])), float)

    actual = score_likelihood(docs(*rows), model).collect()
    np.testing.assert_allclose(
        to_sorted_array(actual),
        to_sorted_array(expected_row(*row) for row in rows),
        1e-5,
    )
    assert (model.words.tokens, len(model.words.common)) == (counts.total(), 12)


def test_train_and_score_uses_training_split_and_matches_separate_scoring(
    docs, monkeypatch
):
    trained_ids = []
    train_round = likelihood._train_round

    def spy_train_round(batch_df, *args):
        trained_ids.extend(row.doc_id for row in batch_df.select("doc_id").collect())
        return train_round(batch_df, *args)

    monkeypatch.setattr(likelihood, "_train_round", spy_train_round)
    corpus = docs(*((n, prose(20, n % 45)) for n in range(50)), (None, "no id"))
    model, scores_df = train_and_score(
        corpus, col("doc_id") < 40, TrainingConfig(common_words=9)
    )
    assert sorted(trained_ids) == list(range(40)) and model.words.tokens == 40 * 21
    rescored_df = score_likelihood(corpus, model)
    actual, expected = (
        df.orderBy("doc_id").collect() for df in (scores_df, rescored_df)
    )
    np.testing.assert_allclose(np.array(actual, float), np.array(expected, float), 1e-5)
    assert [row.n_known for row in actual] == [1] + [21] * 40 + [1] * 5 + [21] * 5


def test_handles_empty_input(docs):
    assert train_and_score(docs(), lit(True))[1].count() == 0
    model = train_text_model(docs())
    assert score_likelihood(docs(), model).count() == 0
    (row,) = score_likelihood(docs((1, "a b")), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.score < 0


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores = jobs.document_likelihoods(spark, data_dir).toArrow().sort_by("doc_id")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            jobs.expected_sql("document_likelihoods")
        ).to_arrow_table()
    for name, column in expected.sort_by("doc_id").to_pydict().items():
        assert scores[name].to_pylist() == pytest.approx(column, rel=1e-9)
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out.score > held_out.base_score).mean() > 0.95
    assert (
        held_out.score - held_out.base_score
    ).sum() / held_out.n_tokens.sum() > math.log10(2)
