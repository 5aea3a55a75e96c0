"""Test language identification on two synthetic languages."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import jobs, language
from tablewright.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import read_sample_table
from tests.support import bag

SYLLABLES = {
    "soft": ["la", "mé", "ni", "lo", "ta"],
    "hard": ["krz", "tük", "gro", "ßt", "ta"],
}
EXAMPLES_SCHEMA = "text STRING, lang STRING"


def generate_text(lang, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(frame):
    examples = [
        (generate_text(lang, 30, seed) + " ta", lang)
        for lang in SYLLABLES
        for seed in range(1, 60)
    ]
    edge_cases = [(None, "soft"), ("123", "digits"), ("words", None), examples[0]]
    return train_language_model(frame(EXAMPLES_SCHEMA, *examples, *edge_cases))


def test_detects_language_switch_and_labels_ambiguous_word_from_context(docs, model):
    segments = [
        (f"{generate_text(lang, n)} ta {generate_text(lang, n)}", lang)
        for lang, n in (("soft", 300), ("hard", 5))
    ]
    text = f"🍜 {segments[0][0]}, {segments[1][0]}!"
    row = identify_languages(docs((1, text)), model).first()
    assert [(text[s.start : s.end], s.lang) for s in row.spans] == segments
    assert (row.lang_pred, row.score) == ("soft", pytest.approx(601 / 612, abs=0.005))


def reference_language_shares(model, text):
    """Return each language's expected share of a text, using unwindowed forward-backward."""

    def compute_emission(word):
        _, buckets = language._TokenizedTexts(pa.array([word])).features(model.lexicon)
        return np.exp(model.weights[model.rows[buckets]].astype(float).sum(axis=0))

    def compute_messages(emissions, transitions):
        messages = [np.ones(len(transitions))]
        for emission in emissions[:-1]:
            messages.append(
                (message := messages[-1] * emission @ transitions) / message.sum()
            )
        return np.array(messages)

    by_word = {word: compute_emission(word) for word in set(text.split())}
    emissions = np.array([by_word[word] for word in text.split()])
    transitions = np.exp(model.transitions)
    joint = (
        compute_messages(emissions, transitions)
        * emissions
        * compute_messages(emissions[::-1], transitions.T)[::-1]
    )
    return (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)


def test_scores_match_unwindowed_forward_backward(docs, model):
    # With weak emissions and strong transitions, a text's start affects labels 2,000 words later.
    sticky_model = replace(
        model, weights=model.weights / 500, transitions=12 * np.eye(2)
    )
    texts = [
        f"{generate_text('hard', 700)} {generate_text('soft', n)} {'ta ' * 900}"
        for n in (0, 400, 1_500)
    ]
    for variant in (model, sticky_model):
        predictions = (
            identify_languages(docs(*enumerate(texts)), variant)
            .orderBy("doc_id")
            .collect()
        )
        for row, shares in zip(
            predictions, (reference_language_shares(variant, text) for text in texts)
        ):
            assert row.lang_pred == variant.languages[shares.argmax()]
            assert row.score == pytest.approx(shares.max(), abs=1e-9)


def test_ties_are_broken_alphabetically(docs, model):
    uniform_model = replace(model, weights=0 * model.weights, transitions=np.eye(2))
    assert identify_languages(docs((1, "la ni")), uniform_model).first()[1:3] == (
        "hard",
        0.5,
    )


def test_training_passages_cover_entire_long_text(frame):
    text = " ".join(f"word{n:05}" for n in range(2_400))
    passages = language._sample_passages(
        frame(EXAMPLES_SCHEMA, (text, "en")), 1_000, 240, 1
    )
    assert "".join(sorted(passages["text"].to_pylist())) == text


def test_identifies_and_filters_edge_case_texts(docs, model):
    long_text = f"{generate_text('soft', 40_000)} {generate_text('hard', 60_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + \u0301"),
        (None, "LAMÉ"),
        (5, long_text),
        (5, long_text),
    ]
    result_df = identify_languages(docs(*rows), model).selectExpr(
        "doc_id", "lang_pred", "round(score, 1)"
    )
    expected = [(n, "und", 0) for n in (1, 2, 3)] + [
        (None, "soft", 1),
        *[(5, "hard", 0.6)] * 2,
    ]
    assert bag(result_df) == bag(expected)
    assert bag(filter_by_language(docs(*rows), model)) == bag(docs(*rows[3:]))
    assert bag(filter_by_language(docs(*rows), model, min_score=0.7)) == bag(
        docs(rows[3])
    )
    assert bag(filter_by_language(docs(*rows), model, ["hard"])) == bag(docs(*rows[4:]))


def test_empty_training_set_predicts_undetermined(docs, frame):
    empty_model = train_language_model(frame(EXAMPLES_SCHEMA))
    assert identify_languages(docs((1, "words")), empty_model).first()[1:3] == (
        "und",
        0,
    )
    assert identify_languages(docs(), empty_model).isEmpty()
    assert identify_languages(docs((1, None)), empty_model).first().spans == []
    assert bag(filter_by_language(docs((1, "words"), (2, "12")), empty_model)) == bag(
        docs((1, "words"))
    )
    with pytest.raises(ValueError, match="not learned"):
        filter_by_language(docs((1, "words")), empty_model, ["soft"])


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_sample_table(data_dir, "documents")
    }
    held_out = jobs.document_languages(spark, data_dir).filter("held_out").collect()
    num_correct = sum(row.lang_pred == languages[row.doc_id] for row in held_out)
    assert num_correct >= 0.98 * len(held_out) > 0
