"""Tests for the toxicity model trained on document-level labels. The insults are synthetic."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tablewright.llm import jobs
from tablewright.llm.arrays import splitmix64
from tablewright.llm.text import hash_strings
from tablewright.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import prose, read_sample_table
from tests.support import bag

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["blorfhead", "gnürk"]


@pytest.fixture(scope="module")
def model(docs, frame):
    def make_text(n):
        remark = INSULTS[n % 2] if n < 40 else "day"
        return f"You are a {prose(6, n)}. What a {remark}! {prose(9, 999 + n)}"

    rows = [
        *((n, make_text(n)) for n in range(200)),
        (200, None),
        (None, "gnürk"),
        (0, make_text(0)),
    ]
    labels = [
        *((n, int(n < 40)) for n in range(201)),
        (7, None),
        (None, 1),
        (3, 0),
        (999, 1),
    ]
    return train_toxicity(docs(*rows), frame(LABELS_SCHEMA, *labels))


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(docs, model):
    text = "Çà 🍜 is fine. You GNÜRK! A nice day.\nSuch a blorfhead"
    row = score_toxicity(docs((1, text)), model).first()
    assert [text[s.start : s.end] for s in row.sentences] == [
        "You GNÜRK! ",
        "Such a blorfhead",
    ]
    non_toxic_prob = math.exp(-model.leak) * math.prod(
        1 - s.score for s in row.sentences
    )
    assert (row.score, row.predicted) == (pytest.approx(1 - non_toxic_prob), 1)


def test_scores_and_sentences_match_reference_noisy_or(docs):
    word_weights = {"gnürk": 2.5, "meh": 0.6, "blorfs": 0.3}
    stem_weights = {"blorf": 1.4}
    leak = 0.02
    stem_hashes = splitmix64(
        np.array(
            [int.from_bytes(stem.encode(), "little") for stem in stem_weights],
            np.uint64,
        )
    )
    feature_hashes = np.concatenate(
        [hash_strings(pa.array(list(word_weights))), stem_hashes]
    )
    weights = np.array([*word_weights.values(), *stem_weights.values()])
    fixed_model = ToxicityModel(
        np.sort(feature_hashes), weights[np.argsort(feature_hashes)], leak
    )

    def score_sentence(sentence):
        words = re.findall(r"[^\W_]+", sentence.lower())
        weight = sum(
            word_weights.get(word, 0) + stem_weights.get(word[:5], 0) for word in words
        )
        return 1 - (1 + math.exp(-2)) / (1 + math.exp(weight - 2))

    rng = random.Random(0)
    fragments = ["GNÜRK ", "meh ", "meh,", "blorfs ", "blorfy ", "unblorf ", "é "]
    fragments += [". ", "!", "\n", "? "]
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(150)]
    for row in score_toxicity(docs(*enumerate(texts)), fixed_model).collect():
        sentences = re.split(r"(?<=\n)|(?<=[.!?] )", text := texts[row.doc_id])
        probs = list(map(score_sentence, sentences))
        score = 1 - math.exp(-leak) * math.prod(1 - prob for prob in probs)
        threshold = min(max(probs), 0.5) - 1e-12 if score >= 0.5 else 2
        assert (row.score, row.predicted) == (pytest.approx(score), score >= 0.5)
        toxic_sentences = [
            sentence for sentence, prob in zip(sentences, probs) if prob >= threshold
        ]
        assert [
            text[span.start : span.end] for span in row.sentences
        ] == toxic_sentences


def test_document_length_does_not_affect_prediction(docs, model):
    long_text = "What a day! You are a friend. " * 50_000
    rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (None, "day"),
        (3, ""),
        (4, long_text + "gnürk"),
    ]
    scored_df = score_toxicity(docs(*rows), model)
    assert bag(scored_df.select("doc_id", "predicted")) == bag(
        (n, int(n == 4)) for n, _ in rows
    )
    assert bag(drop_toxic(docs(*rows), model)) == bag(docs(*rows[:-1]))


def test_model_trained_on_empty_input_flags_nothing(docs, frame):
    empty_model = train_toxicity(docs(), frame(LABELS_SCHEMA))
    assert 0 < score_toxicity(docs((1, "gnürk")), empty_model).first().score < 0.1
    assert score_toxicity(docs(), empty_model).isEmpty()


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(data_dir, "labels")
    }
    scores = jobs.toxicity_scores(spark, data_dir).orderBy("doc_id").collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scores
    )
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    flipped_df = jobs.read_corpus(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert (
        jobs.toxicity_scores(spark, str(tmp_path)).orderBy("doc_id").collect() == scores
    )
