"""Toxicity scoring with multiple-instance learning: train on document labels, score sentences.

A sentence's toxicity probability increases with the weights of its *cues*, which are word and
word-prefix features. A document is toxic if any of its sentences is (noisy-OR), with a small
*leak* term for causes the model does not capture. Weights are sparse and non-negative, and a
sentence without cues has probability zero, so clean text neither lowers nor raises the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, desc, log, xxhash64

from tablewright.expressions import Expression
from tablewright.llm.arrays import (
    BitmapHashIndex,
    unique_per_row,
    list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    struct_array,
)
from tablewright.llm.frames import (
    bounded_sample,
    select_id_and_text,
    scratch_tables,
    apply_text_udf,
    with_memory_release,
)
from tablewright.llm.optimize import minimize
from tablewright.llm.text import TextBuffer, chunk_batches, is_letter_or_digit

THRESHOLD = 0.5

_STEM_BYTES = range(4, 9)
_SENTENCE_BIAS = -2.0
_MIN_LIFT = 3
_DROPOUT_RATES = (0.0, 0.4, 0.4, 0.4)
_SCORE_SCHEMA = (
    "score DOUBLE, sentences ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"
)


def _extract_features(texts: TextBuffer) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hashes and byte offsets of all words, then of their prefixes of each length."""
    words = texts.words(is_letter_or_digit)
    starts = words.starts
    lengths = words.ends - words.starts
    features = [(texts.hashes(starts, words.ends), starts)]
    for prefix_len in _STEM_BYTES:
        long_enough = lengths >= prefix_len
        starts = starts[long_enough]
        lengths = lengths[long_enough]
        features.append((splitmix64(texts.head(starts, prefix_len)), starts))
    return features


def _sentence_bounds(texts: TextBuffer) -> np.ndarray:
    """Return sentence boundaries as byte offsets: after a newline, or after ``.!?`` and a space."""
    is_boundary = np.append(False, texts.bytes_in(b"\n"))
    is_boundary[2:] |= texts.bytes_in(b".!?")[:-1] & texts.bytes_in(b" ")[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class SentenceBags:
    """Documents represented as bags of sentences. Sentences without cues are omitted."""

    cues: np.ndarray
    cue_counts: np.ndarray
    """Number of cues per sentence."""
    sentence_counts: np.ndarray
    """Number of sentences per document."""

    @classmethod
    def find(
        cls, texts: TextBuffer, cue_index: BitmapHashIndex
    ) -> tuple[SentenceBags, np.ndarray]:
        """Return the bags for ``texts`` and the start and end byte offsets of their sentences."""
        matches = [
            (cue_index(hashes), starts) for hashes, starts in _extract_features(texts)
        ]
        positions = np.concatenate([starts[hits] for (hits, _), starts in matches])
        order = np.argsort(positions, kind="stable")
        cues = np.concatenate([indices for (_, indices), _ in matches])[order]
        bounds = _sentence_bounds(texts)
        ends, counts = np.unique(
            np.searchsorted(bounds, positions, "right"), return_counts=True
        )
        sentence_counts = np.diff(np.searchsorted(bounds[ends - 1], texts.offsets))
        return cls(cues, counts, sentence_counts), np.stack(
            [bounds[ends - 1], bounds[ends]]
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return each sentence's logit: the bias plus the sum of its cue weights."""
        sentence_idx = lengths_to_row_indices(self.cue_counts)
        return _SENTENCE_BIAS + np.bincount(
            sentence_idx, weights[self.cues], len(self.cue_counts)
        )

    def combine(self, hazards: np.ndarray, leak: float) -> np.ndarray:
        """Apply noisy-OR per document by summing hazards, where a hazard is ``-log P(clean)``."""
        doc_idx = lengths_to_row_indices(self.sentence_counts)
        return leak + np.bincount(doc_idx, hazards, len(self.sentence_counts))


def _hazards(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits) - np.logaddexp(0, _SENTENCE_BIAS)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted cue hashes, their weights, and the leak (the hazard of a text with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def assess(self, text: Expression = "text") -> Column:
        """Return a struct column with the text's ``score`` and its flagged ``sentences``.

        Sentences scoring at least 0.5 are flagged. If only the combined score reaches 0.5, the
        highest-scoring sentence is flagged instead. ``start`` and ``end`` are zero-based code
        point offsets, and ``end`` is exclusive.
        """
        return apply_text_udf(self._assess, _SCORE_SCHEMA, text)

    def _assess(self, column: pa.Array) -> pa.Array:
        texts = TextBuffer(pc.utf8_lower(column))
        bags, byte_spans = SentenceBags.find(texts, BitmapHashIndex(self.cues))
        hazards = _hazards(bags.logits(self.weights))
        scores = -np.expm1(-hazards)
        doc_scores = -np.expm1(-bags.combine(hazards, self.leak))

        doc_idx = lengths_to_row_indices(bags.sentence_counts)
        max_scores = np.zeros(len(column))
        np.maximum.at(max_scores, doc_idx, scores)
        thresholds = np.where(
            doc_scores >= THRESHOLD, np.minimum(max_scores, THRESHOLD), np.inf
        )
        is_flagged = scores >= thresholds[doc_idx]
        char_starts = texts.character_starts()
        spans = np.searchsorted(char_starts, byte_spans[:, is_flagged])
        start, end = spans - np.searchsorted(
            char_starts, texts.offsets[doc_idx[is_flagged]]
        )
        offsets = lengths_to_offsets(
            np.bincount(doc_idx[is_flagged], minlength=len(column))
        )
        sentences = struct_array(start=start, end=end, score=scores[is_flagged])
        return struct_array(score=doc_scores, sentences=list_array(offsets, sentences))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_cues: int = 10_000,
    l1_penalty: float = 1.0,
) -> ToxicityModel:
    """Train on up to ``max_documents`` documents that have a 0/1 ``toxic`` label in ``labels``.

    Spark counts every word and prefix in the sample and selects the ``max_cues`` features most
    associated with toxicity. Only their occurrences are collected to the driver, where the weights
    are fitted with L1 regularization of strength ``l1_penalty``.

    Null labels are ignored. Texts are deduplicated and treated as toxic if any copy is labelled
    toxic. Without toxic examples, the model gives every text the same low score.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    with scratch_tables() as materialize:
        sampled_labels = broadcast(
            bounded_sample(valid_labels, "doc_id", max_documents)
        )
        labelled_df = select_id_and_text(docs).join(sampled_labels, "doc_id")
        sample_df = materialize(
            labelled_df.groupBy("text").agg(bool_or("toxic").alias("toxic"))
        )
        cues, init_weights = _select_features(sample_df, max_cues)
        bags, is_toxic = _collect_bags(sample_df, cues)
    weights, leak = _fit(
        *_with_dropout(bags, is_toxic), init_weights, l1_penalty * len(_DROPOUT_RATES)
    )
    is_active = weights > 1e-2
    return ToxicityModel(cues[is_active], weights[is_active], leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 if score >= 0.5) and flagged ``sentences``.

    Texts are not truncated. A null or empty text is scored from the model's leak term alone. Rows
    are scored independently, so ``doc_id`` may be null or duplicated. Other columns are ignored,
    and empty input produces empty output.
    """
    scored_df = docs.select("doc_id", model.assess().alias("assessment"))
    score = col("assessment.score")
    predicted = (score >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", score, predicted, "assessment.sentences")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below 0.5, with all columns. Rows are scored independently."""
    return docs.filter(model.assess()["score"] < THRESHOLD)


def _select_features(sample_df: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the features with high lift in toxic documents, and an initial weight for each."""

    def count_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = TextBuffer(pc.utf8_lower(batch["text"]))
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        doc_features = [
            unique_per_row(hashes, np.searchsorted(starts, texts.offsets))
            for hashes, starts in _extract_features(texts)
        ]
        features = np.concatenate([values for values, _ in doc_features]).view(np.int64)
        in_toxic = np.concatenate(
            [np.repeat(labels, np.diff(offsets)) for _, offsets in doc_features]
        )
        distinct, totals = np.unique(features, return_counts=True)
        toxic = np.bincount(
            np.searchsorted(distinct, features[in_toxic]), minlength=len(distinct)
        )
        return pa.record_batch(
            {"feature": distinct, "toxic": toxic, "clean": totals - toxic}
        )

    n_toxic, n_clean = sample_df.selectExpr(
        "count_if(toxic) + 1", "count_if(NOT toxic) + 1"
    ).first()
    lift = (col("toxic") / n_toxic) / ((col("clean") + 1) / n_clean)
    top_features = (
        sample_df.mapInArrow(
            with_memory_release(
                lambda batches: map(count_features, chunk_batches(batches, 2 << 20))
            ),
            "feature BIGINT, toxic BIGINT, clean BIGINT",
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((col("toxic") > 1) & (lift >= _MIN_LIFT))
        .select("feature", (col("toxic") * log(lift)).alias("evidence"))
        .orderBy(desc("evidence"), "feature")
        .limit(limit)
        .toArrow()
    )
    features = top_features["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    evidence = top_features["evidence"].to_numpy()[order]
    return features[order], evidence / (evidence + 20)


def _collect_bags(
    sample_df: DataFrame, cues: np.ndarray
) -> tuple[SentenceBags, np.ndarray]:
    def to_bags(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags, _ = SentenceBags.find(
            TextBuffer(pc.utf8_lower(batch["text"])), BitmapHashIndex(cues)
        )
        sentences = list_array(
            lengths_to_offsets(bags.cue_counts), bags.cues.astype(np.int32)
        )
        bag = list_array(lengths_to_offsets(bags.sentence_counts), sentences)
        return pa.record_batch(
            {"place": batch["place"], "toxic": batch["toxic"], "bag": bag}
        )

    collected = (
        sample_df.withColumn("place", xxhash64("text"))
        .mapInArrow(
            lambda batches: map(to_bags, chunk_batches(batches)),
            "place BIGINT, toxic BOOLEAN, bag ARRAY<ARRAY<INT>>",
        )
        .toArrow()
        .sort_by("place")
    )
    sentences = pc.list_flatten(collected["bag"])
    bags = SentenceBags(
        pc.list_flatten(sentences).to_numpy(),
        pc.list_value_length(sentences).to_numpy(),
        pc.list_value_length(collected["bag"]).to_numpy(),
    )
    return bags, collected["toxic"].to_numpy()


def _with_dropout(
    bags: SentenceBags, is_toxic: np.ndarray
) -> tuple[SentenceBags, np.ndarray]:
    """Augment the sample with copies that randomly drop sentences from toxic documents.

    One strong cue is enough to explain a document's label, so without dropout the model would not
    learn the rarer cues that co-occur with it.
    """
    rng = np.random.default_rng(0)
    doc_idx = lengths_to_row_indices(bags.sentence_counts)
    copies = []
    for rate in _DROPOUT_RATES:
        keep = rng.random(len(doc_idx)) >= rate * is_toxic[doc_idx]
        n_kept = np.bincount(doc_idx[keep], minlength=len(is_toxic))
        copies.append(
            (bags.cues[np.repeat(keep, bags.cue_counts)], bags.cue_counts[keep], n_kept)
        )
    return SentenceBags(*map(np.concatenate, zip(*copies))), np.tile(
        is_toxic, len(copies)
    )


def _fit(
    bags: SentenceBags,
    is_toxic: np.ndarray,
    init_weights: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak by maximizing the penalized likelihood of the document labels.

    The optimizer works on the log of the leak and the square roots of the weights, which keeps the
    weights non-negative and makes the L1 penalty smooth.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights = params[:-1]
        leak = np.exp(np.clip(params[-1], -20, 5))
        logits = bags.logits(sqrt_weights**2)
        hazards = bags.combine(_hazards(logits), leak)
        probs = -np.expm1(-hazards)
        doc_grad = np.where(is_toxic, 1 - 1 / probs, 1.0)
        sentence_grad = np.repeat(doc_grad, bags.sentence_counts) / (
            1 + np.exp(-logits)
        )
        cue_grad = np.bincount(
            bags.cues, np.repeat(sentence_grad, bags.cue_counts), len(sqrt_weights)
        )
        # The prior on the leak is equivalent to pseudo-counts of 10 clean and 0.1 toxic documents.
        prior = 10 * leak - 0.1 * np.log(leak)
        prior_grad = 10 * leak - 0.1
        loss = (
            np.where(is_toxic, -np.log(probs), hazards).sum()
            + l1_penalty * sqrt_weights @ sqrt_weights
        )
        gradient = np.append(
            2 * sqrt_weights * (cue_grad + l1_penalty),
            leak * doc_grad.sum() + prior_grad,
        )
        return loss + prior, gradient

    fitted = minimize(
        objective, np.append(np.sqrt(init_weights), np.log(0.02)), iterations=300
    )
    return fitted[:-1] ** 2, float(np.exp(fitted[-1]))
