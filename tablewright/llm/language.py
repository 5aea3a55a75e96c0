"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission features are a word's affixes, character n-grams and lexicon entry. Learned transitions
use neighbouring words to resolve ambiguous ones. Forward-backward gives each word a distribution
over languages, so code-switched text is labelled span by span.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    sequence,
    when,
    xxhash64,
)

from tablewright.expressions import Expression
from tablewright.llm.arrays import (
    find,
    list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    struct_array,
)
from tablewright.llm.chain_crf import forward_backward, compute_marginals
from tablewright.llm.frames import (
    bind,
    release_memory,
    apply_text_udf,
    uniform,
    sanitize_text,
)
from tablewright.llm.optimize import minimize, sum_by_group
from tablewright.llm.text import TextBuffer, is_letter

logger = logging.getLogger(__name__)

UNDETERMINED = "und"

_BUCKETS = 1 << 18
_NGRAM_LENGTHS = (1, 2, 3, 4)
_PASSAGES_PER_SEQUENCE = 3
_LETTER_PATTERN = r"\p{L}"

_PREDICTION_SCHEMA = """lang_pred STRING, score DOUBLE,
    spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>"""


class _TokenizedTexts:
    """A batch of texts split into lowercase words, dictionary-encoded by distinct word form."""

    def __init__(self, column: pa.Array):
        self.texts = TextBuffer(pc.utf8_lower(column))
        self.spans = self.texts.words(is_letter)
        self.characters = self.texts.character_starts()
        encoded = pc.dictionary_encode(
            self.texts.hashes(self.spans.starts, self.spans.ends)
        )
        self.forms = encoded.dictionary.to_numpy()
        self.form_of = encoded.indices.to_numpy().astype(np.intp)

    def features(self, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word form ids and hash buckets, one entry per feature."""
        word_indices = np.empty(len(self.forms), np.intp)
        word_indices[self.form_of] = np.arange(len(self.form_of))
        char_starts = np.searchsorted(self.characters, self.spans.starts[word_indices])
        char_ends = np.searchsorted(self.characters, self.spans.ends[word_indices])

        known_ids, entry_ids = find(lexicon.words, self.forms)
        feature_groups = [
            (known_ids, self.forms[known_ids]),
            (known_ids, splitmix64(lexicon.languages[entry_ids])),
        ]
        for length in _NGRAM_LENGTHS:
            form_ids = np.flatnonzero(char_ends - char_starts >= length)
            counts = char_ends[form_ids] - char_starts[form_ids] - length + 1
            positions = concat_ranges(char_starts[form_ids], counts)
            offsets = lengths_to_offsets(counts)
            ngrams = self.texts.hashes(
                self.characters[positions], self.characters[positions + length]
            )
            prefixes = ngrams[offsets[:-1]]
            suffixes = ngrams[offsets[1:] - 1]
            feature_groups += [
                (np.repeat(form_ids, counts), ngrams),
                (form_ids, prefixes),
                (form_ids, suffixes),
            ]
        buckets = [
            (hashes + group_id) % _BUCKETS
            for group_id, (_, hashes) in enumerate(feature_groups)
        ]
        all_form_ids = np.concatenate([form_ids for form_ids, _ in feature_groups])
        return all_form_ids, np.concatenate(buckets).astype(np.intp)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of frequent words, each with the language it occurs in most often."""

    words: np.ndarray
    languages: np.ndarray

    @classmethod
    def of(
        cls, tokens: _TokenizedTexts, labels: np.ndarray, num_languages: int
    ) -> Lexicon:
        """Build a lexicon from the words that occur at least three times in labelled text."""
        label_counts = sum_by_group(
            tokens.form_of, np.eye(num_languages), labels, len(tokens.forms)
        )
        frequent_ids = np.flatnonzero(label_counts.sum(axis=1) >= 3)
        frequent_ids = frequent_ids[np.argsort(tokens.forms[frequent_ids])]
        return cls(
            tokens.forms[frequent_ids],
            label_counts[frequent_ids].argmax(axis=1).astype(np.uint64),
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    lexicon: Lexicon
    rows: np.ndarray
    """Maps each hash bucket to its row in ``weights``. Row 0 is reserved for unseen features."""
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Expression = "text") -> Column:
        """Return a ``lang_pred``, ``score``, ``spans`` struct; see :func:`identify_languages`."""
        return apply_text_udf(self._identify, _PREDICTION_SCHEMA, text)

    def _word_marginals(self, tokens: _TokenizedTexts) -> np.ndarray:
        form_ids, buckets = tokens.features(self.lexicon)
        emissions = sum_by_group(
            form_ids, self.weights, self.rows[buckets], len(tokens.forms)
        )
        word_emissions = emissions.take(tokens.form_of, axis=0)
        return compute_marginals(
            word_emissions, np.diff(tokens.spans.offsets), self.transitions
        )

    def _identify(self, column: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(column, _LETTER_PATTERN)
        tokens = _TokenizedTexts(pc.if_else(has_letter, column, ""))
        marginals = self._word_marginals(tokens)
        offsets = tokens.spans.offsets
        word_counts = np.diff(offsets)
        lang_shares = (
            reduce_rows(np.add, marginals, offsets)
            / np.maximum(word_counts, 1)[:, None]
        )
        lang_names = pa.array([*self.languages, UNDETERMINED])
        predicted = lang_names.take(
            np.where(word_counts > 0, lang_shares.argmax(axis=1), len(self.languages))
        )

        labels = marginals.argmax(axis=1)
        is_boundary = np.diff(labels, prepend=-1, append=-1) != 0
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        span_offsets = np.searchsorted(boundaries, offsets)
        text_byte_starts = np.repeat(tokens.texts.offsets[:-1], np.diff(span_offsets))
        byte_offsets = [
            text_byte_starts,
            tokens.spans.starts[boundaries[:-1]],
            tokens.spans.ends[boundaries[1:] - 1],
        ]
        text_start, start, end = np.searchsorted(tokens.characters, byte_offsets)
        spans = struct_array(
            start=start - text_start,
            end=end - text_start,
            lang=lang_names.take(labels[boundaries[:-1]]),
        )
        scores = pc.if_else(
            pc.equal(predicted, UNDETERMINED), 0.0, lang_shares.max(axis=1).clip(0, 1)
        )
        return struct_array(
            lang_pred=predicted, score=scores, spans=list_array(span_offsets, spans)
        )


def train_language_model(
    docs: DataFrame,
    max_passages: int = 4_000,
    passage_length: int = 240,
    max_languages: int = 500,
    l2_penalty: float = 1.0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a sample of at most ``max_passages`` passages.

    Each text is split in full into passages of ``passage_length`` characters. The sample is
    stratified equally by language and uniform within each language. Passages are concatenated into
    code-switched sequences in which each word is labelled with its document's language, and the
    likelihood of those labels is maximized with L2 regularization (``l2_penalty``). Model size
    grows with the number of languages, so more than ``max_languages`` distinct values of ``lang``
    raises a ``ValueError``.

    Rows with a null language or no letters are skipped, passages are deduplicated, and other
    columns are ignored. With no training data, the model predicts every text as undetermined.
    """
    model = _fit(
        _sample_passages(docs, max_passages, passage_length, max_languages), l2_penalty
    )
    release_memory()
    return model


def _fit(passages: pa.Table, l2_penalty: float) -> LanguageModel:
    languages = tuple(sorted(set(passages["lang"].to_pylist()))) or (UNDETERMINED,)
    num_languages = len(languages)
    tokens = _TokenizedTexts(passages["text"].combine_chunks())
    passage_labels = pc.index_in(passages["lang"], pa.array(languages)).to_numpy()
    labels = np.repeat(passage_labels, np.diff(tokens.spans.offsets)).astype(np.intp)
    offsets = _training_sequences(tokens.spans.offsets)

    lexicon = Lexicon.of(tokens, labels, num_languages)
    form_ids, buckets = tokens.features(lexicon)
    used_buckets, feature_ids = np.unique(buckets, return_inverse=True)
    positions = np.arange(len(labels))
    non_initial = np.setdiff1d(positions, offsets)
    gold_transitions = sum_by_group(
        labels[non_initial - 1],
        np.eye(num_languages),
        labels[non_initial],
        num_languages,
    )
    label_counts = sum_by_group(
        tokens.form_of, np.eye(num_languages), labels, len(tokens.forms)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, weights = np.split(
            params.reshape(-1, num_languages), [num_languages]
        )
        emissions = sum_by_group(form_ids, weights, feature_ids, len(tokens.forms))
        posterior = forward_backward(
            emissions[tokens.form_of], np.diff(offsets), transitions
        )
        gold_score = (emissions * label_counts).sum() + (
            transitions * gold_transitions
        ).sum()
        emission_grad = (
            sum_by_group(
                tokens.form_of, posterior.marginals, positions, len(tokens.forms)
            )
            - label_counts
        )
        gradient = np.concatenate(
            [
                posterior.transition_counts - gold_transitions,
                sum_by_group(feature_ids, emission_grad, form_ids, len(used_buckets)),
            ]
        )
        loss = posterior.log_partition - gold_score + l2_penalty / 2 * params @ params
        return loss, gradient.ravel() + l2_penalty * params

    initial_params = np.concatenate(
        [3 * np.eye(num_languages), np.zeros((len(used_buckets), num_languages))]
    )
    fitted_params = minimize(objective, initial_params.ravel(), iterations=30).reshape(
        -1, num_languages
    )
    bucket_to_row = np.zeros(_BUCKETS, np.int32)
    bucket_to_row[used_buckets] = np.arange(1, len(used_buckets) + 1)
    weights = np.insert(fitted_params[num_languages:], 0, 0, axis=0).astype(np.float32)
    return LanguageModel(
        languages, lexicon, bucket_to_row, weights, fitted_params[:num_languages]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, using its full text.

    The prediction is the language with the largest expected share of the words, with ties broken
    alphabetically, and the score is that share. ``spans`` are the runs of words in one language,
    with ``start`` and ``end`` as zero-based code point offsets. A text that is null or has no
    letters gets ``und`` with score 0.

    Rows are processed independently, so ``doc_id`` may be null or duplicated. Other columns are
    ignored, and empty input gives empty output.
    """
    return docs.select("doc_id", model.identify().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents written mainly in one of ``languages`` (default: any the model supports).

    Rows are evaluated independently, and texts that are null or have no letters are dropped. A
    model trained on no data has no basis for rejecting other texts, so it keeps them all.
    Requesting a language the model was not trained on raises a ``ValueError``.
    """
    prediction = model.identify()
    target_languages = list(model.languages) if languages is None else languages
    if unknown_languages := set(target_languages) - set(model.languages):
        raise ValueError(f"The model has not learned {sorted(unknown_languages)}")
    if model.languages == (UNDETERMINED,):
        logger.warning("No language was learned, so every text with a letter is kept")
        return docs.filter(sanitize_text().rlike(_LETTER_PATTERN))
    return docs.filter(
        when(prediction["lang_pred"].isin(target_languages), prediction["score"])
        >= min_score
    )


def _training_sequences(passage_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that group passages in threes and split every other group into single words.

    Single-word sequences force the features to predict a word's language without context, which
    is needed for very short texts.
    """
    sequence_ids = (
        lengths_to_row_indices(np.diff(passage_offsets)) // _PASSAGES_PER_SEQUENCE
    )
    is_sequence_start = (np.diff(sequence_ids, prepend=-1) > 0) | (
        sequence_ids % 2 == 1
    )
    return np.flatnonzero(np.append(is_sequence_start, True))


def _sample_passages(
    docs: DataFrame, max_passages: int, passage_length: int, max_languages: int
) -> pa.Table:
    """Return a shuffled sample of passages from all texts, stratified by language."""
    labelled_docs = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    last_index = expr(f"int(greatest(length(text) - 1, 0) DIV {passage_length:d})")
    passage_counts = (
        labelled_docs.groupBy("lang").agg(F.sum(last_index + 1)).take(max_languages + 1)
    )
    if len(passage_counts) > max_languages:
        raise ValueError(f"Column lang has more than {max_languages} different values")
    sample_rates = map_from_arrays(
        lit([lang for lang, _ in passage_counts]).cast("array<string>"),
        lit(
            [max_passages / len(passage_counts) / count for _, count in passage_counts]
        ).cast("array<double>"),
    )

    def sample_indices(seed: Column) -> Column:
        indices = sequence(lit(0), last_index)
        return F.filter(
            indices, lambda index: uniform(seed, index) < sample_rates[col("lang")]
        )

    return (
        labelled_docs.withColumn(
            "number", explode(bind(xxhash64("text"), sample_indices))
        )
        .selectExpr(
            "lang",
            f"substr(text, number * {passage_length:d} + 1, {passage_length:d}) AS text",
        )
        .filter(col("text").rlike(_LETTER_PATTERN))
        .distinct()
        .orderBy(uniform("text", "lang"))
        .limit(max_passages)
        .toArrow()
    )
