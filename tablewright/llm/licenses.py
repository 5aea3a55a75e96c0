"""Detect license notices with prioritized signature rules, using only Spark SQL.

A rule's regular expression runs only on documents that contain its keyword. Overlaps are resolved
greedily, in order of nesting depth (outermost first) and then priority. A match is kept unless it
overlaps one that was already kept, so a suppressed match never suppresses another. This prevents
"GNU Lesser General Public License" from also counting as the General Public License.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tablewright.llm.frames import bind, sanitize_text
from tablewright.operators.joins import lookup
from tablewright.operators.rows import create_literal_df

CONFIDENCE = {
    "tag": 1.0,
    "text": 0.95,
    "url": 0.9,
    "name": 0.8,
    "short": 0.6,
    "hint": 0.3,
}
"""Confidence that a license applies for each kind of signature, in priority order."""

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_PATTERN_MACROS = {
    "{license}": "licen[sc]e",
    "{version}": "(?:version |ver |v ?)?",
    "{published}": "(?:as published by the free software foundation )?(?:either )?",
    "{later}": "(?:of the license )?or (?:at your option )?(?:any )?later(?: version)?",
    "{spdx}": "SPDX license identifier",
    "{cc}": r"(?: [1-4] [05])?",
    "{nc}": "non ?commercial",
    "{sa}": "share ?alike",
    "{nd}": "no ?deriv(?:s|atives|ative works)",
    "{grant}": (
        "(?:[^ ]+ ){0,40}?(?:redistribution and use|permission (?:is hereby granted|to use)"
        "|(?:licensed|released|available|distributed) under|governed by an? (?:bsd|mit|apache)"
        "|is free software|spdx license)"
    ),
}


@dataclass(frozen=True)
class Rule:
    """A license pattern, matched against a text's lowercase words joined by single spaces."""

    label: str
    kind: str
    keyword: str
    """A whole word that every match contains."""
    pattern: str


def builtin_rules() -> list[Rule]:
    """Load the rules from ``license_rules.txt`` in file order."""
    rules = []
    rules_file = resources.files(__package__) / "license_rules.txt"
    for line in rules_file.read_text("utf-8").splitlines():
        if line and not line.startswith("#"):
            label, kind, pattern = line.split(maxsplit=2)
            pattern = re.sub(
                r"\{[a-z]+\}", lambda match: _PATTERN_MACROS[match[0]], pattern
            )
            (keyword,) = (
                word for word in pattern.split() if word.isalnum() and word.isupper()
            )
            rules.append(Rule(label, kind, keyword.lower(), pattern.lower()))
    return rules


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, keep: Sequence[Column] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, ``detections``, ``labels`` and ``score`` per row.

    Detections are in text order, each with zero-based ``first_word`` and ``last_word`` indices, a
    ``label`` and a ``confidence``. Words are delimited by non-alphanumeric ASCII characters.
    ``labels`` are distinct and sorted, and the score is the highest confidence. Among rules of the
    same kind, the earlier one has priority. A null or empty text has no detections and score 0.

    Rows are processed independently, so ``doc_id`` may be null or duplicated. Other columns are
    ignored, and empty input gives empty output.
    """
    rules = builtin_rules() if rules is None else rules
    rules_by_priority = sorted(rules, key=lambda rule: -CONFIDENCE[rule.kind])
    doc_key = xxhash64("doc_id", "text").alias("_document")
    resolved_matches = _resolve_overlaps(
        _matches(docs.select(doc_key, "text"), rules_by_priority)
    )
    detections = coalesce("_found", array())
    return (
        lookup(docs.select("doc_id", *keep, doc_key), resolved_matches, "_document")
        .withColumns(
            {
                "detections": detections,
                "labels": sort_array(array_distinct(detections["label"])),
                "score": coalesce(array_max(detections["confidence"]), lit(0.0)),
            }
        )
        .drop("_document", "_found")
    )


def locate_phrases(text: Column, phrase_labels: Mapping[str, str]) -> Column:
    """Return a struct of the text's ``n_words`` and the ``starts`` and ``labels`` of phrases found.

    ``phrase_labels`` maps each phrase to its label. The phrases must not be able to overlap each
    other. Matching is case-insensitive for ASCII letters only.
    """
    combined_pattern = _whole_word_pattern("(?i)" + "|".join(phrase_labels))

    def locate(words: Column) -> Column:
        nullable_labels = [
            when(words.rlike(_whole_word_pattern(f"(?i){phrase}")), label)
            for phrase, label in phrase_labels.items()
        ]
        n_words = when(words == "", 0).otherwise(size(split(words, " "))).cast("long")
        match_starts = _word_spans(words, lit(combined_pattern))["first_word"]
        match_labels = sort_array(
            array_distinct(array_compact(array(*nullable_labels)))
        )
        match_result, empty_result = (
            struct(
                n_words.alias("n_words"), starts.alias("starts"), labels.alias("labels")
            )
            for starts, labels in ((match_starts, match_labels), (array(), array()))
        )
        return when(words.rlike(combined_pattern), match_result).otherwise(empty_result)

    return bind(_normalize_separators(text), locate)


def _normalize_separators(text: Column) -> Column:
    """Collapse separator runs to one space and trim. The regex skips existing single spaces."""
    separator_pattern = f"(?! [^{_SEPARATORS}])[{_SEPARATORS}]+"
    return trim(regexp_replace(text, separator_pattern, " "))


def _whole_word_pattern(pattern: str) -> str:
    return f"(?<![^ ])(?:{pattern})(?![^ ])"


def _word_spans(words: Column, pattern: Column) -> Column:
    """Return the first and last word index of each match, marking all matches in a single pass."""

    def extract_spans(marked_words: Column) -> Column:
        first_indices = transform(
            marked_words, lambda word, i: when(word.startswith("<"), i)
        )
        last_indices = transform(
            marked_words, lambda word, i: when(word.endswith(">"), i)
        )
        return zip_with(
            array_compact(first_indices),
            array_compact(last_indices),
            lambda first, last: struct(
                first.cast("long").alias("first_word"),
                last.cast("long").alias("last_word"),
            ),
        )

    return bind(split(regexp_replace(words, pattern, lit("<$0>")), " "), extract_spans)


def _matches(docs: DataFrame, rules_by_priority: Sequence[Rule]) -> DataFrame:
    rules_df = create_literal_df(
        docs.sparkSession,
        [
            (
                rule.keyword,
                _whole_word_pattern(rule.pattern),
                rank,
                rule.label,
                CONFIDENCE[rule.kind],
            )
            for rank, rule in enumerate(rules_by_priority)
        ],
        "keyword STRING, pattern STRING, rank INT, label STRING, confidence DOUBLE",
    )
    keywords = split(
        lit(" ".join(sorted({rule.keyword for rule in rules_by_priority}))), " "
    )
    spans = inline(_word_spans(col("words"), col("pattern")))
    return (
        docs.select(
            "_document", lower(_normalize_separators(sanitize_text())).alias("words")
        )
        .withColumn("keyword", explode(array_intersect(split("words", " "), keywords)))
        .join(broadcast(rules_df), "keyword")
        .filter(regexp_like("words", "pattern"))
        .select("_document", "rank", "label", "confidence", spans)
    )


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Resolve overlapping matches and return each document's remaining matches as ``_found``.

    Matches of the same rule never overlap, so those at the same depth are processed as one batch.
    """
    span = struct("first_word", "last_word")
    spans_at_word = collect_list(span).over(Window.partitionBy("_document", "word"))
    enclosing_spans = F.filter(
        "at_word", lambda other: (other.last_word >= col("last_word")) & (other != span)
    )
    detection = struct("first_word", "last_word", "label", "confidence")
    kept_matches = aggregate(
        "turns", F.slice(col("turns")[0], 1, 0), _add_non_overlapping
    )
    return (
        matches.distinct()
        .repartition("_document")
        .withColumn("word", expr("explode(sequence(first_word, last_word))"))
        .withColumn("at_word", spans_at_word)
        .filter("word = first_word")
        .groupBy("_document", size(enclosing_spans).alias("depth"), "rank")
        .agg(collect_list(detection).alias("turn"))
        .groupBy("_document")
        .agg(expr("sort_array(collect_list((depth, rank, turn))).turn AS turns"))
        .select("_document", sort_array(kept_matches).alias("_found"))
    )


def _add_non_overlapping(kept: Column, turn: Column) -> Column:
    """Append the matches in the batch ``turn`` that do not overlap any match in ``kept``.

    No candidate contains a kept match, so checking its two endpoints is sufficient.
    """
    covered_words = flatten(
        transform(kept, lambda match: sequence(match.first_word, match.last_word))
    )
    return concat(
        kept,
        _filter_free_endpoints(
            covered_words,
            _filter_free_endpoints(covered_words, turn, "first_word"),
            "last_word",
        ),
    )


def _filter_free_endpoints(
    covered_words: Column, matches: Column, endpoint_field: str
) -> Column:
    """Keep the matches whose ``endpoint_field`` is not in ``covered_words``.

    Sorting both arrays together avoids a linear search for each match.
    """
    entries = concat(
        transform(
            covered_words,
            lambda word: struct(word.alias("word"), lit(None).alias("match")),
        ),
        transform(
            matches,
            lambda match: struct(
                match[endpoint_field].alias("word"), match.alias("match")
            ),
        ),
    )

    def deduplicate_by_word(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry.word.eqNullSafe(get(sorted_entries, i - 1).word),
        )

    return F.filter(
        bind(sort_array(entries), deduplicate_by_word)["match"],
        lambda match: match.isNotNull(),
    )
