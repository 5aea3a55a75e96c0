"""Quality rules in pure Spark SQL: per-host boilerplate removal and in-document repetition checks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    expr,
    flatten,
    get,
    isnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewright.expressions import Expression, as_column
from tablewright.llm.frames import bind, scratch_tables, stored, sanitize_text
from tablewright.operators.joins import lookup

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_LETTER_PATTERN = r"\P{L}+"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    max_line_documents: int = 10
    """A line is removed if it appears in more than this many of its host's documents."""
    max_line_share: float = 0.1
    """A line is also removed above this fraction of them, if in at least ``min_line_documents``."""
    min_line_documents: int = 4
    max_removed_share: float = 0.5
    """A document is flagged ``depleted`` if more than this fraction of its letters is removed."""
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host: Expression = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines shared by many documents of a host, and flag low-quality documents.

    Returns ``doc_id``, the fields of :func:`text_metrics`, ``base_failed`` (too short or too
    repetitive), ``kept``, ``depleted``, ``n_removed_lines`` and ``text`` with boilerplate removed.

    Lines are compared on their lowercased letters only, so dates and counters are ignored. Lines
    without letters are never removed. Exact duplicates count as one document, since they are no
    evidence of a template, but each gets its own output row. A null host is treated like any other,
    and null text is treated as empty and too short. Other columns are ignored, and empty input
    gives empty output.
    """
    host_hash = xxhash64(as_column(host))
    keyed_docs = docs.select(
        "doc_id",
        host_hash.alias("host"),
        xxhash64(host_hash, "text").alias("document"),
        sanitize_text().alias("text"),
    )
    with_metrics = keyed_docs.withColumn("metrics", text_metrics(col("text")))
    n_words = col("metrics.n_words")
    n_repeat_words = col("metrics.n_repeat_words")
    is_repetitive = 100 * n_repeat_words > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    is_mostly_boilerplate = (
        coalesce("removed_share", lit(0.0)) > limits.max_removed_share
    )
    return lookup(
        with_metrics, _find_boilerplate_lines(keyed_docs, limits), "document"
    ).select(
        "doc_id",
        "metrics.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~is_mostly_boilerplate).alias("kept"),
        is_mostly_boilerplate.alias("depleted"),
        expr("bigint(coalesce(array_size(removed), 0)) AS n_removed_lines"),
        when(isnull("removed"), col("text"))
        .otherwise(_strip_boilerplate_lines())
        .alias("text"),
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of counts over the whole text, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a
    trigram that occurs more than once).
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _repeated_ngram_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(regexp_extract_all(text, lit(_WORD_PATTERN), 0), compute_metrics)


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. Items must sort by that key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            item_key = key(item)
            return (item_key == key(get(sorted_items, index - 1))) | (
                item_key == key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind(sort_array(items), keep_duplicates)


def _repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Candidates are found by sorting packed (hash, position) integers, then verified by their text.
    """

    def ngram_positions(start: Column) -> list[Column]:
        return [start + offset for offset in range(_WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return (
            shiftleft(xxhash64(*(words[pos] for pos in ngram_positions(start))), 32)
            + start
        )

    def resolve_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(0x7FFFFFFF).cast("int")
        ngram = concat_ws(" ", *(words[pos] for pos in ngram_positions(start)))
        return struct(ngram.alias("window"), start.alias("start"))

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    candidates = _filter_duplicates(
        transform(starts, pack_ngram), lambda item: shiftright(item, 32)
    )
    repeats = _filter_duplicates(
        transform(candidates, resolve_ngram), lambda item: item["window"]
    )
    covered = flatten(
        transform(repeats["start"], lambda start: array(*ngram_positions(start)))
    )
    return when(size(words) > _WINDOW_WORDS, size(array_distinct(covered))).otherwise(0)


def _find_boilerplate_lines(
    keyed_docs: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return each affected document's boilerplate line numbers and their fraction of its letters."""

    def hash_line(line: Column) -> Column:
        def hash_letters(letters: Column) -> Column:
            return struct(
                xxhash64("host", letters).alias("line"), length(letters).alias("size")
            )

        return bind(lower(regexp_replace(line, _NON_LETTER_PATTERN, "")), hash_letters)

    with scratch_tables() as store:
        lines = store(
            keyed_docs.withColumn("lines", transform(split("text", "\n"), hash_line))
            .withColumn(
                "total", aggregate("lines.size", lit(0), lambda acc, x: acc + x)
            )
            .select(
                "host",
                "document",
                "total",
                posexplode_outer("lines").alias("number", "own"),
            )
            .select("host", "document", "total", "number", "own.*")
            .distinct()
        )
        host_counts = (
            lines.filter("number = 0")
            .groupBy("host")
            .agg(F.count("*").alias("host_documents"))
        )
        lines_with_letters = lines.filter("size > 0")
        doc_count = col("documents")
        repeated_lines = (
            lines_with_letters.groupBy("host", "line")
            .agg(count_distinct("document").alias("documents"))
            .filter(
                doc_count
                >= min(limits.min_line_documents, limits.max_line_documents + 1)
            )
        )
        boilerplate = lookup(repeated_lines, host_counts, "host").filter(
            (doc_count > limits.max_line_documents)
            | (doc_count > limits.max_line_share * col("host_documents"))
        )
        return stored(
            lookup(lines_with_letters, boilerplate.select("line"), "line", "left_semi")
            .groupBy("document")
            .agg(
                collect_list("number").alias("removed"),
                expr("sum(size) / max(total) AS removed_share"),
            )
        )


def _strip_boilerplate_lines() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return concat_ws("\n", transform(remaining_indices, lambda index: lines[index]))

    return bind(split("text", "\n"), join_remaining_lines)
