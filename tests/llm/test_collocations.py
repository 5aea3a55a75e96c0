"""Test phrase counting and collocation mining against brute-force reference implementations."""

import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.collocations import mine_collocations, rank_collocations
from tablewright.llm.misra_gries import MisraGriesSummary
from tablewright.llm.phrases import count_frequent_phrases
from tests.llm.corpus import ascii_lower, assert_job_matches_its_sql, make_filler_words
from tests.support import bag


@given(
    st.lists(st.lists(st.integers(0, 3) | st.integers(0, 500)), min_size=1),
    st.integers(1, 9),
)
def test_merged_summaries_retain_all_frequent_keys(streams, threshold):
    counts = Counter(key for stream in streams for key in stream)
    capacity = counts.total() // threshold + 1
    summary = reduce(
        MisraGriesSummary.merged,
        (MisraGriesSummary.of(np.array(s, int), capacity) for s in streams),
    )
    assert len(summary.keys) <= capacity
    assert {key for key in counts if counts[key] >= threshold} <= set(
        summary.may_reach(threshold)
    )
    for key, counter in zip(summary.keys, summary.counters):
        assert counter <= counts[key] <= counter + summary.error


def test_summary_raises_on_insufficient_capacity():
    with pytest.raises(ValueError, match="capacity of 1"):
        MisraGriesSummary.of(np.array([1, 1, 2, 2]), capacity=1).may_reach(2)


def count_all_phrases(rows):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text or "")):
            words = re.findall(r"[^ \t]+", segment)
            counts.update(
                (
                    "und" if lang is None else lang,
                    " ".join(words[start : start + ngram_size]),
                )
                for start in range(len(words))
                for ngram_size in range(min(4, len(words) - start) + 1)
            )
    return counts


@pytest.fixture(scope="module")
def corpus(frame):
    def build_corpus(*rows):
        colliding_columns = (
            f"'extra' AS {name}" for name in ("block", "bucket", "phrase", "a", "rank")
        )
        return frame("lang STRING, text STRING", *rows).selectExpr(
            "*", *colliding_columns
        )

    return build_corpus


@pytest.mark.parametrize("block_bytes", [3_000, 1 << 20])
def test_frequent_phrases_are_counted_exactly(corpus, block_bytes):
    rng = random.Random(0)
    words = [*"a A b c É é d e".split(" ")] * 150 + make_filler_words(900)
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\n", "\v", "?!"]

    def make_text(word_count):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(word_count)
        )

    rows = [
        (rng.choice(["en", "", None, "und"]), make_text(n % 90)) for n in range(200)
    ]
    rows += [
        ("en", None),
        ("none", ""),
        ("few", "a b"),
        ("en", "a " * 9_000),
        ("de", make_text(20_000)),
    ]
    rows += rows[:20]
    expected = [
        (*key, n) for key, n in count_all_phrases(rows).items() if n >= 5 or not key[1]
    ]
    assert bag(count_frequent_phrases(corpus(*rows), 5, 4, block_bytes)) == bag(
        expected
    )


def test_uses_lowest_scoring_split_and_drops_subsumed_phrases(corpus):
    rows = [("en", "New York City. ha ha ha")] * 4 + [("en", "new york; city, city")]
    rows += [(None, "é b, z b")] * 4
    assert bag(mine_collocations(corpus(*rows), min_count=4)) == bag(
        [
            ("en", 1, "new york city", 4, 5, 6, 28, 727_272),
            ("en", 2, "ha ha", 8, 12, 12, 28, 666_666),
            ("en", 3, "ha ha ha", 4, 12, 8, 28, 400_000),
            ("und", 1, "z b", 4, 4, 8, 16, 666_666),
            ("und", 2, "é b", 4, 4, 8, 16, 666_666),
        ]
    )


def reference_collocations(counts, min_count, per_language):
    """Rank collocations by applying the definition directly to the counts of all phrases."""
    frequent = {
        key: count
        for key, count in counts.items()
        if count >= min_count and " " in key[1]
    }
    rows_by_lang = {}
    for (lang, phrase), count in frequent.items():
        containing_keys = (
            key for key in frequent if key[0] == lang and f" {phrase} " in f" {key[1]} "
        )
        if sum(100 * frequent[key] >= 80 * count for key in containing_keys) == 1:
            words = phrase.split(" ")
            splits = [(words[:k], words[k:]) for k in range(1, len(words))]
            split_counts = [
                [counts[lang, " ".join(part)] for part in split] for split in splits
            ]
            min_score_counts = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            row = (
                phrase,
                count,
                *min_score_counts,
                counts[lang, ""],
                2_000_000 * count // sum(min_score_counts),
            )
            rows_by_lang.setdefault(lang, []).append(row)
    for lang, rows in rows_by_lang.items():
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(rows[:per_language], start=1)
        )


def test_top_k_per_language_matches_full_ranking_with_ties_at_cutoff(corpus):
    rng = random.Random(1)
    word_pairs = zip(make_filler_words(60), make_filler_words(60, seed=1))
    rows = [("tied", ". ".join(map(" ".join, word_pairs)))] * 5
    rows += [
        (lang, " ".join(rng.choices("abcdeé", k=900))) for lang in ("en", "en", "de")
    ]
    result_df = mine_collocations(corpus(*rows), min_count=5, per_language=25)
    assert bag(result_df) == bag(reference_collocations(count_all_phrases(rows), 5, 25))
    assert result_df.count() == 3 * 25


def test_scores_are_exact_beyond_64_bits(frame):
    max_long = 2**63 - 1
    counts = [
        ("en", "", max_long),
        ("en", "x", max_long),
        ("en", "y", max_long),
        ("en", "x y", max_long - 1),
    ]
    ranked_df = rank_collocations(
        frame("lang STRING, phrase STRING, uses BIGINT", *counts), 80, 10
    )
    assert [row.score for row in ranked_df.collect()] == [999_999]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_corpus_without_words_returns_no_collocations(corpus, rows):
    assert mine_collocations(corpus(*rows)).count() == 0


def test_job_matches_reference_sql(spark, data_dir):
    assert_job_matches_its_sql(spark, data_dir, jobs.phrase_collocations, "documents")
