"""Test ranked search against exhaustive scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.arrays import lengths_to_offsets
from tablewright.llm.nra import Postings, top_k_documents
from tablewright.llm.search import build_index, search
from tests.llm.corpus import ascii_lower, assert_job_matches_its_sql, make_filler_words
from tests.support import bag

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def build_postings(impacts):
    """Build posting lists from a term-document impact matrix, where zero means absent."""
    ranked_docs = [[d for d in np.argsort(-row) if row[d]] for row in impacts]
    entries = [
        (d, row[d]) for row, doc_ids in zip(impacts, ranked_docs) for d in doc_ids
    ]
    documents, values = np.array(entries, np.int64).reshape(-1, 2).T
    min_impacts = np.where(impacts > 0, impacts, 10**6).min(0)
    return Postings(
        documents,
        values,
        lengths_to_offsets(np.array([len(ids) for ids in ranked_docs])),
        min_impacts,
    )


@given(st.integers(0, 10**6), st.integers(1, 6), st.integers(1, 80), st.integers(1, 5))
def test_top_k_returns_exact_scores(seed, num_terms, num_docs, k):
    rng = np.random.default_rng(seed)
    impacts = rng.choice([0, 0, 0, 1, 2, 3, 9], (num_terms, num_docs))
    weights = rng.choice([0, 1, 2, 20], num_terms)
    scores = weights @ impacts
    expected = [d for d in np.argsort(-scores, kind="stable")[:k] if scores[d]]
    top_k = top_k_documents(build_postings(impacts), np.arange(num_terms), weights, k)
    assert (list(top_k.documents), list(top_k.scores)) == (
        expected,
        list(scores[expected]),
    )


def test_top_k_terminates_early():
    impacts = np.ones((2, 10_000), np.int64)
    impacts[:, [17, 4_000, 9_000]] = [[50, 60, 70], [90, 50, 55]]
    top_k = top_k_documents(
        build_postings(impacts), np.arange(2), np.array([1, 1]), count=2
    )
    assert (list(top_k.documents), list(top_k.scores)) == ([17, 9_000], [140, 125])
    assert top_k.entries_read < 20


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or "")
    )


def reference_search_results(rows, items, k):
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    doc_freq = Counter(term for _, term_freq in doc_terms for term in term_freq)
    total_length = sum(term_freq.total() for _, term_freq in doc_terms)

    def score_term(term_freq, term):
        idf = math.floor(
            1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freq[term] + 1))
        )
        length_norm = 50 + 50 * term_freq.total() * len(doc_terms) // total_length
        return idf * (
            10**9 * term_freq[term] // (1000 * term_freq[term] + 20 * length_norm)
        )

    for item_id in {item_id for item_id, _ in items}:
        terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in extract_terms(text)
        }
        scored = [
            (doc_id, sum(score_term(term_freq, term) for term in terms))
            for doc_id, term_freq in doc_terms
        ]
        scored.sort(key=lambda pair: (-pair[1], pair[0] is not None, pair[0]))
        yield from (
            (item_id, rank, *pair) for rank, pair in enumerate(scored[:k], 1) if pair[1]
        )


@pytest.mark.parametrize("shard_bytes", [2_000, 1 << 20])
def test_search_matches_exhaustive_scoring(docs, frame, shard_bytes):
    rng = random.Random(0)
    words = ["Ab", "aB", "é", "É", "x1", "a_b", *make_filler_words(40)]

    def random_text(length):
        return "all," + " ".join(rng.choices(words, range(len(words), 0, -1), k=length))

    rows = [
        (rng.randrange(-50, 10**12), random_text(rng.randrange(30))) for _ in range(150)
    ]
    rows += [(doc_id, "all tied") for doc_id in (9, None, 3, 3, 8, 7, 6, 5, 4)]
    rows += [(1, None), (2, ""), (10, "?!"), (11, random_text(30_000) + " last")]
    items = [(n, random_text(n)) for n in range(12)] + [
        (20, "tied"),
        (21, random_text(5_000)),
        (None, "last"),
    ]
    items += [(22, None), (23, "unheard"), (20, "tied"), (24, "é"), (24, "X1")]
    index = build_index(docs(*rows), shard_bytes)
    queries_df = frame(ITEMS_SCHEMA, *items).selectExpr(
        "*", "1 AS term", "2 AS block", "3 AS doc_id"
    )
    assert bag(search(index, queries_df, 6, items_per_block=5)) == bag(
        reference_search_results(rows, items, 6)
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a"), (2, "b")], [])],
)
def test_empty_index_or_queries_return_no_results(docs, frame, rows, items):
    assert search(build_index(docs(*rows)), frame(ITEMS_SCHEMA, *items)).count() == 0


def test_job_matches_reference_sql(spark, data_dir):
    assert_job_matches_its_sql(
        spark, data_dir, jobs.benchmark_search, "documents", "benchmark"
    )
