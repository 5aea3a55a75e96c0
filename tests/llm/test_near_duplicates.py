"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from tablewright.llm import jobs
from tablewright.llm.components import LINK_SCHEMA, connected_components
from tablewright.llm.frames import scratch_tables
from tablewright.llm.lsh_forest import LshForest
from tablewright.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import assert_job_matches_its_sql, make_filler_words, prose
from tests.support import bag


def reference_near_duplicates(rows):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        num_shingles = max(len(words) - 4, min(len(words), 1))
        shingles[doc_id] = {tuple(words[i : i + 5]) for i in range(num_shingles)}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return bag(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n, _ in rows
    )


def test_handles_edge_case_rows_and_threshold_boundary(docs):
    words = make_filler_words(104)
    long_words = make_filler_words(60_000, seed=1)
    texts = [
        None,
        None,
        "",
        " \n",
        "Hi there",
        "hi\tTHERE",
        "É",
        "é",
        "a b c d e",
        "a b c d",
    ]
    texts += [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    texts += [
        " ".join(long_words),
        " ".join(long_words[5_000:]),
        " ".join(long_words[:20_000]),
    ]
    rows = [*enumerate(texts), (4, "Hi there")]
    expected = reference_near_duplicates(rows)
    assert {(11, 75, 10, False), (12, 74, 12, True), (14, 54_996, 13, False)} <= set(
        expected
    )
    result_df = group_near_duplicates(docs(*rows, (None, "Hi there")))
    assert bag(result_df) == expected + bag([(None, 1, None, True)])


@pytest.mark.parametrize("block_size", [1_000, 25])
def test_groups_match_reference_with_large_clusters_and_shared_passages(
    docs, block_size
):
    rng = random.Random(0)
    original = make_filler_words(150)
    passage = prose(70, seed=1)

    def make_variant(suffix):
        positions = rng.sample(range(len(original)), rng.randint(2, 6))
        return " ".join(
            f"{word}{suffix}" if n in positions else word
            for n, word in enumerate(original)
        )

    texts = [" ".join(original), *map(make_variant, range(300))]
    texts += [f"{passage} {prose(rng.randint(8, 40), seed)}" for seed in range(2, 150)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert bag(
        group_near_duplicates(docs(*rows), block_size=block_size)
    ) == reference_near_duplicates(rows)


def test_finds_short_pair_among_longer_documents_sharing_its_passage(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}w{n}" for n in range(num_words))

    # With these two suffixes, at least 32 longer documents separate the pair wherever it collides.
    suffixes = [make_text(f"long{n}", 128) for n in range(1, 3_001)]
    suffixes = [make_text("short1421", 10), *suffixes, make_text("short363", 10)]
    rows = [
        (n, f"{make_text('passage', 64)} {suffix}") for n, suffix in enumerate(suffixes)
    ]
    result_df = group_near_duplicates(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    )
    assert bag(result_df.filter("NOT kept")) == bag([(3_001, 70, 0, False)])


def test_matches_documents_of_different_lengths_when_all_regions_are_dense(docs):
    rng = random.Random(0)
    words = make_filler_words(400)
    spans = [(rng.randrange(340), rng.randint(3, 60)) for _ in range(250)]
    rows = [
        (n, " ".join(words[start : start + size]))
        for n, (start, size) in enumerate(spans)
    ]
    result_df = group_near_duplicates(
        docs(*rows), LshForest(region_size=1, neighbours=0)
    )
    assert bag(result_df) == reference_near_duplicates(rows)


def test_long_chain_forms_one_connected_component(frame):
    nodes = random.Random(0).sample(range(200), 200)
    edges_df = frame(
        LINK_SCHEMA,
        *((max(pair), min(pair)) for pair in zip(nodes, nodes[1:])),
        (501, 500),
    )
    with scratch_tables() as store:
        components = dict(connected_components(edges_df, store).collect())
    assert components == dict.fromkeys(range(1, 200), 0) | {501: 500}


def test_deduplication_keeps_one_row_per_group_with_all_columns(docs):
    rows = [
        (1, prose(50)),
        (1, prose(50)),
        (2, prose(51)),
        (3, None),
        (4, None),
        (None, "x"),
    ]
    assert bag(drop_near_duplicates(docs(*rows))) == bag(docs(rows[0], *rows[3:]))


def test_handles_empty_input(docs):
    assert drop_near_duplicates(docs()).isEmpty()


def test_job_matches_reference_sql(spark, data_dir):
    assert_job_matches_its_sql(spark, data_dir, jobs.near_duplicate_groups, "documents")
