"""Test the containment search against a brute-force comparison of every item and document."""

import pickle
import random
import re

import pytest

from tablewright.llm import decontamination, jobs
from tablewright.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.llm.corpus import make_filler_words, prose, read_sample_table
from tests.support import bag

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def reference_contamination(rows, items):
    def get_shingles(text, size):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(size))))

    shingle_sizes = {
        item: min(len(re.findall(r"[^\W_]+", item[1] or "")), 5) for item in items
    }
    shingles_by_item = {
        item: get_shingles(item[1], size)
        for item, size in shingle_sizes.items()
        if size
    }
    for doc_id, text in rows:
        doc_shingles = {
            size: get_shingles(text, size) for size in set(shingle_sizes.values())
        }
        for item, item_shingles in shingles_by_item.items():
            if 4 * (
                overlap := len(item_shingles & doc_shingles[shingle_sizes[item]])
            ) >= 3 * len(item_shingles):
                yield doc_id, item[0], len(item_shingles), overlap, overlap / len(
                    item_shingles
                )


@pytest.mark.parametrize("shard_bytes", [32 << 20, 8_000])
def test_finds_full_and_partial_matches_for_all_item_sizes(docs, frame, shard_bytes):
    rng = random.Random(0)
    item_words = [
        make_filler_words(size, seed)
        for seed, size in enumerate([1, 3, 5, 8, 12, 24, 44, 104, 400] * 3)
    ]
    items = [
        *enumerate(map(" ".join, item_words)),
        (0, item_words[0][0]),
        (90, None),
        (91, "?!"),
        (None, "a b"),
    ]
    rows = [
        (None, "A, b."),
        (-1, None),
        (-2, ""),
        (-3, f"{prose(200_000, 99)} {items[5][1]}"),
    ]
    for doc_id in range(200):
        words = rng.choice(item_words)
        leaked_words = words[: round(len(words) * rng.uniform(0.7, 1.1))]
        split_index = rng.randrange(len(leaked_words))
        parts = [
            ", ".join(leaked_words[: split_index + 4]).upper(),
            prose(300, 100 + doc_id),
            "\n".join(leaked_words[split_index:]),
        ]
        rows.append((doc_id, " ".join(parts)))
    rows.append(rows[-1])
    matches_df = find_benchmark_items(
        docs(*rows), frame(ITEMS_SCHEMA, *items), shard_bytes=shard_bytes
    )
    assert bag(matches_df) == bag(reference_contamination(rows, items))


def test_index_shards_stay_within_size_limit(docs, frame, monkeypatch):
    shard_sizes = []
    original_index_cls = decontamination.ContainmentIndex

    def build_index_and_record_size(*args):
        index = original_index_cls(*args)
        shard_sizes.append(len(pickle.dumps(index.partitions)))
        return index

    monkeypatch.setattr(
        decontamination, "ContainmentIndex", build_index_and_record_size
    )
    items = [(n, prose(20 + n % 30, n)) for n in range(1_500)]
    matches_df = find_benchmark_items(
        docs(*items[::100]), frame(ITEMS_SCHEMA, *items), shard_bytes=600_000
    )
    assert len(shard_sizes) > 1 and max(shard_sizes) < 600_000
    assert bag(matches_df.select("doc_id", "item_id")) == bag(
        (n, n) for n, _ in items[::100]
    )


def test_drop_contaminated_preserves_clean_documents_and_all_columns(docs, frame):
    words = make_filler_words(24)
    rows = [
        (1, " ".join(words[:19])),
        (None, " ".join(words)),
        (2, " ".join(words[:18])),
        (3, None),
    ]
    benchmark_df = frame(ITEMS_SCHEMA, (0, " ".join(words)))
    assert bag(drop_contaminated(docs(*rows), benchmark_df)) == bag(docs(*rows[2:]))
    assert drop_contaminated(docs(*rows), frame(ITEMS_SCHEMA)).count() == 4
    assert drop_contaminated(docs(), benchmark_df).isEmpty()


def test_job_finds_all_benchmark_leaks_in_sample_corpus(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_table(data_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_table(data_dir, "benchmark")
    ]
    assert (
        bag(jobs.benchmark_leaks(spark, data_dir))
        == bag(reference_contamination(rows, items))
        != bag([])
    )
