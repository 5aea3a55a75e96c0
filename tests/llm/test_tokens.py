"""Test encoding, decoding and token files against `tokenizers` applied to whole texts."""

import hashlib
import os
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import bpe, jobs
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.llm.tokenizer import ByteBpe, WordEncoder
from tablewright.session import session_settings
from tests.llm.corpus import read_sample_table
from tests.support import bag, get_physical_plan

TEXT_FRAGMENTS = [
    *"as'.,!1 \n\t\r\0\x1c\x85\xa0\u2003é日🍜",
    "  ",
    "'ll",
    "<|endoftext|>",
    "\U0001e4d0",
]
EDGE_CASE_TEXTS = [None, "", " ", "x" * 5_000, "It's   done.\n\n  Isn't it?! "]
EDGE_CASE_TEXTS += [
    a + b + c + a for a in TEXT_FRAGMENTS for b in TEXT_FRAGMENTS for c in " s."
]


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer.definition)


@pytest.fixture(scope="module")
def ids_of(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordEncoder(tokenizer)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_whole_text_encoding(encoder, ids_of, texts):
    assert encoder.encode_texts(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


@pytest.mark.parametrize(
    ("head_words", "block_ids"), [(0, 10**6), (20, 500), (100_000, 10**6)]
)
def test_round_trip_is_lossless_for_any_head_vocabulary_size(
    docs, tokenizer, ids_of, head_words, block_ids
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long text, " * 200_000]),
        (None, "no id"),
        (4, EDGE_CASE_TEXTS[4]),
    ]
    encoded_df = bpe.encode(docs(*rows), tokenizer, head_words, block_ids)
    decoded_df = bpe.decode(encoded_df, tokenizer, ["doc_id", "ids"])
    # The only shuffle sends the token IDs of tail words to the partially encoded documents.
    assert get_physical_plan(decoded_df).count("Exchange hashpartitioning") == 1
    assert "Bucketed: true" in get_physical_plan(decoded_df)
    actual = bag(
        (doc_id, tuple(ids), text) for doc_id, ids, text in decoded_df.collect()
    )
    assert actual == bag(
        (doc_id, tuple(ids_of(text)), text or "") for doc_id, text in rows
    )


def test_encodes_each_distinct_word_exactly_once(spark, docs, tokenizer, monkeypatch):
    encoded_word_count = spark.sparkContext.accumulator(0)

    class CountingEncoder(WordEncoder):
        def encode_new(self, words):
            encoded_word_count.add(len(words))
            return super().encode_new(words)

    monkeypatch.setattr(bpe, "WordEncoder", CountingEncoder)
    corpus = docs(*((n, " a b c d " + "long" * 20) for n in range(6))).repartition(3)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        encoded = bpe.encode(corpus, tokenizer, head_words=3, block_ids=4).collect()
    assert (
        len({tuple(row.ids) for row in encoded}) == 1 and encoded_word_count.value == 5
    )


def test_decoding_edge_case_ids_matches_reference_tokenizer(
    frame, tokenizer, library, ids_of
):
    id_lists = [ids_of("a 🍜")[:-1], [50_256, 99_999, 13], [], None, [13, None]]
    decoded_df = bpe.decode(
        frame("doc_id INT, ids ARRAY<INT>", *enumerate(id_lists)), tokenizer
    )
    expected = [
        library.decode(list(filter(None, ids or [])), False) for ids in id_lists
    ]
    assert [row.text for row in decoded_df.orderBy("doc_id").collect()] == expected


def test_rejects_tokenizer_without_byte_level_pre_tokenization():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_files_round_trip_all_documents_in_order(
    spark, docs, tokenizer, ids_of, tmp_path
):
    rows = [
        (-7, "long text, " * 300_000),
        (-1, "a"),
        (-1, "a"),
        (-1, "b"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [(None, "no id")] * 2
    write_token_files(docs(*rows[::-1]), tokenizer, str(tmp_path), 2, shard_ids=50)
    # Simulate a partial shard left behind by a failed task attempt.
    (tmp_path / "shards" / "000000-0000-lost.tokens").write_bytes(b"half written")
    id_lists = [[*ids_of(text), 2] for _, text in rows]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(map(len, id_lists), initial=0),
        id_lists,
    )
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == list(
        expected
    )


def test_handles_empty_input(spark, docs, tokenizer, tmp_path):
    assert bpe.decode(bpe.encode(docs(), tokenizer), tokenizer).isEmpty()
    write_token_files(docs(), tokenizer, str(tmp_path), 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_job_checksums_match_reference_tokenizer(spark, data_dir, ids_of):
    def pack_ids(ids):
        return struct.pack(f"<{len(ids)}I", *ids)

    expected_round_trips = []
    expected_index = []
    start = 0
    for row in sorted(
        read_sample_table(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = ids_of(row["text"])
        digests = (
            hashlib.sha256(payload).hexdigest()
            for payload in (pack_ids(ids), row["text"].encode())
        )
        expected_round_trips.append((row["doc_id"], len(ids), *digests))
        expected_index.append(
            (row["doc_id"], start, len(ids) + 1, zlib.crc32(pack_ids([*ids, 2])))
        )
        start += len(ids) + 1
    assert bag(jobs.bpe_round_trip(spark, data_dir)) == bag(expected_round_trips)
    assert bag(jobs.token_shard_index(spark, data_dir)) == bag(expected_index)
