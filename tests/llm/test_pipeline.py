"""Test the pipeline end to end on the sample corpus, with test cases injected for each stage."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablewright.llm import frames
from tests.llm.corpus import prose, read_sample_table
from tests.support import bag


def test_stages_drop_expected_documents_and_remainder_is_encoded(
    spark, data_dir, tmp_path, monkeypatch
):
    documents = read_sample_table(data_dir, "documents")
    clean_ids = {
        r["doc_id"]
        for r in read_sample_table(data_dir, "labels")
        if r["quality"] and not r["toxic"]
    }
    english_docs = [
        d
        for d in documents
        if d["doc_id"] in clean_ids and d["lang"] == "en" and d["n_chars"] > 900
    ]
    unique_texts = [" ".join(reversed(d["text"].split())) for d in english_docs[:3]]
    # Synthetic texts, keyed by the stage that should drop them.
    texts_by_stage = {
        "toxicity": [f"{unique_texts[0]} Stupid idiot, worthless loser."],
        "language_id": [None, "12 345"],
        "near_duplicates": [unique_texts[1], f"{unique_texts[1]} the end"],
        "decontamination": [
            f"{unique_texts[2]} {read_sample_table(data_dir, 'benchmark')[0]['text']}"
        ],
    }
    cases = [
        ("bpe", unique_texts[1]),
        *((stage, text) for stage in texts_by_stage for text in texts_by_stage[stage]),
    ]
    injected = [
        english_docs[0] | {"doc_id": 10**6 + n, "text": text}
        for n, (_, text) in enumerate(cases)
    ]
    pq.write_table(
        pa.Table.from_pylist(documents + injected), tmp_path / "documents.parquet"
    )
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")

    last_stage = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, input_dir):
            assert docs.columns == list(documents[0])
            last_stage.update(
                (row.doc_id, name) for row in docs.select("doc_id").collect()
            )
            return stage(spark, docs, input_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    monkeypatch.setattr(frames, "shared_folder", lambda _: str(tmp_path))
    original_conf = spark.conf.getAll
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert (
        len(list(tmp_path.glob("_staging/*"))) == 1
        and spark.conf.getAll == original_conf
    )
    assert [last_stage[row["doc_id"]] for row in injected] == [
        stage for stage, _ in cases
    ]
    retained = {
        d["doc_id"]: d["text"]
        for d in documents + injected
        if last_stage[d["doc_id"]] == "bpe"
    }
    assert {row.doc_id: row.text for row in encoded} == retained
    assert len(retained) > 0.75 * len(documents)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, docs, data_dir, name, stage
):
    null_row = (-1, None)
    empty_row = (-2, "")
    long_row = (-3, prose(60_000))
    duplicate_row = (-4, prose(60, 1))
    rows = [
        null_row,
        empty_row,
        long_row,
        (None, prose(60, 2)),
        duplicate_row,
        duplicate_row,
    ]
    expected_rows = {"language_id": rows[2:], "near_duplicates": rows[:-1]}.get(
        name, rows
    )

    def docs_with_null_lang(*doc_rows):
        return docs(*doc_rows).selectExpr("*", "string(NULL) AS lang")

    result_df = stage(spark, docs_with_null_lang(*rows), data_dir)
    if name == "bpe":
        assert bag(result_df.select("doc_id", "text")) == bag(
            (n, text or "") for n, text in rows
        )
    else:
        assert bag(result_df) == bag(docs_with_null_lang(*expected_rows))
    empty_df = stage(spark, docs_with_null_lang(), data_dir)
    assert empty_df.isEmpty() and empty_df.columns == result_df.columns
