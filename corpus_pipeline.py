"""Corpus preprocessing pipeline: four filtering stages followed by tokenization.

Each stage takes a SparkSession, the previous stage's output, and the data directory (see
:mod:`tablewright.llm.jobs`). Every stage processes the full text without truncation and returns an
empty DataFrame for empty input. The filtering stages preserve all input columns, regardless of
their names.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tablewright.llm import bpe
from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.frames import owning_stored_rows, stored
from tablewright.llm.jobs import default_tokenizer, read_corpus
from tablewright.llm.language import filter_by_language, train_language_model
from tablewright.llm.near_duplicates import drop_near_duplicates
from tablewright.llm.toxicity import drop_toxic, train_toxicity
from tablewright.session import session_settings

WORKER_SETTINGS = {
    # Executors hold several off-heap copies of each Arrow batch, so 64 MB would be too large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A batch this size takes seconds. Kill idle workers so the task retries instead of hanging.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "120",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


def _get_unset_settings(spark: SparkSession) -> dict[str, str]:
    return {
        key: value
        for key, value in WORKER_SETTINGS.items()
        if not spark.conf.get(key, None)
    }


def apply_worker_settings(spark: SparkSession) -> None:
    """Apply any :data:`WORKER_SETTINGS` that are not already set on the session.

    Stage results are evaluated lazily, so the settings remain on the session unless the stage was
    called by :func:`run`.
    """
    for key, value in _get_unset_settings(spark).items():
        spark.conf.set(key, value)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or higher on a toxicity model trained on ``labels``.

    Rows are scored independently. Null and empty texts are kept. If there are no labels, all rows
    are kept.
    """
    apply_worker_settings(spark)
    return drop_toxic(docs, train_toxicity(docs, read_corpus(spark, sf_dir, "labels")))


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half of their words.

    Rows are classified independently. If there are no ``lang`` labels to train on, every text that
    contains a letter is kept.
    """
    apply_worker_settings(spark)
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Identical rows are kept once. Rows with no id or no words are not clustered and are always kept.
    """
    apply_worker_settings(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from ``benchmark``.

    Null and empty texts never match. Rows with the same id, including a null id, are kept or
    dropped together.
    """
    apply_worker_settings(spark)
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, the decoded ``text`` and ``n_tokens`` for each row.

    Null text is treated as empty and produces no tokens. Document ids may be null or duplicated.
    """
    apply_worker_settings(spark)
    tokenizer = default_tokenizer()
    # Materialize the token ids so each task needs only one Python worker at a time instead of two.
    encoded_df = stored(bpe.encode(docs, tokenizer).select("doc_id", "ids"))
    decoded_df = bpe.decode(encoded_df, tokenizer, keep=encoded_df.columns)
    return decoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory.

    Only the final output is retained, and the original session configuration is restored.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    input_cleanup = ExitStack()
    with session_settings(spark, _get_unset_settings(spark)):
        for _, stage in STAGES:
            with input_cleanup:
                with owning_stored_rows() as intermediate_cleanup:
                    result_df = stage(spark, docs, sf_dir)
                with intermediate_cleanup, owning_stored_rows() as output_cleanup:
                    docs = stored(result_df)
            input_cleanup = output_cleanup
    return docs
