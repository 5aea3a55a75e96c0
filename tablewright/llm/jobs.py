"""Corpus-level jobs, one per operator. Each takes a SparkSession and a data directory.

The directory holds these tables as ``<name>.parquet``: ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url,
html). The tokenizer is loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
Where a job's result, or the exact part of it, can be expressed in SQL, ``sql/<job>.sql`` holds the
DuckDB reference query.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    when,
)

from tablewright.jobs.datasets import get_table_path
from tablewright.llm import bpe, extraction, language, licenses, toxicity, urls
from tablewright.llm.collocations import mine_collocations
from tablewright.llm.decontamination import find_benchmark_items
from tablewright.llm.frames import stored, sanitize_text
from tablewright.llm.likelihood import train_and_score
from tablewright.llm.near_duplicates import group_near_duplicates
from tablewright.llm.quality import apply_quality_rules
from tablewright.llm.search import build_index, search
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.llm.tokenizer import ByteBpe
from tablewright.operators.rows import create_literal_df
from tablewright.session import new_scratch_path

END_OF_DOCUMENT = 2

COMMON_LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

SITE_RULES = [
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
]

# Hostname keywords that indicate a gambling, adult, pharma, spam or advertising site.
UNWANTED_HOST_WORDS = (
    "ads adult bets casino escort pills poker porn spam viagra xxx".split()
)


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def _read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table, repartitioning it if it has too few input splits to use all cores."""
    df = read_corpus(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    partition_ids = df.select(spark_partition_id()).distinct()
    has_enough_splits = (
        len(df.inputFiles()) >= num_cores or partition_ids.count() >= num_cores
    )
    return df if has_enough_splits else df.repartition(num_cores)


def default_tokenizer() -> ByteBpe:
    """Load the byte-level BPE tokenizer with a vocabulary of 50,257 tokens."""
    return ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected_sql(job_name: str) -> str:
    """Return the DuckDB reference query for a job's result, or for its exact columns only."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )


def _assign_fold(num_folds: int, key: str = "doc_id") -> Column:
    return crc32(col(key).cast("string")) % num_folds


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has 75% of the item's shingles."""
    docs = _read_repartitioned(spark, data_dir, "documents")
    return find_benchmark_items(docs, read_corpus(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 over five-word shingles."""
    return group_near_duplicates(_read_repartitioned(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model also trained on the pages' own markup."""
    labelled_pages = extraction.label_by_markup(read_corpus(spark, data_dir, "pages"))
    model = extraction.train_content_model(labelled_pages)
    articles = extraction.extract_main_text(
        _read_repartitioned(spark, data_dir, "pages"), model
    )
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    is_held_out = _assign_fold(5) == 0
    train_labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    model = toxicity.train_toxicity(
        read_corpus(spark, data_dir, "documents"), train_labels
    )
    return toxicity.score_toxicity(
        _read_repartitioned(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        size("sentences").cast("long").alias("n_offending_sentences"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    is_held_out = _assign_fold(3) == 1
    train_docs = read_corpus(spark, data_dir, "documents").filter(~is_held_out)
    model = language.train_language_model(train_docs)
    return language.identify_languages(
        _read_repartitioned(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").cast("long").alias("n_spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = default_tokenizer()
    encoded = bpe.encode(
        _read_repartitioned(spark, data_dir, "documents"), tokenizer
    ).withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": sha2("packed", 256)}
    )
    decoded = bpe.decode(encoded, tokenizer, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repetitions per document and check that enough remains after boilerplate removal."""
    return apply_quality_rules(
        _read_repartitioned(spark, data_dir, "documents"), host="source"
    ).drop("text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of four common licenses per document, and list all licenses detected."""
    baseline = licenses.locate_phrases(sanitize_text(), COMMON_LICENSES).alias("base")
    labels = sort_array(array_union("labels", "base.labels"))
    return licenses.scan_licenses(
        _read_repartitioned(spark, data_dir, "documents"), keep=[baseline]
    ).select(
        "doc_id",
        "base.n_words",
        size("base.starts").cast("long").alias("n_base"),
        array_min("base.starts").alias("first_word"),
        array_max("base.starts").alias("last_word"),
        array_join("base.labels", ",").alias("base_labels"),
        array_join(labels, ",").alias("labels"),
        "score",
    )


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, then read back each document's offset and checksum."""
    shard_dir = new_scratch_path(spark, "tokens")
    docs = read_corpus(spark, data_dir, "documents")
    write_token_files(docs, default_tokenizer(), shard_dir, END_OF_DOCUMENT)
    return read_token_files(spark, shard_dir, packed=True).select(
        "doc_id",
        "start",
        expr("length(ids) DIV 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to mined token combinations.

    The corpus has no labelled URLs, so labels are derived: a URL is labelled as blocked if a site
    rule blocks it or its host contains an unwanted word, and as allowed otherwise. A fifth of the
    pages is held out, so their ``label`` shows how well the mined rules generalize to unseen pages.
    """
    site_rules = create_literal_df(
        spark, SITE_RULES, "host STRING, path STRING, verdict STRING"
    )
    unwanted_tokens = lit([f"host:{word}" for word in UNWANTED_HOST_WORDS])
    is_unwanted = arrays_overlap(urls.url_tokens(col("url")), unwanted_tokens)
    label = coalesce(when(is_unwanted, urls.BLOCK), "verdict", lit(urls.ALLOW))
    site_verdicts = urls.apply_site_rules(
        read_corpus(spark, data_dir, "pages"), site_rules
    )
    site_verdicts = stored(
        site_verdicts.withColumns(
            {"label": label, "held_out": _assign_fold(5, "page_id") == 0}
        )
    )
    train_urls = site_verdicts.filter("NOT held_out").selectExpr(
        "url", "label AS verdict"
    )
    return urls.apply_block_rules(
        site_verdicts, urls.mine_block_rules(train_urls)
    ).drop("url")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a word-count model and a recurrent network.

    Both are trained on six sevenths of the documents; the rest is held out for evaluation.
    """
    is_held_out = _assign_fold(7) == 2
    docs = _read_repartitioned(spark, data_dir, "documents")
    model, scores = train_and_score(docs, ~is_held_out)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.words.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language (two to four words, minimum count 30)."""
    return mine_collocations(_read_repartitioned(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item."""
    index = build_index(_read_repartitioned(spark, data_dir, "documents"))
    return search(index, read_corpus(spark, data_dir, "benchmark"))
