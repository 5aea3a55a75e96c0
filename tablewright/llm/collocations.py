"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    size,
    split,
    struct,
)

from tablewright.llm.frames import stored, top_n_per_key
from tablewright.llm.phrases import BLOCK_BYTES, count_frequent_phrases
from tablewright.operators.joins import lookup

_SCORES_PER_BAND = 1_000


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_at_percent: int = 80,
    per_language: int = 2_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top collocations in ``text`` for each ``lang``. See :func:`rank_collocations`.

    Candidates have two to ``max_words`` words and at least ``min_count`` occurrences. Every word of
    every text is counted, as described in :func:`~tablewright.llm.phrases.count_frequent_phrases`:
    null text is treated as empty, a null ``lang`` becomes 'und', duplicate rows are counted again,
    and other columns are ignored. Languages without candidates produce no rows, and empty input
    produces empty output.
    """
    counts_df = count_frequent_phrases(docs, min_count, max_words, block_bytes)
    return rank_collocations(counts_df, absorbed_at_percent, per_language)


def rank_collocations(
    counts_df: DataFrame, absorbed_at_percent: int, per_language: int
) -> DataFrame:
    """Score phrases by Dice coefficient and return the top ``per_language`` for each language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` is the phrase count and ``n`` is the total word count of the language. For a two-way split
    of the phrase, ``l`` and ``r`` are the counts of the left and right parts, and ``score`` is
    ``2a / (l + r)`` in integer millionths. The lowest-scoring split is used, with ties going to the
    first. A phrase is dropped if a longer phrase containing it accounts for at least
    ``absorbed_at_percent`` percent of its occurrences. Phrases are ranked by score and then ``a``,
    both descending, and then by the phrase's bytes.
    """
    words = col("words")
    candidates_df = counts_df.select(
        "lang", "phrase", col("uses").alias("a"), split("phrase", " ").alias("words")
    ).filter(size(words) > 1)

    splits_df = candidates_df.withColumn(
        "cut", explode(sequence(lit(1), size(words) - 1))
    )
    prefix = _part(words, 1, col("cut"))
    suffix = _part(words, col("cut") + 1, size(words))
    for count_col, part in (("l", prefix), ("r", suffix)):
        part_counts_df = counts_df.select(
            "lang", col("phrase").alias("part"), col("uses").alias(count_col)
        )
        splits_df = lookup(
            splits_df.withColumn("part", part),
            part_counts_df,
            ["lang", "part"],
            "inner",
        )
    score = expr("(2000000BD * a) DIV (0BD + l + r)").alias("score")
    scored_df = (
        splits_df.groupBy("lang", "phrase", "a")
        .agg(F.min(struct(score, "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )

    # Checking one-word extensions is enough: any longer phrase contains one at least as frequent.
    subphrases = array(*(_part(words, start, size(words) - 1) for start in (1, 2)))
    extension_counts_df = (
        candidates_df.filter(size(words) > 2)
        .select("lang", explode(subphrases).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    filtered_df = stored(
        scored_df.join(extension_counts_df, ["lang", "phrase"], "left")
        .filter(f"longer IS NULL OR 100BD * longer < {absorbed_at_percent:d}BD * a")
        .drop("longer")
    )
    order_by = [desc("score"), desc("a"), "phrase"]
    top_df = top_n_per_key(
        _filter_top_score_bands(filtered_df, per_language),
        "lang",
        order_by,
        per_language,
    )
    totals_df = counts_df.filter("phrase = ''").selectExpr("lang", "uses AS n")
    return top_df.join(totals_df, "lang").selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _filter_top_score_bands(scored_df: DataFrame, top_n: int) -> DataFrame:
    """Keep only the phrases in score bands that overlap their language's ``top_n``.

    With only 1,001 bands this prefilter is cheap, and it leaves few extra phrases to sort.
    """
    banded_df = scored_df.withColumn("band", expr(f"score DIV {_SCORES_PER_BAND}"))
    band_window = Window.partitionBy("lang").orderBy(desc("band"))
    top_bands_df = (
        banded_df.groupBy("lang", "band")
        .count()
        .withColumn("better", F.sum("count").over(band_window) - col("count"))
        .filter(col("better") < top_n)
    )
    return lookup(banded_df, top_bands_df, ["lang", "band"], "left_semi").drop("band")


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return array_join(F.slice(words, start, length), " ")
