"""Text likelihood scoring with a gated recurrent (GRU) language model trained on a full corpus.

Each text is split on ASCII whitespace, ASCII-lowercased, and terminated with one end token. The
network reads and predicts *symbols*: each of the most frequent words has a dedicated symbol, and
every other word maps to a suffix bucket based on its last two bytes. A word's probability is its
symbol's probability times the word's relative frequency within that symbol, with add-one smoothing.
This keeps the network's size fixed, while the word count table grows with the corpus and stays in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    when,
)

from tablewright.llm.arrays import (
    list_array,
    lengths_to_offsets,
    packed_array,
    reduce_rows,
    slices_by_weight,
    unpack_array,
)
from tablewright.llm.frames import (
    select_id_and_text,
    most_frequent_words,
    scratch_tables,
    stored,
    with_memory_release,
    uniform,
    sanitize_text,
)
from tablewright.llm.gru import END, Network
from tablewright.llm.text import TextBuffer, blocks, is_not_blank
from tablewright.operators.joins import lookup

MAX_COMMON_WORDS = 200_000
"""Maximum number of word counts to broadcast. Counts for all other words are looked up with a join."""
MAX_COMMON_WORD_BYTES = 48

_SUFFIX_BUCKETS = 251
_BLOCK_BYTES = 8 << 20
_TOKENS_PER_REPLICA = 500_000
_TOKENS_PER_PASS = 2_000_000
_TOKENS_PER_SCORING_TASK = 6_000_000
_REPLICA_SCHEMA = "replica BIGINT, tokens BIGINT, weights BINARY"
_REPLICAS_PER_MEAN = 32
_NO_TRAINING_ROUND = -1
"""Sentinel round for texts that are scored but not used for training."""


@dataclass(frozen=True)
class _TokenizedTexts:
    """A batch of tokenized texts, with words stored as indices into the batch vocabulary."""

    vocabulary: pa.Array
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _TokenizedTexts:
        texts = TextBuffer(pc.ascii_lower(column))
        words = texts.words(is_not_blank)
        return cls(*texts.vocabulary(words), words.offsets)

    def endings(self) -> np.ndarray:
        buffer = TextBuffer(self.vocabulary)
        widths = np.minimum(np.diff(buffer.offsets), 2)
        return (
            buffer.head(buffer.offsets[1:] - widths, widths) % _SUFFIX_BUCKETS
        ).astype(np.int32)

    def ranks_in(self, words: pa.Array) -> np.ndarray:
        """Return each vocabulary word's index in ``words``, or ``len(words)`` if it is missing."""
        return pc.index_in(self.vocabulary, words).fill_null(len(words)).to_numpy()

    def symbols(self, ranks: np.ndarray, num_word_symbols: int) -> np.ndarray:
        """Encode all texts as symbol IDs, appending the end symbol to each text."""
        symbol_ids = 1 + np.where(
            ranks < num_word_symbols, ranks, num_word_symbols + self.endings()
        )
        return np.insert(symbol_ids[self.places], self.offsets[1:], END)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, indexed by vocabulary word, over the words of each text."""
        return reduce_rows(np.add, word_values[self.places], self.offsets)


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters."""

    symbols: int = 1_500
    """Number of words that get a dedicated symbol."""
    classes: int = 32
    units: int = 16
    window: int = 16
    """Number of time steps for truncated backpropagation."""
    rounds: int = 4
    rate: float = 0.03
    common_words: int = MAX_COMMON_WORDS
    """Number of word counts to broadcast rather than join. Does not affect scores."""


@dataclass(frozen=True)
class WordCounts:
    """Token statistics for the training corpus."""

    counts: DataFrame
    """One row per ``word``, with its frequency in ``uses``."""
    common: pa.Table
    """The most frequent words in ``counts``."""
    texts: int
    tokens: int
    distinct_tokens: int
    symbol_masses: np.ndarray
    """Smoothed counts for the end token, the dedicated word symbols and the suffix buckets."""

    @property
    def own_symbols(self) -> int:
        """Number of words that have a dedicated symbol."""
        return len(self.symbol_masses) - 1 - _SUFFIX_BUCKETS

    @property
    def symbol_type(self) -> str:
        """The smallest NumPy dtype that can store the symbol IDs."""
        return "<u2" if len(self.symbol_masses) <= 1 << 16 else "<u4"


@dataclass(frozen=True)
class TextModel:
    """A trained language model, as returned by :func:`train_text_model`."""

    words: WordCounts
    network: Network


def train_text_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> TextModel:
    """Count the words in the ``text`` column and train the network for one epoch.

    The corpus is split into rounds, each twice the size of the previous one. In each round, every
    task trains its own replica with truncated backpropagation, and Spark averages the replicas.

    Null text is treated as empty and contains only the end token. Duplicate rows are counted each
    time, and other columns are ignored. Frequency ties are broken by hash when assigning symbols.
    Empty input produces a model for which every word is out of vocabulary.
    """
    word_counts = _count_tokens(docs, config)
    with scratch_tables() as store:
        encoded_df = store(
            _encode(docs, word_counts, lit(True), config.rounds), partition_by="round"
        )
        return TextModel(word_counts, _train_network(encoded_df, word_counts, config))


def score_likelihood(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text, with no truncation: the hidden state
    is carried from the first word to the end token. ``base_score`` is the unigram baseline with
    add-one smoothing, and ``n_known`` is the number of tokens that were seen in training.

    Null text is treated as empty and contains only the end token. Rows are scored independently, so
    ``doc_id`` may be null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    return _score(stored(_encode(docs, model.words, lit(False), rounds=1)), model)


def train_and_score(
    docs: DataFrame, teaches: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[TextModel, DataFrame]:
    """Train on the rows where ``teaches`` is true and score all rows, encoding each text only once.

    Otherwise equivalent to :func:`train_text_model` followed by :func:`score_likelihood`.
    """
    word_counts = _count_tokens(docs.filter(teaches), config)
    encoded_df = stored(
        _encode(docs, word_counts, teaches, config.rounds), partition_by="round"
    )
    model = TextModel(word_counts, _train_network(encoded_df, word_counts, config))
    return model, _score(encoded_df, model)


def _count_tokens(docs: DataFrame, config: TrainingConfig) -> WordCounts:
    counts_df = stored(
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(
            with_memory_release(_count_words), "word STRING, ending INT, uses BIGINT"
        )
        .groupBy("word", "ending")
        .agg(F.sum("uses").alias("uses"))
    )
    words_df = counts_df.filter("word != ''")
    short_words_df = words_df.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    common_words = most_frequent_words(
        short_words_df, max(config.common_words, config.symbols)
    ).toArrow()
    symbol_words = common_words[: config.symbols]

    totals = np.zeros((2, _SUFFIX_BUCKETS + 1), np.int64)
    for bucket, *sums in (
        counts_df.groupBy("ending").agg(F.sum("uses"), count("*")).collect()
    ):
        totals[:, bucket] = sums
    (num_tokens, num_distinct), num_texts = totals.sum(1).tolist(), int(
        totals[0, _SUFFIX_BUCKETS]
    )
    word_freqs = symbol_words["uses"].to_numpy() + 1
    # Reserve a count of one in each suffix bucket for out-of-vocabulary words.
    suffix_freqs = (
        totals.sum(0)[:-1]
        + 1
        - np.bincount(symbol_words["ending"].to_numpy(), word_freqs, _SUFFIX_BUCKETS)
    )
    symbol_freqs = np.concatenate([[num_texts + 1], word_freqs, suffix_freqs])
    return WordCounts(
        words_df, common_words, num_texts, num_tokens, num_distinct, symbol_freqs
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words per block. The end token is counted as an empty word in a reserved suffix bucket."""
    for block in blocks(batches, _BLOCK_BYTES):
        tokens = _TokenizedTexts.of(block["text"])
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([tokens.vocabulary, pa.array([""])]),
                "ending": np.append(tokens.endings(), np.int32(_SUFFIX_BUCKETS)),
                "uses": np.append(np.bincount(tokens.places), len(block)),
            }
        )


def _encode(
    docs: DataFrame, word_counts: WordCounts, teaches: Column, rounds: int
) -> DataFrame:
    """Encode each text as packed ``symbols`` and assign its training ``round``.

    ``common`` holds the summed log counts of the broadcast words, and ``rare`` lists the remaining
    words. The result must be materialized so that the generated ``row`` IDs are stable.
    """
    num_word_symbols = word_counts.own_symbols
    symbol_type = word_counts.symbol_type
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        word_counts.common.select(["word", "uses"])
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words = broadcast_counts.value["word"].combine_chunks()
        log_counts = np.log10(
            np.append(broadcast_counts.value["uses"].to_numpy(), 0) + 1
        )
        for block in blocks(batches, _BLOCK_BYTES):
            tokens = _TokenizedTexts.of(block["text"])
            ranks = tokens.ranks_in(common_words)
            lengths = np.diff(tokens.offsets) + 1
            rare_indices = np.flatnonzero((ranks == len(common_words))[tokens.places])
            rare_offsets = np.searchsorted(rare_indices, tokens.offsets)
            symbols = tokens.symbols(ranks, num_word_symbols)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "teaches": block["teaches"],
                    "n_tokens": lengths,
                    "symbols": packed_array(
                        lengths_to_offsets(lengths), symbols, symbol_type
                    ),
                    "common": tokens.total(log_counts[ranks]),
                    "n_rare": np.diff(rare_offsets),
                    "rare": list_array(
                        rare_offsets,
                        tokens.vocabulary.take(tokens.places[rare_indices]),
                    ),
                }
            )

    schema = """doc_id BIGINT, teaches BOOLEAN, n_tokens BIGINT, symbols BINARY, common DOUBLE,
        n_rare BIGINT, rare ARRAY<STRING>"""
    sampled_round = floor(log2(1 + uniform("row") * (2**rounds - 1))).cast("int")
    return (
        docs.select(col("doc_id").cast("long"), teaches, sanitize_text())
        .toDF("doc_id", "teaches", "text")
        .mapInArrow(with_memory_release(encode_batches), schema)
        .withColumn("row", monotonically_increasing_id())
        .withColumn(
            "round", when(col("teaches"), sampled_round).otherwise(_NO_TRAINING_ROUND)
        )
    )


def _score(encoded_df: DataFrame, model: TextModel) -> DataFrame:
    network = model.network
    word_counts = model.words
    log_symbol_freqs = np.log10(model.words.symbol_masses)
    symbol_type = word_counts.symbol_type

    def score_context(column: pa.Array) -> pa.Array:
        """Return each text's log10 likelihood under the network minus its summed log10 symbol counts."""
        scores = [np.empty(0)]
        lengths = pc.binary_length(column).to_numpy() // np.dtype(symbol_type).itemsize
        for chunk in slices_by_weight(lengths, _TOKENS_PER_SCORING_TASK):
            symbols, offsets = unpack_array(column[chunk], symbol_type)
            log_probs = network.log_likelihoods(symbols, np.diff(offsets)) / math.log(
                10
            )
            scores.append(
                log_probs - reduce_rows(np.add, log_symbol_freqs[symbols], offsets)
            )
        return pa.array(np.concatenate(scores))

    rare_words_df = encoded_df.select("row", explode("rare").alias("word"))
    rare_counts_df = (
        lookup(
            rare_words_df,
            word_counts.counts.select("word", "uses").hint("merge"),
            "word",
            "inner",
        )
        .groupBy("row")
        .agg(expr("count(*) AS found"), expr("sum(log10(uses + 1)) AS joined"))
    )
    scored_df = encoded_df.withColumn(
        "context", arrow_udf(score_context, "DOUBLE")("symbols")
    )
    log_counts = expr("common + coalesce(joined, 0)") + math.log10(
        word_counts.texts + 1
    )
    log_total = math.log10(word_counts.tokens + word_counts.distinct_tokens + 1)
    num_unknown = expr("n_rare - coalesce(found, 0)") + int(word_counts.texts == 0)
    return scored_df.join(rare_counts_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - num_unknown).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("context")).alias("score"),
    )


def _train_network(
    encoded_df: DataFrame, word_counts: WordCounts, config: TrainingConfig
) -> Network:
    network = Network.from_counts(
        word_counts.symbol_masses, config.units, config.classes
    )
    for round_index in range(config.rounds):
        expected_tokens = word_counts.tokens * 2**round_index / (2**config.rounds - 1)
        replicas = max(math.ceil(expected_tokens / _TOKENS_PER_REPLICA), 1)
        round_df = encoded_df.filter(col("round") == round_index).coalesce(replicas)
        learning_rate = config.rate * (1 - round_index / config.rounds)
        network = _train_round(
            round_df,
            replicas,
            network,
            config.window,
            learning_rate,
            word_counts.symbol_type,
        )
    return network


def _train_round(
    lessons: DataFrame,
    replicas: int,
    network: Network,
    window: int,
    rate: float,
    symbol_type: str,
) -> Network:
    """Train one replica per partition (at most ``replicas``) and average them, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network, num_tokens = network, 0
        for batch in batches:
            symbols, _ = unpack_array(batch["symbols"], symbol_type)
            for chunk in np.array_split(symbols, len(symbols) // _TOKENS_PER_PASS + 1):
                local_network = (
                    local_network.trained(chunk, window, rate)
                    if len(chunk)
                    else local_network
                )
            num_tokens = num_tokens + len(symbols)
            replica_id = batch["replica"][0].as_py()
        if num_tokens:
            yield _replica_row(replica_id, num_tokens, local_network.weights)

    def average_replicas(group: pa.Table) -> pa.Table:
        weights = (
            unpack_array(group["weights"])[0].view(np.float32).reshape(len(group), -1)
        )
        token_counts = group["tokens"].to_numpy()
        mean_weights = np.average(weights, axis=0, weights=token_counts)
        return pa.table(
            _replica_row(
                group["replica"][0].as_py(), int(token_counts.sum()), mean_weights
            )
        )

    replicas_df = lessons.select("symbols", spark_partition_id().alias("replica"))
    replicas_df = replicas_df.mapInArrow(
        with_memory_release(train_partition), _REPLICA_SCHEMA
    )
    while replicas > 1:
        replicas = math.ceil(replicas / _REPLICAS_PER_MEAN)
        bucketed_df = replicas_df.withColumn(
            "replica", expr(f"replica DIV {_REPLICAS_PER_MEAN}")
        )
        replicas_df = bucketed_df.groupBy("replica").applyInArrow(
            average_replicas, _REPLICA_SCHEMA
        )
    for row in replicas_df.collect():
        network = replace(network, weights=np.frombuffer(row.weights, np.float32))
    return network


def _replica_row(replica: int, tokens: int, weights: np.ndarray) -> pa.RecordBatch:
    weight_bytes = weights.astype(np.float32).tobytes()
    return pa.record_batch(
        {"replica": [replica], "tokens": [tokens], "weights": [weight_bytes]}
    )
