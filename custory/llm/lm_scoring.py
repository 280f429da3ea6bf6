"""Document-level scoring with a recurrent language model trained on the corpus itself.

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended per document. Null text yields only
the end token. Every training token is used for both counting and training.

The network predicts *symbols*: the end token, one symbol per frequent word, or a suffix hash bucket for any other word.
P(word | symbol) is estimated from the counts. The model therefore covers every word, as does the smoothed unigram
baseline built from the same counts, so the two reported scores are comparable.
"""

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.llm.batches import (
    to_binary_array,
    broadcast,
    to_list_array,
    flatten_bytes,
    segment_sums,
    rebatch_by_size,
    split_words,
)
from custory.llm.columns import select_text_columns
from custory.llm.gru import END, Network, NetworkShape
from custory.plans.skew import find_hot_keys, lookup
from custory.plans.staging import stage, stage_result

SMOOTHING = 0.1
HEAD_WORDS = 1 << 18
HEAD_WORD_BYTES = 64
REPLICA_TOKENS = 1 << 20
DEFAULT_SHAPE = NetworkShape()

_SUFFIX_BYTES = 3
_TEXT_BYTES = 6 << 20
_SYMBOL_BYTES = 12 << 20
_ROUND_GROWTH = 6


class HeadVocabulary(NamedTuple):
    """The most frequent words with their counts and symbols, broadcast to every task."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray


class Vocabulary(NamedTuple):
    """Training token counts, split into an in-memory `head` and a (word, count) `tail` DataFrame."""

    shape: NetworkShape
    head: HeadVocabulary
    tail: DataFrame
    documents: int
    tokens: int
    smoothed_total: float
    symbol_weights: np.ndarray


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    shape: NetworkShape = DEFAULT_SHAPE,
    head_words: int = HEAD_WORDS,
) -> DataFrame:
    """Train on the rows that do not match `held_out`, a predicate on doc_id, and score all rows.

    Returns doc_id, `held_out` and the columns of `score_encoded`. Rows where the predicate is null are held out.
    Duplicate rows are counted, trained on and returned once per occurrence. Empty input returns an empty result.
    """
    held_out = F.coalesce(held_out, F.lit(True))

    def train_and_score() -> DataFrame:
        vocabulary = build_vocabulary(docs.where(~held_out), shape, head_words)
        encoded = encode(docs, vocabulary)
        scores = score_encoded(
            encoded, vocabulary, train_network(encoded.where(~held_out), vocabulary)
        )
        return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])

    return stage_result(docs.sparkSession, train_and_score)


def build_vocabulary(
    train_docs: DataFrame,
    shape: NetworkShape = DEFAULT_SHAPE,
    head_words: int = HEAD_WORDS,
) -> Vocabulary:
    """Build the vocabulary by counting every training token.

    At most `head_words` words of up to `HEAD_WORD_BYTES` bytes are collected to the driver. The rest stay in a
    DataFrame and are looked up with a join.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _TEXT_BYTES):
            yield pa.record_batch(
                split_words(batch["text"]).values.value_counts().flatten(),
                ["word", "count"],
            )

    partial_counts = (
        select_text_columns(train_docs)
        .select("text")
        .mapInArrow(count_partition, "word binary, count long")
    )
    word_counts = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    # Add whole frequency buckets to the head while they fit, to avoid a global sort. Bucket -1 is always excluded.
    freq_bucket = F.when(
        F.octet_length("word") <= HEAD_WORD_BYTES, F.floor(16 * F.log2("count"))
    ).otherwise(-1)
    bucket_stats = sorted(
        word_counts.groupBy(freq_bucket).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    overflow_buckets = bucket_stats[
        np.searchsorted(
            np.cumsum([n_words for _, n_words, _ in bucket_stats]), head_words, "right"
        ) :
    ]
    in_head = freq_bucket > (overflow_buckets[0][0] if overflow_buckets else -1)
    head_table = (
        word_counts.where(in_head)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )

    words = head_table["word"].combine_chunks()
    n_word_symbols = _first_suffix_symbol(shape) - 1
    symbols = _suffix_symbols(words, shape)
    symbols[:n_word_symbols] = np.arange(min(n_word_symbols, len(words))) + 1
    head = HeadVocabulary(words, head_table["count"].to_numpy(), symbols)
    tail = word_counts.where(~in_head)
    n_docs = train_docs.count()

    # Each suffix bucket reserves smoothing mass for one unseen word.
    weights = np.where(
        np.arange(shape.symbols) >= _first_suffix_symbol(shape), SMOOTHING, 0
    )
    weights[END] = n_docs + SMOOTHING
    np.add.at(weights, head.symbols, head.counts + SMOOTHING)
    suffix_bucket = F.crc32(F.substr("word", F.lit(-_SUFFIX_BYTES))) % (
        shape.symbols - _first_suffix_symbol(shape)
    )
    for bucket_id, n_distinct, occurrences in (
        tail.groupBy(suffix_bucket).agg(F.count("*"), F.sum("count")).collect()
    ):
        weights[_first_suffix_symbol(shape) + bucket_id] += (
            occurrences + SMOOTHING * n_distinct
        )

    n_tokens = n_docs + sum(occurrences for _, _, occurrences in bucket_stats)
    n_distinct = bool(n_docs) + sum(n_words for _, n_words, _ in bucket_stats)
    return Vocabulary(
        shape,
        head,
        tail,
        n_docs,
        n_tokens,
        n_tokens + SMOOTHING * (n_distinct + 1),
        weights,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and stage each row's `symbols`, head vocabulary statistics, and `rare` words to look up in the tail."""
    head_broadcast = broadcast(docs.sparkSession, vocabulary.head)
    shape = vocabulary.shape
    n_docs = vocabulary.documents

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = head_broadcast.value
        log_counts = np.append(np.log10(head.counts + SMOOTHING), 0)
        head_symbols = np.pad(head.symbols, (0, 1))
        for batch in rebatch_by_size(batches, "text", _TEXT_BYTES):
            words = split_words(batch["text"])
            head_indices = (
                pc.index_in(words.values, value_set=head.words).fill_null(-1).to_numpy()
            )
            is_rare = head_indices < 0
            rare_words = words.values.filter(is_rare)
            rare_counts = segment_sums(is_rare, words.counts).astype(np.int64)
            symbols = head_symbols[head_indices]
            symbols[is_rare] = _suffix_symbols(rare_words, shape)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.counts + 1,
                    "n_known": words.counts - rare_counts + bool(n_docs),
                    "log_counts": segment_sums(log_counts[head_indices], words.counts)
                    + math.log10(n_docs + SMOOTHING),
                    "symbols": to_binary_array(
                        np.insert(symbols, np.cumsum(words.counts), END),
                        words.counts + 1,
                    ),
                    "rare": to_list_array(rare_words, rare_counts),
                }
            )

    schema = "doc_id long, n_tokens long, n_known long, log_counts double, symbols binary, rare array<binary>"
    encoded = select_text_columns(docs).mapInArrow(encode_partition, schema)
    key_columns = {
        "row_no": F.monotonically_increasing_id(),
        "lot": F.xxhash64("doc_id", "symbols"),
    }
    return stage(encoded.withColumns(key_columns))


def train_network(
    encoded: DataFrame, vocabulary: Vocabulary, tokens_per_replica: int = REPLICA_TOKENS
) -> Network:
    """Run one epoch of local SGD over `encoded`, hash-partitioned into shards of about `tokens_per_replica` tokens.

    In each round, every task trains a replica on one shard and Spark averages the weights. Each round has several times
    more replicas than the last, so early rounds set a common direction and the round count is logarithmic in corpus size.
    """
    network = Network.untrained(
        vocabulary.shape, vocabulary.symbol_weights / vocabulary.symbol_weights.sum()
    )
    n_shards = max(1 + _ROUND_GROWTH, math.ceil(vocabulary.tokens / tokens_per_replica))
    keyed_rows = _assign_shard_keys(encoded)
    completed_shards = 0
    n_replicas = 1
    while n_replicas:
        replica_id = (F.pmod("lot", F.lit(n_shards)) - completed_shards).cast("int")
        round_rows = keyed_rows.where(replica_id.between(0, n_replicas - 1))
        network = _run_averaging_round(
            round_rows.repartitionById(n_replicas, replica_id).sortWithinPartitions(
                "lot"
            ),
            network,
        )
        completed_shards += n_replicas
        n_replicas = min(n_replicas * _ROUND_GROWTH, n_shards - completed_shards)
    return network


def score_encoded(
    encoded: DataFrame, vocabulary: Vocabulary, network: Network
) -> DataFrame:
    """Return doc_id, `n_tokens`, `n_known` (seen in training), `train_tokens` and two log10 probabilities per row.

    `score` comes from the network, with its hidden state carried through the whole document. `base_score` comes from
    the unigram baseline, which adds `SMOOTHING` to every count and to one unseen word.
    """
    shape, weights = network.shape, network.weights
    log_weights = np.log10(np.maximum(vocabulary.symbol_weights, SMOOTHING))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = Network(shape, weights)
        for batch in rebatch_by_size(batches, "symbols", _SYMBOL_BYTES):
            symbols, lengths = _unpack_symbols(batch)
            context_scores = replica.log_likelihoods(symbols, lengths) / math.log(
                10
            ) - segment_sums(log_weights[symbols], lengths)
            yield batch.drop_columns("symbols").append_column(
                "context", pa.array(context_scores)
            )

    scored = encoded.select(
        "row_no", "doc_id", "n_tokens", "n_known", "log_counts", "symbols"
    ).mapInArrow(
        score_partition,
        "row_no long, doc_id long, n_tokens long, n_known long, log_counts double, context double",
    )
    rare_words = encoded.select(
        "row_no", F.posexplode("rare").alias("position", "word")
    )
    rare_stats = (
        lookup(rare_words, vocabulary.tail, ["word"], "left")
        .groupBy("row_no")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias(
                "rare_log_counts"
            ),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0))
    return scored.join(rare_stats, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * math.log10(vocabulary.smoothed_total)).alias(
            "base_score"
        ),
        (log_counts + F.col("context")).alias("score"),
    )


def _assign_shard_keys(encoded: DataFrame) -> DataFrame:
    """Return (lot, symbols). Duplicate rows share the shard key `lot`, so hot keys are rehashed per row to avoid skew."""
    hot_keys = find_hot_keys(encoded, ["lot"])
    shard_key = F.col("lot")
    if hot_keys:
        shard_key = F.when(hot_keys.match(), F.xxhash64("row_no")).otherwise(shard_key)
    return encoded.select(shard_key.alias("lot"), "symbols")


def _run_averaging_round(rows: DataFrame, network: Network) -> Network:
    shape, weights = network.shape, network.weights

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = Network(shape, weights.copy())
        n_tokens = 0
        for batch in rebatch_by_size(batches, "symbols", _SYMBOL_BYTES):
            symbols, _ = _unpack_symbols(batch)
            replica.train(symbols)
            n_tokens += len(symbols)
        if n_tokens:
            columns = [
                np.arange(len(weights)),
                replica.weights.astype(np.float64),
                np.full(len(weights), n_tokens),
            ]
            yield pa.record_batch(columns, ["position", "weight", "tokens"])

    replica_weights = rows.mapInArrow(
        train_replica, "position long, weight double, tokens long"
    )
    weighted_mean = F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")
    averaged = (
        replica_weights.groupBy("position")
        .agg(weighted_mean.cast("float").alias("weight"))
        .toArrow()
        .sort_by("position")
    )
    return Network(shape, averaged["weight"].to_numpy()) if len(averaged) else network


def _unpack_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, byte_lengths = flatten_bytes(batch["symbols"])
    return np.frombuffer(data, np.int16), byte_lengths // 2


def _first_suffix_symbol(shape: NetworkShape) -> int:
    """Return the first suffix symbol ID. The end token comes first, then words, then suffixes in the last third."""
    if not 3 <= shape.symbols <= 1 << 15:
        raise ValueError("A network needs 3 to 32,768 symbols")
    return shape.symbols * 2 // 3


def _suffix_symbols(words: pa.Array, shape: NetworkShape) -> np.ndarray:
    suffixes = pc.binary_slice(
        words, -_SUFFIX_BYTES, np.iinfo(np.int32).max
    ).dictionary_encode()
    hashes = np.fromiter(map(zlib.crc32, suffixes.dictionary.to_pylist()), np.int64)
    symbols = _first_suffix_symbol(shape) + hashes % (
        shape.symbols - _first_suffix_symbol(shape)
    )
    return symbols.astype(np.int16)[suffixes.indices.to_numpy()]
