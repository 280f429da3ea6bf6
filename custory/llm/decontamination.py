"""Detect benchmark text in a training corpus using suffix arrays, and remove contaminated documents.

Each task builds a suffix array over one shard of its documents at a time and binary-searches it for every suffix of
every benchmark item. The corpus is never shuffled. The benchmark is broadcast in blocks of bounded size, with one pass
over the corpus per block.

Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased; null text has no words. A match
must be at least `window` words long or cover an entire shorter item. Matches never cross document or item boundaries.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.llm.batches import (
    broadcast,
    concat_ranges,
    rebatch_by_size,
    split_words,
    start_offsets,
)
from custory.llm.columns import to_keyed_rows, document_key, select_text_columns
from custory.llm.suffix_array import distance_to_sentinel, search, build_suffix_array
from custory.plans.staging import new_scratch_path, stage

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SHARD_BYTES = 4 << 20
_ITEM_BYTES = 16
_LOCATION_BATCH_SIZE = 1 << 18


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all maximal exact matches between `docs` and the (item_id, text) rows of `benchmark`.

    Columns: `document` (a key struct containing doc_id), `item_id`, `start` and `item_start` (zero-based word offsets
    in the document and the item) and `length` in words. Duplicate document rows produce duplicate matches.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    spark = docs.sparkSession
    keyed_docs = select_text_columns(docs).select(document_key(), "text")
    items = benchmark.select("item_id", F.col("text").cast("string")).where(
        F.col("text").rlike(_WORD_PATTERN)
    )
    schema = (
        f"document {keyed_docs.schema['document'].dataType.simpleString()}, "
        f"item_id {items.schema['item_id'].dataType.simpleString()}, start long, item_start long, length long"
    )
    path = new_scratch_path(spark, "matches")
    for block in _split_into_blocks(items, block_bytes):
        tests_broadcast = broadcast(
            spark, _TestSet.of(block.distinct().toArrow(), window)
        )
        keyed_docs.mapInArrow(
            partial(_search_partition, tests=tests_broadcast), schema
        ).write.mode("append").parquet(path)
        tests_broadcast.destroy()
    return spark.read.schema(schema).parquet(path)


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (matched words), `item_ids`, `longest_match` and `contaminated` per row.

    `item_ids` is sorted and deduplicated. Items with a null id count toward `n_hit` but are not listed. Duplicate rows
    get identical metrics. If the benchmark is empty, no document is contaminated.
    """
    span = F.struct("start", (F.col("start") + F.col("length")).alias("stop"))
    match_stats = (
        find_benchmark_matches(docs, benchmark, window, block_bytes)
        .groupBy("document")
        .agg(
            _span_union_length(F.sort_array(F.collect_set(span))).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("length").alias("longest_match"),
        )
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    return (
        select_text_columns(docs)
        .select(document_key(), n_words.alias("n_words"))
        .join(stage(match_stats), "document", "left")
        .select(
            "document.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("longest_match", F.lit(0)).alias("longest_match"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` that have no match in `benchmark`."""
    contaminated_keys = stage(
        find_benchmark_matches(docs, benchmark, window).select("document").distinct()
    )
    return (
        to_keyed_rows(docs)
        .join(contaminated_keys, "document", "left_anti")
        .select("row.*")
    )


def _span_union_length(spans: Column) -> Column:
    """Return the total length of the union of sorted (start, stop) spans."""

    def make_state(word_count: Column, max_stop: Column) -> Column:
        return F.struct(
            word_count.cast("bigint").alias("words"),
            max_stop.cast("bigint").alias("reach"),
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc["reach"], span["stop"])
        return make_state(
            acc["words"] + max_stop - F.greatest(acc["reach"], span["start"]), max_stop
        )

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), merge_span)["words"]


def _split_into_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively bisect `items` by hash until each block's measured size fits `block_bytes` or it has one item."""
    size_bytes, count = (
        items.distinct()
        .agg(F.sum(F.octet_length("text") + _ITEM_BYTES), F.count("*"))
        .first()
    )
    if count <= 1 or size_bytes <= block_bytes:
        yield items
        return
    for bucket in (0, 1):
        bucket_items = items.where(
            F.xxhash64(F.lit(depth), "item_id", "text").bitwiseAND(1) == bucket
        )
        yield from _split_into_blocks(bucket_items, block_bytes, depth + 1)


class _TestSet(NamedTuple):
    """A benchmark block encoded as word ids, with the suffixes long enough to match and their minimum match lengths."""

    item_ids: pa.Array
    vocabulary: pa.Array
    ids: np.ndarray
    item_starts: np.ndarray
    suffixes: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_TestSet":
        words = split_words(items["text"].combine_chunks(), _SEPARATORS)
        vocabulary = words.values.unique()
        word_ids = _encode_with_sentinels(words.values, words.counts, vocabulary)
        min_lengths = np.repeat(np.clip(words.counts, 1, window), words.counts + 1)
        suffixes = np.flatnonzero(distance_to_sentinel(word_ids) >= min_lengths)
        item_ids = items["item_id"].combine_chunks()
        return cls(
            item_ids,
            vocabulary,
            word_ids,
            start_offsets(words.counts + 1),
            suffixes,
            min_lengths[suffixes],
        )


def _encode_with_sentinels(
    words: pa.Array, word_counts: np.ndarray, vocabulary: pa.Array
) -> np.ndarray:
    """Encode words as ids with a sentinel after each text. Out-of-vocabulary words end a match, so map to it too."""
    word_ids = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy() + 1
    return np.insert(word_ids, np.cumsum(word_counts), 0)


def _search_partition(
    batches: Iterator[pa.RecordBatch], tests: Broadcast
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_size(batches, "text", _SHARD_BYTES):
        yield from _search_shard(shard, tests.value)


def _search_shard(shard: pa.RecordBatch, tests: _TestSet) -> Iterator[pa.RecordBatch]:
    words = split_words(shard["text"], _SEPARATORS)
    word_ids = _encode_with_sentinels(words.values, words.counts, tests.vocabulary)
    doc_starts = start_offsets(words.counts + 1)
    suffix_array = build_suffix_array(word_ids)
    for length, queries, lows, highs in search(
        word_ids, suffix_array, tests.ids, tests.suffixes
    ):
        match_indices = np.flatnonzero(
            (lows < highs) & (tests.needed[queries] <= length)
        )
        if not len(match_indices):
            continue
        match_counts = highs - lows
        for chunk in np.split(
            match_indices,
            np.flatnonzero(
                np.diff(
                    start_offsets(match_counts[match_indices]) // _LOCATION_BATCH_SIZE
                )
            )
            + 1,
        ):
            positions = suffix_array[concat_ranges(lows[chunk], match_counts[chunk])]
            suffixes = np.repeat(tests.suffixes[queries[chunk]], match_counts[chunk])
            # Skip matches that extend to the left: the previous suffix already reports the longer match.
            is_maximal = (word_ids[positions - 1] != tests.ids[suffixes - 1]) | (
                word_ids[positions - 1] == 0
            )
            positions = positions[is_maximal]
            suffixes = suffixes[is_maximal]
            doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
            item_indices = np.searchsorted(tests.item_starts, suffixes, "right") - 1
            yield pa.record_batch(
                {
                    "document": shard["document"].take(doc_indices),
                    "item_id": tests.item_ids.take(item_indices),
                    "start": positions - doc_starts[doc_indices],
                    "item_start": suffixes - tests.item_starts[item_indices],
                    "length": np.full(len(doc_indices), length),
                }
            )
