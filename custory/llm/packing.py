"""Packing tokenised documents into fixed-size training sequences by minimum bin slack (Gupta and Ho 1999).

A document is split only if it exceeds the sequence capacity. Packing depends only on chunk lengths, so the plan is
built from the length histogram, which has at most `capacity` entries regardless of corpus size. Spark then ranks the
chunks of each length and assigns them to the plan's slots.

Null text is treated as empty and yields one end token. Every row is packed, including duplicates and null IDs. Chunks
of equal length are assigned by content hash, so the result does not depend on how the input is partitioned.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custory.llm.batches import (
    to_binary_array,
    broadcast,
    concat_ranges,
    rebatch_by_size,
)
from custory.llm.columns import select_text_columns
from custory.llm.tokenizer_files import Encoder
from custory.plans.staging import stage
from custory.session import get_shuffle_partitions

CAPACITY = 2_048

_SLICES_PER_PARTITION = 4
_SLICE_KEY_COLUMNS = ("length", "crowd", "slice")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each document, append `end_id` and split the result into chunks of at most `capacity` tokens.

    Returns (doc_id, start, length, doc_tokens, ids). `start` is the chunk's token offset within the document.
    `ids` holds little-endian unsigned 32-bit integers.
    """
    encoder_broadcast = broadcast(docs.sparkSession, encoder)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            raw_texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            encoded = [
                encoder_broadcast.value.encode(text.decode(errors="replace"))
                for text in raw_texts
            ]
            doc_lengths = np.array([len(token_ids) + 1 for token_ids in encoded])
            token_ids = np.insert(
                np.concatenate(encoded), np.cumsum(doc_lengths - 1), end_id
            ).astype("<u4")
            chunk_counts = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
            lengths = np.minimum(doc_lengths[row_indices] - starts, capacity)
            columns = [
                batch["doc_id"].take(row_indices),
                starts,
                lengths,
                doc_lengths[row_indices],
                to_binary_array(token_ids, lengths),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return select_text_columns(docs).mapInArrow(
        chunk_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Set `sequence_id` (dense, from 0) and `offset` (contiguous, from 0) on rows with a `length` of 1 to `capacity`."""
    spark = chunks.sparkSession
    chunk_structs = chunks.select(
        F.col("length").cast("bigint"), F.struct("*").alias("piece")
    )
    staged_chunks = stage(
        chunk_structs.withColumns(
            {"digest": F.xxhash64("piece"), "row_no": F.monotonically_increasing_id()}
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged_chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    slots = spark.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )
    chunk_slots = _ranked(staged_chunks, histogram).join(F.broadcast(slots), "length")
    chunk_slots = chunk_slots.where(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    )
    assigned_chunk = (
        F.col("piece")
        .withField(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div copies")
        )
        .withField(
            "offset", F.expr("first_offset + (rank - first_rank) % copies * length")
        )
    )
    return chunk_slots.select(assigned_chunk.alias("piece")).select("piece.*")


def pack_sequences(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per training sequence: sequence_id, `n_tokens`, unpadded `ids` and chunk metadata (`pieces`)."""
    assigned_chunks = assign_chunks_to_sequences(
        chunk_documents(docs, encoder, end_id, capacity), capacity
    )
    return assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sort_array(
            F.collect_list(F.struct("offset", "length", "doc_id", "start"))
        ).alias("pieces"),
    )


class PackingPattern(NamedTuple):
    """A sequence layout with ``lengths[n]`` chunks of length n, repeated `sequences` times."""

    lengths: Counter
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack a length histogram: start each sequence with the longest remaining chunk and fill it as far as possible.

    A pattern stays optimal while enough chunks remain, so it is applied in bulk. Each pattern more than halves the
    remaining count of one of its lengths, so the number of patterns scales with `capacity` rather than the chunk count.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        lengths = Counter([longest]) + solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        patterns.append(
            PackingPattern(
                lengths,
                min(remaining[length] // copies for length, copies in lengths.items()),
            )
        )
        for length, copies in lengths.items():
            remaining[length] -= copies * patterns[-1].sequences
            if not remaining[length]:
                del remaining[length]
    return patterns


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset from `length_counts` with the largest sum up to `max_sum`, preferring lengths listed first.

    Bit s of `reachable` is set if some subset of the lengths seen so far sums to s. Backtracking through the saved
    bitsets recovers how many of each length that subset uses.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length, available in length_counts.items():
        if reachable >> max_sum:
            break
        remaining = min(available, max_sum // length)
        group_size = 1
        if remaining:
            history.append((length, reachable))
        while remaining:
            group_size = min(group_size, remaining)
            reachable |= reachable << group_size * length & mask
            remaining = remaining - group_size
            group_size = group_size * 2

    selected = Counter()
    target = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> target & 1:
            selected[length] += 1
            target -= length
    return selected


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, with its range of chunk ranks and the first chunk's sequence and offset."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, copies in sorted(lengths.items(), reverse=True):
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + copies * n_sequences,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        list(_SLOT_COLUMNS),
    )


def _ranked(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each chunk's `rank` among chunks of the same length. Frequent lengths are sliced and ranked in parallel.

    There is at most one slice per length plus a dozen per partition, so the slice sizes are small enough to broadcast.
    """
    sliced = _assign_slices(chunks, histogram)
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(*_SLICE_KEY_COLUMNS)
    ) - F.col("count")
    slice_offsets = (
        sliced.groupBy(*_SLICE_KEY_COLUMNS)
        .count()
        .select(*_SLICE_KEY_COLUMNS, preceding_count.alias("earlier"))
    )
    rank_in_slice = (
        F.row_number().over(Window.partitionBy(*_SLICE_KEY_COLUMNS).orderBy("digest"))
        - 1
    )
    ranked = sliced.withColumn("within", rank_in_slice).join(
        F.broadcast(slice_offsets), list(_SLICE_KEY_COLUMNS)
    )
    return ranked.select(
        "length", "piece", (F.col("earlier") + F.col("within")).alias("rank")
    )


def _assign_slices(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Split the chunks of each length into slices of roughly equal size by `digest`.

    Duplicate chunks that would overflow a slice form a hot key, recorded in `crowd` and salted by `row_no`. Its slices
    are consecutive, so it gets the same ranks however the copies are distributed. There are at most a few hot keys per
    partition.
    """
    spark = chunks.sparkSession
    rows_per_slice = (
        sum(histogram.values())
        // (_SLICES_PER_PARTITION * get_shuffle_partitions(spark))
        + 1
    )
    slice_counts = [
        math.ceil(n_chunks / rows_per_slice) for n_chunks in histogram.values()
    ]
    slice_table = pa.table(
        {
            "length": pa.array(histogram, pa.int64()),
            "slices": pa.array(slice_counts, pa.int64()),
        }
    )
    hot_keys = (
        chunks.groupBy("digest")
        .agg(F.ceil(F.count("*") / rows_per_slice).alias("parts"))
        .where(F.col("parts") > 1)
    )
    joined = chunks.join(
        F.broadcast(spark.createDataFrame(slice_table)), "length"
    ).join(F.broadcast(hot_keys), "digest", "left")
    return joined.withColumns(
        {
            "crowd": F.when(F.col("parts").isNull(), 0).otherwise(F.col("digest")),
            "slice": F.coalesce(
                F.pmod(F.xxhash64("row_no"), "parts"), F.pmod("digest", "slices")
            ),
        }
    )
