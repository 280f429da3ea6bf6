"""Near-duplicate document detection with SimHash (Charikar 2002), joined on Golay-code LSH keys.

A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's word shingles, repeats included.
Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle; a null
or blank text has fingerprint zero and is matched like any other.

Fingerprints are deduplicated before the search. Those sharing a key are compared by Hamming distance, and each task
emits only a spanning forest of their edges. Skewed keys are split until their buckets are small; no match is lost.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from custory.llm.batches import (
    concat_ranges,
    flatten_bytes,
    rebatch_by_size,
    split_words,
    start_offsets,
)
from custory.llm.columns import to_keyed_rows, document_key, select_text_columns, total
from custory.llm.golay import MAX_DISTANCE, build_syndrome_table, compute_lsh_keys
from custory.plans.graph import find_component_roots
from custory.plans.skew import lookup
from custory.plans.staging import stage, stage_result
from custory.session import get_shuffle_partitions

SHINGLE_WORDS = 3
BUCKET_SIZE = 1_024

_SEED = 42


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return (document, fingerprint) for each row, with the fingerprint stored as a signed 64-bit integer."""
    documents = select_text_columns(docs).select(document_key(), "text")

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_size(batches, "text"):
            fingerprints = _majority_bits(
                *_shingle_hashes(shard["text"], shingle_words)
            )
            yield pa.record_batch(
                {"document": shard["document"], "fingerprint": fingerprints}
            )

    key_type = documents.schema["document"].dataType.simpleString()
    return documents.mapInArrow(
        fingerprint_partition, f"document {key_type}, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, `fingerprint` and `component_id`, the minimum doc_id in its connected component.

    Fingerprints match at a Hamming distance of at most `max_distance`. Rows with a null id are matched like any other,
    and a group of only such rows has a null `component_id`. Duplicate rows are kept; empty input gives an empty result.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group: the minimum doc_id, nulls last. Ties are broken by text hash, then row hash.

    The texts are joined only with the document keys that have a row to drop. Only rows with a duplicate key are
    aggregated to pick one.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    is_canonical = F.col("document") == F.col("first")
    key_counts = groups.groupBy("document", is_canonical.alias("stays")).count()
    affected_keys = stage(
        key_counts.where(~F.col("stays") | (F.col("count") > 1)).drop("count")
    )
    deduplicated = to_keyed_rows(docs).join(affected_keys, "document", "left_anti")
    tied_keys = affected_keys.where("stays")
    if not tied_keys.isEmpty():
        tie_breaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
        tied_rows = to_keyed_rows(docs).join(tied_keys, "document", "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("document").agg(F.min_by("row", tie_breaker))
        )
    return deduplicated.select("row.*")


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return (a, b) edges with the same connected components as all `fingerprint` pairs within `max_distance`.

    `bucket_size` caps the number of fingerprints compared per key. It only affects how the work is split.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_size < 2**MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}, and bucket_size at least {2**MAX_DISTANCE}"
        )
    syndrome_table = build_syndrome_table()

    def add_lsh_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            keys, row_indices = compute_lsh_keys(fingerprints, syndrome_table)
            yield pa.record_batch(
                {"key": keys, "fingerprint": fingerprints[row_indices]}
            )

    repartitioned = distinct_fingerprints.select("fingerprint").repartition(
        get_shuffle_partitions(distinct_fingerprints.sparkSession), "fingerprint"
    )
    keyed = repartitioned.mapInArrow(add_lsh_keys, "key long, fingerprint long")
    unskewed_dfs = []
    while not (
        skewed_keys := stage(_find_skewed_keys(keyed, bucket_size, max_distance + 1))
    ).isEmpty():
        unskewed_dfs.append(keyed.join(skewed_keys, "key", "left_anti"))
        exploded = keyed.join(skewed_keys, "key").select(
            "key", "fingerprint", F.explode("masks").alias("mask")
        )
        sub_key = F.xxhash64(
            "key", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        keyed = stage(exploded.select(sub_key.alias("key"), "fingerprint"))
    buckets = (
        reduce(DataFrame.union, unskewed_dfs, keyed)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return buckets.mapInArrow(
        partial(_build_partition_edges, max_distance=max_distance), "a long, b long"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return (document, fingerprint, first) for each row, where `first` is the minimum document key in its group."""

    def compute() -> DataFrame:
        fingerprints = stage(compute_fingerprints(docs, shingle_words))
        distinct_fingerprints = stage(
            fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document"))
        )
        roots = find_component_roots(
            build_fingerprint_edges(distinct_fingerprints, max_distance)
        ).toDF("fingerprint", "root")
        with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
        with_roots = stage(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        canonical_docs = with_roots.groupBy("root").agg(
            F.min("document").alias("first")
        )
        return lookup(
            fingerprints,
            lookup(with_roots, canonical_docs, ["root"]).select("fingerprint", "first"),
            ["fingerprint"],
        )

    return stage_result(docs.sparkSession, compute)


def _shingle_hashes(
    text: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count of each text."""
    words = split_words(text)
    word_bytes, lengths = flatten_bytes(words.values)
    joined_text = np.insert(
        np.frombuffer(word_bytes, np.uint8), np.cumsum(lengths), ord(" ")
    ).tobytes()
    word_offsets = np.append(start_offsets(lengths + 1), len(joined_text))

    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingle_starts = concat_ranges(start_offsets(words.counts), counts)
    spans = zip(
        word_offsets[shingle_starts].tolist(),
        (word_offsets[shingle_starts + np.repeat(widths, counts)] - 1).tolist(),
        strict=True,
    )
    return (
        np.array(
            [xxh64_intdigest(joined_text[start:stop], _SEED) for start, stop in spans],
            "<u8",
        ),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes one byte at a time, using a histogram of that byte."""
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.float64
    )
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    result = np.empty((len(counts), 8), np.uint8)
    for position, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + byte_values, minlength=len(counts) * 256
        ).reshape(-1, 256)
        result[:, position] = np.packbits(
            histogram @ bit_table > counts[:, None] / 2, axis=1
        )[:, 0]
    return result.view("<i8")[:, 0]


def _find_skewed_keys(keyed: DataFrame, bucket_size: int, num_masks: int) -> DataFrame:
    """Return (key, masks) for keys with more than `bucket_size` rows.

    The masks partition the bits that vary within the bucket, so matching fingerprints agree under at least one mask.
    """
    varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    bucket_stats = keyed.groupBy("key").agg(
        F.count("*").alias("members"), varying_mask.alias("varying")
    )
    single_bits = F.array(
        *(F.shiftleft(F.lit(1).cast("bigint"), bit) for bit in range(64))
    )
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def build_mask(mask_index: int) -> Column:
        return total(
            F.filter(
                varying_bits, lambda _, position: position % num_masks == mask_index
            )
        )

    return bucket_stats.where(F.col("members") > bucket_size).select(
        "key", F.array(*map(build_mask, range(num_masks))).alias("masks")
    )


def _build_partition_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each key in a sorted partition, buffering a batch's last key until all its rows are read."""
    keys = fingerprints = np.empty(0, np.int64)
    for batch in filter(len, batches):
        keys = np.append(keys, batch["key"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_key_start = np.searchsorted(keys, keys[-1])
        yield _build_bucket_edges(
            keys[:last_key_start], fingerprints[:last_key_start], max_distance
        )
        keys = keys[last_key_start:]
        fingerprints = fingerprints[last_key_start:]
    yield _build_bucket_edges(keys, fingerprints, max_distance)


def _build_bucket_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    indices = np.arange(len(keys))
    sources = [fingerprints[:0]]
    targets = [fingerprints[:0]]
    for offset in count(1):
        indices = indices[indices + offset < len(keys)]
        indices = indices[keys[indices] == keys[indices + offset]]
        if not len(indices):
            break
        match_indices = indices[
            np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        sources.append(fingerprints[match_indices])
        targets.append(fingerprints[match_indices + offset])
    return _to_star_edges(np.concatenate(sources), np.concatenate(targets))


def _to_star_edges(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Return one edge between each non-root node and the minimum node in its connected component."""
    nodes, node_indices = np.unique(np.append(sources, targets), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[root[is_child]], "b": nodes[is_child]})
