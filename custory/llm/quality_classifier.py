"""Document quality grading with ordinal regression on hashed text features, trained on graded ratings.

The features are word presence (ignoring ASCII case and punctuation), word prefixes of a few bytes, and thresholded
formatting ratios. The model is fitted on a bounded sample of rated documents and applied to the whole corpus without
shuffling its text.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory.llm.batches import (
    PUNCTUATION,
    broadcast,
    to_list_array,
    segment_sums,
    rebatch_by_size,
    split_words,
)
from custory.llm.columns import select_text_columns
from custory.llm.ordinal import fit_ordinal, tail_probabilities
from custory.plans.staging import stage

HASH_BITS = 20
MAX_RATED_ROWS = 10_000
L1_PENALTY = 1.0

_STEM_BYTES = 6
_FORMAT_THRESHOLDS = 0.5 ** (np.arange(1, 17) / 2)
_FORMAT_CHAR_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    PUNCTUATION,
    PUNCTUATION.translate(None, b".,"),
)


class GradeModel(NamedTuple):
    """A weight per hashed feature, and the ascending thresholds between consecutive grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    levels: int,
    max_rows: int = MAX_RATED_ROWS,
    l1: float = L1_PENALTY,
) -> GradeModel:
    """Fit a model on (doc_id, grade) `ratings`, with grades from 0 to ``levels - 1``.

    At most `max_rows` ratings are sampled by hash and fitted on the driver. Identical ratings are deduplicated, while
    conflicting ratings for a document are all kept. Ratings with a null, an out-of-range grade or no matching document
    are ignored. If texts share a doc_id, one is selected by hash. With no ratings, all documents get the same grade.
    """
    if levels < 2:
        raise ValueError("An ordinal model needs at least two grades")
    valid_ratings = (
        ratings.select(F.col("doc_id").cast("bigint"), F.col("grade").cast("int"))
        .dropna()
        .distinct()
    )
    valid_ratings = valid_ratings.where(F.col("grade").between(0, levels - 1))
    sampled_ratings = stage(
        valid_ratings.orderBy(F.xxhash64("doc_id", "grade")).limit(max_rows)
    )
    rated_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ratings), "doc_id", "left_semi"
    )
    deduped_docs = rated_docs.groupBy("doc_id").agg(
        F.min_by("text", F.xxhash64("text")).alias("text")
    )

    def add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "features": to_list_array(*extract_text_features(batch["text"])),
                }
            )

    doc_features = select_text_columns(deduped_docs).mapInArrow(
        add_features, "doc_id long, features array<int>"
    )
    sample = doc_features.join(F.broadcast(sampled_ratings), "doc_id").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    features = pc.list_flatten(sample["features"]).to_numpy()
    feature_counts = pc.list_value_length(sample["features"]).to_numpy()

    # Each example changes a weight's gradient by at most 1, so a feature in fewer than `l1` examples stays at zero.
    feature_mask = np.bincount(features, minlength=1 << HASH_BITS) > l1
    feature_counts = segment_sums(feature_mask[features], feature_counts).astype(
        np.int64
    )
    feature_indices = (np.cumsum(feature_mask) - 1)[features[feature_mask[features]]]
    weights = np.zeros(len(feature_mask), np.float32)
    weights[feature_mask], thresholds = fit_ordinal(
        feature_indices,
        feature_counts,
        sample["grade"].to_numpy(),
        feature_mask.sum(),
        levels,
        l1,
    )
    return GradeModel(weights, thresholds)


def grade_documents(
    docs: DataFrame, model: GradeModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return doc_id, `score`, the most likely `grade`, `expected_grade`, `tail_probability` and `kept` per row.

    `tail_probability` is P(grade >= `min_grade`), and `kept` is true if it is at least `min_probability`. Null text is
    treated as empty. Rows are graded independently, so duplicates are preserved and empty input returns an empty result.
    """
    if not 0 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 0 to {len(model.thresholds)}")
    model_broadcast = broadcast(docs.sparkSession, model)

    def grade_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = model_broadcast.value
        for batch in rebatch_by_size(batches, "text"):
            features, feature_counts = extract_text_features(batch["text"])
            scores = segment_sums(weights[features], feature_counts)
            tail_probs = tail_probabilities(scores, thresholds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores,
                    "grade": np.diff(tail_probs).argmin(axis=1),
                    "expected_grade": tail_probs[:, 1:].sum(axis=1),
                    "tail_probability": tail_probs[:, min_grade],
                }
            )

    schema = "doc_id long, score double, grade long, expected_grade double, tail_probability double"
    graded = select_text_columns(docs).mapInArrow(grade_partition, schema)
    return graded.withColumn("kept", F.col("tail_probability") >= min_probability)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed features as one flat array, along with the feature count per text."""
    words = split_words(texts, PUNCTUATION)
    encoded_words = words.values.dictionary_encode()
    vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    word_ids = encoded_words.indices.to_numpy()
    row_indices = np.repeat(np.arange(len(texts)), words.counts)
    row_word_keys = _distinct(row_indices << 32 | word_ids)
    row_indices = row_word_keys >> 32
    word_ids = row_word_keys & 0xFFFFFFFF

    word_hashes = np.fromiter(map(zlib.crc32, vocabulary), np.int64)
    stem_hashes = np.fromiter(
        (zlib.crc32(word[:_STEM_BYTES]) for word in vocabulary), np.int64
    )
    type_token_ratio = np.bincount(row_indices, minlength=len(texts)) / np.maximum(
        words.counts, 1
    )
    ratios = np.column_stack(
        [
            [
                _format_ratios(text or b"")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            type_token_ratio,
        ]
    )
    ratio_rows, ratio_features = np.nonzero(
        (ratios[:, :, None] >= _FORMAT_THRESHOLDS).reshape(len(texts), -1)
    )

    hashes = np.concatenate(
        [word_hashes[word_ids], stem_hashes[word_ids], ratio_features]
    ) % (1 << HASH_BITS)
    row_feature_keys = _distinct(
        np.concatenate([row_indices, row_indices, ratio_rows]) << 32 | hashes
    )
    return row_feature_keys.astype(np.int32), np.bincount(
        row_feature_keys >> 32, minlength=len(texts)
    )


def _format_ratios(text: bytes) -> list[float]:
    """Return the fractions of uppercase, digit, punctuation and unusual punctuation bytes, and of duplicate lines."""
    lines = [line for line in text.split(b"\n") if line]
    char_ratios = [
        (len(text) - len(text.translate(None, char_class))) / max(len(text), 1)
        for char_class in _FORMAT_CHAR_CLASSES
    ]
    return [*char_ratios, (len(lines) - len(set(lines))) / max(len(lines), 1)]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]
