"""Helpers for processing Arrow batches inside a Spark task."""

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(byte for byte in range(33, 127) if not chr(byte).isalnum())
SHARD_BYTES = 2 << 20

_ROW_BYTES = 256


class _PickleByValue(NamedTuple):
    content: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.content),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, which a regular broadcast would require executors to import."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup whole rows into batches with about `limit` bytes in `column` to bound task memory usage."""
    buffered, remaining_bytes = [], limit
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        offsets = np.concatenate([[0], np.cumsum(row_sizes)])
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], limit
    if buffered:
        yield pa.concat_batches(buffered)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment (the exclusive prefix sum of `lengths`)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all (start, length) pairs."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` as floats. Empty segments sum to zero."""
    sums = np.zeros(len(lengths))
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, start_offsets(lengths)[is_nonempty], dtype=np.float64
    )
    return sums


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(_offsets(lengths), values)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each segment of `values`."""
    buffers = [
        None,
        pa.py_buffer(_offsets(lengths * values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and each value's length. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes() if data else b"", np.diff(bounds)


class TokenizedTexts(NamedTuple):
    """A flat array of UTF-8 encoded words in input order, with the word count of each text."""

    values: pa.BinaryArray
    counts: np.ndarray


def split_words(
    texts: pa.Array,
    separators: bytes = WHITESPACE,
    lower: bool = True,
    apart: bytes = b"",
) -> TokenizedTexts:
    """Tokenize on whitespace and ASCII `separators`. `lower` lowercases A-Z; each byte in `apart` is its own token."""
    data, lengths = flatten_bytes(texts)
    alphabet = bytes(range(256)).lower() if lower else bytes(range(256))
    translation_table = bytes(
        ord(" ") if byte in separators + WHITESPACE else byte for byte in alphabet
    )
    normalized = np.frombuffer(data.translate(translation_table), np.uint8)

    in_word = normalized != ord(" ")
    is_standalone = (
        np.frombuffer(data.translate(bytes(byte in apart for byte in range(256))), bool)
        if apart
        else False
    )
    is_boundary = np.zeros(len(normalized) + 1, bool)
    is_boundary[1:] = ~in_word | is_standalone
    is_boundary[:-1] |= is_standalone
    is_boundary[start_offsets(lengths)] = True
    is_word_start = is_boundary[:-1] & in_word

    word_bytes = normalized[in_word]
    word_lengths = np.diff(
        np.flatnonzero(is_word_start[in_word]), append=len(word_bytes)
    )
    word_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_word_start), np.cumsum(lengths)), prepend=0
    )
    return TokenizedTexts(to_binary_array(word_bytes, word_lengths), word_counts)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return pa.array(
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), pa.int32()
    ).to_numpy()
