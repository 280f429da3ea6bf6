import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from custory.llm import queries
from custory.llm.packing import (
    _assign_slices,
    solve_subset_sum,
    pack_sequences,
    assign_chunks_to_sequences,
    plan_sequences,
)
from custory.llm.tokenizer_files import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def reference_token_ids(texts, name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def filled(length_counts):
    return sum(length * count for length, count in length_counts.items())


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_solution_is_feasible_and_optimal(available, capacity):
    subsets = (
        dict(zip(available, counts, strict=True))
        for counts in product(*(range(n + 1) for n in available.values()))
    )
    solution = solve_subset_sum(available, capacity)
    assert solution <= Counter(available)
    assert filled(solution) == max(
        total for total in map(filled, subsets) if total <= capacity
    )


def test_plan_finds_optimal_packing_that_first_fit_misses():
    assert [
        (dict(lengths), count) for lengths, count in plan_sequences({4: 2, 3: 4}, 10)
    ] == [({4: 1, 3: 2}, 2)]


def test_plan_covers_billions_of_chunks_with_few_patterns():
    histogram = {length: 10**10 // (length + 50) for length in range(1, 257)}
    patterns = plan_sequences(histogram, 256)
    used = Counter()
    for length_counts, num_sequences in patterns:
        used.update(
            {length: count * num_sequences for length, count in length_counts.items()}
        )
    assert used == histogram and len(patterns) < 2_000
    assert sum(num_sequences for _, num_sequences in patterns) * 256 < 1.001 * filled(
        histogram
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    texts = [text or "" for _, text in EDGE_CASE_DOCS] + [
        "it's  a<|endoftext|> \n\n 1,024\x1c\x1f",
        " " * 1_100_000 + "x",
    ]
    encoder = Encoder(resolve_tokenizer_path(name))
    assert [encoder.encode(text).tolist() for text in texts] == reference_token_ids(
        texts, name
    )


def test_packing_is_lossless_and_independent_of_partitioning(spark):
    rows = EDGE_CASE_DOCS + [(i, generate_text(i % 25, i % 25 * 4)) for i in range(100)]
    docs = with_conflicting_columns(documents(spark, rows))
    encoder = Encoder(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    sequences = sorted(pack_sequences(docs, encoder, end_id=1, capacity=256).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(len(row.ids) == 4 * row.n_tokens <= 4 * 256 for row in sequences)

    actual = [
        (
            chunk.doc_id,
            chunk.start,
            np.frombuffer(row.ids, "<u4")[chunk.offset :][: chunk.length].tolist(),
        )
        for row in sequences
        for chunk in row.pieces
    ]
    encoded = zip(rows, reference_token_ids(text for _, text in rows), strict=True)
    expected = [
        (doc_id, i, [*ids, 1][i : i + 256])
        for (doc_id, _), ids in encoded
        for i in range(0, len(ids) + 1, 256)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert (
        sorted(
            pack_sequences(
                docs.repartition(3), encoder, end_id=1, capacity=256
            ).collect()
        )
        == sequences
    )


def test_duplicate_chunks_are_spread_across_small_slices_and_assigned_deterministically(
    spark,
):
    chunks = (
        spark.range(3_000)
        .selectExpr("if(id < 1000, 0, id) AS doc_id")
        .selectExpr("*", "doc_id % 2 + 3 AS length")
    )
    hashed_chunks = chunks.selectExpr(
        "*", "xxhash64(doc_id) AS digest", "monotonically_increasing_id() AS row_no"
    )
    slice_sizes = Counter(
        _assign_slices(hashed_chunks, {3: 2_000, 4: 1_000})
        .select("length", "crowd", "slice")
        .collect()
    )
    assert slice_sizes.total() == 3_000 and max(slice_sizes.values()) < 150

    assignments = sorted(assign_chunks_to_sequences(chunks, capacity=10).collect())
    assert [row[:2] for row in assignments] == sorted(chunks.collect())
    expected_slots = [
        (sequence_id, *slot)
        for sequence_id in range(1_000)
        for slot in ((0, 4), (4, 3), (7, 3))
    ]
    assert (
        sorted((row.sequence_id, row.offset, row.length) for row in assignments)
        == expected_slots
    )
    assert (
        sorted(assign_chunks_to_sequences(chunks.repartition(5), capacity=10).collect())
        == assignments
    )


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        assign_chunks_to_sequences(
            spark.createDataFrame([(3,), (length,)], "length int"), capacity=8
        )


def test_query_packs_chunks_contiguously_with_minimal_padding(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    token_ids = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(texts, reference_token_ids(texts.values()), strict=True)
    }
    sequences = defaultdict(list)
    for chunk in queries.packed_pieces(spark, data_dir).orderBy("offset").collect():
        assert chunk.doc_tokens == len(token_ids[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length].tobytes()
        )
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert offsets == [chunk.offset for chunk in chunks] and end <= 2_048
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(chunk.length for chunks in sequences.values() for chunk in chunks)
        == total_tokens
    )
    assert len(sequences) <= math.ceil(total_tokens / 2_048) + 1
