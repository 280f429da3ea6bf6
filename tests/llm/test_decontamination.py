import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from custory.llm import queries, statements
from custory.llm.decontamination import (
    BLOCK_BYTES,
    find_benchmark_matches,
    contamination_report,
    remove_contaminated,
)
from custory.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_matches_sql,
    documents,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def tokenize_words(text):
    return [
        word.lower()
        for word in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())
    ]


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(words) if item_words else 0):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 3]), max_size=80))
def test_suffix_array_sorts_all_suffixes_up_to_sentinel(ids):
    ids = [*ids, 0]
    suffix_array = build_suffix_array(np.array(ids)).tolist()
    suffixes = [ids[start : ids.index(0, start)] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    assert sorted(suffix_array) == np.flatnonzero(ids).tolist()


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 300])
def test_report_matches_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(0)

    def make_text(num_words):
        return "".join(rng.choices(["a ", "A, ", "b-", "é\n", "É_", "7 "], k=num_words))

    items = [(i, make_text(3 + i)) for i in range(8)] + [
        (8, None),
        (9, "?!"),
        (None, "ONE"),
        (3, make_text(6)),
    ]
    items += [items[0], (10, generate_text(911, 25_000)[-200:])]
    rows = [(i, make_text(i)) for i in range(60)] + EDGE_CASE_DOCS
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = documents(spark, items, "item_id")
    report = contamination_report(
        docs, benchmark, window=5, block_bytes=block_bytes
    ).drop("longest_match")
    assert sort_rows(report.collect()) == sort_rows(
        (doc_id, *brute_force_contamination(text, items, 5)) for doc_id, text in rows
    )


def test_matches_are_maximal_with_correct_offsets_and_do_not_cross_text_boundaries(
    spark,
):
    words = generate_text(1, 40).split()
    rows = enumerate(
        [
            ["so", "it", *words[3:25], "ends"],
            words[:9],
            words[9:18],
            words[25:35],
            words[:10],
        ],
        1,
    )
    docs = with_conflicting_columns(
        documents(
            spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in rows]
        ).coalesce(1)
    )
    benchmark = documents(
        spark, [(7, " ".join(words[:30])), (8, " ".join(words[30:]))], "item_id"
    )
    matches = find_benchmark_matches(docs, benchmark).select(
        "document.doc_id", "item_id", "start", "item_start", "length"
    )
    assert sort_rows(matches.collect()) == [(1, 7, 2, 3, 22), (5, 7, 0, 0, 10)]

    clean_docs = remove_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in clean_docs.collect()) == [2, 3, 4]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 5


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        statements.BENCHMARK_OVERLAP_SQL,
        data_dir,
    )
