import random

import pytest

from custory.llm import line_dedup
from custory.llm.line_dedup import dedup_lines, remove_duplicate_lines
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_no_python_udfs,
    documents,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_line_dedup(rows, max_edits, min_chars):
    seen_lines = []
    for doc_id, text in sorted(rows):
        lines, exact, near = text.split("\n"), [], []
        for line_no, line in enumerate(lines):
            candidates = (
                candidate
                for candidate in seen_lines
                if min(len(line), len(candidate)) >= min_chars
            )
            if line in seen_lines:
                exact.append(line_no)
            elif any(
                abs(len(line) - len(c)) <= max_edits
                and edit_distance(line, c) <= max_edits
                for c in candidates
            ):
                near.append(line_no)
            seen_lines += [line] * bool(line.strip())
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in exact + near
        ), len(lines), exact, near


def mutate_line(line, rng):
    for _ in range(rng.randrange(5)):
        pos = rng.choice(
            [
                0,
                len(line),
                31,
                32,
                rng.randrange(len(line) + 1),
                rng.randrange(len(line) + 1),
            ]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removes_lines_within_edit_distance_of_any_earlier_line(
    spark, tiny_limits, max_edits
):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé", k=length)) for length in (5, 7, 20, 32, 33, 49, 64)
    ] + ["a" * 33]
    rows = [
        (
            i,
            "\n".join(
                [
                    *(mutate_line(rng.choice(base_lines), rng) for _ in range(4)),
                    "",
                    "abc",
                ]
            ),
        )
        for i in range(60)
    ]
    rng.shuffle(rows)
    result = dedup_lines(documents(spark, rows), max_edits, min_fuzzy_chars=6)
    assert sort_rows(result.collect()) == sort_rows(
        brute_force_line_dedup(rows, max_edits, 6)
    )
    assert_no_python_udfs(result)


def test_preserves_edge_case_docs_and_removes_long_near_duplicate_lines(spark):
    long_line = generate_text(5, 12_000, line_words=12_000)
    edited = long_line[:50_000] + long_line[50_001:]
    rows = [
        (1, long_line),
        (2, f"own line\n\n{edited}"),
        (3, f"{long_line}\n"),
        (None, "own line\nlast in order"),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS + rows))
    result = remove_duplicate_lines(docs)
    assert result.dtypes == docs.dtypes
    expected = [
        *EDGE_CASE_DOCS,
        (1, long_line),
        (2, "own line\n"),
        (None, "last in order"),
    ]
    assert sort_rows(result.select("doc_id", "text").collect()) == sort_rows(expected)


def test_removes_paragraphs_differing_by_one_word_by_default(spark):
    words = generate_text(7, 111, line_words=111).split()
    near_duplicates = [
        ["another", *words[1:]],
        words[:55] + words[56:],
        [*words, "furthermore"],
    ]
    non_duplicate = ["something", *words[1:-1], "different"]
    rows = list(
        enumerate(" ".join(line) for line in (words, *near_duplicates, non_duplicate))
    )
    result = remove_duplicate_lines(documents(spark, rows))
    assert sort_rows(result.select("doc_id", "text").collect()) == sort_rows(
        [rows[0], rows[-1]]
    )


@pytest.mark.parametrize(("max_edits", "max_word_edits"), [(1, 1), (0, 2)])
def test_removes_lines_within_word_edit_distance_of_any_earlier_line(
    spark, tiny_limits, max_edits, max_word_edits
):
    rng = random.Random(max_word_edits)
    vocabulary = ["a", "oak", "élan", "willow"]
    min_chars = 8

    def mutate_words(words):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words = (
                words[:pos]
                + rng.choices(vocabulary, k=rng.randrange(2))
                + words[pos + rng.randrange(2) :]
            )
        return rng.choice([" ", " ", " \t"]).join(words or ["a"])

    def can_align(left, right, edit_budget, common=()):
        if edit_budget < 0 or not (left and right):
            return (
                len(left) + len(right) <= edit_budget
                and len(" ".join(common)) >= min_chars
            )
        if left[0] == right[0] and can_align(
            left[1:], right[1:], edit_budget, (*common, left[0])
        ):
            return True
        return any(
            can_align(left[a:], right[b:], edit_budget - 1, common)
            for a, b in ((1, 1), (1, 0), (0, 1))
        )

    def is_near_duplicate(line, candidate):
        if (
            min(len(line), len(candidate)) >= min_chars
            and edit_distance(line, candidate) <= max_edits
        ):
            return True
        return can_align(line.split(), candidate.split(), max_word_edits)

    base_lines = [rng.choices(vocabulary, k=length) for length in (1, 2, 3, 4, 7, 12)]
    lines = list(
        dict.fromkeys(mutate_words(rng.choice(base_lines)) for _ in range(200))
    )
    expected = {
        i
        for i, line in enumerate(lines)
        if any(is_near_duplicate(line, candidate) for candidate in lines[:i])
    }
    result = dedup_lines(
        documents(spark, list(enumerate(lines))), max_edits, min_chars, max_word_edits
    )
    assert {row.doc_id for row in result.collect() if row.near_lines} == expected
    assert_no_python_udfs(result)


def test_near_duplicate_paragraphs_shuffle_fewer_keys_than_words(spark, monkeypatch):
    key_counts = []
    original_shared = line_dedup._shared

    def spy_shared(df, key):
        key_counts.append(df.count())
        return original_shared(df, key)

    monkeypatch.setattr(line_dedup, "_shared", spy_shared)
    originals = [generate_text(seed, 200, line_words=200).split() for seed in range(20)]
    near_duplicates = [
        [*words[: 10 * i], "furthermore", *words[10 * i + 1 :]]
        for i, words in enumerate(originals)
    ]
    result = dedup_lines(
        documents(spark, enumerate(map(" ".join, originals + near_duplicates)))
    )
    assert {row.doc_id for row in result.collect() if row.near_lines} == set(
        range(20, 40)
    )
    assert sum(key_counts) < sum(map(len, originals + near_duplicates))
