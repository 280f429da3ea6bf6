"""Corpus-wide removal of exact and near-duplicate lines, using only built-in SQL functions.

Two lines are within k edits if and only if deleting at most k characters from each gives the same variant, at
deletion positions that together amount to at most k edits (Bocek, Hunt and Stiller 2007). Each line therefore emits its
deletion variants as hashed join keys and is compared only with the earliest line per key, avoiding an all-pairs join.
The same holds for word edits, which is how most copies of a paragraph differ, so both kinds of variant are generated.

A line has as many variants as characters, so three lossless pruning steps run first. Identical lines are deduplicated.
A line that shares none of its k + 1 segments with another line has no near-duplicate and is filtered out. For a single
edit, variants are generated only for the span outside which the line matches some other line.

Lines are delimited by ``\\n`` and ordered by doc_id (nulls last, then by a hash of the text) and then by line number.
A line is removed if it matches any earlier line, even one that is itself removed. Blank lines are always kept.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custory.llm.columns import bind, to_keyed_rows, document_key, select_text_columns
from custory.plans.skew import lookup
from custory.plans.staging import spread, stage, stage_result
from custory.session import get_shuffle_partitions

MAX_EDITS = 1
MAX_WORD_EDITS = 1
MIN_FUZZY_CHARS = 20

_BLOCK_CHARS = 32
_NUM_SPAN_SEGMENTS = 6
_SPLIT_BYTES = 4 << 20
_SPAN_COLUMNS = ("place", "first_gap", "last_gap")


class _MatchThresholds(NamedTuple):
    char_edits: int
    word_edits: int
    min_chars: int


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_chars: int = MIN_FUZZY_CHARS,
    max_word_edits: int = MAX_WORD_EDITS,
) -> DataFrame:
    """Deduplicate lines across the corpus and report which were removed from each row.

    Returns doc_id, the remaining `text`, `n_lines`, and the zero-based numbers of the removed lines in `exact_lines`
    and `near_lines`.

    `max_edits` is the maximum Levenshtein distance in characters; cost grows with line length to that power. One edit
    changes the meaning of a very short line, so lines under `min_fuzzy_chars` match only exact duplicates.
    Lines are also near-duplicates if at most `max_word_edits` words are substituted, inserted or deleted, and their
    common words, joined by single spaces, have at least `min_fuzzy_chars` characters. Words are split on whitespace.
    Set either edit threshold to 0 to disable that kind of matching.

    A null text stays null and has no lines. Rows with the same ID and text are one document and get the same result.
    """
    return _with_duplicate_lines(
        docs, _MatchThresholds(max_edits, max_word_edits, min_fuzzy_chars)
    ).select(
        "document.doc_id",
        _deduplicated_text().alias("text"),
        F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0))
        .cast("bigint")
        .alias("n_lines"),
        "exact_lines",
        "near_lines",
    )


def remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_chars: int = MIN_FUZZY_CHARS,
    max_word_edits: int = MAX_WORD_EDITS,
) -> DataFrame:
    """Return `docs` with text deduplicated as in `dedup_lines`, dropping documents that lose every non-blank line."""
    num_removed = F.size("exact_lines") + F.size("near_lines")
    rows = _with_duplicate_lines(
        docs, _MatchThresholds(max_edits, max_word_edits, min_fuzzy_chars)
    )
    rows = rows.where(
        (num_removed == 0)
        | (num_removed < F.size(F.filter(F.split("row.text", "\n"), _has_content)))
    )
    return rows.select(
        F.col("row").withField("text", _deduplicated_text()).alias("row")
    ).select("row.*")


def _has_content(line: Column) -> Column:
    return line.rlike(r"\S")


def _deduplicated_text() -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_line_nos
        )
        return F.concat_ws(
            "\n", F.transform(retained_line_nos, lambda line_no: lines[line_no])
        )

    removed_line_nos = F.concat("exact_lines", "near_lines")
    text = F.col("row.text")
    return F.when(
        F.size(removed_line_nos) > 0, bind(F.split(text, "\n"), join_retained_lines)
    ).otherwise(text)


def _with_duplicate_lines(docs: DataFrame, thresholds: _MatchThresholds) -> DataFrame:
    """Return (document, row, exact_lines, near_lines) for every input row."""
    if not 0 <= thresholds.char_edits < thresholds.min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_fuzzy_chars")
    if thresholds.word_edits < 0:
        raise ValueError("max_word_edits must be at least 0")
    duplicates = stage_result(
        docs.sparkSession, lambda: _find_duplicate_lines(docs, thresholds)
    )
    joined = to_keyed_rows(docs).join(duplicates, "document", "left")
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("exact_lines", "near_lines")}
    )


def _find_duplicate_lines(docs: DataFrame, thresholds: _MatchThresholds) -> DataFrame:
    """Return (document, exact_lines, near_lines) for documents with at least one line to remove."""
    spark = docs.sparkSession
    documents = select_text_columns(docs).select(document_key(), "text")
    flagged = stage_result(
        spark, lambda: _find_exact_and_candidate_lines(documents, thresholds)
    )
    exact_dups = flagged.where(F.size("exact_lines") > 0).select(
        "document", "exact_lines"
    )
    if not (thresholds.char_edits or thresholds.word_edits):
        return exact_dups.withColumn("near_lines", F.array().cast("array<int>"))
    candidates = stage_result(spark, lambda: _fetch_candidate_lines(flagged, documents))
    near_dups = (
        _near_repeats(candidates, thresholds).select("place.*").groupBy("document")
    )
    return exact_dups.join(
        near_dups.agg(F.sort_array(F.collect_set("line_no")).alias("near_lines")),
        "document",
        "full",
    )


def _find_exact_and_candidate_lines(
    documents: DataFrame, thresholds: _MatchThresholds
) -> DataFrame:
    """Return (document, exact_lines, suspect_lines): exact duplicates, and distinct lines that share a blocking key."""
    line, normalized = F.col("line"), F.col("spaced")
    occurrences = stage(
        documents.select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .where(_has_content(line))
        .withColumns({"chars": F.length(line), "spaced": _normalize_whitespace(line)})
        .withColumn("words", _word_count(normalized))
        .select(
            F.unhex(F.md5(line)).alias("line_id"),
            F.struct("document", "line_no").alias("place"),
            _blocking_keys(
                line, F.col("chars"), normalized, F.col("words"), thresholds
            ).alias("segments"),
        )
    )
    distinct_lines = stage(
        occurrences.groupBy("line_id")
        .agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.first("segments").alias("segments"),
        )
        .select(
            F.when(F.col("copies") > 1, F.col("line_id")).alias("line_id"),
            "place",
            "segments",
        )
    )
    originals = distinct_lines.dropna(subset="line_id").select(
        "line_id", F.col("place").alias("original")
    )
    duplicates = lookup(occurrences.drop("segments"), originals, ["line_id"]).where(
        F.col("place") > F.col("original")
    )
    flagged = duplicates.select("place.*", F.lit(True).alias("exact"))
    if thresholds.char_edits or thresholds.word_edits:
        candidates = _shared(
            distinct_lines.select(F.explode("segments").alias("segment"), "place"),
            "segment",
        )
        flagged = flagged.union(candidates.select("place.*", F.lit(False)))
    return flagged.groupBy("document").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("line_no")))).alias(
            "exact_lines"
        ),
        F.collect_set(F.when(~F.col("exact"), F.col("line_no"))).alias("suspect_lines"),
    )


def _normalize_whitespace(line: Column) -> Column:
    """Trim and collapse whitespace. Most lines are already normalised, and checking is cheaper than the regex."""
    needs_collapsing = reduce(
        or_, (line.contains(space) for space in ("  ", "\t", "\v", "\f", "\r"))
    )
    return F.trim(
        F.when(needs_collapsing, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _word_count(spaced: Column) -> Column:
    return F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "))) + 1


def _take_words(spaced: Column, count: Column) -> Column:
    """Return the first `count` words, or the last `-count` words if it is negative."""
    return F.call_function("substring_index", spaced, F.lit(" "), count)


def _split_words(line: Column) -> Column:
    return F.split(_normalize_whitespace(line), " ")


def _blocking_keys(
    line: Column,
    chars: Column,
    spaced: Column,
    num_words: Column,
    thresholds: _MatchThresholds,
) -> Column:
    """Build blocking keys such that any two lines within either edit threshold share at least one.

    A single word or character edit affects at most one word of the line with fewer words. It leaves the first or the
    last half of the words intact, so only single-word lines and their near-duplicates also need character-level keys.
    """
    keys = _segment_keys(
        line, chars, F.substr, thresholds.char_edits, thresholds.min_chars
    )
    if thresholds.word_edits == 1:
        if thresholds.char_edits <= 1:
            keys = [F.when(num_words <= 2, key) for key in keys]
        half, shorter_half = (
            F.greatest(F.shiftright(count, 1), F.lit(1))
            for count in (num_words, num_words - 1)
        )
        for side in (1, -1):
            keys.append(F.xxhash64(F.lit(side), _take_words(spaced, side * half)))
            keys.append(
                F.when(
                    shorter_half < half,
                    F.xxhash64(F.lit(side), _take_words(spaced, side * shorter_half)),
                )
            )
    elif thresholds.word_edits:
        keys += _segment_keys(spaced, num_words, _word_slice, thresholds.word_edits, 1)
    # Drop nulls with array_except: unlike array_compact, it keeps the projection in whole-stage codegen.
    return F.when(
        chars >= thresholds.min_chars,
        F.array_except(F.array(*keys), F.array(F.lit(None).cast("bigint"))),
    )


def _word_slice(spaced: Column, start: Column, count: Column) -> Column:
    return _take_words(_take_words(spaced, start + count - 1), -count)


def _segment_keys(
    tokens: Column, length: Column, slice_fn: Callable, max_edits: int, min_length: int
) -> list[Column]:
    """Build keys such that any two sequences of `tokens` (characters or words) within `max_edits` share at least one.

    Split the shorter line into k + 1 segments. At least one is unedited and has no more edits on each side than there
    are segments on that side. This bounds how far it can shift in the longer line (Li et al. 2011).
    """
    num_segments, keys = max_edits + 1, []
    for length_diff in range(num_segments):
        shorter_len = length - length_diff
        for idx in range(num_segments):
            start, stop = (
                F.floor(shorter_len / num_segments * boundary).cast("int")
                for boundary in (idx, idx + 1)
            )
            segments_after = max_edits - idx
            for shift in range(
                max(-idx, length_diff - segments_after),
                min(idx, length_diff + segments_after) + 1,
            ):
                segment = slice_fn(
                    tokens, F.greatest(start + shift + 1, F.lit(1)), stop - start
                )
                keys.append(
                    F.when(
                        shorter_len >= min_length,
                        F.xxhash64(shorter_len, F.lit(idx), segment),
                    )
                )
    return keys


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once."""
    duplicate_keys = stage(
        rows.groupBy(key).count().where(F.col("count") > 1).select(key)
    )
    return lookup(rows, duplicate_keys, [key], "left_semi")


def _fetch_candidate_lines(flagged: DataFrame, documents: DataFrame) -> DataFrame:
    """Return (place, line) for the near-duplicate candidates, fetching text only for those lines."""
    candidate_docs = flagged.where(F.size("suspect_lines") > 0)

    def select_lines(all_lines: Column) -> Column:
        return F.transform(
            "suspect_lines",
            lambda i: F.struct(i.alias("line_no"), all_lines[i].alias("line")),
        )

    lines = documents.join(candidate_docs, "document").select(
        "document", F.inline(bind(F.split("text", "\n"), select_lines))
    )
    return lines.distinct().select(
        F.struct("document", "line_no").alias("place"), "line"
    )


def _with_deletion_spans(
    candidates: DataFrame, max_edits: int, by_word: bool
) -> DataFrame:
    """Keep candidates that may have a match, adding the span (`first_gap`, `last_gap`) where a deletion can yield one.

    If the shorter of two lines one edit apart is split into segments, both lines are equal outside the edited segment.
    """
    num_partitions = get_shuffle_partitions(candidates.sparkSession)
    if max_edits != 1:
        return candidates.repartition(num_partitions, "place").withColumns(
            {"first_gap": F.lit(0), "last_gap": F.length("line")}
        )
    text = F.col("text")
    shorter_len = F.col("length") - F.col("surplus")
    start, stop = (
        F.floor(shorter_len / _NUM_SPAN_SEGMENTS * (F.col("stretch") + i)).cast("int")
        for i in (0, 1)
    )
    stop = F.when(F.col("stretch") == _NUM_SPAN_SEGMENTS - 1, shorter_len).otherwise(
        stop
    )
    if by_word:
        tokens = _normalize_whitespace(F.col("line"))
        length = _word_count(text)
        prefix_and_suffix = _take_words(text, start), _take_words(
            text, stop - shorter_len
        )
    else:
        tokens, length = F.col("line"), F.length(text)
        prefix_and_suffix = F.left(text, start), F.right(text, shorter_len - stop)
    segments = stage(
        spread(candidates, _SPLIT_BYTES)
        .select("place", tokens.alias("text"))
        .withColumn("length", length)
        .withColumn("surplus", F.explode(F.lit([0, 1])))
        .withColumn("stretch", F.explode(F.lit(list(range(_NUM_SPAN_SEGMENTS)))))
        .withColumns({"start": start, "stop": stop})
        .where("start < stop")
        .select(
            F.xxhash64(shorter_len, start, *prefix_and_suffix).alias("outside"),
            "place",
            "start",
            "stop",
        )
    )
    span_aggs = F.min("start").alias("first_gap"), F.max("stop").alias("last_gap")
    spans = stage(_shared(segments, "outside").groupBy("place").agg(*span_aggs))
    return candidates.repartition(num_partitions, "place").join(spans, "place")


def _near_repeats(candidates: DataFrame, thresholds: _MatchThresholds) -> DataFrame:
    """Return the position (`place`) of each line that is within either edit threshold of an earlier line.

    Deletions at the same position in both lines count as one substitution; every other deletion counts as one edit.
    Each variant is therefore indexed by every subset of its deletion positions plus the number of remaining deletions,
    and probes the index for keys that keep the total within the threshold. Any line with such a key is a valid match,
    so the index stores only the earliest.
    """
    variants = stage_result(
        candidates.sparkSession, lambda: _find_shared_variants(candidates, thresholds)
    )
    max_edits = F.when(F.col("by_word"), thresholds.word_edits).otherwise(
        thresholds.char_edits
    )
    num_deletions = F.size("gaps")
    subsets = variants.withColumn(
        "mask", F.explode(F.sequence(F.lit(0), F.pow(2, num_deletions).cast("int") - 1))
    )
    subsets = subsets.withColumn(
        "common", F.filter("gaps", lambda _, i: F.getbit("mask", i) == 1)
    )

    def build_join_key(other_deletions: Column) -> Column:
        return F.xxhash64("variant", "by_word", other_deletions, "common").alias("key")

    earliest = F.min(F.struct("place", "gaps")).alias("earlier")
    variant_index = subsets.groupBy(
        build_join_key(num_deletions - F.size("common"))
    ).agg(earliest)
    probes = subsets.withColumn(
        "allowed", F.explode(F.sequence(F.lit(0), max_edits - num_deletions))
    )
    edit = F.struct(
        F.concat("gaps", "earlier.gaps").alias("gaps"),
        num_deletions.alias("deletions"),
        "by_word",
    )
    pairs = stage(
        lookup(
            probes.select(build_join_key(F.col("allowed")), "place", "gaps", "by_word"),
            variant_index,
            ["key"],
        )
        .where(F.col("earlier.place") < F.col("place"))
        .groupBy("place", F.col("earlier.place").alias("earlier_place"))
        .agg(F.min(edit).alias("edit"))
    )
    line_pairs = lookup(
        pairs, candidates.toDF("earlier_place", "earlier_line"), ["earlier_place"]
    ).join(candidates, "place")
    pair = F.col("line"), F.col("earlier_line"), F.col("edit")
    word_match = _is_within_word_edits(*pair, thresholds.word_edits)
    char_match = _is_within_char_edits(*pair, thresholds.char_edits)
    return line_pairs.where(
        F.when(F.col("edit.by_word"), word_match).otherwise(char_match)
    ).select("place")


def _find_shared_variants(
    candidates: DataFrame, thresholds: _MatchThresholds
) -> DataFrame:
    """Return (variant, place, gaps, by_word) for character and word deletion variants that occur more than once."""
    with_spans = _with_deletion_spans(candidates, thresholds.char_edits, by_word=False)
    variants = _char_deletion_variants(with_spans, thresholds.char_edits).withColumn(
        "by_word", F.lit(False)
    )
    if thresholds.word_edits:
        with_spans = _with_deletion_spans(
            candidates, thresholds.word_edits, by_word=True
        )
        variants = variants.union(
            _word_deletion_variants(with_spans, thresholds).withColumn(
                "by_word", F.lit(True)
            )
        )
    return _shared(stage(variants), "variant")


def _is_within_char_edits(
    line: Column, other: Column, edit: Column, max_edits: int
) -> Column:
    """Verify a hash match against the text. Levenshtein is slow on long lines, so it runs only on the edited span."""
    prefix_len = F.array_min(edit["gaps"])
    suffix_len = F.length(line) - edit["deletions"] - F.array_max(edit["gaps"])
    edited_spans = (
        text.substr(prefix_len + 1, F.length(text) - prefix_len - suffix_len)
        for text in (line, other)
    )
    return (
        (F.length(other) >= prefix_len + suffix_len)
        & (F.left(line, prefix_len) == F.left(other, prefix_len))
        & (F.right(line, suffix_len) == F.right(other, suffix_len))
        & (F.levenshtein(*edited_spans, max_edits) >= 0)
    )


def _is_within_word_edits(
    line: Column, other: Column, edit: Column, max_edits: int
) -> Column:
    """Check that the deletions leave both lines with the same words and amount to at most `max_edits` edits."""

    def apply_deletions(text: Column, gaps: Column) -> Column:
        deleted_indices = F.transform(gaps, lambda gap, i: gap + i)
        return F.filter(
            _split_words(text), lambda _, i: ~F.array_contains(deleted_indices, i)
        )

    def with_occurrence_index(gaps: Column) -> Column:
        return F.transform(
            gaps, lambda gap, i: F.array(gap, i - F.array_position(gaps, gap))
        )

    line_gaps = F.slice(edit["gaps"], 1, edit["deletions"])
    other_gaps = F.slice(edit["gaps"], edit["deletions"] + 1, max_edits)
    num_edits = F.size(
        F.array_union(
            with_occurrence_index(line_gaps), with_occurrence_index(other_gaps)
        )
    )
    return (num_edits <= max_edits) & (
        apply_deletions(line, line_gaps) == apply_deletions(other, other_gaps)
    )


def _word_deletion_variants(
    candidates: DataFrame, thresholds: _MatchThresholds
) -> DataFrame:
    """Like `_char_deletion_variants`, but for whole-word deletions that leave at least `min_chars` characters.

    A variant's hash is the XOR of its (word, position) hashes. The words after a deletion shift left by one, so
    running XORs give the hashes of all single-word deletions from a `stem` in time linear in its length.
    """
    stems = candidates.select(
        *_SPAN_COLUMNS,
        _split_words(F.col("line")).alias("stem"),
        F.array().cast("array<int>").alias("gaps"),
    )

    def hash_outside_span(word: Column, idx: Column) -> Column:
        prefix_hash = F.when(idx < F.col("first_gap"), F.xxhash64(word, idx))
        return prefix_hash.when(
            idx > F.col("last_gap"), F.xxhash64(word, idx - 1)
        ).otherwise(0)

    line_hash = _xor(F.transform("stem", lambda word, i: F.xxhash64(word, i)))
    num_chars = F.length(F.array_join("stem", " "))
    word_hash, shifted_hash = (
        F.xxhash64("word", F.col("gap") - shift) for shift in (0, 1)
    )
    window_spec = Window.partitionBy("place", "gaps").orderBy("gap")
    running_window, full_window = (
        window_spec.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    variant_hash = (
        F.bit_xor(word_hash.bitwiseXOR(shifted_hash))
        .over(running_window)
        .bitwiseXOR(word_hash)
    )
    variant_hash = variant_hash.bitwiseXOR(
        F.bit_xor(shifted_hash).over(full_window)
    ).bitwiseXOR(F.col("outside"))
    can_delete = _after_last_gap() & (
        F.col("chars") - F.length("word") - 1 >= thresholds.min_chars
    )

    variant_dfs = [
        stems.where(num_chars >= thresholds.min_chars).select(
            line_hash.alias("variant"), "place", "gaps"
        )
    ]
    for _ in range(thresholds.word_edits):
        words = stems.withColumns(
            {
                "chars": num_chars,
                "outside": _xor(F.transform("stem", hash_outside_span)),
            }
        )
        words = words.select("*", F.posexplode("stem").alias("gap", "word")).where(
            _is_gap_in_span()
        )
        deletions = (
            words.drop("stem").withColumn("variant", variant_hash).where(can_delete)
        )
        variant_dfs.append(deletions.select("variant", "place", _append_gap()))
        remaining_words = F.filter("stem", lambda _, i: i != F.col("gap"))
        stems = words.where(can_delete).select(
            *_SPAN_COLUMNS, remaining_words.alias("stem"), _append_gap()
        )
    return reduce(DataFrame.union, variant_dfs)


def _char_deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Generate the variants of each line with up to `max_edits` characters deleted.

    Returns (variant, place, gaps), where `variant` is the hash and `gaps` holds the deletion positions.
    """
    stems = candidates.select(
        *_SPAN_COLUMNS,
        F.col("line").alias("stem"),
        F.array().cast("array<int>").alias("gaps"),
    )
    stem, num_chars = F.col("stem"), F.length("stem")
    variant_dfs = [stems.select(_block_hash(stem).alias("variant"), "place", "gaps")]
    for _ in range(max_edits):
        variant_dfs.append(_hash_single_deletions(stems))
        stems = stems.withColumn(
            "gap", F.explode(F.sequence(F.lit(0), num_chars - 1))
        ).where(_after_last_gap())
        stems = stems.select(
            *_SPAN_COLUMNS,
            _delete_char_at(stem, F.col("gap")).alias("stem"),
            _append_gap(),
        )
    return reduce(DataFrame.union, variant_dfs)


def _block_hash(text: Column) -> Column:
    """Hash a text as the XOR of its (index, block) hashes. The last block is partial and may be empty."""
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{0,{_BLOCK_CHARS}}}"), 0)
    blocks = F.slice(blocks, 1, F.floor(F.length(text) / _BLOCK_CHARS).cast("int") + 1)
    return _xor(F.transform(blocks, lambda block, i: F.xxhash64(i, block)))


def _xor(hashes: Column) -> Column:
    return F.aggregate(
        hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )


def _hash_single_deletions(stems: DataFrame) -> DataFrame:
    """Compute the `_block_hash` of every single-character deletion from a `stem`, in time linear in its length.

    Blocks before the deletion are unchanged, and blocks after it are shifted by one character. A running XOR gives
    their combined hash, so only the edited block is rehashed, from a `window` of text that is one character longer.
    These windows are repartitioned across all tasks so that a very long line does not cause skew.
    """
    window_regex = F.lit(f"(?s)(?=(.{{1,{_BLOCK_CHARS + 1}}})).{{1,{_BLOCK_CHARS}}}")
    indexed_windows = F.posexplode(F.regexp_extract_all("stem", window_regex, 1)).alias(
        "no", "window"
    )
    block_hash, shifted_hash = (
        F.xxhash64("no", F.substring("window", start, _BLOCK_CHARS)) for start in (1, 2)
    )

    def xor_up_to(frame_end: int, hashes: Column) -> Column:
        window_spec = Window.partitionBy("place", "gaps").orderBy("no")
        return F.bit_xor(hashes).over(
            window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    prefix_hash = xor_up_to(Window.currentRow, block_hash).bitwiseXOR(block_hash)
    suffix_hash = xor_up_to(Window.unboundedFollowing, shifted_hash).bitwiseXOR(
        xor_up_to(Window.currentRow, shifted_hash)
    )
    windows = stems.select(*_SPAN_COLUMNS, "gaps", indexed_windows).withColumn(
        "rest", prefix_hash.bitwiseXOR(suffix_hash)
    )
    first_block, last_block = (
        F.floor(F.col(name) / _BLOCK_CHARS) for name in ("first_gap", "last_gap")
    )
    windows = windows.where(F.col("no").between(first_block, last_block))
    variant_hash = F.col("rest").bitwiseXOR(
        F.xxhash64("no", _delete_char_at(F.col("window"), F.col("within")))
    )
    return (
        stage(
            windows.repartition(
                get_shuffle_partitions(stems.sparkSession), "place", "no"
            )
        )
        .withColumn(
            "within",
            F.explode(
                F.sequence(
                    F.lit(0), F.least(F.length("window"), F.lit(_BLOCK_CHARS)) - 1
                )
            ),
        )
        .withColumn("gap", F.col("no") * _BLOCK_CHARS + F.col("within"))
        .where(_after_last_gap() & _is_gap_in_span())
        .select(variant_hash.alias("variant"), "place", _append_gap())
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.overlay(text, F.lit(""), position + 1, 1)


def _is_gap_in_span() -> Column:
    return F.col("gap").between(F.col("first_gap"), F.col("last_gap"))


def _after_last_gap() -> Column:
    """Enforce left-to-right deletion, so each variant is generated once and `gaps` are positions in the variant."""
    return F.col("gap") >= F.coalesce(F.array_max("gaps"), F.lit(0))


def _append_gap() -> Column:
    return F.concat("gaps", F.array("gap")).alias("gaps")
