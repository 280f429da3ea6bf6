"""Heuristic quality rules, run as a cascade that short-circuits at the first rule to reject a document.

Rule order affects only cost, never whether a document passes, so it is planned from a sample: the rule that rejects
the most remaining documents per nanosecond runs next. All rules use only built-in SQL functions.

Words are separated by ASCII whitespace and lines by ``\\n``. Null text is treated as empty. Rows are evaluated
independently, so duplicates get the same result and empty input returns an empty result.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.llm.columns import (
    bind,
    repartition_small_input,
    select_text_columns,
    total,
)
from custory.plans.staging import select_without_inlining

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20
SAMPLE_ROWS = 1_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_LETTER_PATTERN = r"[\p{L}\p{M}]"
_START_BITS = 31


class Rule(NamedTuple):
    """A named quality rule. `rejects` takes non-null text and returns true if the document should be dropped."""

    name: str
    rejects: Callable[[Column], Column]


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def _size(items: Column) -> Column:
    return F.size(items).cast("bigint")


def _total_chars(items: Column) -> Column:
    return F.length(F.concat_ws("", items)).cast("bigint")


def _count_chars_in_class(text: Column, character_class: str) -> Column:
    return _total_chars(F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0))


def _count_duplicates(items: Column) -> Column:
    return _size(items) - _size(F.array_distinct(items))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the `items` whose `key` occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return bind(F.sort_array(items), keep_adjacent_duplicates)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, including its first occurrence.

    Each n-gram is first packed into an integer, with its hash in the high bits and its start index in the low bits.
    Only n-grams that share a hash are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        # Inside a lambda, `slice` copies the whole array each time, which is quadratic in the length of the text.
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def encode_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(start)

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)
                ),
            )
        )

    codes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), encode_ngram
    )
    candidates = _items_with_duplicate_keys(
        codes, lambda code: F.shiftright(code, _START_BITS)
    )
    repeated = _items_with_duplicate_keys(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["window"]
    )
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(
        bind(F.sort_array(repeated["start"]), count_covered_words)
    )


def _is_too_repetitive(n_repeat_words: Column, words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEAT_PERCENT * words


def _pattern_rate_check(pattern: str, per_word: float) -> Callable[[Column], Column]:
    def exceeds_rate(text: Column) -> Column:
        return bind(
            _count_matches(text, pattern),
            lambda count: (count > 0)
            & (count > per_word * _count_matches(text, _WORD_PATTERN)),
        )

    return exceeds_rate


def _line_fraction_check(pattern: str, share: float) -> Callable[[Column], Column]:
    def exceeds_fraction(lines: Column) -> Column:
        return _size(F.filter(lines, lambda line: line.rlike(pattern))) > F.greatest(
            share * _size(lines), F.lit(1)
        )

    return lambda text: bind(_non_blank_lines(text), exceeds_fraction)


def _with_substring_prefilter(
    substrings: Sequence[str], predicate: Callable[[Column], Column]
) -> Callable[[Column], Column]:
    """Evaluate `predicate` only on text containing one of `substrings`, which skips the regex for most documents."""
    return lambda text: reduce(or_, map(text.contains, substrings)) & predicate(text)


def _has_low_letter_ratio(text: Column) -> Column:
    """Check whether under 25% of the characters are letters. Scanning the first half nearly always rules this out."""

    def is_below_threshold(length: Column) -> Column:
        prefix_letters, total_letters = (
            _count_chars_in_class(part, _LETTER_PATTERN)
            for part in (F.left(text, F.shiftright(length, 1)), text)
        )
        return (4 * prefix_letters < length) & (4 * total_letters < length)

    return bind(F.length(text), is_below_threshold)


def _has_abnormal_mean_word_length(words: Column) -> Column:
    return bind(
        _total_chars(words),
        lambda n_chars: ~n_chars.between(2 * _size(words), 15 * _size(words)),
    )


# The two rules that determine `base_failed`.
BASE_RULES = (
    Rule(
        "too_few_words", lambda text: ~text.rlike(rf"\A\s*+(?:\S++\s*+){{{MIN_WORDS}}}")
    ),
    Rule(
        "repeated_windows",
        lambda text: bind(
            _split_words(text),
            lambda words: _is_too_repetitive(
                _count_repeated_ngram_words(words), _size(words)
            ),
        ),
    ),
)
# Loosely based on the filters of Rae et al. 2021 and Raffel et al. 2020, excluding the English-specific ones.
CONTENT_RULES = (
    Rule("symbols", _pattern_rate_check(_SYMBOL_PATTERN, per_word=0.1)),
    Rule(
        "broken_encoding",
        _with_substring_prefilter(["�"], _pattern_rate_check("�", per_word=0.05)),
    ),
    Rule(
        "duplicate_lines",
        lambda text: bind(
            _non_blank_lines(text),
            lambda lines: _count_duplicates(lines) > 0.4 * _size(lines),
        ),
    ),
    Rule("bullet_lines", _line_fraction_check(r"^\s*+[-*•]", share=0.9)),
    Rule(
        "cut_off_lines",
        _with_substring_prefilter(
            ["...", "…"], _line_fraction_check(r"(?:\.\.\.|…)\s*+$", share=0.3)
        ),
    ),
    Rule(
        "word_length",
        lambda text: bind(_split_words(text), _has_abnormal_mean_word_length),
    ),
    Rule("few_letters", _has_low_letter_ratio),
    Rule(
        "capitals",
        lambda text: _count_chars_in_class(text, r"\p{Lu}") > 0.4 * F.length(text),
    ),
    Rule("placeholder_text", lambda text: text.rlike("(?i)lorem ipsum")),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Order `rules` to minimise evaluation cost by profiling each on about `sample_rows` random documents."""
    if len(rules) < 2:
        return list(rules)
    sample = docs.select(_text(F.col("text")).alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), 0
    )

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
            "bigint"
        )

    def profile_rules(text: Column) -> Column:
        return F.array(
            *(
                F.struct(
                    nano_time().alias("began"),
                    rule.rejects(text).alias("rejected"),
                    nano_time().alias("ended"),
                )
                for rule in rules
            )
        )

    elapsed_ns = [
        F.sum(F.col("trials")[i]["ended"] - F.col("trials")[i]["began"])
        for i in range(len(rules))
    ]
    outcomes = (
        repartition_small_input(sample)
        .select(bind(F.col("text"), profile_rules).alias("trials"))
        .groupBy(F.col("trials.rejected").alias("verdicts"))
        .agg(F.count("*").alias("documents"), F.array(*elapsed_ns).alias("spent"))
        .collect()
    )
    costs = [
        1 + sum(outcome.spent[i] for outcome in outcomes) for i in range(len(rules))
    ]
    order = order_rules_by_efficiency(
        {tuple(outcome.verdicts): outcome.documents for outcome in outcomes}, costs
    )
    return [rules[i] for i in order]


def order_rules_by_efficiency(
    outcome_counts: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Order rules greedily by rejections per unit cost, counting only documents that no earlier rule rejects.

    `outcome_counts` maps each combination of rejection flags to its document count. Ties go to the cheaper rule.
    """

    def efficiency_key(i: int) -> tuple[float, float]:
        return (
            sum(n_docs for rejected, n_docs in outcome_counts.items() if rejected[i])
            / costs[i],
            -costs[i],
        )

    order: list[int] = []
    while len(order) < len(costs):
        order.append(
            max((i for i in range(len(costs)) if i not in order), key=efficiency_key)
        )
        outcome_counts = {
            rejected: n_docs
            for rejected, n_docs in outcome_counts.items()
            if not rejected[order[-1]]
        }
    return order


def first_rejection(text: Column, cascade: Sequence[Rule]) -> Column:
    """Return the name of the first rule to reject `text`, or null. Later rules are not evaluated."""
    null_string = F.lit(None).cast("string")
    return bind(
        _text(text),
        lambda value: F.coalesce(
            *(F.when(rule.rejects(value), rule.name) for rule in cascade), null_string
        ),
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + CONTENT_RULES
) -> DataFrame:
    """Return the rows of `docs` that pass every rule."""
    rows = repartition_small_input(docs.select(F.struct("*").alias("row")))
    evaluated = select_without_inlining(
        rows,
        ["row"],
        rejection=first_rejection(F.col("row.text"), plan_cascade(docs, rules)),
    )
    return evaluated.where(F.col("rejection").isNull()).select("row.*")


def quality_report(docs: DataFrame, rules: Sequence[Rule] = CONTENT_RULES) -> DataFrame:
    """Return doc_id, base metrics, `base_failed` and `kept` (passes both the base rules and `rules`) per row.

    The metrics count words (`n_words`), code points in words (`word_chars`), markup symbols (`n_symbols`), non-blank
    lines that duplicate an earlier line (`n_dup_lines`) and words in repeated 5-grams (`n_repeat_words`).
    """
    text = F.col("text")

    def compute_metrics(words: Column) -> Column:
        return F.array(
            F.struct(
                _size(words).alias("n_words"),
                _total_chars(words).alias("word_chars"),
                _count_matches(text, _SYMBOL_PATTERN).alias("n_symbols"),
                bind(_non_blank_lines(text), _count_duplicates).alias("n_dup_lines"),
                _count_repeated_ngram_words(words).alias("n_repeat_words"),
            )
        )

    doc_metrics = (
        select_text_columns(docs)
        .withColumn("text", _text(text))
        .select("*", F.inline(bind(_split_words(text), compute_metrics)))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | _is_too_repetitive(
        F.col("n_repeat_words"), F.col("n_words")
    )
    passes_all_rules = (
        ~base_failed & first_rejection(text, plan_cascade(docs, rules)).isNull()
    )
    return doc_metrics.withColumns(
        {"base_failed": base_failed, "kept": passes_all_rules}
    ).drop("text")


def _text(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))
