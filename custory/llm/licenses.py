"""Licence detection by sentence matching (German, Manabe and Inoue 2010), using built-in SQL functions.

Each text is split into sentences. Those containing a legal term are normalised and mapped to the IDs of known licence
sentences. The ID sequence is then matched against ordered rules, so a licence is detected by its sequence of clauses,
regardless of line wrapping or comment markers, and not by a mere mention of its name.
"""

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.llm.columns import bind, select_text_columns
from custory.llm.license_rules import (
    NORMALIZATION_RULES,
    GRANT_PHRASES,
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    USAGE_CATEGORIES,
    LicenseRule,
)

UNKNOWN = "unknown"

_RULE_FIELDS = "restrictiveness int, precedence int, license string, usage string, sequence string, fallback boolean"
_COMMENT_PREFIX_PATTERN = r"[ \t\r#*/;%!<>-]*+"
_SENTENCE_END_PATTERN = "|".join(
    [
        r"[.!?](?<!\b(?:v|ver|inc|ltd|co|e\.g|i\.e)\.)[\"')]?(?=\s|$)",
        r":(?<!identifier:|licen[sc]e:|under:)(?=\s)",
        rf"\n{_COMMENT_PREFIX_PATTERN}(?=\n|spdx-|licen[sc]e:|licen[sc]ed under|released under|©|copyright (?:\(c\)|©|\d))",
    ]
)


def scan_licenses(
    docs: DataFrame,
    patterns: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect the licences in each document.

    Returns doc_id, the most restrictive `license` and its `usage`, all `licenses` in rule order, and `sentence_ids`.
    Ties in restrictiveness are broken by rule order. If no licence matches, as for a null or empty text, `licenses` is
    empty and `license` and `usage` are null.

    An unrecognised legal sentence is labelled ``unknown`` and breaks a rule's sequence. Each row is scanned in full and
    independently, so duplicate rows are preserved and an empty input gives an empty result.
    """

    def classify(sentence_ids: Column) -> Column:
        def build_result(matched_rules: Column) -> Column:
            most_restrictive = F.get(F.sort_array(matched_rules, asc=False), 0)
            return F.struct(
                most_restrictive["license"].alias("license"),
                most_restrictive["usage"].alias("usage"),
                F.array_distinct(matched_rules["license"]).alias("licenses"),
                sentence_ids.alias("sentence_ids"),
            )

        return bind(_matching_rules(sentence_ids, rules), build_result)

    lowercase_text = F.lower(F.coalesce("text", F.lit("")))
    sentence_ids = bind(
        lowercase_text, lambda text: _extract_sentence_ids(text, patterns)
    )
    return select_text_columns(docs).select(
        "doc_id", F.inline(F.array(bind(sentence_ids, classify)))
    )


def _has_legal_keywords(text: Column) -> Column:
    """Prefilter with a substring search so that most texts skip sentence splitting."""
    grant_keywords = (phrase.split()[0] for phrase in GRANT_PHRASES)
    return reduce(
        or_, (text.contains(word) for word in (*LEGAL_STEMS, *grant_keywords))
    )


def _normalize_sentence(sentence: Column) -> Column:
    cleaned = F.regexp_replace(
        F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " "), r"[^\p{L}\d.©]+", " "
    )
    return reduce(
        lambda text, rule: F.regexp_replace(text, *rule),
        NORMALIZATION_RULES,
        F.trim(cleaned),
    )


def _extract_sentence_ids(text: Column, patterns: Sequence[tuple[str, str]]) -> Column:
    def match_patterns(sentence: Column) -> Column:
        matches = (
            F.when(sentence.rlike(f"(?:^| )(?:{pattern})(?: |$)"), name)
            for name, pattern in patterns
        )
        return F.coalesce(*matches, F.lit(None).cast("string"))

    def get_sentence_id(sentence: Column) -> Column:
        return F.coalesce(
            bind(_normalize_sentence(sentence), match_patterns),
            F.when(sentence.rlike(legal_regex), UNKNOWN),
        )

    legal_regex = rf"(?<!\p{{L}})(?:[al]|un|sub)?(?:{'|'.join(LEGAL_STEMS)})"
    grant_regex = "|".join(GRANT_PHRASES).replace(" ", r"[^\p{L}\d]+")
    legal_sentences = F.filter(
        F.split(text, _SENTENCE_END_PATTERN),
        lambda s: s.rlike(f"{legal_regex}|{grant_regex}"),
    )
    sentence_ids = F.array_compact(F.transform(legal_sentences, get_sentence_id))
    return F.when(_has_legal_keywords(text), sentence_ids).otherwise(F.array())


def _matching_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules as structs that sort by restrictiveness."""
    rule_records = [
        {
            "restrictiveness": USAGE_CATEGORIES.index(rule.usage),
            "precedence": -position,
            "sequence": "".join(f"<{name}>" for name in rule.sentences),
            **rule._asdict(),
        }
        for position, rule in enumerate(rules)
    ]
    all_rules = F.from_json(
        F.lit(json.dumps(rule_records)), f"array<struct<{_RULE_FIELDS}>>"
    )
    no_rules = F.slice(all_rules, 1, 0)

    def make_state(unconsumed: Column, matched_rules: Column) -> Column:
        return F.struct(unconsumed.alias("unused"), matched_rules.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        is_match = acc["unused"].contains(rule["sequence"]) & ~(
            rule["fallback"] & (F.size(acc["found"]) > 0)
        )
        updated = make_state(
            F.replace(acc["unused"], rule["sequence"], F.lit("<>")),
            F.array_append(acc["found"], rule),
        )
        return F.when(is_match, updated).otherwise(acc)

    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    return F.aggregate(
        F.when(F.size(sentence_ids) > 0, all_rules).otherwise(no_rules),
        make_state(sequence, no_rules),
        apply_rule,
    )["found"]
