import random
import re
from collections import Counter

from pyspark.sql import functions as F

from custory.llm import queries, statements
from custory.llm.quality_rules import (
    BASE_RULES,
    CONTENT_RULES,
    Rule,
    order_rules_by_efficiency,
    first_rejection,
    filter_by_quality,
    plan_cascade,
    quality_report,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_matches_sql,
    assert_no_python_udfs,
    documents,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

LINES = generate_text(1, 120).split("\n")
# Synthetic low-quality texts, each keyed by the only rule that rejects it.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_windows": " ".join([*LINES[:4], LINES[0]]),
    "symbols": generate_text(1, 40).replace(" ", "## "),
    "broken_encoding": generate_text(1, 40).replace("a", "�"),
    "duplicate_lines": "\n".join(f"{line}\nShare\nShare" for line in LINES),
    "bullet_lines": "\n".join(f"• {line}" for line in LINES),
    "cut_off_lines": "\n".join(f"{line}.." for line in LINES),
    "word_length": " ".join(word * 5 for word in generate_text(1, 20).split()),
    "few_letters": " ".join(map(str, range(1_000, 1_030))),
    "capitals": generate_text(1, 40).upper(),
    "placeholder_text": generate_text(1, 40) + " Lorem Ipsum",
}


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_metrics_match_brute_force_and_filter_agrees_with_report(spark):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(["a ", "b ", "a\n", "#\t", "\n"], k=i * 3)))
        for i in range(40)
    ]
    at_limit = "p q r s t " + generate_text(3, 40) + " p q r s t"
    rows += [
        *EDGE_CASE_DOCS,
        (50, at_limit),
        (51, at_limit.replace("\n", "", 1)),
        (52, generate_text(2, 10)),
    ]
    rows += enumerate(LOW_QUALITY_TEXTS.values(), 100)
    docs = with_conflicting_columns(documents(spark, rows))

    report = quality_report(docs)
    filtered_docs = filter_by_quality(docs)
    report_rows = report.collect()
    assert sort_rows(row[:-1] for row in report_rows) == sort_rows(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )
    expected_ids = Counter([None, None, 906, 906, 907, 907, 2**62, 50, 52])
    assert Counter(row.doc_id for row in report_rows if row.kept) == expected_ids
    assert Counter(row.doc_id for row in filtered_docs.collect()) == expected_ids
    assert filtered_docs.dtypes == docs.dtypes
    assert_no_python_udfs(report)
    assert_no_python_udfs(filtered_docs)


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many n-grams, about nine pairs collide on the 33 hash bits that are compared first.
    text = " ".join(map(str, [*range(400_000), *range(7)]))
    report = quality_report(documents(spark, [(1, text)]), rules=[])
    assert report.select("n_words", "n_repeat_words").collect() == [(400_007, 14)]


def test_each_rule_rejects_its_sample_regardless_of_rule_order(spark):
    rules = BASE_RULES + CONTENT_RULES
    rejection_cols = [
        first_rejection(F.col("text"), cascade) for cascade in (rules, rules[::-1])
    ]
    actual = (
        documents(spark, enumerate(LOW_QUALITY_TEXTS.values()))
        .select(rejection_cols)
        .collect()
    )
    assert [tuple(row) for row in actual] == [(rule.name, rule.name) for rule in rules]


def test_letters_are_counted_regardless_of_position(spark):
    rows = enumerate(["éé111111", "111111éé", "é1111111", "1111111é", ""])
    rejection = first_rejection(
        F.col("text"), [rule for rule in CONTENT_RULES if rule.name == "few_letters"]
    )
    assert sort_rows(
        documents(spark, rows).where(rejection.isNotNull()).select("doc_id").collect()
    ) == [(2,), (3,)]


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = [
        Rule("all", lambda text: F.length(text) >= 0),
        Rule("bomb", lambda text: F.raise_error(text).isNull()),
    ]
    assert (
        documents(spark, [(1, "a")])
        .select(first_rejection(F.col("text"), cascade))
        .first()[0]
        == "all"
    )


def test_rule_ordering_ignores_rows_rejected_by_earlier_rules():
    outcomes = {
        (True, True, False): 50,
        (False, True, False): 1,
        (False, False, True): 10,
        (False, False, False): 39,
    }
    assert order_rules_by_efficiency(outcomes, costs=[1, 2, 2]) == [0, 2, 1]
    assert order_rules_by_efficiency(outcomes, costs=[100, 2, 2]) == [1, 2, 0]
    assert order_rules_by_efficiency({}, costs=[3, 1, 2]) == [1, 2, 0]


def test_plan_cascade_orders_rules_by_cost_and_selectivity(spark):
    slow_rule = Rule("slow", lambda text: F.sha2(F.repeat(text, 3_000), 512) < "8")
    noop_rule = Rule("idle", lambda text: text == "")
    fast_rule = Rule("quick", lambda text: text < "F")
    docs = documents(spark, [(i, generate_text(i, 50)) for i in range(200)])
    assert plan_cascade(docs, [noop_rule, slow_rule, fast_rule], sample_rows=100) == [
        fast_rule,
        slow_rule,
        noop_rule,
    ]


def test_query_matches_reference_sql_and_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    report = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(report, statements.BASE_MEASURES_SQL, data_dir)
    labeled = report.where("n_words >= 10").join(
        queries.table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        labeled.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.97
    )
