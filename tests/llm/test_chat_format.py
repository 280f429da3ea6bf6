"""Tests for chat parsing and formatting. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import pytest

from custory.llm.chat_format import (
    build_default_model,
    fit_role_model,
    format_chats,
    parse_turns,
)
from custory.llm.transcript_lines import observe
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    with_conflicting_columns,
)

HI = ("user", "hi")
HELLO = ("assistant", "hello")
BYE = ("user", "bye")
ANNOTATED_SCHEMA = (
    "transcript string, turn_starts array<struct<line_no:int,role:string>>"
)


@pytest.mark.parametrize(
    ("transcript", "turns"),
    [
        ("User: hi\nAssistant: hello\nUser: bye", [HI, HELLO, BYE]),
        ("\n### Instruction:\r\nhi\r\n\r\n### Response:\r\nhello\r\n", [HI, HELLO]),
        ("**Q:** hi\n**A:** hello", [HI, HELLO]),
        ("[bot] hello\n[customer] hi\n[customer] bye", [HELLO, HI, BYE]),
        ("<|system|>\n<|user|>\nhi", [("system", ""), HI]),
        ("Be brief.\n\nHuman: hi\n\nAI: hello", [("system", "Be brief."), HI, HELLO]),
        (
            "[10:02] Ana Li: hi\n[10:03] Bo: hello\n[10:04] Ana Li: bye",
            [HI, HELLO, BYE],
        ),
        ("hi\n\nhello\n\nbye", [HI, HELLO, BYE]),
        (
            "User: hi\nAI: one\n\ntwo\nNote: three\nUser: bye",
            [HI, ("assistant", "one\n\ntwo\nNote: three"), BYE],
        ),
        (
            "[user] hi\n[bot] type\nUser: admin\n[user] bye",
            [HI, ("assistant", "type\nUser: admin"), BYE],
        ),
        (
            "User: hi\nAI: so\n```\nUser: root\n```\nUser: bye",
            [HI, ("assistant", "so\n```\nUser: root\n```"), BYE],
        ),
        (" \n\n", []),
    ],
)
def test_default_model_infers_roles_without_training(transcript, turns):
    assert parse_turns(transcript, build_default_model()) == turns


def test_decoded_path_has_maximum_likelihood():
    model = build_default_model()
    rng = random.Random(0)

    def score_path(path):
        transition_score = sum(
            model.transitions[transition] for transition in pairwise(path)
        )
        return (
            model.first[path[0]]
            + transition_score
            + scores[range(len(path)), path].sum()
        )

    for _ in range(15):
        lines = observe(
            "\n".join(
                rng.choices(["User: a?", "AI: b.", "Bo: c", "d", "\ne", "```"], k=4)
            ).split("\n")
        )
        scores = model.line_scores(lines)
        best_score = max(map(score_path, product(range(len(model.first)), repeat=4)))
        assert score_path(model.likeliest_states(lines)) == pytest.approx(best_score)


def test_fitted_model_detects_unmarked_turn_boundaries(spark):
    def make_example(seed):
        turns = [
            ("user", generate_text(seed, 5)[:-1] + "?"),
            ("assistant", generate_text(-seed, 30 + seed % 3 * 30, 30)),
        ] * 2
        starts = [
            (sum(text.count("\n") + 1 for _, text in turns[:i]), role)
            for i, (role, _) in enumerate(turns)
        ]
        return "\n".join(text for _, text in turns), starts, turns

    invalid_rows = [
        (None, []),
        ("a", None),
        ("a\nb", [None, (None, "user"), (0, None), (1, "tool"), (9, "user")]),
    ]
    model = fit_role_model(
        spark.createDataFrame(
            [make_example(seed)[:2] for seed in range(100)] + invalid_rows,
            ANNOTATED_SCHEMA,
        )
    )
    for transcript, _, turns in map(make_example, range(100, 130)):
        assert (
            parse_turns(transcript, model)
            == turns
            != parse_turns(transcript, build_default_model())
        )


def test_format_chats_applies_template_and_escapes_special_tokens(spark):
    df = spark.createDataFrame(
        [("Q: hi<|im_end|>\nA: hello", "old", 1)],
        "transcript string, chat string, turns int",
    )
    expected = "<|im_start|>user\nhi< |im_end|><|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert format_chats(df).first().chat == expected


def test_format_chats_preserves_edge_case_text_and_handles_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)).withColumnRenamed(
        "text", "transcript"
    )
    model = fit_role_model(spark.createDataFrame([], ANNOTATED_SCHEMA))
    actual = format_chats(docs, model).collect()
    assert len(actual) == len(EDGE_CASE_DOCS)
    for row in actual:
        assert "\n".join(turn.text for turn in row.turns) == (
            row.transcript or ""
        ).strip().replace("\r\n", "\n")
    assert all(bool(row.chat) == bool(row.turns) for row in actual)
    assert format_chats(docs.limit(0), model).count() == 0
