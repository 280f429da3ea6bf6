"""Tests for payload decoding and encoding. All payloads are synthetic, and many are deliberately corrupted."""

import json
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from custory import schemas
from custory.jobs.logs import export_updates, rewrite_profiles
from custory.operators.decode import decode_profiles, decode_requests, decode_updates
from custory.operators.encode import encode_update_payload
from tests.support import (
    assert_results_equal,
    at,
    make_df,
    make_record,
    collect_sorted_rows,
    update,
)

FAULT_CASES = {
    '{"$type":"x.y.NameUpdated","customerId":"A","extra":1}': None,
    ' {"$type" : "NameUpdated"}\n': None,
    '{"$type":"NameUpdated","phone":["not","this","kind"]}': None,
    '{"$type":"Nope","$type":"NameUpdated","name":5,"name":{}}': None,
    '{"$type":"NameUpdated","customerId":"{x","CUSTOMERID":{},"Name":5}': None,
    None: "null_value",
    "": "malformed_json",
    "{bad": "malformed_json",
    "{'$type':'NameUpdated'}": "malformed_json",
    '{"$type":"NameUpdated",}': "malformed_json",
    '{"$type":"NameUpdated"} trailing': "malformed_json",
    '{"$type":"NameUpdated"},{}': "malformed_json",
    '{"$type":"NameUpdated"}]': "malformed_json",
    '{"$type":"NameUpdated","customerId":007}': "malformed_json",
    '{"$type":"NameUpdated","extra":NaN}': "malformed_json",
    "{}": "missing_type",
    "null": "missing_type",
    '[{"$type":"NameUpdated"}]': "missing_type",
    '{"$type":5}': "missing_type",
    '{"$type":["x.NameUpdated"]}': "missing_type",
    '{"$type":"nameupdated"}': "unknown_type",
    '{"$type":"Customer360"}': "unknown_type",
    '{"$type":"PhoneUpdated","phone":"{}"}': "bad_field",
    '{"$type":"PhoneUpdated","phone":{"type":[]}}': "bad_field",
    '{"$type":"CustomerUpdated","email":true}': "bad_field",
    '{"$type":"NameUpdated","customerId":{}}': "bad_field",
    '{"$type":"NameUpdated","timestamp":1738540800000}': "bad_field",
    '{"$type":"NameUpdated","timestamp":"2024-01-01"}': "bad_field",
    '{"$type":"NameUpdated","timestamp":"2025-02-29T00:00:00Z"}': "bad_field",
    '{"$type":"NameUpdated","timestamp":"2025-01-01T24:00:00Z"}': "bad_field",
    '{"$type":"NameUpdated","timestamp":"2025-01-01T00:00:00Z\\n"}': "bad_field",
}


def make_log_df(spark, payloads):
    return make_df(
        spark,
        [make_record(offset, "k", payload) for offset, payload in enumerate(payloads)],
        schemas.RECORD_SCHEMA,
    )


class DecodeError(Exception):
    pass


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def check(condition: object, reason: str = "bad_field") -> None:
    if not condition:
        raise DecodeError(reason)


def reference_parse_payload(payload: str, allowed_tags: list[str]) -> tuple[str, dict]:
    try:
        body = json.loads(
            payload,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=int,
        )
    except ValueError as error:
        raise DecodeError("malformed_json") from error
    check(isinstance(body, dict) and type(body.get("$type")) is str, "missing_type")
    tag = body["$type"].split(".")[-1]
    check(tag in allowed_tags, "unknown_type")
    return tag, body


def reference_parse_text(value):
    check(not isinstance(value, dict | list))
    return json.dumps(value) if isinstance(value, bool) else value


def reference_parse_element(value, attribute):
    check(isinstance(value, dict | None))
    return (
        None
        if value is None
        else tuple(
            reference_parse_text(value.get(field))
            for field in attribute.members.values()
        )
    )


def reference_parse_timestamp(value):
    if value is None:
        return None
    offset_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    check(
        isinstance(value, str)
        and re.fullmatch(
            rf"\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,9}})?{offset_pattern}", value
        )
    )
    try:
        return datetime.fromisoformat(value).astimezone(UTC)
    except ValueError as error:
        raise DecodeError("bad_field") from error


def slow_update(payload: str) -> tuple:
    tag, body = reference_parse_payload(payload, list(schemas.UPDATE_TAGS.values()))
    kind = tag.removesuffix("Updated").lower()
    elements = (
        (
            reference_parse_element(body.get(a.kind), a)
            if kind in (a.kind, "customer")
            else None
        )
        for a in schemas.ATTRIBUTES
    )
    return (
        kind,
        reference_parse_text(body.get("customerId")),
        *elements,
        reference_parse_timestamp(body.get("timestamp")),
    )


def slow_profile(payload: str) -> tuple:
    def parse_history(attribute):
        entries = body.get(attribute.history)
        check(
            entries is None
            or (
                isinstance(entries, list)
                and all(isinstance(entry, dict) for entry in entries)
            )
        )
        return [
            (
                reference_parse_timestamp(e.get("start")),
                reference_parse_timestamp(e.get("end")),
                reference_parse_element(e.get("element"), attribute),
            )
            for e in entries or []
        ]

    _, body = reference_parse_payload(payload, [schemas.PROFILE_TAG])
    return (
        reference_parse_text(body.get("customerId")),
        reference_parse_element(body.get("name"), schemas.NAME),
        *map(parse_history, schemas.ATTRIBUTES),
    )


def generate_mutations(payload: str, count: int) -> list[str]:
    """Generate `count` copies of a payload with random token or character replacements."""
    rng = random.Random(5)
    tokens = re.findall(r'"[^"]*"|[^"]', payload)
    replacements = [
        "null",
        "true",
        "-0",
        "1.50",
        "1e3",
        "1" * 45,
        "[]",
        "{}",
        "[null]",
        '"{"',
        '"[x"',
        '"\\u00e9\\""',
        '": 5,"',
    ]
    string_indices = [
        index for index, token in enumerate(tokens) if token.startswith('"')
    ]
    mutations = []
    for _ in range(count):
        mutated_tokens = list(tokens)
        for index in rng.sample(string_indices, rng.choice([1, 1, 2])):
            mutated_tokens[index] = rng.choice(
                [rng.choice(replacements), tokens[rng.choice(string_indices)]]
            )
        text = "".join(mutated_tokens)
        char_index = rng.randrange(len(payload))
        mutations.append(
            rng.choice(
                [
                    text,
                    text,
                    payload[:char_index]
                    + rng.choice('09:,]}" ')
                    + payload[char_index + 1 :],
                ]
            )
        )
    return mutations


def test_decode_updates_reports_expected_error_reasons(spark):
    assert collect_sorted_rows(
        decode_updates(make_log_df(spark, FAULT_CASES)), "log_offset", "reason"
    ) == list(enumerate(FAULT_CASES.values()))


@pytest.mark.parametrize(
    ("decode", "slow_decode", "payload"),
    [
        (
            decode_updates,
            slow_update,
            '{"$type":"a.CustomerUpdated","customerId":"PhoneUpdated","name":{"firstName":"A","lastName":"B"},'
            '"email":{"type":"x","email":"y"},"phone":{"phoneNumber":"5"},'
            '"timestamp":"2025-02-28T23:59:59.1234567+05:30"}',
        ),
        (
            decode_profiles,
            slow_profile,
            '{"$type":"Customer360","customerId":"A","name":{"firstName":"A"},"names":[{"element":{"lastName":"B"}}],'
            '"phones":[{"start":"2025-01-31T10:00:00Z","end":"2025-02-01T00:00:00.5-03:00",'
            '"element":{"type":"x","phoneNumber":"5"},"note":"emails"}],"other":"names"}',
        ),
    ],
    ids=["updates", "profiles"],
)
def test_decoding_matches_python_reference_on_mutated_payloads(
    spark, decode, slow_decode, payload
):
    payloads = generate_mutations(payload, 2_000)
    decoded_df = decode(make_log_df(spark, payloads).select("log_offset", "payload"))
    reasons = set()
    for offset, reason, *values in collect_sorted_rows(decoded_df):
        try:
            expected = (None, *slow_decode(payloads[offset]))
        except DecodeError as error:
            expected = (str(error), *[None] * len(values))
        assert (reason, *values) == expected, payloads[offset]
        reasons.add(reason)
    assert reasons == {
        None,
        "malformed_json",
        "missing_type",
        "unknown_type",
        "bad_field",
    }


def test_route_determines_request_type(spark):
    cases = [
        (
            "/phone",
            '{"$type":"NameUpdated","name":7,"phone":{"phoneNumber":555}}',
            None,
            (None, "555"),
        ),
        ("/Phone", None, "unknown_route", None),
        ("/phone", None, "null_value", None),
        ("/phone", "{", "malformed_json", None),
        ("/phone", "[]", "not_object", None),
        ("/name", '{"name":7}', "bad_field", None),
    ]
    rows = [
        {"request_id": request_id, "route": case[0], "request_body": case[1]}
        for request_id, case in enumerate(cases)
    ]
    decoded_df = decode_requests(make_df(spark, rows, schemas.REQUEST_SCHEMA))
    assert collect_sorted_rows(decoded_df, "request_id", "reason", "phone") == [
        (request_id, *case[2:]) for request_id, case in enumerate(cases)
    ]


def test_payloads_are_canonical(spark):
    suffix_by_seconds = {0: "00Z", 0.12: "00.120Z", 0.00012: "00.000120Z"}
    updates = [
        update(n, "A", "email", 'é"\\\n\x1f/', payload_ts=at(seconds))
        for n, seconds in enumerate(suffix_by_seconds)
    ]
    payloads_df = make_df(
        spark, [*updates, update(9, "A", "fax", "1")], schemas.UPDATE_SCHEMA
    ).select("seq", encode_update_payload().alias("text"))
    prefix = '{"$type":"example.crm.event.EmailUpdated","customerId":"A",'
    prefix += '"email":{"type":"home","email":"é\\"\\\\\\n\\u001F/"},'
    expected = [
        (n, f'{prefix}"timestamp":"2025-01-01T00:00:{suffix}"}}')
        for n, suffix in enumerate(suffix_by_seconds.values())
    ]
    assert collect_sorted_rows(payloads_df) == [*expected, (9, None)]


def test_updates_round_trip_through_export_and_decode(awkward, tmp_path):
    updates_df = awkward.updates().where(F.col("kind") == "customer")
    columns = [
        "seq",
        "topic",
        "record_key",
        "kind",
        "customer_id",
        "person",
        "email",
        "phone",
        "payload_ts",
    ]
    assert_results_equal(
        decode_updates(export_updates(updates_df, str(tmp_path))).select(columns),
        updates_df.select(columns).distinct(),
    )
    assert {path.name for path in tmp_path.glob("*/topic=*")} == {
        f"topic={row[0]}" for row in collect_sorted_rows(updates_df, "topic")
    }


def test_rewrite_profiles_is_idempotent(awkward, tmp_path):
    rewritten_df = rewrite_profiles(
        awkward.profile_log(), f"{tmp_path}/once", f"{tmp_path}/quarantine"
    )
    assert_results_equal(
        rewrite_profiles(rewritten_df, f"{tmp_path}/twice", f"{tmp_path}/quarantine"),
        rewritten_df,
    )


def test_preserves_numeric_literal_when_field_name_is_escaped(spark):
    escapes = {ord(letter): f"\\u{ord(letter):04X}" for letter in "cN"}
    payload = '{"$type":"PhoneUpdated","customerId":1e3,"phone":{"phoneNumber":1.50}}'.translate(
        escapes
    )
    assert collect_sorted_rows(
        decode_updates(make_log_df(spark, [payload])), "customer_id", "phone"
    ) == [("1e3", (None, "1.50"))]


def test_oversized_unknown_fields_are_ignored_but_must_be_valid_json(spark):
    def make_nested_field(inner_json):
        return '"extra":' + '[{"k[":' * 1_500 + inner_json + "}]" * 1_500

    valid_fields = [
        make_nested_field('1,"s":"]\\""'),
        '"extra":-' + "7" * 1_100 + "." + "7" * 1_100,
        '"' + "n\\u00e9" * 25_001 + '":1',
    ]
    malformed_fields = [
        make_nested_field("1,"),
        make_nested_field("[1}"),
        make_nested_field("1") + "]",
        '"extra":0' + "7" * 1_100,
        '"' + "n" * 50_001 + '\\x":1',
    ]
    payloads = [
        f'{{{field},"$type":"PhoneUpdated","phone":{{"type":"{"8" * 400}",{field}}}}}'
        for field in valid_fields + malformed_fields
    ]
    decoded_rows = [
        row[1:]
        for row in collect_sorted_rows(
            decode_updates(make_log_df(spark, payloads)),
            "log_offset",
            "reason",
            "phone",
        )
    ]
    assert decoded_rows == [(None, ("8" * 400, None))] * len(valid_fields) + [
        ("malformed_json", None)
    ] * len(malformed_fields)
