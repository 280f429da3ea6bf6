"""Decode tagged JSON into typed rows, assigning a reject reason to each record that fails to decode.

The reason is the first of these that applies:

- ``null_value``: the payload is null.
- ``malformed_json``: the payload is not exactly one strict JSON value.
- ``missing_type``: the payload is not an object whose ``$type`` is a string.
- ``unknown_type``: the type tag is not valid for this log.
- ``bad_field``: a known field has the wrong JSON type or an invalid timestamp.

Unknown fields and elements of other kinds are ignored regardless of their structure.

A payload is parsed in a single pass, with all leaf values as strings. This masks two errors: an object or array with
the wrong structure becomes null, and a nested value becomes its JSON string. Only values that could be either case
are validated again.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import parse_instant
from custory.functions.json_values import JsonValue, quote_numbers, with_parsed_json
from custory.functions.picks import lookup_value
from custory.plans.staging import select_without_inlining, spread
from custory.schemas import (
    ATTRIBUTES,
    COMBINED_KIND,
    NAME,
    PROFILE_TAG,
    ROUTES,
    UPDATE_TAGS,
    Attribute,
)

REJECT_REASONS = (
    "null_value",
    "malformed_json",
    "missing_type",
    "unknown_type",
    "bad_field",
)

_STRING_FIELDS = sorted(
    {
        "customerId",
        *(field for attribute in ATTRIBUTES for field in attribute.members.values()),
    }
)
_UPDATE_FIELDS = ["timestamp string", *(f"{a.kind} {a.wire_type}" for a in ATTRIBUTES)]
_PROFILE_FIELDS = [
    f"{NAME.kind} {NAME.wire_type}",
    *(
        f"{a.history} array<struct<start:string,end:string,element:{a.wire_type}>>"
        for a in ATTRIBUTES
    ),
]


def decode_updates(records: DataFrame) -> DataFrame:
    """Replace `payload` with reason, kind, customer_id, person, email, phone and payload_ts.

    The kind is derived from the type tag, never the topic. A rejected record has a `reason` and nulls in the other
    new columns.
    """
    parsed, body = _parse_json(records, "payload", _UPDATE_FIELDS)
    kind = lookup_value(F.col("_tag"), {tag: kind for kind, tag in UPDATE_TAGS.items()})
    reason = _reject_reason(
        body, is_known=F.col("_kind").isNotNull(), is_sound=_is_valid_update(body)
    )
    return _finalize_updates(parsed, _columns_except(records, "payload"), kind, reason)


def decode_requests(requests: DataFrame) -> DataFrame:
    """Decode request bodies by route, ignoring their ``$type``. Adds the same columns as `decode_updates`.

    The reject reasons are ``unknown_route``, ``null_value``, ``malformed_json``, ``not_object`` and ``bad_field``.
    """
    parsed, body = _parse_json(requests, "request_body", _UPDATE_FIELDS)
    kind = lookup_value(F.col("route"), {route: kind for kind, route in ROUTES.items()})
    reason = (
        F.when(F.col("_kind").isNull(), "unknown_route")
        .when(F.col("request_body").isNull(), "null_value")
        .when(body.root.isNull(), "malformed_json")
        .when(~body.is_object(), "not_object")
        .when(~_is_valid_update(body), "bad_field")
    )
    return _finalize_updates(
        parsed, _columns_except(requests, "request_body"), kind, reason
    )


def decode_profiles(records: DataFrame) -> DataFrame:
    """Replace `payload` with reason, customer_id, current_name and the arrays names, emails and phones.

    Entries keep the document's order and are not repaired. A null or missing array is decoded as empty.
    """
    parsed, body = _parse_json(records, "payload", _PROFILE_FIELDS)
    with_histories = parsed.withColumns(
        {attribute.history: _entries(attribute) for attribute in ATTRIBUTES}
    )
    is_valid = reduce(
        and_,
        (_is_valid_history(body, attribute) for attribute in ATTRIBUTES),
        _has_valid_id(body) & _has_valid_element(body, NAME),
    )
    columns = {
        "customer_id": _get_field("customerId"),
        "current_name": _get_element(NAME),
        **{
            attribute.history: F.coalesce(attribute.history, F.array())
            for attribute in ATTRIBUTES
        },
    }
    reason = _reject_reason(
        body, is_known=F.col("_tag").eqNullSafe(PROFILE_TAG), is_sound=is_valid
    )
    return _finalize_decoded(
        with_histories, _columns_except(records, "payload"), reason, columns
    )


def strip_tag_prefix(tag: Column) -> Column:
    """Return the part of a ``$type`` tag after its last dot."""
    return F.substring_index(tag, ".", -1)


def _parse_json(
    df: DataFrame, column: str, fields: list[str]
) -> tuple[DataFrame, JsonValue]:
    parsed, body = with_parsed_json(
        spread(df), quote_numbers(F.col(column), _STRING_FIELDS)
    )
    schema = ", ".join(["`$type` string", "customerId string", *fields])
    return (
        parsed.withColumn("_members", body.read(schema)).withColumn(
            "_tag", strip_tag_prefix(_get_field("$type"))
        ),
        body,
    )


def _get_field(name: str) -> Column:
    return F.col("_members")[name]


def _get_element(attribute: Attribute) -> Column:
    return _get_field(attribute.kind).cast(attribute.element_type)


def _entries(attribute: Attribute) -> Column:
    def parse_entry(raw_entry: Column) -> Column:
        return F.struct(
            parse_instant(raw_entry["start"]),
            parse_instant(raw_entry["end"]),
            raw_entry["element"],
        )

    return F.transform(_get_field(attribute.history), parse_entry).cast(
        attribute.history_type
    )


def _columns_except(df: DataFrame, column: str) -> list[str]:
    return [name for name in df.columns if name != column]


def _finalize_updates(
    parsed: DataFrame, passthrough_columns: list[str], kind: Column, reason: Column
) -> DataFrame:
    typed = parsed.withColumns(
        {"_kind": kind, "_sent_at": parse_instant(_get_field("timestamp"))}
    )
    columns = {
        "kind": F.col("_kind"),
        "customer_id": _get_field("customerId"),
        **{
            attribute.column: F.when(
                _kind_includes_attribute(attribute), _get_element(attribute)
            )
            for attribute in ATTRIBUTES
        },
        "payload_ts": F.col("_sent_at"),
    }
    return _finalize_decoded(typed, passthrough_columns, reason, columns)


def _finalize_decoded(
    parsed: DataFrame,
    passthrough_columns: list[str],
    reason: Column,
    columns: dict[str, Column],
) -> DataFrame:
    decoded = select_without_inlining(
        parsed, passthrough_columns, reason=reason, **columns
    )
    return decoded.withColumns(
        {name: F.when(F.col("reason").isNull(), F.col(name)) for name in columns}
    )


def _reject_reason(body: JsonValue, is_known: Column, is_sound: Column) -> Column:
    return (
        F.when(is_known, F.when(~is_sound, "bad_field"))
        .when(F.col("payload").isNull(), "null_value")
        .when(body.root.isNull(), "malformed_json")
        .when(body["$type"].json_type() != "string", "missing_type")
        .otherwise("unknown_type")
    )


def _kind_includes_attribute(attribute: Attribute) -> Column:
    return F.col("_kind").isin(attribute.kind, COMBINED_KIND)


def _is_valid_update(body: JsonValue) -> Column:
    has_valid_timestamp = _get_field("timestamp").isNull() == F.col("_sent_at").isNull()
    element_checks = (
        ~_kind_includes_attribute(attribute) | _has_valid_element(body, attribute)
        for attribute in ATTRIBUTES
    )
    return reduce(and_, element_checks, _has_valid_id(body) & has_valid_timestamp)


def _has_valid_id(body: JsonValue) -> Column:
    return F.when(
        _looks_nested(_get_field("customerId")), body["customerId"].is_scalar()
    ).otherwise(True)


def _has_valid_element(body: JsonValue, attribute: Attribute) -> Column:
    needs_validation = _needs_element_validation(_get_field(attribute.kind), attribute)
    return F.when(
        needs_validation, _is_valid_element(body[attribute.kind], attribute)
    ).otherwise(True)


def _is_valid_history(body: JsonValue, attribute: Attribute) -> Column:
    def has_valid_timestamps(raw_entry: Column, entry: Column) -> Column:
        has_valid_start = raw_entry["start"].isNull() == entry["valid_from"].isNull()
        return has_valid_start & (
            raw_entry["end"].isNull() == entry["valid_to"].isNull()
        )

    def is_valid_entry(item: Column) -> Column:
        return JsonValue(item).is_object() & _is_valid_element(
            JsonValue(item)["element"], attribute
        )

    history = body[attribute.history]
    raw_entries = _get_field(attribute.history)
    needs_validation = F.exists(
        raw_entries,
        lambda raw_entry: _needs_element_validation(raw_entry["element"], attribute),
    )
    return (
        F.when(raw_entries.isNull(), history.is_null())
        .when(
            F.array_contains(
                F.zip_with(raw_entries, attribute.history, has_valid_timestamps), False
            ),
            False,
        )
        .when(needs_validation, F.forall(history.items(), is_valid_entry))
        .otherwise(True)
    )


def _looks_nested(text: Column) -> Column:
    return text.startswith("{") | text.startswith("[")


def _needs_element_validation(element: Column, attribute: Attribute) -> Column:
    return reduce(
        or_,
        (_looks_nested(element[field]) for field in attribute.members.values()),
        element.isNull(),
    )


def _is_valid_element(value: JsonValue, attribute: Attribute) -> Column:
    """Check that the value is null or an object whose known fields are all scalar."""
    has_scalar_fields = reduce(
        and_, (value[field].is_scalar() for field in attribute.members.values())
    )
    return F.when(value.is_object(), has_scalar_fields).otherwise(value.is_null())
