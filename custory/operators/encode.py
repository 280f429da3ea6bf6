"""Encode typed rows in the canonical wire format: compact tagged JSON with explicit nulls and UTC timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from custory.functions.instants import format_instant
from custory.schemas import (
    ATTRIBUTES,
    COMBINED_KIND,
    NAME,
    PROFILE_TAG,
    PROFILE_TAG_PREFIX,
    UPDATE_TAG_PREFIX,
    UPDATE_TAGS,
    Attribute,
)


def encode_update_payload(tag_prefix: str = UPDATE_TAG_PREFIX) -> Column:
    """Encode a typed update as JSON with only the elements of its kind. Return null for an unknown kind."""

    def build_payload(kind: str) -> Column:
        elements = [
            _encode_element(F.col(a.column), a).alias(a.kind)
            for a in ATTRIBUTES
            if kind in (a.kind, COMBINED_KIND)
        ]
        return _encode_document(
            tag_prefix + UPDATE_TAGS[kind],
            *elements,
            format_instant("payload_ts").alias("timestamp")
        )

    return F.coalesce(
        *(F.when(F.col("kind") == kind, build_payload(kind)) for kind in UPDATE_TAGS)
    )


def encode_profile_payload(tag_prefix: str = PROFILE_TAG_PREFIX) -> Column:
    """Encode a typed profile as a JSON document."""
    histories = (
        _encode_history(attribute).alias(attribute.history) for attribute in ATTRIBUTES
    )
    return _encode_document(
        tag_prefix + PROFILE_TAG,
        _encode_element(F.col("current_name"), NAME).alias(NAME.kind),
        *histories
    )


def _encode_document(tag: str, *fields: Column) -> Column:
    document = F.struct(
        F.lit(tag).alias("$type"), F.col("customer_id").alias("customerId"), *fields
    )
    return F.to_json(document, {"ignoreNullFields": "false"})


def _encode_element(element: Column, attribute: Attribute) -> Column:
    fields = (
        element[field].alias(json_name)
        for field, json_name in attribute.members.items()
    )
    return F.when(element.isNotNull(), F.struct(*fields))


def _encode_history(attribute: Attribute) -> Column:
    return F.transform(
        attribute.history,
        lambda entry: F.struct(
            format_instant(entry["valid_from"]).alias("start"),
            format_instant(entry["valid_to"]).alias("end"),
            _encode_element(entry["element"], attribute).alias("element"),
        ),
    )
