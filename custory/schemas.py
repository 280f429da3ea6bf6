"""Table schemas, sort orders and wire format names shared across the library."""

from typing import NamedTuple


class Attribute(NamedTuple):
    """A customer attribute (name, email or phone) with its column names and JSON field names."""

    kind: str
    column: str
    history: str
    members: dict[str, str]

    @property
    def element_type(self) -> str:
        return "struct<" + ",".join(f"{field}:string" for field in self.members) + ">"

    @property
    def wire_type(self) -> str:
        return (
            "struct<"
            + ",".join(f"{json_field}:string" for json_field in self.members.values())
            + ">"
        )

    @property
    def history_type(self) -> str:
        return f"array<struct<valid_from:timestamp,valid_to:timestamp,element:{self.element_type}>>"


# `kind` is also the JSON field that holds the attribute value; `members` maps struct fields to JSON fields.
NAME = Attribute(
    "name", "person", "names", {"first_name": "firstName", "last_name": "lastName"}
)
EMAIL = Attribute(
    "email", "email", "emails", {"email_type": "type", "address": "email"}
)
PHONE = Attribute(
    "phone", "phone", "phones", {"phone_type": "type", "phone_number": "phoneNumber"}
)
ATTRIBUTES = (NAME, EMAIL, PHONE)
ATTRIBUTE_KINDS = [attribute.kind for attribute in ATTRIBUTES]

# A combined update contains all three attributes but is not added to any history.
COMBINED_KIND = "customer"

# The `$type` tags of the wire format. Readers ignore everything up to the last dot.
UPDATE_TAGS = {
    "name": "NameUpdated",
    "email": "EmailUpdated",
    "phone": "PhoneUpdated",
    "customer": "CustomerUpdated",
}
PROFILE_TAG = "Customer360"
UPDATE_TAG_PREFIX = "example.crm.event."
PROFILE_TAG_PREFIX = "example.crm.domain."

# Default topic names and the ingest route for each update kind.
UPDATE_TOPICS = {"name": "names", "email": "emails", "phone": "phones"}
PROFILE_TOPIC = "customers360"
ALERT_TOPIC = "duplicate-phones"
ROUTES = {"name": "/name", "email": "/email", "phone": "/phone"}

PARTITION_KEY = ("topic", "partition_id")
RECORD_ID_COLUMNS = ("topic", "partition_id", "log_offset")

# Histories are ordered by arrival, not timestamp. Typed updates have a sequence number; raw logs only have offsets.
ARRIVAL_ORDER = ("seq",)
LOG_ORDER = ("log_offset", "topic", "partition_id")
TIME_ORDER = ("record_ts", "seq")

ELEMENT_SCHEMA = ", ".join(
    f"{attribute.column} {attribute.element_type}" for attribute in ATTRIBUTES
)
HISTORY_SCHEMA = ", ".join(
    f"{attribute.history} {attribute.history_type}" for attribute in ATTRIBUTES
)
POSITION_SCHEMA = "topic string, partition_id bigint, log_offset bigint"

RECORD_SCHEMA = (
    f"{POSITION_SCHEMA}, record_ts timestamp, record_key string, payload string"
)
REJECT_SCHEMA = f"{POSITION_SCHEMA}, record_ts timestamp, reason string"
PROFILE_SCHEMA = f"record_key string, customer_id string, current_name {NAME.element_type}, {HISTORY_SCHEMA}"
UPDATE_SCHEMA = (
    "seq bigint, record_key string, topic string, partition_id bigint, record_ts timestamp, "
    f"kind string, customer_id string, {ELEMENT_SCHEMA}, payload_ts timestamp"
)
REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp, route string, request_body string"
)
SAMPLE_SCHEMA = (
    "metric_name string, labels map<string,string>, ts timestamp, sample_value double"
)
REVIEW_SCHEMA = "review_id bigint, phone_digits string, key_a string, key_b string, reviewed_at timestamp, verdict string"
COMMIT_SCHEMA = (
    f"commit_id bigint, group_id string, {POSITION_SCHEMA}, committed_at timestamp"
)
TOPIC_PARTITION_SCHEMA = (
    "topic string, partition_id bigint, leader string, replicas array<string>"
)
TOPIC_SETTING_SCHEMA = (
    "topic string, setting string, setting_value string, is_default boolean"
)
