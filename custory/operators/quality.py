"""Data quality: error handling for undecodable records and profiling of sender payloads."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from custory.functions.instants import SECOND, add_micros
from custory.functions.json_values import JsonValue, with_parsed_json
from custory.functions.picks import lookup_value
from custory.operators.decode import REJECT_REASONS, strip_tag_prefix
from custory.plans.ordered import OrderedGroups, running_sum
from custory.plans.staging import select_without_inlining, spread
from custory.schemas import RECORD_ID_COLUMNS, UPDATE_TOPICS


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the location and reason of each distinct reject. Key and payload are omitted as they may contain PII."""
    return (
        decoded.where(F.col("reason").isNotNull())
        .select(*RECORD_ID_COLUMNS, "record_ts", "reason")
        .distinct()
    )


@dataclass(frozen=True)
class DropPolicy:
    """Skip undecodable records until a partition drops more than `threshold` of them per second.

    The rate is measured over the last `seconds` of record time rather than wall-clock time, so replays are
    deterministic. A record whose reject reason is in `hard_reasons` always fails.
    """

    threshold: float = 0.0
    seconds: int = 30
    hard_reasons: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        is_number = isinstance(self.threshold, int | float) and not isinstance(
            self.threshold, bool
        )
        if not is_number or math.isnan(self.threshold):
            raise ValueError(f"The threshold must be a number, not {self.threshold!r}")
        if self.seconds <= 0:
            raise ValueError(
                f"The rate needs a positive number of seconds, not {self.seconds!r}"
            )
        if unknown_reasons := set(self.hard_reasons) - set(REJECT_REASONS):
            raise ValueError(
                f"Unknown faults {sorted(unknown_reasons)}; choose from {list(REJECT_REASONS)}"
            )

    def decision(self) -> Column:
        """Return a column that evaluates to CONTINUE or FAIL based on the row's `reason` and `drop_rate`."""
        should_fail = (F.col("drop_rate") > self.threshold) | F.col("reason").isin(
            list(self.hard_reasons)
        )
        return F.when(should_fail, "FAIL").otherwise("CONTINUE")


TOLERANT_POLICY = DropPolicy(threshold=0.1)


def drop_rate_gate(rejects: DataFrame, policy: DropPolicy) -> DataFrame:
    """Add `recent_drops`, `drop_rate` and `decision` to `rejects`, which must already be deduplicated.

    Partitions with the same ID are processed together across topics, so they share a rate. Each drop emits +1 at its
    timestamp and -1 when it leaves the rate window. The running sum is linear in the size of a burst, whereas a
    sliding window frame would be quadratic.
    """
    arrival = F.struct(F.col("record_ts").alias("at"), F.lit(False).alias("is_expiry"))
    expiry = F.struct(
        add_micros("record_ts", policy.seconds * SECOND).alias("at"),
        F.lit(True).alias("is_expiry"),
    )
    events = rejects.select("*", F.inline(F.array(arrival, expiry)))
    running_counts = OrderedGroups.of(
        events, ["partition_id"], ["at", "is_expiry", "topic", "log_offset"]
    ).annotate(in_range=running_sum(F.when(F.col("is_expiry"), -1).otherwise(1)))
    return (
        running_counts.rows()
        .where(~F.col("is_expiry"))
        .select(*rejects.columns, (F.col("in_range") - 1).alias("recent_drops"))
        .withColumn("drop_rate", F.col("recent_drops") / policy.seconds)
        .withColumn("decision", policy.decision())
    )


def observe_stage(
    df: DataFrame, key_column: str, weight: Column | None = None
) -> tuple[DataFrame, Observation]:
    """Observe the `row_count` and `null_keys` metrics without modifying or rescanning the data.

    `weight` is the number of rows that each input row represents. Counts are exact if the result is written directly.
    """
    weight = F.lit(1) if weight is None else weight
    observation = Observation()
    metrics = {
        "row_count": weight,
        "null_keys": F.when(F.col(key_column).isNull(), weight),
    }
    aggregates = (
        F.coalesce(F.sum(value), F.lit(0)).alias(name)
        for name, value in metrics.items()
    )
    return df.observe(observation, *aggregates), observation


def count_field_types(records: DataFrame) -> DataFrame:
    """Count records by tag, top-level field and JSON type to detect schema drift."""
    parsed, body = with_parsed_json(
        spread(records.select(*RECORD_ID_COLUMNS, "record_ts", "payload")),
        F.col("payload"),
    )
    tag = F.when(
        body["$type"].json_type() == "string", strip_tag_prefix(body["$type"].text())
    ).otherwise("")
    field_types = F.transform_values(
        body.members(), lambda _name, value: JsonValue(value).json_type()
    )
    record_schemas = select_without_inlining(
        parsed,
        [*RECORD_ID_COLUMNS, "record_ts"],
        tag=tag,
        members=F.map_entries(field_types),
    ).distinct()
    return (
        record_schemas.select("tag", "record_ts", F.inline("members"))
        .groupBy(
            "tag", F.col("key").alias("member_name"), F.col("value").alias("json_type")
        )
        .agg(
            F.count("*").alias("record_count"),
            F.min("record_ts").alias("first_seen"),
            F.max("record_ts").alias("last_seen"),
        )
    )


def build_sender_report(updates: DataFrame) -> DataFrame:
    """Report misrouted updates and sender clock skew relative to record time, per topic and kind.

    Profiles rely only on kind and record time, so neither problem is visible anywhere else.
    """
    clock_skew_ms = F.unix_millis("payload_ts") - F.unix_millis("record_ts")
    is_misrouted = F.coalesce(
        lookup_value(F.col("kind"), UPDATE_TOPICS) != F.col("topic"), F.lit(False)
    )
    return (
        updates.select("seq", "topic", "kind", clock_skew_ms.alias("offset_ms"))
        .distinct()
        .groupBy("topic", "kind", is_misrouted.alias("is_misrouted"))
        .agg(
            F.count("*").alias("update_count"),
            F.count("offset_ms").alias("with_sender_time"),
            F.min("offset_ms").alias("least_offset_ms"),
            F.max("offset_ms").alias("greatest_offset_ms"),
        )
    )
