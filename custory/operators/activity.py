"""Detect timing patterns in a customer's updates: resends, paired changes and editing sessions.

Each pattern is detected within time buckets as wide as its window, so the work for a hot key is linear and can be
parallelized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custory.functions.instants import period_index, add_micros
from custory.operators.events import is_kind
from custory.plans.ordered import (
    OrderedGroups,
    following,
    last_so_far,
    previous,
    running_sum,
)
from custory.plans.skew import lookup
from custory.schemas import ATTRIBUTES


def content_digest() -> Column:
    """Hash an update's key and content. Updates with a null key also hash `seq`, so they never match another update."""
    content = F.struct(
        "record_key",
        "kind",
        "customer_id",
        *(attribute.column for attribute in ATTRIBUTES),
        F.unix_micros("payload_ts").alias("payload_micros"),
        F.when(F.col("record_key").isNull(), F.col("seq")).alias("seq"),
    )
    return F.unhex(F.sha2(F.to_json(content), 256))


def find_resend_candidates(sends: DataFrame, window_micros: int) -> DataFrame:
    """Return the distinct stored (content, seq, record_ts) rows whose content also occurs within `window_micros`."""
    record_micros = F.unix_micros("record_ts")
    ordered = OrderedGroups.of(sends, ["content"], ["record_ts", "seq"]).distinct()
    with_neighbors = ordered.annotate(
        before=previous(record_micros), after=following(record_micros)
    ).rows()
    return with_neighbors.where(
        F.least(record_micros - F.col("before"), F.col("after") - record_micros)
        <= window_micros
    ).select(sends.columns)


def find_resends(sends: DataFrame, window_micros: int) -> DataFrame:
    """Return the `seq` of each resend among (content, seq, record_ts) rows.

    A row is a resend if a row with the same content and a lower `seq` lies within `window_micros` of it. All sends in
    a time bucket are within that window, so all but the lowest `seq` are resends. Comparing each send with the lowest
    `seq` of its own bucket and of the two adjacent buckets therefore finds every resend.
    """
    bucket = F.col("cell")
    bucketed = sends.select(
        "content",
        period_index("record_ts", window_micros).alias("cell"),
        "seq",
        "record_ts",
    )
    bucket_minimums = (
        bucketed.groupBy("content", bucket)
        .agg(
            F.min("seq").alias("lowest_seq"),
            F.min_by("record_ts", "seq").alias("lowest_ts"),
        )
        .withColumn("cell", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    )
    is_within_window = (
        F.abs(F.unix_micros("record_ts") - F.unix_micros("lowest_ts")) <= window_micros
    )
    duplicate_pairs = lookup(bucketed, bucket_minimums, ["content", "cell"]).where(
        is_within_window & (F.col("seq") != F.col("lowest_seq"))
    )
    return duplicate_pairs.select(
        F.greatest("seq", "lowest_seq").alias("seq")
    ).distinct()


def paired_changes(updates: DataFrame, window_micros: int) -> DataFrame:
    """Return the phone updates at most `window_micros` after an email update for the same key.

    Each row includes the number of matching email updates and the latest one. An email update increments a running
    count at its timestamp and decrements it `window_micros` later. `updates` must be deduplicated.
    """
    open_step, probe_step, close_step = 0, 1, 2

    def build_event(timestamp: Column, step: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(step).alias("step"))

    record_ts = F.col("record_ts")
    step = F.col("step")
    events = F.when(
        is_kind("email"),
        F.array(
            build_event(record_ts, open_step),
            build_event(add_micros(record_ts, window_micros), close_step),
        ),
    ).when(is_kind("phone"), F.array(build_event(record_ts, probe_step)))
    with_counts = OrderedGroups.of(
        updates.select("*", F.inline(events)), ["record_key"], ["at", "step", "seq"]
    ).annotate(
        email_updates=running_sum(
            F.when(step == open_step, 1).when(step == close_step, -1).otherwise(0)
        ),
        last_email=last_so_far(
            F.when(
                step == open_step,
                F.struct(F.col("seq").alias("email_seq"), record_ts.alias("email_ts")),
            )
        ),
    )
    flagged = with_counts.rows().where(
        (step == probe_step) & (F.col("email_updates") > 0)
    )
    return flagged.select(*updates.columns, "email_updates", "last_email.*")


def build_partial_sessions(updates: DataFrame, gap_micros: int) -> DataFrame:
    """Build one partial session per key and time bucket of width `gap_micros`. `updates` must be deduplicated."""
    partial_sessions = updates.groupBy(
        "record_key", period_index("record_ts", gap_micros).alias("cell")
    ).agg(
        F.min("record_ts").alias("started_at"),
        F.max("record_ts").alias("ended_at"),
        F.count("*").alias("update_count"),
        F.collect_set("kind").alias("kinds"),
    )
    return partial_sessions.drop("cell")


def merge_sessions(sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each key's full and partial sessions that are at most `gap_micros` apart.

    A key has at most two input rows per `gap_micros` interval.
    """
    key_window = Window.partitionBy("record_key").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_previous_end.isNull() | (
        F.col("started_at") > add_micros(max_previous_end, gap_micros)
    )
    return (
        sessions.withColumn("opened_at", F.when(is_session_start, F.col("started_at")))
        .withColumn("opened_at", F.max("opened_at").over(key_window))
        .groupBy("record_key", F.col("opened_at").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("update_count").alias("update_count"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias(
                "kinds"
            ),
        )
    )
