"""Ingest raw request bodies into the update log as keyed, type-tagged records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import truncate_to_millis
from custory.functions.picks import lookup_value
from custory.operators.decode import decode_requests
from custory.operators.encode import encode_update_payload
from custory.plans.staging import scratch_scope, stage
from custory.schemas import UPDATE_TAG_PREFIX, UPDATE_TOPICS
from custory.sources.tables import Table
from custory.sources.topics import StoredLog

ACCEPTED = "accepted"
STATUS_COLUMNS = "request_id bigint, received_at timestamp, status string"


def ingest_updates(
    requests_df: DataFrame,
    topics: Mapping[str, str] = UPDATE_TOPICS,
    tag_prefix: str = UPDATE_TAG_PREFIX,
) -> DataFrame:
    """Return each request's `status` and, if accepted, a record for its route's topic, keyed by customer id."""
    is_accepted = F.col("reason").isNull()
    return decode_requests(requests_df).select(
        "request_id",
        "received_at",
        F.coalesce("reason", F.lit(ACCEPTED)).alias("status"),
        lookup_value(F.col("kind"), topics).alias("topic"),
        F.col("customer_id").alias("record_key"),
        F.when(is_accepted, truncate_to_millis("received_at")).alias("record_ts"),
        encode_update_payload(tag_prefix).alias("payload"),
    )


def ingest_requests(
    requests_df: DataFrame,
    log_path: str,
    rejected_path: str,
    topics: Mapping[str, str] = UPDATE_TOPICS,
    partitions: int = 4,
    tag_prefix: str = UPDATE_TAG_PREFIX,
) -> DataFrame:
    """Append accepted requests to `log_path` and rejected ones to `rejected_path`, and return receipts for all runs.

    Later runs continue from the existing offsets. Both tables store request ids, so no request is written twice.
    """
    update_log = StoredLog(requests_df.sparkSession, log_path, partitions)
    rejected_table = Table(requests_df.sparkSession, rejected_path, STATUS_COLUMNS)

    with scratch_scope(requests_df.sparkSession):
        validated_df = ingest_updates(requests_df, topics, tag_prefix).distinct()
        if update_log.table.exists():
            processed_ids_df = (
                update_log.table.read()
                .select("request_id")
                .union(rejected_table.read().select("request_id"))
            )
            # Request ids increase in arrival order, so a range filter lets the scan skip files from earlier runs.
            in_range = F.col("request_id").between(
                *requests_df.agg(F.min("request_id"), F.max("request_id")).first()
            )
            validated_df = validated_df.join(
                processed_ids_df.where(in_range), "request_id", "left_anti"
            )
        validated_df = stage(validated_df)
        update_log.send(validated_df.where(F.col("status") == ACCEPTED), ["request_id"])
        rejected_table.append(validated_df.where(F.col("status") != ACCEPTED))

    receipts_df = update_log.table.read().withColumn("status", F.lit(ACCEPTED))
    return receipts_df.unionByName(
        rejected_table.read(), allowMissingColumns=True
    ).select(
        "request_id",
        "status",
        "topic",
        "record_key",
        "record_ts",
        "partition_id",
        "log_offset",
    )
