"""Streaming jobs that parse and forward their input: ingestion, the update feed and the latest-profile table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.jobs.ingest import ACCEPTED, STATUS_COLUMNS, ingest_updates
from custory.operators.decode import decode_profiles, decode_updates
from custory.operators.documents import get_latest_profiles
from custory.operators.events import mask_elements_by_kind, assign_event_time, subscribe
from custory.operators.quality import DropPolicy
from custory.plans.staging import stage
from custory.schemas import (
    ELEMENT_SCHEMA,
    LOG_ORDER,
    POSITION_SCHEMA,
    PROFILE_SCHEMA,
    RECORD_ID_COLUMNS,
    UPDATE_TAG_PREFIX,
    UPDATE_TOPICS,
)
from custory.sources.tables import KeyedTable, Table
from custory.sources.topics import Transport
from custory.streaming.decoding import DecodingJob
from custory.streaming.job import Batch, StreamJob


class IngestStream(StreamJob):
    """Publish each accepted request to its topic once and record every request's status in `output`/requests."""

    time_column = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        sink: Transport,
        topics: Mapping[str, str] = UPDATE_TOPICS,
        tag_prefix: str = UPDATE_TAG_PREFIX,
    ):
        super().__init__(spark, output, state)
        self.sink = sink
        self.topics = topics
        self.tag_prefix = tag_prefix
        self.requests = Table(spark, f"{output}/requests", STATUS_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return ingest_updates(stream, self.topics, self.tag_prefix)

    def process(self, batch: Batch) -> None:
        new_requests = stage(
            self.requests.unseen(batch.rows, ["request_id"], batch.near())
        )
        self.sink.send(
            new_requests.where(F.col("status") == ACCEPTED), ["request_id"], batch.name
        )
        self.requests.append(new_requests, batch.name)

    def result(self) -> DataFrame:
        return self.requests.read()


class UpdateFeed(DecodingJob):
    """Merge the update topics into `output`/feed.

    Each valid record becomes one typed row, with its event time assigned and its elements masked by kind.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        topics: Iterable[str] | None = None,
        policy: DropPolicy | None = None,
    ):
        super().__init__(spark, output, state, policy)
        self.topics = topics
        update_schema = f"record_key string, kind string, customer_id string, event_time timestamp, {ELEMENT_SCHEMA}"
        self.feed = Table(
            spark,
            f"{output}/feed",
            f"{POSITION_SCHEMA}, {update_schema}, record_ts timestamp",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return mask_elements_by_kind(
            assign_event_time(decode_updates(subscribe(stream, self.topics)))
        )

    def apply(self, records: DataFrame, batch: Batch) -> None:
        self.feed.append_new(records, RECORD_ID_COLUMNS, batch.name, batch.near())

    def result(self) -> DataFrame:
        return self.feed.read().drop("record_ts")


class ProfileFeed(DecodingJob):
    """Upsert the latest valid document for each key into `output`/profiles.

    The table orders a key's versions by log position, so an older document never overwrites a newer one and a batch
    does not need to read the existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        policy: DropPolicy | None = None,
    ):
        super().__init__(spark, output, state, policy)
        schema = f"{PROFILE_SCHEMA}, {POSITION_SCHEMA}"
        self.profiles = KeyedTable(
            spark, f"{output}/profiles", schema, ["record_key"], newest_by=LOG_ORDER
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_profiles(stream)

    def apply(self, records: DataFrame, batch: Batch) -> None:
        self.profiles.upsert(get_latest_profiles(records), batch.name)

    def result(self) -> DataFrame:
        columns = [
            "record_key",
            "log_offset",
            "customer_id",
            "current_name",
            "names",
            "emails",
            "phones",
        ]
        return self.profiles.read().select(columns)
