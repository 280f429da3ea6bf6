"""Streaming jobs that build a profile changelog from raw updates."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.jobs.publish import write_profiles
from custory.operators.consumers import get_committed_offsets
from custory.operators.decode import decode_updates
from custory.operators.events import subscribe, filter_valid
from custory.operators.history import ELEMENT_FIELDS
from custory.operators.quality import DropPolicy, get_rejected_records
from custory.plans.skew import lookup
from custory.plans.staging import scratch_scope, stage
from custory.schemas import (
    ATTRIBUTE_KINDS,
    LOG_ORDER,
    PARTITION_KEY,
    PROFILE_TAG_PREFIX,
    PROFILE_TOPIC,
)
from custory.sources.tables import Table
from custory.sources.topics import StoredLog, Transport
from custory.stores.histories import ENTRY_KEY, ProfileStore
from custory.streaming.decoding import DecodingJob
from custory.streaming.job import Batch


class ProfileStream(DecodingJob):
    """Maintain each customer's attribute histories in the changelog at `output`/profiles.

    If a `sink` is given, each changed profile is also published to it as a full document, with its type tag prefixed
    by `tag_prefix`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        topics: Iterable[str] | None = None,
        sink: Transport | None = None,
        sink_topic: str = PROFILE_TOPIC,
        tag_prefix: str = PROFILE_TAG_PREFIX,
        policy: DropPolicy | None = None,
    ):
        super().__init__(spark, output, state, policy)
        self.topics = topics
        self.sink = sink
        self.sink_topic = sink_topic
        self.tag_prefix = tag_prefix
        self.profiles = ProfileStore(spark, f"{output}/profiles")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_updates(subscribe(stream, self.topics)).drop("payload_ts")

    def apply(self, records: DataFrame, batch: Batch) -> None:
        changes = self.profiles.merge(records, batch.name)
        if self.sink:
            pages = self.profiles.pages(changes.select("record_key"))
            write_profiles(
                pages,
                self.sink,
                batch.latest(),
                self.sink_topic,
                batch.name,
                self.tag_prefix,
            )

    def result(self) -> DataFrame:
        return self.profiles.entries()


class CutoverStream(ProfileStream):
    """Take over from a running profile application at its consumer group's committed offsets.

    `restore` rebuilds that application's profiles under `state` without publishing them. The stream then resumes from
    the same offsets and publishes only changed profiles to the stored log at `output`/changelog.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        tag_prefix: str = PROFILE_TAG_PREFIX,
    ):
        super().__init__(
            spark,
            output,
            state,
            sink=StoredLog(spark, f"{output}/changelog"),
            tag_prefix=tag_prefix,
        )
        self.profiles = ProfileStore(spark, f"{state}/profiles")
        offset_schema = "topic string, partition_id bigint, committed_offset bigint"
        self.positions = Table(spark, f"{state}/positions", offset_schema)

    def restore(self, records: DataFrame, commits: DataFrame, group_id: str) -> None:
        """Snapshot the consumer group's committed offsets and load the `records` before them. Repeat calls are no-ops."""
        self.positions.publish(
            get_committed_offsets(commits.where(F.col("group_id") == group_id)),
            "restore",
        )
        if self.profiles.changelog.exists():
            return
        with scratch_scope(self.spark):
            consumed_records = stage(
                super().prepare(self._marked(records).where(~F.col("is_new")))
            )
            self.quarantine.append(get_rejected_records(consumed_records), "restore")
            self.profiles.merge(filter_valid(consumed_records), "restore")

    def unread(self, records: DataFrame) -> DataFrame:
        """Return the records at or after the offsets saved by `restore`."""
        return self._marked(records).where("is_new").drop("is_new")

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.profiles.changelog.exists():
            raise ValueError("Restore the profiles before starting the stream")
        return super().prepare(self.unread(stream))

    def result(self) -> DataFrame:
        """Return the history entries of the published profiles, with `is_new` flagging those after the cutover."""
        entries = stage(
            self.profiles.entries(*LOG_ORDER).where(F.col("kind").isin(ATTRIBUTE_KINDS))
        )
        published = lookup(
            entries,
            self.sink.read().select("record_key").distinct(),
            ["record_key"],
            "left_semi",
        )
        columns = [
            *ENTRY_KEY,
            "is_new",
            "customer_id",
            "valid_from",
            "valid_to",
            *ELEMENT_FIELDS,
        ]
        return self._marked(published).select(columns)

    def _marked(self, records: DataFrame) -> DataFrame:
        is_new = F.coalesce(
            F.col("log_offset") >= F.col("committed_offset"), F.lit(True)
        )
        with_offsets = records.join(self.positions.read(), list(PARTITION_KEY), "left")
        return with_offsets.select(*records.columns, is_new.alias("is_new"))
