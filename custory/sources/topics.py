"""Two transports for keyed records: Kafka, and a partitioned log stored as a table."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.functions.partitioner import partition_for_key
from custory.plans.ordered import OrderedGroups, row_number
from custory.plans.staging import stage
from custory.schemas import LOG_ORDER, PARTITION_KEY, POSITION_SCHEMA, RECORD_SCHEMA
from custory.sources.tables import Table


class Transport(Protocol):
    def subscribe(self, topics: Iterable[str]) -> DataFrame:
        """Stream records from `topics`, starting at the earliest offset or resuming from the reader's checkpoint."""

    def send(
        self, records: DataFrame, order: Sequence[str], batch: str | None = None
    ) -> object:
        """Append (topic, record_key, record_ts, payload) rows, sorted per key by `order`, which must be unique."""


class StoredLog:
    """A table-backed log, partitioned by record key, with zero-based offsets in each partition.

    A record may carry the `request_id` it was submitted with, so the log also tracks which requests were accepted.
    End offsets are saved after each send, so the next send does not have to scan the log.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = 4):
        if partitions < 1:
            raise ValueError(f"A log needs at least one partition, not {partitions}")
        self.table = Table(
            spark, path, f"{RECORD_SCHEMA}, request_id bigint, partitions int"
        )
        self.ends = Table(
            spark, f"{path}/_ends", f"{POSITION_SCHEMA}, partitions int, version bigint"
        )
        self.partitions = partitions

    def read(self) -> DataFrame:
        return self.table.read().drop("request_id", "partitions")

    def subscribe(self, topics: Iterable[str]) -> DataFrame:
        return (
            self.table.follow()
            .where(F.col("topic").isin(list(topics)))
            .drop("request_id", "partitions")
        )

    def send(
        self, records: DataFrame, order: Sequence[str], batch: str | None = None
    ) -> DataFrame:
        """Append staged `records` in one commit and return them with their `partition_id` and `log_offset`."""
        end_offsets = self._current_ends()
        metadata = (
            end_offsets.select("partitions").dropna().first()
            if self.table.exists()
            else None
        )
        if metadata and metadata.partitions != self.partitions:
            raise ValueError(
                f"The log has {metadata.partitions} partitions; with another count its keys would move"
            )
        numbered = self._numbered(records, order, unkeyed=F.xxhash64(*order))
        last_offsets = end_offsets.select(
            *PARTITION_KEY, F.col("log_offset").alias("last_offset")
        )
        offset = F.coalesce("last_offset", F.lit(-1)) + F.col("record_no")
        sent = self.table.append(
            numbered.lookup(last_offsets).withColumn("log_offset", offset), batch
        )
        version = self.table.version()
        self.ends.publish(
            _merge_end_offsets(end_offsets, sent).withColumn("version", F.lit(version)),
            str(version),
        )
        return sent

    def refill(self, records: DataFrame) -> DataFrame:
        """Overwrite this log with the records of another, deduplicated and in log order.

        Return the records with their new positions, and their source positions in the `origin` struct.
        """
        with_origin = records.withColumn("origin", F.struct(*LOG_ORDER))
        numbered = self._numbered(
            with_origin, ["origin"], unkeyed=F.col("partition_id"), has_copies=True
        )
        migrated = stage(
            numbered.rows().withColumn("log_offset", F.col("record_no") - 1)
        )
        self.table.publish(migrated)
        return migrated

    def _numbered(
        self,
        records: DataFrame,
        order: Sequence[str],
        unkeyed: Column,
        has_copies: bool = False,
    ) -> OrderedGroups:
        partition = F.coalesce(
            partition_for_key(F.col("record_key"), self.partitions),
            F.pmod(unkeyed, self.partitions),
        )
        assigned = records.withColumns(
            {"partition_id": partition, "partitions": F.lit(self.partitions)}
        )
        groups = OrderedGroups.of(assigned, PARTITION_KEY, order)
        return (groups.distinct() if has_copies else groups).annotate(
            record_no=row_number()
        )

    def _current_ends(self) -> DataFrame:
        """Return each partition's end offset, recovering any that an interrupted send did not save."""
        checkpoint = self.ends.read().first() if self.ends.exists() else None
        return _merge_end_offsets(
            self.ends.read(),
            self.table.written_after(checkpoint.version if checkpoint else 0),
        )


def _merge_end_offsets(end_offsets: DataFrame, records: DataFrame) -> DataFrame:
    by_partition = end_offsets.unionByName(records, allowMissingColumns=True).groupBy(
        *PARTITION_KEY
    )
    return by_partition.agg(
        F.max("log_offset").alias("log_offset"), F.max("partitions").alias("partitions")
    )


@dataclass(frozen=True)
class Kafka:
    """A Kafka transport. Requires the ``spark-sql-kafka-0-10`` package; `options` are passed to its reader and writer.

    Delivery is at least once: a micro-batch that is replayed after a failure sends its records again.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, topics: Iterable[str]) -> dict[str, str]:
        subscription = {"subscribe": ",".join(topics), "startingOffsets": "earliest"}
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **subscription,
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            **self.options,
        }

    def read(self, topics: Iterable[str]) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.reader_options(topics))
            .load()
        )

    def subscribe(self, topics: Iterable[str]) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(topics))
            .load()
        )

    def send(
        self, records: DataFrame, order: Sequence[str], batch: str | None = None
    ) -> None:
        to_kafka(records, order).write.format("kafka").options(
            **self.writer_options()
        ).save()


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the record schema."""
    return messages.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Convert records to Kafka sink rows. Each key goes to one task, as Kafka only preserves order per producer."""
    shuffle_key = F.coalesce("record_key", F.xxhash64(*order).cast("string"))
    ordered = records.repartition("topic", shuffle_key).sortWithinPartitions(*order)
    return ordered.select(
        "topic", F.col("record_key").alias("key"), F.col("payload").alias("value")
    )
