"""Propagate deletion requests to all tables derived from the update log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.operators import holders
from custory.operators.decode import decode_updates
from custory.operators.events import drop_null_keys, filter_valid
from custory.operators.profiles import first_customer_id, build_profile_pages
from custory.operators.quality import get_rejected_records
from custory.plans.skew import lookup
from custory.plans.staging import stage
from custory.schemas import (
    ELEMENT_SCHEMA,
    LOG_ORDER,
    POSITION_SCHEMA,
    RECORD_ID_COLUMNS,
    REJECT_SCHEMA,
)
from custory.sources.tables import KeyedTable, Table
from custory.streaming.job import Batch, StreamJob

_CONTENT_SCHEMA = f"kind string, customer_id string, {ELEMENT_SCHEMA}"
_ENTRY_SCHEMA = (
    f"record_key string, {POSITION_SCHEMA}, record_ts timestamp, {_CONTENT_SCHEMA}"
)
_HOLDER_SCHEMA = "phone string, customer_id string, held_since timestamp"
_ALERT_SCHEMA = f"{_HOLDER_SCHEMA}, holder_count bigint"


class ErasureCascade(StreamJob):
    """Maintain `profiles`, `holders` and `alerts` under `output`, applying customers' deletion requests to each.

    A tombstone (a record with a key and a null payload) deletes that key's records up to and including its own
    timestamp, regardless of arrival order. The tables support batch reads only: a table with deleted rows rejects
    streaming reads. `purge` marks the files that still contain deleted rows as obsolete.
    """

    def __init__(self, spark: SparkSession, output: str, state: str):
        super().__init__(spark, output, state)
        self.quarantine = Table(spark, f"{output}/quarantine", REJECT_SCHEMA)
        self.requests = KeyedTable(
            spark,
            f"{state}/requests",
            "record_key string, until timestamp",
            ["record_key"],
        )
        self.entries = KeyedTable(
            spark,
            f"{output}/profiles",
            _ENTRY_SCHEMA,
            ["record_key", *RECORD_ID_COLUMNS],
        )
        self.holders = KeyedTable(
            spark,
            f"{output}/holders",
            f"record_key string, {_HOLDER_SCHEMA}",
            ["record_key", "phone"],
        )
        self.alerts = KeyedTable(
            spark, f"{output}/alerts", _ALERT_SCHEMA, ["phone", "customer_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_updates(stream).drop("payload_ts")

    def process(self, batch: Batch) -> None:
        is_tombstone = (
            F.col("reason").eqNullSafe("null_value") & F.col("record_key").isNotNull()
        )
        self.quarantine.append_new(
            get_rejected_records(batch.rows.where(~is_tombstone)),
            RECORD_ID_COLUMNS,
            batch.name,
            batch.near(),
        )
        tombstones = batch.rows.where(is_tombstone).withColumnRenamed(
            "record_ts", "until"
        )
        erasure_keys = self.requests.upsert_best(
            tombstones, ["until"], batch.name
        ).select("record_key")
        changed_keys = self._update_entries(
            drop_null_keys(filter_valid(batch.rows)), erasure_keys, batch.name
        ).select("record_key")
        self._update_alerts(
            self._update_holders(changed_keys, batch.name).select("phone"), batch.name
        )

    def profiles(self) -> DataFrame:
        """Return the profile pages built from the remaining entries."""
        return build_profile_pages(stage(self.entries.read()), LOG_ORDER)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def purge(self) -> None:
        """Rewrite the tables so that all earlier commits become `obsolete`. Stop the stream first."""
        for table in (self.entries, self.holders, self.alerts):
            table.rewrite()

    def _update_entries(
        self, updates: DataFrame, erasure_keys: DataFrame, batch_name: str
    ) -> DataFrame:
        """Insert new records not covered by a deletion request, and delete stored records covered by a new request."""
        new_entries = (
            updates.select(self.entries.columns)
            .distinct()
            .withColumn("is_new", F.lit(True))
        )
        entries = stage(
            new_entries.unionByName(
                self.entries.read(among=erasure_keys).withColumn("is_new", F.lit(False))
            )
        )
        with_cutoff = lookup(
            entries,
            self.requests.read(among=entries.select("record_key")),
            ["record_key"],
            "left",
        )
        is_erased = F.coalesce(F.col("record_ts") <= F.col("until"), F.lit(False))
        return self.entries.upsert(
            with_cutoff.where(F.col("is_new") != is_erased),
            batch_name,
            delete_when=is_erased,
        )

    def _update_holders(self, changed_keys: DataFrame, batch_name: str) -> DataFrame:
        entries = stage(self.entries.read(among=changed_keys).drop("person", "email"))
        phone_holders = holders.with_profile_ids(
            holders.phone_entries(entries),
            first_customer_id(entries, LOG_ORDER).dropna(),
        )
        phone_holders = phone_holders.withColumnRenamed("valid_from", "held_since")
        return self.holders.replace(
            self.holders.read(among=changed_keys), phone_holders, batch_name
        )

    def _update_alerts(self, changed_phones: DataFrame, batch_name: str) -> None:
        by_holder = self.holders.read(among=changed_phones).groupBy(
            "phone", "customer_id"
        )
        phone_holders = stage(by_holder.agg(F.min("held_since").alias("held_since")))
        shared_phones = holders.filter_shared_contacts(
            phone_holders.groupBy("phone").agg(F.count("*").alias("holder_count"))
        )
        self.alerts.replace(
            self.alerts.read(among=changed_phones),
            lookup(phone_holders, shared_phones, ["phone"]),
            batch_name,
        )
