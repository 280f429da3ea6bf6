"""Streaming alerts for shared phone numbers, from profile documents, the profile changelog, or current numbers only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.jobs.publish import write_alerts
from custory.operators import holders
from custory.operators.decode import decode_profiles
from custory.operators.events import extract_phone_digits, is_kind, drop_null_keys
from custory.operators.quality import DropPolicy
from custory.plans.pages import merge_pages, paginate
from custory.plans.staging import stage
from custory.schemas import ALERT_TOPIC, ARRIVAL_ORDER
from custory.sources.tables import KeyedTable
from custory.sources.topics import Transport
from custory.stores.histories import HEADER_KIND, LOG_POSITION_SCHEMA
from custory.stores.holder_index import HolderIndex
from custory.streaming.decoding import DecodingJob
from custory.streaming.job import Batch, StreamJob

_PAGE_KEY = ("phone", "page_no")


class DocumentAlertStream(DecodingJob):
    """Tracks all holders of each phone number in raw profile documents and writes shared numbers to `output`/alerts.

    Every batch that contains a shared number re-emits its alert, even if the holders are unchanged. Alerts are also
    sent to `sink`, if provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        sink: Transport | None = None,
        sink_topic: str = ALERT_TOPIC,
        policy: DropPolicy | None = None,
    ):
        super().__init__(spark, output, state, policy)
        self.sink, self.sink_topic = sink, sink_topic
        holding_schema = "phone string, customer_id string, valid_from timestamp, last_touched timestamp"
        alert_schema = f"{holders.HOLDER_PAGE_SCHEMA}, last_touched timestamp"
        self.holdings = KeyedTable(
            spark, f"{state}/holdings", holding_schema, ["phone", "customer_id"]
        )
        self.alerts = KeyedTable(spark, f"{output}/alerts", alert_schema, _PAGE_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_profiles(stream).drop("current_name", "names", "emails")

    def apply(self, records: DataFrame, batch: Batch) -> None:
        entries = holders.normalize_phones(
            holders.explode_phones(records.dropna(subset="customer_id"), "record_ts")
        )
        incoming = entries.select(
            "phone",
            "customer_id",
            "valid_from",
            F.col("record_ts").alias("last_touched"),
        )
        stored = self.holdings.read(among=incoming.select("phone"))
        combined = incoming.withColumn("in_batch", F.lit(True)).unionByName(
            stored, allowMissingColumns=True
        )
        holdings = stage(
            holders.holdings(combined, greatest=["last_touched", "in_batch"])
        )

        self.holdings.upsert(holdings.where("in_batch"), batch.name)
        pages = holders.paginate_holders(holdings, greatest=["last_touched"])
        alerts = self.alerts.upsert(holders.filter_shared_contacts(pages), batch.name)
        if self.sink:
            write_alerts(
                alerts, self.sink, F.col("last_touched"), self.sink_topic, batch.name
            )

    def result(self) -> DataFrame:
        return holders.merge_holder_pages(self.alerts.read()).drop("holder_count")

    def totals(self) -> dict[str, int]:
        """Return the count of alerted numbers (`shared_numbers`) and their summed holder counts (`holder_total`)."""
        first_pages = self.alerts.read(where=F.col("page_no") == 1)
        phone_count, holder_total = first_pages.agg(
            F.count("*"), F.sum("holder_count")
        ).first()
        return {"shared_numbers": phone_count, "holder_total": holder_total or 0}


class ChangelogAlertStream(StreamJob):
    """Consumes the changelog of a `ProfileStream` and maintains shared phone numbers in `output`/alerts.

    It has no other input and uses its own checkpoint, so the two jobs stop and resume independently. Changelog rows
    may be duplicated or out of order. An alert is retracted if a late record shows that its holders share one ID.
    """

    def __init__(self, spark: SparkSession, output: str, state: str):
        super().__init__(spark, output, state)
        self.index = HolderIndex(
            spark, f"{output}/alerts", state, LOG_POSITION_SCHEMA, min_holders=2
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        relevant = stream.where(
            is_kind(HEADER_KIND) | (is_kind("phone") & F.col("contact").isNotNull())
        )
        return holders.normalize_phones(relevant, "contact").select(
            *self.index.ids.columns, "phone", "valid_from"
        )

    def process(self, batch: Batch) -> None:
        self.index.merge(batch.rows, batch.rows.dropna(subset="phone"), batch.name)

    def result(self) -> DataFrame:
        return self.index.read()


class CurrentSharingStream(StreamJob):
    """Consumes typed updates and maintains the phone numbers currently shared by multiple keys in `output`/alerts."""

    def __init__(self, spark: SparkSession, output: str, state: str):
        super().__init__(spark, output, state)
        alert_schema = "phone string, page_no bigint, page_count bigint, record_keys array<string>, holder_count bigint"
        current_schema = "record_key string, seq bigint, phone string"
        self.current = KeyedTable(
            spark, f"{state}/current", current_schema, ["record_key"]
        )
        holding_schema = "phone string, record_key string"
        self.ever_held = KeyedTable(
            spark, f"{state}/ever_held", holding_schema, ["phone", "record_key"]
        )
        self.alerts = KeyedTable(spark, f"{output}/alerts", alert_schema, _PAGE_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            drop_null_keys(stream)
            .where(is_kind("phone"))
            .select("record_key", "seq", extract_phone_digits().alias("phone"))
        )

    def process(self, batch: Batch) -> None:
        changes = self.current.upsert_best(batch.rows, ARRIVAL_ORDER, batch.name)
        self.ever_held.upsert(changes.dropna(subset="phone"), batch.name)
        # The stored versions of a just-updated key include both its previous and its new phone number.
        affected_phones = stage(
            self.current.versions(among=changes.select("record_key"))
            .select("phone")
            .dropna()
            .distinct()
        )
        candidate_keys = stage(
            self.ever_held.versions(among=affected_phones).select("record_key")
        )
        current_holders = self.current.read(among=candidate_keys).join(
            affected_phones, "phone", "left_semi"
        )
        pages = paginate(
            stage(current_holders), ["phone"], ["record_key"], "record_key"
        )
        renamed = pages.withColumnsRenamed(
            {"items": "record_keys", "item_count": "holder_count"}
        )
        self.alerts.replace(
            self.alerts.read(among=affected_phones),
            holders.filter_shared_contacts(renamed),
            batch.name,
        )

    def result(self) -> DataFrame:
        return merge_pages(self.alerts.read(), ["record_keys"])
