"""Streaming jobs that monitor customer activity in typed updates.

A late update can invalidate a stored result. Each job therefore keeps a few columns of its past input as state, reads
back only the rows near the batch's time range, and corrects its output table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.functions.instants import MICROS_PER_MINUTE, SECOND, period_index
from custory.operators import activity
from custory.operators.events import extract_phone_digits, is_kind, drop_null_keys
from custory.operators.sketches import summarize_frequent_items
from custory.plans.skew import lookup
from custory.plans.staging import stage
from custory.schemas import UPDATE_SCHEMA
from custory.sources.tables import KeyedTable, Table
from custory.streaming.job import Batch, StreamJob

_SEEN_SCHEMA = "seq bigint, record_key string, kind string, record_ts timestamp"
# Digests do not compress, so truncate them. This length is enough to distinguish updates within a few seconds.
_DIGEST_BYTES = 16


class ResendFilter(StreamJob):
    """Deduplicates updates into `output`/updates, dropping repeats of a lower-`seq` update `within` a time window."""

    def __init__(
        self, spark: SparkSession, output: str, state: str, within: int = 10 * SECOND
    ):
        super().__init__(spark, output, state)
        self.within = within
        self.seen = Table(
            spark,
            f"{state}/seen",
            "seq bigint, content binary, record_ts timestamp, batch string",
        )
        self.updates = KeyedTable(spark, f"{output}/updates", UPDATE_SCHEMA, ["seq"])

    def process(self, batch: Batch) -> None:
        def select_digests(df: DataFrame, digest: Column) -> DataFrame:
            return df.select(
                "seq",
                F.substring(digest, 1, _DIGEST_BYTES).alias("content"),
                "record_ts",
            )

        batch_digests = select_digests(
            batch.rows, activity.content_digest()
        ).withColumn("batch", F.lit(batch.name))
        self.seen.append(batch_digests, batch.name)
        in_range = self.seen.read().where(batch.near(self.within))
        candidates = stage(
            activity.find_resend_candidates(
                select_digests(in_range, F.col("content")), self.within
            )
        )
        prior_seqs = in_range.where(~F.col("batch").eqNullSafe(batch.name)).select(
            "seq"
        )
        affected_digests = (
            candidates.join(prior_seqs, "seq", "left_anti").select("content").distinct()
        )
        candidates = stage(
            lookup(candidates, affected_digests, ["content"], "left_semi")
        )
        resends = activity.find_resends(candidates, self.within).withColumn(
            "is_resend", F.lit(True)
        )

        new_updates = batch.rows.dropDuplicates(["seq"]).withColumn(
            "is_new", F.lit(True)
        )
        new_updates = new_updates.join(prior_seqs, "seq", "left_anti")
        is_new = F.col("is_new").isNotNull()
        is_resend = F.col("is_resend").isNotNull()
        # Insert new updates that are not resends. Delete stored updates that now have a lower-`seq` duplicate.
        changes = new_updates.join(resends, "seq", "full").where(is_new != is_resend)
        self.updates.upsert(changes, batch.name, delete_when=is_resend)

    def result(self) -> DataFrame:
        return self.updates.read()


class PairedChangeStream(StreamJob):
    """Maintains `output`/flags: phone updates that follow an email update for the same key `within` a time window."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        within: int = 10 * MICROS_PER_MINUTE,
    ):
        super().__init__(spark, output, state)
        self.within = within
        flag_schema = (
            "seq bigint, record_key string, record_ts timestamp, "
            "email_updates bigint, email_seq bigint, email_ts timestamp"
        )
        self.seen = Table(spark, f"{state}/seen", _SEEN_SCHEMA)
        self.flags = KeyedTable(spark, f"{output}/flags", flag_schema, ["seq"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            drop_null_keys(stream)
            .where(is_kind("email") | is_kind("phone"))
            .select(self.seen.schema.names)
        )

    def process(self, batch: Batch) -> None:
        new_updates = self.seen.append_new(
            batch.rows, ["seq"], batch.name, batch.near()
        )
        # An update affects flags in its own time bucket and the next. The previous bucket is only read for lookback.
        bucket = period_index("record_ts", self.within)
        buckets = (
            new_updates.withColumn("distance", F.explode(F.lit([-1, 0, 1])))
            .groupBy("record_key", (bucket + F.col("distance")).alias("cell"))
            .agg((F.max("distance") >= 0).alias("is_affected"))
        )
        in_range = (
            self.seen.read()
            .where(batch.near(2 * self.within))
            .withColumn("cell", bucket)
        )
        flags = activity.paired_changes(
            stage(lookup(in_range, buckets, ["record_key", "cell"])), self.within
        )
        self.flags.upsert(flags.where("is_affected"), batch.name)

    def result(self) -> DataFrame:
        return self.flags.read()


class SessionStream(StreamJob):
    """Sessionizes each key's updates into `output`/sessions, splitting on inactivity longer than `gap`.

    Spark's built-in session windows need a watermark to emit results, and process each key in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        gap: int = 30 * MICROS_PER_MINUTE,
    ):
        super().__init__(spark, output, state)
        self.gap = gap
        session_schema = "record_key string, started_at timestamp, ended_at timestamp, update_count bigint, kinds array<string>"
        self.seen = Table(spark, f"{state}/seen", _SEEN_SCHEMA)
        self.sessions = KeyedTable(
            spark, f"{output}/sessions", session_schema, ["record_key", "started_at"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_null_keys(stream).select(self.seen.schema.names)

    def process(self, batch: Batch) -> None:
        new_updates = self.seen.append_new(
            batch.rows, ["seq"], batch.name, batch.near()
        )
        overlaps = (F.col("started_at") <= batch.latest(self.gap)) & (
            F.col("ended_at") >= batch.earliest(self.gap)
        )
        stored = self.sessions.read(
            where=overlaps, among=new_updates.select("record_key")
        )
        merged = activity.merge_sessions(
            activity.build_partial_sessions(new_updates, self.gap).unionByName(stored),
            self.gap,
        )
        self.sessions.replace(stored, merged, batch.name)

    def result(self) -> DataFrame:
        return self.sessions.read()


class HeavyHitterStream(StreamJob):
    """Tracks the most frequent keys and phone numbers in `output`/summary, with a fixed number of `counters` for each.

    It measures load, so every delivered row is counted, including duplicates.
    """

    def __init__(
        self, spark: SparkSession, output: str, state: str, counters: int = 2_000
    ):
        super().__init__(spark, output, state)
        self.counters = counters
        self.items = {"key": F.col("record_key"), "phone": extract_phone_digits()}
        self.summary = Table(
            spark, f"{output}/summary", "dimension string, item string, estimate bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *(item.alias(dimension) for dimension, item in self.items.items())
        )

    def process(self, batch: Batch) -> None:
        items = batch.rows.unpivot([], list(self.items), "dimension", "item").dropna()
        counts = items.groupingSets(
            [["dimension", "item"], ["dimension"]], "dimension", "item"
        ).count()
        merged = self.summary.read().union(counts)
        self.summary.publish(
            summarize_frequent_items(merged, self.counters), batch.name
        )

    def result(self, least_share: float = 0.003) -> DataFrame:
        """Return the items whose estimated count is at least `least_share` of their dimension's `total`."""
        summary = self.summary.read()
        is_total = F.col("item").isNull()
        totals = summary.where(is_total).select(
            "dimension", F.col("estimate").alias("total")
        )
        items = summary.where(~is_total).join(totals, "dimension")
        return items.where(F.col("estimate") >= least_share * F.col("total"))
