"""Handling of undecodable records in streaming jobs that consume raw records."""

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.functions.instants import SECOND
from custory.operators.events import filter_valid
from custory.operators.quality import DropPolicy, drop_rate_gate, get_rejected_records
from custory.plans.staging import stage
from custory.schemas import PARTITION_KEY, RECORD_ID_COLUMNS, REJECT_SCHEMA
from custory.sources.tables import Table
from custory.streaming.job import Batch, DropRateExceeded, StreamJob

_STREAM_ORDER = ("record_ts", *RECORD_ID_COLUMNS)


class DecodingJob(StreamJob):
    """Base class for jobs that decode raw records and write undecodable ones to `output`/quarantine.

    Without a `policy`, undecodable records never stop the job. A policy expects input ordered by record timestamp.
    At the first record that violates it, all earlier records are published and `DropRateExceeded` is raised.
    `output`/handled tracks the position of each processed or skipped record, so a restart with a more lenient policy
    resumes from the failed record.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        policy: DropPolicy | None = None,
    ):
        super().__init__(spark, output, state)
        self.policy = policy
        self.quarantine = Table(spark, f"{output}/quarantine", REJECT_SCHEMA)
        self.handled = Table(spark, f"{output}/handled", REJECT_SCHEMA)
        self.last_stop = Table(spark, f"{output}/last_stop", REJECT_SCHEMA)

    @abstractmethod
    def apply(self, records: DataFrame, batch: Batch) -> None:
        """Update the job's tables with the valid `records` of a micro-batch."""

    def process(self, batch: Batch) -> None:
        if self.policy:
            self._handle_until_stop(batch)
        else:
            self._handle(batch)

    def progress(self, records: DataFrame) -> DataFrame:
        """Return processed, skipped and pending counts and the failed offset per source partition. Requires a policy."""
        totals = records.groupBy(*PARTITION_KEY).agg(
            F.count_distinct("log_offset").alias("total")
        )
        grouped = self.handled.read().groupBy(*PARTITION_KEY)
        counts = grouped.agg(
            F.count_if(F.col("reason").isNull()).alias("processed"),
            F.count("reason").alias("skipped"),
        )
        failed_offsets = self.last_stop.read().select(
            *PARTITION_KEY, F.col("log_offset").alias("failed_offset")
        )
        pending_count = (F.col("total") - F.col("processed") - F.col("skipped")).alias(
            "pending"
        )
        return (
            totals.join(counts, list(PARTITION_KEY), "left")
            .fillna(0, ["processed", "skipped"])
            .join(failed_offsets, list(PARTITION_KEY), "left")
            .select(
                *PARTITION_KEY, "processed", "skipped", pending_count, "failed_offset"
            )
        )

    def _handle(self, batch: Batch) -> None:
        self.quarantine.append_new(
            get_rejected_records(batch.rows),
            RECORD_ID_COLUMNS,
            batch.name,
            batch.near(),
        )
        self.apply(filter_valid(batch.rows), batch)

    def _handle_until_stop(self, batch: Batch) -> None:
        pending = stage(
            self.handled.unseen(batch.rows, RECORD_ID_COLUMNS, batch.near())
        )
        failure_df = stage(self._first_failure(pending, batch))
        failed_record = failure_df.select(*RECORD_ID_COLUMNS, "reason").first()
        if failed_record:
            pending = pending.where(
                F.struct(*_STREAM_ORDER)
                < failure_df.select(F.struct(*_STREAM_ORDER)).scalar()
            )
        # A batch may be split across several runs, so each sub-batch is named by its starting point and row count.
        if row_count := pending.count():
            sub_batch = replace(
                batch,
                rows=pending,
                name=f"{batch.name}-{self.handled.version()}-{row_count}",
            )
            self._handle(sub_batch)
            self.handled.append(pending, sub_batch.name)
        if failed_record or self.last_stop.exists():
            self.last_stop.publish(failure_df, f"{batch.name}-{self.handled.version()}")
        if failed_record:
            raise DropRateExceeded(*failed_record)

    def _first_failure(self, pending: DataFrame, batch: Batch) -> DataFrame:
        prior_rejects = get_rejected_records(
            self.handled.read().where(batch.near(self.policy.seconds * SECOND))
        )
        pending_rejects = get_rejected_records(pending).withColumn(
            "is_pending", F.lit(True)
        )
        decisions = drop_rate_gate(
            pending_rejects.unionByName(prior_rejects, allowMissingColumns=True),
            self.policy,
        )
        return (
            decisions.where(F.col("is_pending") & (F.col("decision") == "FAIL"))
            .orderBy(*_STREAM_ORDER)
            .limit(1)
        )
