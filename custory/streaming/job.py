"""Shared infrastructure for streaming jobs: directory layout, checkpointing and the micro-batch abstraction."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from custory.functions.instants import MICROS_PER_HOUR, period_index
from custory.plans.staging import scratch_scope, stage
from custory.sources.replay import Replay

_STOP_MESSAGE_PATTERN = re.compile(
    r"DropRateExceeded: Stopped at topic=(.*), partition=(-?\d+), offset=(-?\d+) \((\w+)\)"
)
_MAX_HOURS = 10_000
_MAX_RANGES = 16


class DropRateExceeded(RuntimeError):
    """Raised when the drop policy does not allow an undecodable record to be skipped."""

    def __init__(self, topic: str, partition_id: int, log_offset: int, reason: str):
        super().__init__(
            f"Stopped at topic={topic}, partition={partition_id}, offset={log_offset} ({reason})"
        )
        self.topic = topic
        self.partition_id = partition_id
        self.log_offset = log_offset
        self.reason = reason


@dataclass(frozen=True)
class Batch:
    """A micro-batch's staged rows and a `name` that is stable when the batch is replayed after a failure."""

    rows: DataFrame
    name: str
    time_column: str

    @cached_property
    def _spans(self) -> list[tuple[int, int]]:
        """A bounded list of time ranges covering all rows, split at the largest gaps so late rows do not widen them."""
        micros = F.unix_micros(self.time_column)
        bounds = F.min(micros), F.max(micros)
        hourly_bounds = (
            self.rows.groupBy(period_index(self.time_column, MICROS_PER_HOUR))
            .agg(F.array(*bounds))
            .take(_MAX_HOURS + 1)
        )
        ranges = sorted(row[1] for row in hourly_bounds if row[0] is not None) or [
            (0, 0)
        ]
        if len(hourly_bounds) > _MAX_HOURS:
            ranges = [self.rows.agg(*bounds).first()]
        indices_by_gap = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )
        split_points = sorted([0, *indices_by_gap[: _MAX_RANGES - 1], len(ranges)])
        return [
            (ranges[start][0], ranges[stop - 1][1])
            for start, stop in pairwise(split_points)
        ]

    def earliest(self, margin: int = 0) -> Column:
        return F.timestamp_micros(F.lit(self._spans[0][0] - margin))

    def latest(self, margin: int = 0) -> Column:
        return F.timestamp_micros(F.lit(self._spans[-1][1] + margin))

    def near(self, margin: int = 0) -> Column:
        """Return a time-range predicate that lets a scan skip most of the stored state.

        It matches every timestamp within `margin` microseconds of a row in the batch, and may match others too.
        """
        range_template = "{0} >= timestamp_micros({1}) AND {0} <= timestamp_micros({2})"
        return F.expr(
            " OR ".join(
                range_template.format(self.time_column, start - margin, end + margin)
                for start, end in self._spans
            )
        )


class StreamJob(ABC):
    """Base class for streaming jobs, with result tables under `output` and checkpoint and state tables under `state`.

    Restarting a job with the same directories resumes it. Writes are identified by micro-batch name, which makes them
    idempotent: a batch that Spark replays performs only the writes it had not already completed.
    """

    output_mode = "append"
    time_column = "record_ts"

    def __init__(self, spark: SparkSession, output: str, state: str):
        self.spark = spark
        self.output = output
        self.state = state

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every `interval` (e.g. '10 seconds'); if omitted, process available data and stop."""
        return self.writer(stream, interval).start()

    def wait(self, query: StreamingQuery) -> None:
        _await_termination(query)

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        self.wait(self.start(stream, interval))

    def backfill(self, replay: Replay) -> None:
        """Replay a stored table, stopping the query after each delivery and resuming it for the next."""
        writer = self.writer(replay.stream)
        for _ in replay.deliveries():
            self.wait(writer.start())

    def writer(
        self, stream: DataFrame, interval: str | None = None
    ) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.state}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint; the query ID, stored in the checkpoint, keeps batch names unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(self.spark):
            self.process(
                Batch(
                    stage(batch_df, self.spark),
                    f"{query_id[:8]}-{batch_id}",
                    self.time_column,
                )
            )


def _await_termination(query: StreamingQuery, timeout: int | None = None) -> bool:
    """Wait for a query to terminate.

    Spark reports a batch failure only as text, so `DropRateExceeded` is reconstructed from the error message.
    """
    try:
        return query.awaitTermination(timeout)
    except StreamingQueryException as error:
        if match := _STOP_MESSAGE_PATTERN.search(str(error)):
            raise DropRateExceeded(
                match[1], int(match[2]), int(match[3]), match[4]
            ) from error
        raise


def run_concurrently(writers: Iterable[DataStreamWriter]) -> None:
    """Run streaming queries concurrently until all terminate. If one fails, stop the others."""
    queries: list[StreamingQuery] = []
    try:
        queries.extend(writer.start() for writer in writers)
        while queries:
            queries = [
                query for query in queries if not _await_termination(query, timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
