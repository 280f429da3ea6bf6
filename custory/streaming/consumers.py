"""Streaming stall detection on consumer group offset commits."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.functions.instants import MICROS_PER_MINUTE
from custory.operators.consumers import (
    GROUP_PARTITION_KEY,
    collapse_repeated_commits,
    stalls,
)
from custory.plans.skew import lookup
from custory.plans.staging import stage
from custory.schemas import COMMIT_SCHEMA
from custory.sources.tables import KeyedTable, Table
from custory.streaming.job import Batch, StreamJob

_RUN_KEY_SCHEMA = (
    "first_commit_id bigint, group_id string, topic string, partition_id bigint"
)
_STALL_SCHEMA = (
    "committed_offset bigint, waiting_offset bigint, stalled_since timestamp, last_seen timestamp, "
    "commit_count bigint, is_open boolean"
)


class StallStream(StreamJob):
    """Maintains `output`/stalls: periods when a consumer group kept committing the same offset despite a backlog.

    Each batch recomputes every affected group and partition from the run containing its earliest new commit, so a late
    commit can split, extend or retract a stall. `read_log` is called for each batch because the log keeps growing.
    """

    time_column = "committed_at"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        read_log: Callable[[], DataFrame],
        patience: int = 5 * MICROS_PER_MINUTE,
    ):
        super().__init__(spark, output, state)
        self.read_log, self.patience = read_log, patience
        run_key = [*GROUP_PARTITION_KEY, "first_commit_id"]
        self.commits = Table(spark, f"{state}/commits", COMMIT_SCHEMA)
        self.runs = KeyedTable(
            spark, f"{state}/runs", f"{_RUN_KEY_SCHEMA}, next_commit_id bigint", run_key
        )
        self.stalls = KeyedTable(
            spark, f"{output}/stalls", f"{_RUN_KEY_SCHEMA}, {_STALL_SCHEMA}", run_key
        )

    def process(self, batch: Batch) -> None:
        start_id = F.col("since")
        new_commits = self.commits.append_new(
            batch.rows, ["commit_id"], batch.name, batch.near()
        )
        affected = new_commits.groupBy(*GROUP_PARTITION_KEY).agg(
            F.min("commit_id").alias("since")
        )
        stored_runs = lookup(
            self.runs.read(among=affected.select(*GROUP_PARTITION_KEY)),
            affected,
            GROUP_PARTITION_KEY,
        )
        stale_runs = stage(
            stored_runs.where(
                F.coalesce(F.col("next_commit_id") > start_id, F.lit(True))
            )
        )
        lower_bounds = affected.union(
            stale_runs.select(*GROUP_PARTITION_KEY, "first_commit_id")
        )
        commits = lookup(
            self.commits.read(),
            lower_bounds.groupBy(*GROUP_PARTITION_KEY).agg(
                F.min(start_id).alias("since")
            ),
            GROUP_PARTITION_KEY,
        )
        new_runs = stage(
            collapse_repeated_commits(
                stage(commits.where(F.col("commit_id") >= start_id))
            )
        )

        stale_stalls = self.stalls.read(among=stale_runs.select(self.stalls.keys))
        self.stalls.replace(
            stale_stalls, stalls(new_runs, self.read_log(), self.patience), batch.name
        )
        self.runs.replace(stale_runs, new_runs, batch.name)

    def result(self) -> DataFrame:
        return self.stalls.read()
