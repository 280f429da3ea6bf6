"""Derive consumer group lag, delays, replays and stalls from committed offsets.

A commit holds the next offset that a group will read in a partition, or null if its offset was deleted. Commits
are ordered by `commit_id`, never by time. Offsets are matched to records in one ordered pass over each partition,
which avoids comparing each commit with all of its partition's records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import floor_div, add_micros, utc_date
from custory.operators.events import drop_null_keys
from custory.plans.ordered import (
    OrderedGroups,
    following,
    group_size,
    last_so_far,
    previous,
    row_number,
    running_max,
    running_sum,
)
from custory.plans.skew import lookup
from custory.plans.staging import stage
from custory.schemas import ATTRIBUTE_KINDS, PARTITION_KEY, RECORD_ID_COLUMNS

GROUP_PARTITION_KEY = ("group_id", *PARTITION_KEY)

_RECORDS_PER_BLOCK = 64


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit's `committed_offset` and `committed_at` per group and partition, even for a rewind."""
    latest_commit = F.max_by(
        F.struct(F.col("log_offset").alias("committed_offset"), "committed_at"),
        "commit_id",
    )
    return (
        commits.groupBy(*GROUP_PARTITION_KEY)
        .agg(latest_commit.alias("last"))
        .select(*GROUP_PARTITION_KEY, "last.*")
    )


def consumer_lag(
    commits: DataFrame, records: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Compute each group's lag, in offsets and in records, for every partition of the topics it consumes.

    Without a committed offset, lag is measured from the beginning of the log, where the group would start.
    """
    committed_offsets = stage(get_committed_offsets(commits))
    offset = F.col("log_offset")
    known_partitions = committed_offsets.select(*PARTITION_KEY).union(
        partitions.select(*PARTITION_KEY)
    )
    partition_offsets = records.select(*RECORD_ID_COLUMNS).unionByName(
        known_partitions, allowMissingColumns=True
    )
    bounds = partition_offsets.groupBy(*PARTITION_KEY).agg(
        F.min(offset).alias("start"), (F.max(offset) + 1).alias("end_offset")
    )
    group_positions = stage(
        lookup(
            committed_offsets.select("group_id", "topic").distinct(),
            bounds.fillna(0, ["start", "end_offset"]),
            ["topic"],
        )
        .join(committed_offsets, list(GROUP_PARTITION_KEY), "left")
        .withColumn("log_offset", F.coalesce("committed_offset", "start"))
    )
    return _with_backlog(group_positions, records).select(
        *GROUP_PARTITION_KEY,
        "committed_offset",
        "committed_at",
        "end_offset",
        F.greatest(F.col("end_offset") - offset, F.lit(0)).alias("offset_lag"),
        "pending_records",
        "oldest_pending_ts",
    )


def consumption_delay(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate the delay from each record to the first commit past its offset, per group, topic and day.

    `records` must be deduplicated. Only records between a group's minimum and maximum committed offsets are included.
    Negative delays are clamped to zero.
    """
    offsets = (
        commits.dropna(subset="log_offset")
        .groupBy(*GROUP_PARTITION_KEY, "log_offset")
        .agg(F.min("committed_at").alias("at"))
    )
    ordered_offsets = _order_by_offset_desc(offsets, GROUP_PARTITION_KEY).annotate(
        start=following("log_offset"), earliness=running_max(-F.unix_millis("at"))
    )
    offset_ranges = (
        ordered_offsets.rows()
        .dropna(subset="start")
        .select(
            *GROUP_PARTITION_KEY,
            "start",
            F.col("log_offset").alias("stop"),
            "earliness",
        )
    )
    delay = F.greatest(-F.col("earliness") - F.unix_millis("record_ts"), F.lit(0))
    daily_keys = ["group_id", "topic", "record_day"]
    delays = stage(
        _join_offset_ranges(
            offset_ranges, records.select(*RECORD_ID_COLUMNS, "record_ts")
        )
        .withColumns({"record_day": utc_date("record_ts"), "delay": delay})
        .select(*daily_keys, "delay", "partition_id", "record_no")
    )
    ranked = OrderedGroups.of(
        delays, daily_keys, ["delay", "partition_id", "record_no"]
    )
    is_at_or_above_p95 = 100 * F.col("rank") >= 95 * F.col("records")
    return (
        ranked.annotate(rank=row_number(), records=group_size())
        .rows()
        .groupBy(daily_keys)
        .agg(
            F.count("*").alias("record_count"),
            F.avg("delay").alias("mean_delay_ms"),
            F.min(F.when(is_at_or_above_p95, F.col("delay"))).alias("p95_delay_ms"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def replay_audit(commits: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize the valid `updates` consumed more than once after an offset rewind, per group, key and kind."""
    ordered_commits = OrderedGroups.of(
        commits.dropna(subset="log_offset"), GROUP_PARTITION_KEY, ["commit_id"]
    ).distinct()
    forward_commits = (
        ordered_commits.annotate(before=previous("log_offset"))
        .rows()
        .where(F.col("before") < F.col("log_offset"))
    )
    boundaries = forward_commits.select(
        *GROUP_PARTITION_KEY,
        F.stack(F.lit(2), "before", F.lit(1), "log_offset", F.lit(-1)).alias(
            "start", "step"
        ),
    )
    read_deltas = stage(
        boundaries.groupBy(*GROUP_PARTITION_KEY, "start")
        .agg(F.sum("step").alias("step"))
        .where(F.col("step") != 0)
    )
    offset_ranges = OrderedGroups.of(
        read_deltas, GROUP_PARTITION_KEY, ["start"]
    ).annotate(reads=running_sum("step"), stop=following("start"))

    entries = drop_null_keys(updates).where(F.col("kind").isin(ATTRIBUTE_KINDS))
    entries = entries.select(
        *RECORD_ID_COLUMNS, "record_key", "kind", "record_ts"
    ).distinct()
    return (
        _join_offset_ranges(offset_ranges.rows().where(F.col("reads") > 1), entries)
        .groupBy("group_id", "record_key", "kind")
        .agg(
            F.count("*").alias("replayed_records"),
            F.sum(F.col("reads") - 1).alias("extra_entries"),
            F.min("record_ts").alias("earliest_ts"),
        )
    )


def collapse_repeated_commits(commits: DataFrame) -> DataFrame:
    """Collapse consecutive commits of the same offset into runs, per group and partition.

    `commits` must be deduplicated. `next_commit_id` is null for the last run.
    """
    offset = F.struct("log_offset")
    with_neighbors = OrderedGroups.of(
        commits, GROUP_PARTITION_KEY, ["commit_id"]
    ).annotate(before=previous(offset), next_commit_id=following("commit_id"))
    run_start_id = F.when(~offset.eqNullSafe(F.col("before")), F.col("commit_id"))
    return (
        with_neighbors.annotate(first_commit_id=last_so_far(run_start_id))
        .rows()
        .groupBy(*GROUP_PARTITION_KEY, "first_commit_id", "log_offset")
        .agg(
            F.min("committed_at").alias("first_seen"),
            F.max("committed_at").alias("last_seen"),
            F.count("*").alias("commit_count"),
            F.max_by("next_commit_id", "commit_id").alias("next_commit_id"),
        )
    )


def stalls(runs: DataFrame, records: DataFrame, patience: int) -> DataFrame:
    """Return the staged commit `runs` that lasted more than `patience` microseconds while a record was pending."""
    long_runs = runs.dropna(subset="log_offset").where(
        F.col("last_seen") > add_micros("first_seen", patience)
    )
    backlogged_runs = _with_backlog(long_runs, records).where(
        F.col("waiting").isNotNull()
    )
    return (
        backlogged_runs.withColumn(
            "stalled_since", F.greatest("first_seen", "waiting.record_ts")
        )
        .where(F.col("last_seen") > add_micros("stalled_since", patience))
        .select(
            "first_commit_id",
            *GROUP_PARTITION_KEY,
            F.col("log_offset").alias("committed_offset"),
            F.col("waiting.log_offset").alias("waiting_offset"),
            "stalled_since",
            "last_seen",
            "commit_count",
            F.col("next_commit_id").isNull().alias("is_open"),
        )
    )


def _order_by_offset_desc(offsets: DataFrame, keys: tuple[str, ...]) -> OrderedGroups:
    return OrderedGroups.of(
        stage(offsets.withColumn("countdown", F.bitwise_not("log_offset"))),
        keys,
        ["countdown"],
    )


def _with_backlog(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Add the backlog from each offset onward: `pending_records`, `oldest_pending_ts` and `waiting` (first record)."""
    combined = records.select(*RECORD_ID_COLUMNS, "record_ts").unionByName(
        positions.select(*RECORD_ID_COLUMNS), allowMissingColumns=True
    )
    is_record = F.col("record_ts").isNotNull()
    offsets = combined.groupBy(*RECORD_ID_COLUMNS).agg(
        F.min("record_ts").alias("record_ts"), F.bool_or(~is_record).alias("asked")
    )
    running_stats = _order_by_offset_desc(offsets, PARTITION_KEY).annotate(
        pending_records=running_sum(is_record.cast("int")),
        age=running_max(-F.unix_micros("record_ts")),
        waiting=last_so_far(F.when(is_record, F.struct("log_offset", "record_ts"))),
    )
    oldest_pending_ts = F.timestamp_micros(-F.col("age")).alias("oldest_pending_ts")
    backlogs = (
        running_stats.rows()
        .where("asked")
        .select(*RECORD_ID_COLUMNS, "pending_records", oldest_pending_ts, "waiting")
    )
    return lookup(positions, backlogs, RECORD_ID_COLUMNS)


def _join_offset_ranges(offset_ranges: DataFrame, records: DataFrame) -> DataFrame:
    """Join offset ranges [`start`, `stop`) to their partition's records, adding a `record_no` to each record.

    Offsets can have arbitrarily large gaps, so both sides are first mapped to record numbers and then joined on
    fixed-size blocks of those numbers.
    """
    offset_ranges = stage(offset_ranges)
    partition_keys = list(PARTITION_KEY)
    boundaries = offset_ranges.select(
        *partition_keys, F.explode(F.array("start", "stop")).alias("log_offset")
    ).distinct()
    # A boundary has a null `tie`, so it sorts before the records at the same offset.
    combined = records.withColumn("tie", F.monotonically_increasing_id()).unionByName(
        boundaries, allowMissingColumns=True
    )
    is_record = F.col("tie").isNotNull()
    ordered = OrderedGroups.of(stage(combined), partition_keys, ["log_offset", "tie"])
    numbered = stage(
        ordered.annotate(record_no=running_sum(is_record.cast("int"))).rows()
    )

    numbered_ranges = offset_ranges
    for boundary in ("start", "stop"):
        counts = (
            numbered.where(~is_record)
            .select(*RECORD_ID_COLUMNS, "record_no")
            .toDF(*partition_keys, boundary, f"below_{boundary}")
        )
        numbered_ranges = numbered_ranges.join(counts, [*partition_keys, boundary])
    first_record_no = F.col("below_start") + 1
    last_record_no = F.col("below_stop")
    blocks = F.explode(
        F.sequence(
            floor_div(first_record_no, _RECORDS_PER_BLOCK),
            floor_div(last_record_no, _RECORDS_PER_BLOCK),
        )
    )
    records_with_block = numbered.where(is_record).withColumn(
        "block", floor_div(F.col("record_no"), _RECORDS_PER_BLOCK)
    )
    joined = (
        numbered_ranges.where(first_record_no <= last_record_no)
        .withColumn("block", blocks)
        .join(records_with_block, [*partition_keys, "block"])
    )
    return joined.where(F.col("record_no").between(first_record_no, last_record_no))
