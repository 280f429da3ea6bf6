"""Streaming jobs for platform monitoring: log traffic, metric rollups and drop-rate alarms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.functions.instants import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_div,
    period_start,
    add_micros,
)
from custory.functions.labels import label_text, with_label_set
from custory.metrics import applications, health
from custory.metrics.operators import metric_reduce
from custory.metrics.series import RATE_RANGE, deduplicate_samples
from custory.operators.decode import decode_updates
from custory.operators.log_stats import payload_bytes
from custory.plans.skew import lookup
from custory.plans.staging import stage
from custory.schemas import PARTITION_KEY
from custory.sources.tables import KeyedTable, Table
from custory.streaming.job import Batch, StreamJob

_OFFSETS_PER_BLOCK = 1024


class TrafficStream(StreamJob):
    """Maintain hourly volume and error statistics for the raw update topics in `output`/hours.

    Duplicates can arrive at any time, so Spark's state store tracks every record, using one set per block of offsets.
    Unlike ``dropDuplicates``, this deduplicates before the shuffle and stores many records in a single state row.
    """

    output_mode = "update"
    time_column = "hour_start"

    def __init__(self, spark: SparkSession, output: str, state: str):
        super().__init__(spark, output, state)
        hourly_schema = (
            "topic string, partition_id bigint, hour_start timestamp, record_count bigint, faulty_count bigint, "
            "null_key_count bigint, payload_bytes bigint, last_offset bigint"
        )
        self.hours = KeyedTable(
            spark, f"{output}/hours", hourly_schema, [*PARTITION_KEY, "hour_start"]
        )
        self.blocks = KeyedTable(
            spark,
            f"{state}/blocks",
            f"{hourly_schema}, block bigint",
            [*self.hours.keys, "block"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        measures = {
            "faulty_count": (F.col("reason").isNotNull(), 2),
            "null_key_count": (F.col("record_key").isNull(), 2),
            "payload_bytes": (F.col("bytes"), 1 << 31),
        }
        # Pack each record into a mixed-radix integer: one digit for its offset within the block and one per measure.
        packed, weight, weights = (
            F.pmod("log_offset", F.lit(_OFFSETS_PER_BLOCK)),
            _OFFSETS_PER_BLOCK,
            {},
        )
        for name, (value, radix) in measures.items():
            packed, weights[name], weight = (
                packed + value.cast("bigint") * weight,
                weight,
                weight * radix,
            )

        def sum_measure(name: str) -> Column:
            digits = F.transform(
                "facts",
                lambda packed: floor_div(packed, weights[name]) % measures[name][1],
            )
            return F.aggregate(
                digits, F.lit(0).cast("bigint"), lambda acc, digit: acc + digit
            )

        blocks = (
            decode_updates(stream.withColumn("bytes", payload_bytes()))
            .withColumn("hour_start", period_start("record_ts", MICROS_PER_HOUR))
            .withColumn("block", floor_div(F.col("log_offset"), _OFFSETS_PER_BLOCK))
            .groupBy(self.blocks.keys)
            .agg(
                F.collect_set(packed).alias("facts"),
                F.max("log_offset").alias("last_offset"),
            )
        )
        totals = {name: sum_measure(name) for name in measures}
        return blocks.withColumns({"record_count": F.size("facts"), **totals}).drop(
            "facts"
        )

    def process(self, batch: Batch) -> None:
        affected_keys = self.blocks.upsert(batch.rows, batch.name).select(
            self.hours.keys
        )
        sums = (
            F.sum(name).alias(name)
            for name in (
                "record_count",
                "faulty_count",
                "null_key_count",
                "payload_bytes",
            )
        )
        by_hour = self.blocks.read(where=batch.near(), among=affected_keys).groupBy(
            self.hours.keys
        )
        self.hours.upsert(
            by_hour.agg(*sums, F.max("last_offset").alias("last_offset")), batch.name
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class RollupStream(StreamJob):
    """Maintain a per-minute rollup of each metric series in `output`/minutes.

    A late row can supersede an already aggregated sample, so affected minutes are recomputed from their samples.
    """

    time_column = "ts"

    def __init__(self, spark: SparkSession, output: str, state: str):
        super().__init__(spark, output, state)
        key_schema = "metric_name string, label_text string, minute_start timestamp"
        stats_schema = (
            "samples bigint, lowest double, highest double, mean double, latest double"
        )
        self.samples = Table(
            spark,
            f"{state}/samples",
            f"{key_schema}, ts timestamp, sample_value double",
        )
        self.minutes = KeyedTable(
            spark,
            f"{output}/minutes",
            f"{key_schema}, {stats_schema}",
            ["metric_name", "label_text", "minute_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        derived_columns = {
            "label_text": label_text(),
            "minute_start": period_start("ts", MICROS_PER_MINUTE),
        }
        return (
            with_label_set(stream)
            .withColumns(derived_columns)
            .select(self.samples.schema.names)
        )

    def process(self, batch: Batch) -> None:
        keys = self.minutes.keys
        affected_keys = (
            self.samples.append(deduplicate_samples(batch.rows), batch.name)
            .select(keys)
            .distinct()
        )
        aggregated = metric_reduce(
            lookup(
                self.samples.read().where(batch.near(MICROS_PER_MINUTE)),
                affected_keys,
                keys,
                "left_semi",
            )
        )
        rollup = aggregated.withColumns(
            {"samples": F.col("finite_samples"), "latest": F.col("latest_finite")}
        )
        self.minutes.upsert(rollup, batch.name, delete_when=F.col("samples") == 0)

    def result(self) -> DataFrame:
        return self.minutes.read()


class DropAlarmStream(StreamJob):
    """Track periods when a task dropped more than `threshold` records per second in `output`/periods."""

    time_column = "ts"

    def __init__(
        self, spark: SparkSession, output: str, state: str, threshold: float = 0.1
    ):
        super().__init__(spark, output, state)
        self.threshold = threshold
        task_schema = "cluster_id string, task_id string"
        sample_schema = f"series_high bigint, series_low bigint, {task_schema}, ts timestamp, sample_value double"
        period_schema = f"{task_schema}, first_tick timestamp, last_tick timestamp, peak_rate double"
        self.samples = Table(spark, f"{state}/samples", sample_schema)
        self.periods = KeyedTable(
            spark,
            f"{output}/periods",
            period_schema,
            [*health.TASK_KEY_COLUMNS, "first_tick"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return health.select_dropped_record_counters(stream)

    def process(self, batch: Batch) -> None:
        """Recompute each affected task from its earliest new sample, or from the start of a period open at that time."""
        task_key = list(health.TASK_KEY_COLUMNS)
        new_samples = self.samples.append(deduplicate_samples(batch.rows), batch.name)
        earliest_changes = new_samples.groupBy(task_key).agg(F.min("ts").alias("since"))
        stale_periods = (
            self.periods.read(among=earliest_changes.select(task_key))
            .join(earliest_changes, task_key)
            .where(add_micros("last_tick", applications.STEP) >= F.col("since"))
        )
        recompute_from = stage(
            earliest_changes.union(stale_periods.select(*task_key, "first_tick"))
            .groupBy(task_key)
            .agg(F.min("since").alias("since"))
        )
        lookback_start = add_micros(
            recompute_from.agg(F.min("since")).scalar(), -RATE_RANGE
        )
        samples = lookup(
            self.samples.read().where(F.col("ts") > lookback_start),
            recompute_from,
            task_key,
        )
        ticks = health.find_alarm_ticks(
            samples.where(F.col("ts") > add_micros("since", -RATE_RANGE)),
            self.threshold,
            "since",
        )
        self.periods.replace(
            stale_periods,
            health.find_alarm_periods(ticks.where(F.col("tick") >= F.col("since"))),
            batch.name,
        )

    def result(self) -> DataFrame:
        return self.periods.read()
