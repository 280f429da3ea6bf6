"""Select metric series and resample them at regular intervals.

A *series* is a metric name plus its non-empty labels. A *sample* is its value at one timestamp; duplicates resolve to
the maximum value. A *tick* is a multiple of the step since the Unix epoch. The *reading* at a tick is the series'
latest sample in the last five minutes; there is no reading if that sample is null, NaN or infinite.

Selection projects only the labels a query needs, so the label map is never shuffled. Windows are partitioned by
series and time block, which bounds partition size regardless of series length.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custory.functions.instants import MICROS_PER_MINUTE, SECOND, floor_div
from custory.functions.labels import label, anchor_pattern, with_label_set
from custory.plans.staging import spread

LOOKBACK = 5 * MICROS_PER_MINUTE
RATE_RANGE = 60 * SECOND

# The two halves of a 128-bit fingerprint of a series' name and non-empty labels.
SERIES_ID_COLUMNS = ("series_high", "series_low")

# Lookback periods per time block. About 1 in _BLOCK_SPANS samples is replicated into the next block.
_BLOCK_SPANS = 10
# Samples compress so well that even a file split this small takes a core several seconds to process.
_SPLIT_BYTES = 2 << 20


def is_finite(value: Column | str = "sample_value") -> Column:
    """Return a condition that is false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def build_metric_filter(
    metric_names: str | Sequence[str],
    equals: Mapping[str, str] | None = None,
    matches: Mapping[str, str] | None = None,
) -> Column:
    """Build a filter on raw samples from metric names, exact label values ('' for unset) and full-match regexes."""
    condition = F.col("metric_name").isin(
        [metric_names] if isinstance(metric_names, str) else list(metric_names)
    )
    for name, value in (equals or {}).items():
        condition &= label(name) == value
    for name, pattern in (matches or {}).items():
        condition &= label(name).rlike(anchor_pattern(pattern))
    return condition


def select_metrics(
    samples: DataFrame, condition: Column | None, *labels: str, **derived_cols: Column
) -> DataFrame:
    """Select matching samples with their series ID, `metric_name`, the requested `labels` and `derived_cols`."""
    matching_df = (
        spread(samples, _SPLIT_BYTES) if condition is None else samples.where(condition)
    )
    return with_label_set(matching_df).select(
        F.xxhash64("metric_name", "label_set").alias(SERIES_ID_COLUMNS[0]),
        F.xxhash64("label_set", "metric_name").alias(SERIES_ID_COLUMNS[1]),
        "metric_name",
        *(label(name).alias(name) for name in labels),
        *(expr.alias(name) for name, expr in derived_cols.items()),
        "ts",
        "sample_value",
    )


def get_series_columns(series_df: DataFrame) -> list[str]:
    """Return the columns that describe the series: all except the timestamp and sample value."""
    return [name for name in series_df.columns if name not in ("ts", "sample_value")]


def deduplicate_samples(series_df: DataFrame) -> DataFrame:
    return series_df.groupBy(*get_series_columns(series_df), "ts").agg(
        F.max("sample_value").alias("sample_value")
    )


def finite_samples(series_df: DataFrame) -> DataFrame:
    return deduplicate_samples(series_df).where(is_finite())


def resample_series(
    series_df: DataFrame, step: int, lookback: int = LOOKBACK
) -> DataFrame:
    """Forward-fill each series within `lookback`, returning `reading` and `sample_ts` for each `tick` that has a reading."""
    series_cols = get_series_columns(series_df)
    latest_per_tick_df = (
        series_df.groupBy(
            *series_cols, _ceil_to_tick(F.unix_micros("ts"), step).alias("first_tick")
        )
        .agg(F.max(F.struct("ts", "sample_value")).alias("sample"))
        .select(*series_cols, "sample.*")
    )
    block_window = Window.partitionBy(*SERIES_ID_COLUMNS, "block").orderBy("ts")
    next_sample_tick = _ceil_to_tick(
        F.unix_micros(F.lead("ts").over(block_window)), step
    )
    return (
        _explode_to_time_blocks(latest_per_tick_df, step, lookback)
        .withColumn("last_tick", F.least("last_tick", next_sample_tick - 1))
        .where(is_finite() & (F.col("first_tick") <= F.col("last_tick")))
        .withColumn("tick", F.explode(F.sequence("first_tick", "last_tick")))
        .select(
            *series_cols,
            _tick_to_timestamp(step),
            F.col("sample_value").alias("reading"),
            F.col("ts").alias("sample_ts"),
        )
    )


def metric_rate(
    series_df: DataFrame, step: int, rate_range: int = RATE_RANGE
) -> DataFrame:
    """Compute `increase`, `resets` and per-second `rate` over the trailing `rate_range` for each counter and `tick`.

    A decrease is treated as a counter reset and contributes the new value. The rate requires at least two finite
    samples and is computed between the first and last, without extrapolating to the range boundaries.
    """
    series_cols = get_series_columns(series_df)
    value = F.col("sample_value")
    block_window = Window.partitionBy(*SERIES_ID_COLUMNS, "block").orderBy("ts")
    previous_value = F.lag(value).over(block_window)
    # A delta contributes only to ticks whose range contains both of its samples.
    deltas_df = _explode_to_time_blocks(
        finite_samples(series_df), step, rate_range
    ).select(
        *series_cols,
        "block",
        "first_tick",
        F.lag("last_tick").over(block_window).alias("last_tick"),
        (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(block_window))).alias(
            "elapsed"
        ),
        (value < previous_value).alias("is_reset"),
        F.when(value < previous_value, value)
        .otherwise(value - previous_value)
        .alias("rise"),
    )
    return (
        deltas_df.where(F.col("first_tick") <= F.col("last_tick"))
        .withColumn("tick", F.explode(F.sequence("first_tick", "last_tick")))
        .groupBy(*series_cols, "block", "tick")
        .agg(
            F.sum("rise").alias("increase"),
            F.count_if("is_reset").alias("resets"),
            (F.sum("rise") / (F.sum("elapsed") / SECOND)).alias("rate"),
        )
        .select(*series_cols, _tick_to_timestamp(step), "increase", "resets", "rate")
    )


def compute_counter_rates(series_df: DataFrame, step: int) -> DataFrame:
    """Return counter rates with the same schema as `resample_series`, so that one panel can show both."""
    rates_df = (
        metric_rate(series_df, step)
        .drop("increase", "resets")
        .withColumnRenamed("rate", "reading")
    )
    return rates_df.withColumn("sample_ts", F.col("tick"))


def filter_recent_samples(samples: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Keep samples within `lookback` of the latest timestamp. The bound is a literal, so the scan can skip files."""
    latest_micros = samples.agg(F.unix_micros(F.max("ts"))).first()[0] or 0
    return samples.where(
        F.col("ts") > F.timestamp_micros(F.lit(latest_micros - lookback))
    )


def get_latest_readings(series_df: DataFrame) -> DataFrame:
    """Return each series' latest value if it is finite. Expects series selected from `filter_recent_samples`."""
    latest_value = F.max(F.struct("ts", "sample_value"))["sample_value"]
    return (
        series_df.groupBy(*get_series_columns(series_df))
        .agg(latest_value.alias("reading"))
        .where(is_finite("reading"))
    )


def _ceil_to_tick(micros: Column, step: int) -> Column:
    """Return the index of the first tick at or after `micros`."""
    return floor_div(micros + (step - 1), step)


def _tick_to_timestamp(step: int) -> Column:
    return F.timestamp_micros(F.col("tick") * step).alias("tick")


def _explode_to_time_blocks(samples: DataFrame, step: int, lookback: int) -> DataFrame:
    """Replicate each sample into the one or two blocks it is valid in, clamping `first_tick` and `last_tick` to each."""
    ticks_per_block = _BLOCK_SPANS * (lookback // step + 1)
    first_tick = _ceil_to_tick(F.unix_micros("ts"), step)
    last_tick = _ceil_to_tick(F.unix_micros("ts") + lookback, step) - 1
    blocks = F.sequence(
        floor_div(first_tick, ticks_per_block), floor_div(last_tick, ticks_per_block)
    )
    block_start = F.col("block") * ticks_per_block
    return samples.withColumn("block", F.explode(blocks)).withColumns(
        {
            "first_tick": F.greatest(first_tick, block_start),
            "last_tick": F.least(last_tick, block_start + (ticks_per_block - 1)),
        }
    )
