"""Health checks on raw samples: outages, rebalances, latency outliers, store growth and dropped records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custory.functions.instants import MICROS_PER_HOUR, SECOND, period_index
from custory.functions.labels import label, label_text
from custory.metrics import applications
from custory.metrics.operators import RANK_DECIMALS
from custory.metrics.series import (
    SERIES_ID_COLUMNS,
    finite_samples,
    build_metric_filter,
    metric_rate,
    select_metrics,
)
from custory.metrics.system import UPTIME_METRIC
from custory.plans.ordered import OrderedGroups, group_size, previous, row_number
from custory.plans.skew import find_hot_keys
from custory.plans.staging import stage

TASK_KEY_COLUMNS = ("cluster_id", "task_id")
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def scrape_gaps(samples: DataFrame, gap_threshold: int = 15 * SECOND) -> DataFrame:
    """Find gaps between scrapes of each instance. `restarted` is true if uptime decreased across the gap."""
    instance_cols = ["cluster_id", "instance"]
    uptime = F.max(F.when(F.col("metric_name") == UPTIME_METRIC, F.col("sample_value")))
    finite_df = finite_samples(select_metrics(samples, None, *instance_cols))
    scrapes_df = finite_df.groupBy(*instance_cols, "ts").agg(uptime.alias("uptime"))
    lagged_scrapes = OrderedGroups.of(
        stage(scrapes_df), instance_cols, ["ts"]
    ).annotate(before=previous(F.struct("ts", "uptime")))
    gap_micros = F.unix_micros("ts") - F.unix_micros("before.ts")
    gaps_df = lagged_scrapes.rows().where(gap_micros > gap_threshold)
    return gaps_df.select(
        *instance_cols,
        F.col("before.ts").alias("last_seen"),
        F.col("ts").alias("next_seen"),
        (gap_micros / SECOND).alias("gap_seconds"),
        (F.col("uptime") < F.col("before.uptime")).alias("restarted"),
    )


def task_ownership_history(samples: DataFrame) -> DataFrame:
    """Return each task's thread assignments as sequentially numbered time intervals."""
    is_task_counter = build_metric_filter(
        applications.TASK_METRIC_PREFIX + "process_total"
    ) & (label("task_id") != "")
    task_samples_df = stage(
        finite_samples(
            select_metrics(
                samples, is_task_counter, *TASK_KEY_COLUMNS, "instance", "thread_id"
            )
        )
    )
    with_owner_df = task_samples_df.withColumn(
        "owner", F.struct("instance", "thread_id")
    )
    assignments_df = OrderedGroups.of(
        with_owner_df,
        TASK_KEY_COLUMNS,
        ["ts", "instance", "thread_id", *SERIES_ID_COLUMNS],
    ).runs("owner", "ts")
    return assignments_df.select(
        *TASK_KEY_COLUMNS,
        F.col("run_no").alias("stint_no"),
        "instance",
        "thread_id",
        F.col("ts").alias("first_seen"),
        F.col("last_time").alias("last_seen"),
        F.col("run_length").alias("samples"),
        F.col("previous_value.instance").alias("previous_instance"),
    )


def latency_spikes(samples: DataFrame, score_threshold: float = 6.0) -> DataFrame:
    """Find latency samples more than `score_threshold` median absolute deviations (MAD) above their series' median."""
    is_latency = F.col("metric_name").endswith("_latency_avg")
    latencies_df = stage(
        finite_samples(select_metrics(samples, is_latency, label_text=label_text()))
    )
    hot_keys = find_hot_keys(latencies_df, SERIES_ID_COLUMNS)
    deviation = F.col("sample_value") - F.col("baseline")
    baselines_df = stage(
        _median_rows(latencies_df, F.col("sample_value"), "baseline").select(
            *SERIES_ID_COLUMNS, "baseline"
        )
    )
    mad_df = _median_rows(
        hot_keys.join(latencies_df.drop("label_text"), baselines_df),
        F.abs(deviation),
        "spread",
    )
    return (
        hot_keys.join(
            latencies_df, mad_df.select(*SERIES_ID_COLUMNS, "baseline", "spread")
        )
        .withColumn("score", F.try_divide(deviation, "spread"))
        .where(F.col("score") > score_threshold)
        .select(
            "metric_name",
            "label_text",
            "ts",
            "sample_value",
            "baseline",
            "spread",
            "score",
        )
    )


def latency_quantiles(samples: DataFrame) -> DataFrame:
    """Compute approximate quantiles per latency metric and cluster. Negative latencies are dropped as clock errors."""
    latencies_df = finite_samples(
        select_metrics(samples, F.col("metric_name").contains("latency"), "cluster_id")
    )
    approx_quantiles = F.percentile_approx(
        "sample_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        latencies_df.where(F.col("sample_value") >= 0)
        .groupBy("metric_name", "cluster_id")
        .agg(
            F.count("*").alias("samples"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def store_growth_trend(samples: DataFrame, horizon: int = MICROS_PER_HOUR) -> DataFrame:
    """Fit a least-squares line to each store's estimated key count and project it `horizon` past the last sample."""
    is_key_count = build_metric_filter(
        applications.STORE_METRIC_PREFIX, equals={"metric": "estimate-num-keys"}
    )
    key_counts_df = finite_samples(
        select_metrics(samples, is_key_count, label_text=label_text())
    )
    # Averaging large epoch timestamps loses precision, so subtract the origin first using integer arithmetic.
    origin_micros = samples.where(is_key_count).agg(F.unix_micros(F.min("ts"))).scalar()
    elapsed_df = key_counts_df.withColumn(
        "seconds", (F.unix_micros("ts") - origin_micros) / SECOND
    )
    is_constant = F.min("sample_value") == F.max("sample_value")
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope("sample_value", "seconds"))
    projected_keys = F.avg("sample_value") + slope * (
        F.max("seconds") + horizon / SECOND - F.avg("seconds")
    )
    return (
        elapsed_df.groupBy(*SERIES_ID_COLUMNS, "label_text")
        .agg(
            F.count("*").alias("samples"),
            F.max("ts").alias("last_ts"),
            slope.alias("keys_per_second"),
            projected_keys.alias("projected_keys"),
        )
        .where(F.col("samples") > 1)
        .drop(*SERIES_ID_COLUMNS)
    )


def select_dropped_record_counters(samples: DataFrame) -> DataFrame:
    return select_metrics(
        samples,
        build_metric_filter(applications.TASK_METRIC_PREFIX + "dropped_records_total"),
        *TASK_KEY_COLUMNS,
    )


def find_alarm_ticks(
    counters_df: DataFrame, threshold: float, *extra_group_cols: str
) -> DataFrame:
    """Find ticks where a task's drop rate, summed across its series, exceeds `threshold` records per second."""
    rates_df = (
        metric_rate(counters_df, applications.STEP)
        .groupBy(*TASK_KEY_COLUMNS, *extra_group_cols, "tick")
        .agg(F.sum("rate").alias("rate"))
    )
    return rates_df.where(F.round("rate", RANK_DECIMALS) > threshold)


def find_alarm_periods(ticks_df: DataFrame) -> DataFrame:
    """Merge each task's consecutive alarm ticks into periods.

    Runs are built per hour and then merged, so a window partition holds at most one hour's ticks or one task's runs.
    """
    tick_index = period_index("tick", applications.STEP)
    hour = period_index("tick", MICROS_PER_HOUR).alias("hour")
    hourly_runs_df = _merge_adjacent_runs(
        ticks_df.select(
            *TASK_KEY_COLUMNS,
            hour,
            tick_index.alias("first"),
            tick_index.alias("last"),
            F.col("rate").alias("peak_rate"),
        ),
        [*TASK_KEY_COLUMNS, "hour"],
    )
    boundary_cols = (
        F.timestamp_micros(F.col(boundary) * applications.STEP).alias(
            f"{boundary}_tick"
        )
        for boundary in ("first", "last")
    )
    return _merge_adjacent_runs(hourly_runs_df, list(TASK_KEY_COLUMNS)).select(
        *TASK_KEY_COLUMNS, *boundary_cols, "peak_rate"
    )


def _merge_adjacent_runs(runs_df: DataFrame, partition_cols: list[str]) -> DataFrame:
    # Gaps and islands: adjacent runs are preceded by the same number of non-alarm ticks.
    cumulative_alarm_ticks = F.sum(F.col("last") - F.col("first") + 1).over(
        Window.partitionBy(*partition_cols).orderBy("first")
    )
    return (
        runs_df.withColumn("quiet_before", F.col("last") - cumulative_alarm_ticks)
        .groupBy(*partition_cols, "quiet_before")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("peak_rate").alias("peak_rate"),
        )
    )


def _median_rows(samples: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Return the row with the lower median of `value` for each series, adding that value as `output_col`."""
    ordered_groups = OrderedGroups.of(
        samples.withColumn(output_col, value), SERIES_ID_COLUMNS, [output_col, "ts"]
    )
    ranked_df = ordered_groups.annotate(rank=row_number(), size=group_size()).rows()
    return ranked_df.where(F.col("rank") == F.shiftright(F.col("size") + 1, 1))
