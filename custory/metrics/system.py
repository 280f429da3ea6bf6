"""JVM dashboards for applications and brokers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import SECOND
from custory.functions.labels import label
from custory.metrics.operators import metric_aggregate, metric_align, reading_of
from custory.metrics.series import (
    get_latest_readings,
    build_metric_filter,
    select_metrics,
    compute_counter_rates,
    resample_series,
    filter_recent_samples,
)

STEP = 15 * SECOND

UPTIME_METRIC = "java_lang_runtime_uptime"
RUNTIME_INFO_METRIC = "jvm_info"
COUNTERS = {
    "cpu_rate": "process_cpu_seconds_total",
    "gc_share": "jvm_gc_collection_seconds_sum",
}
GAUGES = {"memory_bytes": "jvm_memory_bytes_used", "threads": "jvm_threads_current"}


def jvm_dashboard(samples: DataFrame) -> DataFrame:
    """Return CPU usage, GC time, memory usage and thread count per instance."""
    instance_cols = ["cluster_id", "instance"]
    rates_df = compute_counter_rates(
        select_metrics(
            samples, build_metric_filter(list(COUNTERS.values())), *instance_cols
        ),
        STEP,
    )
    gauges_df = resample_series(
        select_metrics(
            samples, build_metric_filter(list(GAUGES.values())), *instance_cols
        ),
        STEP,
    )
    agg_exprs = {
        alias: F.sum(reading_of(name)) for alias, name in (COUNTERS | GAUGES).items()
    }
    return metric_aggregate(rates_df.unionByName(gauges_df), instance_cols, **agg_exprs)


def jvm_uptime_table(samples: DataFrame) -> DataFrame:
    """Join each instance's uptime to its runtime details, keeping instances that report only one of them."""
    recent_df = filter_recent_samples(samples)
    detail_cols = ["instance", "cluster_id", "runtime", "vendor"]
    uptimes_df = get_latest_readings(
        select_metrics(recent_df, build_metric_filter(UPTIME_METRIC), "instance")
    )
    info_df = select_metrics(
        recent_df,
        build_metric_filter(RUNTIME_INFO_METRIC),
        *detail_cols,
        runtime_version=label("version")
    )
    runtimes_df = get_latest_readings(info_df)
    return metric_align(
        uptimes_df.groupBy("instance").agg(F.sum("reading").alias("uptime_ms")),
        runtimes_df.select(*detail_cols, "runtime_version"),
        ["instance"],
    )
