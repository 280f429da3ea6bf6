"""Dashboards for streaming applications: topology, threads, tasks, processors, caches and state stores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import SECOND
from custory.functions.labels import label, label_text, anchor_pattern
from custory.metrics.operators import (
    build_info_lookup,
    metric_aggregate,
    metric_enrich,
    collect_label_values,
    metric_sort,
    reading_if,
    reading_of,
    with_totals,
)
from custory.metrics.series import (
    get_latest_readings,
    build_metric_filter,
    select_metrics,
    compute_counter_rates,
    resample_series,
    filter_recent_samples,
)
from custory.plans.skew import find_hot_keys

STEP = 2 * SECOND
MEASUREMENTS = ("commit", "poll", "process")

# Metric names and prefixes as exported by the applications.
INFO_METRIC = "stream_info"
THREAD_METRIC_PREFIX = "stream_thread_metrics_"
TASK_METRIC_PREFIX = "stream_task_metrics_"
NODE_METRIC_PREFIX = "stream_processor_node_metrics_"
E2E_LATENCY_PREFIX = NODE_METRIC_PREFIX + "record_e2e_latency_"
CACHE_METRIC_PREFIX = "stream_record_cache_metrics"
STORE_METRIC_PREFIX = "stream_state_metrics"

# Task ids have the form <sub-topology>_<partition>.
TASK_ID_PATTERN = "(.*)_(.*)"
NANOS_PER_MILLI = 1_000_000


def subtopology_nodes(samples: DataFrame) -> DataFrame:
    """Return the source nodes in each sub-topology of each running application."""
    running_nodes = _running_nodes(
        filter_recent_samples(samples), F.lit(True), "task_id", "processor_node_id"
    )
    nodes = running_nodes.withColumn(
        "subtopology", F.regexp_extract("task_id", anchor_pattern(TASK_ID_PATTERN), 1)
    )
    return collect_label_values(
        nodes,
        ["cluster_id", "application_id", "subtopology"],
        "processor_node_id",
        "nodes",
    )


def thread_assigned_tasks(samples: DataFrame) -> DataFrame:
    """Return the tasks currently assigned to each thread of each application instance."""
    nodes = _running_nodes(
        filter_recent_samples(samples),
        label("task_id").rlike(r"(?s)\A[0-9]+_."),
        "thread_id",
        "task_id",
    )
    return collect_label_values(
        nodes,
        ["cluster_id", "application_id", "instance", "thread_id"],
        "task_id",
        "task_ids",
    )


def get_instance_applications(samples: DataFrame) -> DataFrame:
    """Return the application each instance reports at each tick; `partners` above 1 indicates a misconfiguration."""
    info = resample_series(_application_info(samples, "cluster_id"), STEP)
    return build_info_lookup(
        info, ["cluster_id", "instance", "tick"], ["application_id"]
    )


def thread_counters_by_application(
    samples: DataFrame, application_lookup: DataFrame
) -> DataFrame:
    """Enrich thread counter readings with the application id from `get_instance_applications`."""
    is_counter = build_metric_filter(_thread_metric_names("total"))
    counters = select_metrics(
        samples, is_counter, "cluster_id", "instance", label_text=label_text()
    )
    hot_keys = find_hot_keys(counters, ["cluster_id", "instance"])
    enriched = metric_enrich(
        resample_series(counters, STEP), application_lookup, hot_keys, also_on=["tick"]
    )
    return enriched.select(
        "metric_name",
        "label_text",
        "tick",
        "application_id",
        F.col("reading").alias("product"),
    )


def thread_dashboard(
    samples: DataFrame, by: Sequence[str] = ("job", "thread_id")
) -> DataFrame:
    """Aggregate the total, rate, time ratio, latency and batch size of commit, poll and process operations.

    Returns a row per thread, or per group of threads if `by` omits labels.
    """
    statistic = F.col("figure")
    reading = F.col("reading")
    return metric_aggregate(
        resample_series(
            _thread_series(
                samples, "total", "rate", "ratio", "latency_avg", "records_avg"
            ),
            STEP,
        ),
        [*by, "measurement"],
        total=F.sum(reading_if(statistic == "total")),
        rate=F.sum(reading_if(statistic == "rate")),
        ratio=F.avg(reading_if((statistic == "ratio") & (reading >= 0))),
        latency_avg=F.avg(reading_if((statistic == "latency_avg") & (reading > 0))),
        records_avg=F.avg(reading_if(statistic == "records_avg")),
    )


def thread_rate_comparison(
    samples: DataFrame, by: Sequence[str] = ("job", "thread_id")
) -> DataFrame:
    """Compare each thread's reported rate with the rate computed from its counter, summed over labels not in `by`."""
    reported = resample_series(_thread_series(samples, "rate"), STEP)
    computed = compute_counter_rates(_thread_series(samples, "total"), STEP)
    return metric_aggregate(
        reported.unionByName(computed),
        [*by, "measurement"],
        reported_rate=F.sum(reading_if(F.col("figure") == "rate")),
        computed_rate=F.sum(reading_if(F.col("figure") == "total")),
    )


def task_dashboard(
    samples: DataFrame, by: Sequence[str] = ("cluster_id", "task_id")
) -> DataFrame:
    """Aggregate task latency, throughput, record lateness and dropped records.

    Returns a row per task, regardless of which thread runs it, or per group of tasks if `by` omits labels.
    """
    suffixes = (
        "process_latency_avg",
        "process_rate",
        "process_total",
        "record_lateness_avg",
        "dropped_records_total",
    )
    latency, rate, total, lateness, dropped = (
        reading_of(TASK_METRIC_PREFIX + suffix) for suffix in suffixes
    )
    return metric_aggregate(
        _task_readings(
            samples,
            build_metric_filter([TASK_METRIC_PREFIX + suffix for suffix in suffixes]),
            "task_id",
        ),
        by,
        latency_ms=F.avg(F.when(latency > 0, latency)) / NANOS_PER_MILLI,
        process_rate=F.avg(rate),
        process_total=F.sum(total),
        lateness_ms=F.avg(F.when(lateness > 0, lateness)),
        dropped_total=F.sum(dropped),
    )


def task_latency_ranking(
    samples: DataFrame, by: Sequence[str] = ("task_id",)
) -> DataFrame:
    """Rank all tasks at each tick by ascending mean end-to-end latency. `by` may add labels such as instance."""
    task_keys = ["cluster_id", *by]
    latencies = _task_readings(
        samples, build_metric_filter(E2E_LATENCY_PREFIX + "avg"), *by
    ).where(F.col("reading") >= 0)
    return metric_sort(
        metric_aggregate(latencies, task_keys, latency_ms=F.avg("reading")),
        "latency_ms",
        ["tick"],
        task_keys,
    )


def node_throughput_dashboard(samples: DataFrame) -> DataFrame:
    """Return records processed, rate and latency per processor node, along with totals across all nodes."""
    metric_names = {
        "process_total": NODE_METRIC_PREFIX + "process_total",
        "process_rate": NODE_METRIC_PREFIX + "process_rate",
        "latency_ms": E2E_LATENCY_PREFIX + "avg",
    }
    nodes = metric_aggregate(
        _task_readings(
            samples,
            build_metric_filter(list(metric_names.values())),
            "task_id",
            "processor_node_id",
        ),
        ["cluster_id", "task_id", "processor_node_id"],
        **{column: F.sum(reading_of(name)) for column, name in metric_names.items()},
    )
    return with_totals(
        nodes,
        ["tick"],
        overall_total=F.sum("process_total"),
        overall_rate=F.sum("process_rate"),
    )


def node_latency_dashboard(samples: DataFrame) -> DataFrame:
    """Return the average, minimum and maximum end-to-end latency per cluster at one-second resolution."""
    metric_names = [
        E2E_LATENCY_PREFIX + statistic for statistic in ("avg", "min", "max")
    ]
    avg_latency, min_latency, max_latency = map(reading_of, metric_names)
    return metric_aggregate(
        _task_readings(samples, build_metric_filter(metric_names), step=SECOND).where(
            F.col("reading") >= 0
        ),
        ["cluster_id"],
        sum_of_avg=F.sum(avg_latency),
        mean_of_avg=F.avg(avg_latency),
        lowest=F.min(min_latency),
        mean_of_min=F.avg(min_latency),
        highest=F.max(max_latency),
        mean_of_max=F.avg(max_latency),
    )


def record_cache_dashboard(
    samples: DataFrame, ranked_by: str | None = None
) -> DataFrame:
    """Return the hit ratios of each record cache, averaged over tasks, threads and instances.

    If `ranked_by` names a ratio column, drop rows where it is null and rank the caches by it at each tick, ascending.
    """
    ratio_metrics = {
        f"hit_ratio_{statistic}": f"hit-ratio-{statistic}"
        for statistic in ("min", "avg", "max")
    }
    cache_keys = ["cluster_id", "record_cache_id"]
    caches = metric_aggregate(
        _task_readings(
            samples,
            build_metric_filter(CACHE_METRIC_PREFIX)
            & label("metric").isin(*ratio_metrics.values()),
            "record_cache_id",
            "metric",
        ),
        cache_keys,
        **{
            column: F.avg(reading_if(F.col("metric") == metric))
            for column, metric in ratio_metrics.items()
        },
    )
    return (
        metric_sort(caches.dropna(subset=ranked_by), ranked_by, ["tick"], cache_keys)
        if ranked_by
        else caches
    )


def store_traffic_dashboard(samples: DataFrame) -> DataFrame:
    """Return the write, read and remove rates and the estimated key count of each state store."""
    metrics_by_column = {
        "put_rate": ["put-rate"],
        "read_rate": ["fetch-rate", "get-rate"],
        "remove_rate": ["remove-rate"],
        "key_estimate": ["estimate-num-keys"],
    }
    store_keys = ["cluster_id", "store_type", "state_id"]
    metric_filter = build_metric_filter(STORE_METRIC_PREFIX) & label("metric").isin(
        [metric for metrics in metrics_by_column.values() for metric in metrics]
    )
    return metric_aggregate(
        resample_series(
            select_metrics(samples, metric_filter, *store_keys, "metric"), STEP
        ),
        store_keys,
        **{
            column: F.sum(reading_if(F.col("metric").isin(metrics)))
            for column, metrics in metrics_by_column.items()
        },
    )


def store_metric_ranking(samples: DataFrame) -> DataFrame:
    """Rank active state stores by descending total for each store metric and tick."""
    store_keys = ["cluster_id", "store_type", "state_id"]
    active_readings = _task_readings(
        samples,
        build_metric_filter(STORE_METRIC_PREFIX),
        "store_type",
        "state_id",
        "metric",
    ).where(F.col("reading") > 0)
    totals = metric_aggregate(
        active_readings, ["metric", *store_keys], total=F.sum("reading")
    )
    return metric_sort(totals, "total", ["tick", "metric"], store_keys, descending=True)


def _thread_metric_names(*statistics: str) -> list[str]:
    return [
        f"{THREAD_METRIC_PREFIX}{measurement}_{statistic}"
        for measurement in MEASUREMENTS
        for statistic in statistics
    ]


def _thread_series(samples: DataFrame, *statistics: str) -> DataFrame:
    measurement, statistic = (
        F.regexp_extract("metric_name", f"{THREAD_METRIC_PREFIX}([a-z]+)_(.+)", group)
        for group in (1, 2)
    )
    metric_filter = build_metric_filter(_thread_metric_names(*statistics))
    return select_metrics(
        samples,
        metric_filter,
        "job",
        "thread_id",
        measurement=measurement,
        figure=statistic,
    )


def _task_readings(
    samples: DataFrame, condition: Column, *labels: str, step: int = STEP
) -> DataFrame:
    """Resample the matching per-task series, excluding rollups across all tasks."""
    return resample_series(
        select_metrics(
            samples, condition & label("task_id").contains("_"), "cluster_id", *labels
        ),
        step,
    )


def _application_info(samples: DataFrame, *labels: str) -> DataFrame:
    is_application_info = build_metric_filter(INFO_METRIC) & (
        label("application_id") != ""
    )
    return select_metrics(
        samples, is_application_info, "instance", "application_id", *labels
    )


def _running_nodes(
    recent_samples: DataFrame, condition: Column, *labels: str
) -> DataFrame:
    """Return the source nodes currently reporting metrics, enriched with their instance's application id."""
    nodes = select_metrics(
        recent_samples,
        build_metric_filter(NODE_METRIC_PREFIX + "process_total") & condition,
        "cluster_id",
        "instance",
        *labels,
    )
    application_lookup = build_info_lookup(
        get_latest_readings(_application_info(recent_samples)),
        ["instance"],
        ["application_id"],
    )
    return metric_enrich(
        get_latest_readings(nodes),
        application_lookup,
        find_hot_keys(nodes, ["instance"]),
    )
