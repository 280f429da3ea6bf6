"""Generic time series queries and health checks over metrics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.functions.instants import SECOND
from custory.functions.labels import label_text, with_label_set
from custory.jobs.analysis import label_thread_counters
from custory.metrics import applications, brokers, health, operators, series
from custory.metrics.series import build_metric_filter
from custory.plans.staging import spread
from custory.queries import output_path
from custory.sources.dataset import Dataset

ROLLUP_STEP = 15 * SECOND


def metric_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four dashboard selectors: an unset label match, a regex match and two value filters."""
    reading, no_filter = F.col("reading"), F.lit(True)
    produce_p99_filter = build_metric_filter(
        brokers.REQUEST_METRIC_PREFIX + "99thpercentile",
        equals={"request": "Produce"},
        matches={"name": ".+Ms"},
    )
    selectors = {
        "queues": (
            build_metric_filter(brokers.QUEUE_METRIC, equals={"processor": ""}),
            no_filter,
        ),
        "produce_times": (produce_p99_filter, no_filter),
        "commit_latency": (
            build_metric_filter(
                applications.THREAD_METRIC_PREFIX + "commit_latency_avg"
            ),
            reading > 0,
        ),
        "commit_ratio": (
            build_metric_filter(applications.THREAD_METRIC_PREFIX + "commit_ratio"),
            reading >= 0,
        ),
    }
    return operators.select_named_readings(
        Dataset(spark, data_dir).metric_samples(), selectors, brokers.STEP
    )


def metric_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's labels before and after splitting `task_id` and stripping the port from `instance`."""
    rules = [
        ("subtopology", "$1", "task_id", applications.TASK_ID_PATTERN),
        ("task_partition", "$2", "task_id", applications.TASK_ID_PATTERN),
        ("instance", "$1", "instance", "(.*):.*"),
    ]
    samples = with_label_set(
        spread(Dataset(spark, data_dir).metric_samples())
    ).withColumn("label_text", label_text())
    relabelled = reduce(
        lambda df, rule: operators.metric_relabel(df, *rule), rules, samples
    )
    label_comparison = (
        with_label_set(relabelled)
        .withColumn("new_label_text", label_text())
        .drop("labels", "label_set")
    )
    return series.deduplicate_samples(label_comparison).select(
        "metric_name", "label_text", "ts", "new_label_text", "sample_value"
    )


def metric_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich thread counters with their instance's application ID."""
    return label_thread_counters(
        Dataset(spark, data_dir).metric_samples(), output_path(spark, "ambiguous")
    )


def metric_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric across instances and threads, grouping by all other labels."""
    group_labels = label_text(without=["instance", "thread_id"])
    samples = series.select_metrics(
        Dataset(spark, data_dir).metric_samples(), None, group_labels=group_labels
    )
    aggregations = {
        "series_count": F.count,
        "total": F.sum,
        "mean": F.avg,
        "lowest": F.min,
        "highest": F.max,
    }
    aggregated = operators.metric_aggregate(
        series.resample_series(samples, ROLLUP_STEP),
        ["metric_name", "group_labels"],
        **{name: agg_func("reading") for name, agg_func in aggregations.items()},
    )
    return aggregated.select("metric_name", "group_labels", "tick", *aggregations)


def metric_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's per-second rate over a trailing one-minute window, accounting for resets."""
    is_counter = F.col("metric_name").endswith("_total") | F.col(
        "metric_name"
    ).endswith("_sum")
    counters = series.select_metrics(
        Dataset(spark, data_dir).metric_samples(), is_counter, label_text=label_text()
    )
    return series.metric_rate(counters, ROLLUP_STEP).drop(*series.SERIES_ID_COLUMNS)


def metric_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per series for a dashboard legend."""
    samples = series.select_metrics(
        Dataset(spark, data_dir).metric_samples(), None, label_text=label_text()
    )
    return operators.metric_reduce(samples).drop(*series.SERIES_ID_COLUMNS, "lowest")


def metric_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each label per cluster for dashboard filters."""
    return operators.build_label_catalog(
        Dataset(spark, data_dir).metric_samples(), "cluster_id"
    )


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which an instance reported no metrics, flagging those that include a restart."""
    return health.scrape_gaps(Dataset(spark, data_dir).metric_samples())


def task_ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's thread assignments with their start and end times."""
    return health.task_ownership_history(Dataset(spark, data_dir).metric_samples())


def latency_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find latency samples far above their series' baseline."""
    return health.latency_spikes(Dataset(spark, data_dir).metric_samples())


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each latency metric per cluster."""
    return health.latency_quantiles(Dataset(spark, data_dir).metric_samples())


def store_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state store's key growth rate and forecast its size one hour ahead."""
    return health.store_growth_trend(Dataset(spark, data_dir).metric_samples())
