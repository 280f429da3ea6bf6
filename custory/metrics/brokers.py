"""Message broker dashboards: connections, request latency and load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import SECOND
from custory.functions.labels import label
from custory.metrics.operators import (
    metric_aggregate,
    reading_if,
    reading_of,
    with_totals,
)
from custory.metrics.series import build_metric_filter, select_metrics, resample_series

STEP = 5 * SECOND

# Metric names and prefixes exported by the brokers.
SOCKET_METRIC_PREFIX = "socket_server_metrics_"
REQUEST_METRIC_PREFIX = "network_requestmetrics_"
QUEUE_METRIC = "network_requestchannel_value"

PERCENTILES = ("50", "75", "95", "99", "999")
# Maps each request breakdown column to its `name` label value.
REQUEST_METRICS = {
    "request_queue_ms": "RequestQueueTimeMs",
    "local_ms": "LocalTimeMs",
    "remote_ms": "RemoteTimeMs",
    "response_queue_ms": "ResponseQueueTimeMs",
    "response_send_ms": "ResponseSendTimeMs",
    "total_ms": "TotalTimeMs",
    "request_bytes": "RequestBytes",
}

_REQUEST_KEY = ["cluster_id", "request", "percentile_label"]


def listener_connections(samples: DataFrame) -> DataFrame:
    """Return the open connection count and new connections per second for each listener."""
    metric_names = {
        "connections": SOCKET_METRIC_PREFIX + "connection_count",
        "creation_rate": SOCKET_METRIC_PREFIX + "connection_creation_rate",
    }
    group_cols = ["cluster_id", "listener"]
    return metric_aggregate(
        resample_series(
            select_metrics(
                samples, build_metric_filter(list(metric_names.values())), *group_cols
            ),
            STEP,
        ),
        group_cols,
        **{alias: F.sum(reading_of(name)) for alias, name in metric_names.items()},
    )


def client_version_shares(samples: DataFrame) -> DataFrame:
    """Compute each client software version's share of connections per cluster."""
    software_cols = {
        "software": label("clientSoftwareName"),
        "software_version": label("clientSoftwareVersion"),
    }
    series_df = select_metrics(
        samples,
        build_metric_filter(SOCKET_METRIC_PREFIX + "connections"),
        "cluster_id",
        **software_cols,
    )
    versions_df = metric_aggregate(
        resample_series(series_df, STEP),
        ["cluster_id", *software_cols],
        connections=F.sum("reading"),
    )
    with_totals_df = with_totals(
        versions_df, ["tick", "cluster_id"], overall=F.sum("connections")
    )
    return with_totals_df.withColumn(
        "share", F.try_divide("connections", "overall")
    ).drop("overall")


def broker_request_times(samples: DataFrame) -> DataFrame:
    """Return the latency breakdown per broker, request type and percentile."""
    return _average_request_metrics(
        _request_series(samples), [*_REQUEST_KEY, "instance"]
    )


def request_time_breakdown(samples: DataFrame) -> DataFrame:
    """Average the latency breakdown across brokers per request type and percentile, and report the slowest broker."""
    series_df = _request_series(samples)
    # Aggregating a string forces a sort-based aggregate, so run it separately from the averages on only the rows it needs.
    slowest_df = metric_aggregate(
        resample_series(
            series_df.where(F.col("name") == REQUEST_METRICS["total_ms"]), STEP
        ),
        _REQUEST_KEY,
        slowest_instance=F.min(F.struct(-F.col("reading"), "instance"))["instance"],
    )
    return _average_request_metrics(series_df, _REQUEST_KEY).join(
        slowest_df, ["tick", *_REQUEST_KEY], "left"
    )


def broker_request_load(samples: DataFrame) -> DataFrame:
    """Build two panels: cluster-wide requests per second by type, and queue sizes per broker."""
    is_request_rate = build_metric_filter(
        REQUEST_METRIC_PREFIX + "oneminuterate", equals={"name": "RequestsPerSec"}
    )
    series_df = select_metrics(
        samples,
        is_request_rate | build_metric_filter(QUEUE_METRIC, equals={"processor": ""}),
        "cluster_id",
        panel=F.when(is_request_rate, "requests").otherwise("queues"),
        instance=F.when(is_request_rate, "").otherwise(label("instance")),
        subject=F.when(is_request_rate, label("request")).otherwise(label("name")),
    )
    group_cols = ["panel", "cluster_id", "instance", "subject"]
    return metric_aggregate(
        resample_series(series_df, STEP), group_cols, total=F.sum("reading")
    )


def _request_series(samples: DataFrame) -> DataFrame:
    is_percentile = build_metric_filter(
        [
            f"{REQUEST_METRIC_PREFIX}{percentile}thpercentile"
            for percentile in PERCENTILES
        ]
    )
    is_request_metric = is_percentile & label("name").isin(*REQUEST_METRICS.values())
    percentile = F.regexp_extract("metric_name", "[0-9]+", 0)
    return select_metrics(
        samples,
        is_request_metric,
        "cluster_id",
        "request",
        "name",
        "instance",
        percentile_label=percentile,
    )


def _average_request_metrics(series_df: DataFrame, by: list[str]) -> DataFrame:
    agg_exprs = {
        alias: F.avg(reading_if(F.col("name") == name))
        for alias, name in REQUEST_METRICS.items()
    }
    return metric_aggregate(resample_series(series_df, STEP), by, **agg_exprs)
