"""Queries for the application, broker and system dashboards."""

from pyspark.sql import DataFrame, SparkSession

from custory.metrics import applications, brokers, system
from custory.sources.dataset import Dataset


def subtopology_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source nodes of each sub-topology in each running application."""
    return applications.subtopology_nodes(Dataset(spark, data_dir).metric_samples())


def thread_assigned_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks currently assigned to each thread."""
    return applications.thread_assigned_tasks(Dataset(spark, data_dir).metric_samples())


def thread_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commit, poll and processing metrics per thread over time."""
    return applications.thread_dashboard(Dataset(spark, data_dir).metric_samples())


def thread_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return thread metrics aggregated by scrape job."""
    return applications.thread_dashboard(
        Dataset(spark, data_dir).metric_samples(), by=["job"]
    )


def thread_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each thread's reported rate with the rate derived from its counter."""
    return applications.thread_rate_comparison(
        Dataset(spark, data_dir).metric_samples()
    )


def task_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency, throughput, lateness and dropped records per task over time."""
    return applications.task_dashboard(Dataset(spark, data_dir).metric_samples())


def task_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task metrics aggregated by cluster."""
    return applications.task_dashboard(
        Dataset(spark, data_dir).metric_samples(), by=["cluster_id"]
    )


def task_latency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tasks by end-to-end latency at each timestamp."""
    return applications.task_latency_ranking(Dataset(spark, data_dir).metric_samples())


def node_throughput_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput and latency per processor node, along with overall totals."""
    return applications.node_throughput_dashboard(
        Dataset(spark, data_dir).metric_samples()
    )


def node_latency_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical, minimum and maximum latency per application cluster."""
    return applications.node_latency_dashboard(
        Dataset(spark, data_dir).metric_samples()
    )


def record_cache_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit ratios per record cache over time."""
    return applications.record_cache_dashboard(
        Dataset(spark, data_dir).metric_samples()
    )


def store_traffic_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return writes, reads, deletes and size per state store over time."""
    return applications.store_traffic_dashboard(
        Dataset(spark, data_dir).metric_samples()
    )


def store_metric_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank state stores by each metric at each timestamp."""
    return applications.store_metric_ranking(Dataset(spark, data_dir).metric_samples())


def listener_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and new connections per broker listener over time."""
    return brokers.listener_connections(Dataset(spark, data_dir).metric_samples())


def client_version_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client version's share of connections over time."""
    return brokers.client_version_shares(Dataset(spark, data_dir).metric_samples())


def request_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down broker request time by phase and identify the slowest broker."""
    return brokers.request_time_breakdown(Dataset(spark, data_dir).metric_samples())


def broker_request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down request time by phase for each broker."""
    return brokers.broker_request_times(Dataset(spark, data_dir).metric_samples())


def broker_request_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return broker request rates and queue sizes over time."""
    return brokers.broker_request_load(Dataset(spark, data_dir).metric_samples())


def jvm_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU, garbage collection, memory and thread metrics per instance over time."""
    return system.jvm_dashboard(Dataset(spark, data_dir).metric_samples())


def jvm_uptime_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's uptime and JVM runtime details."""
    return system.jvm_uptime_table(Dataset(spark, data_dir).metric_samples())
