"""Queries for consumer group lag, consumption delay and replays."""

from pyspark.sql import DataFrame, SparkSession

from custory.operators import consumers
from custory.operators.events import read_updates
from custory.schemas import RECORD_ID_COLUMNS
from custory.sources.dataset import Dataset


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag behind the log end offset, per partition."""
    dataset = Dataset(spark, data_dir)
    return consumers.consumer_lag(
        dataset.commits(), dataset.all_logs(), dataset.topic_partitions()
    )


def consumption_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay from record timestamp to offset commit, per consumer group, topic and day."""
    dataset = Dataset(spark, data_dir)
    logs = (
        log.select(*RECORD_ID_COLUMNS, "record_ts").distinct()
        for log in (dataset.update_log(), dataset.profile_log())
    )
    return consumers.consumption_delay(dataset.commits(), DataFrame.union(*logs))


def replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with duplicate history entries caused by a consumer group replaying their updates."""
    dataset = Dataset(spark, data_dir)
    return consumers.replay_audit(dataset.commits(), read_updates(dataset.update_log()))
