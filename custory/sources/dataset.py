"""Access to a directory of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from custory import schemas


@dataclass(frozen=True)
class Dataset:
    """Typed readers for the input tables. Explicit schemas avoid triggering a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def updates(self) -> DataFrame:
        """Read typed name, email and phone updates. Rows with the same `seq` are duplicates."""
        return self._read("customer_updates", schemas.UPDATE_SCHEMA)

    def update_log(self) -> DataFrame:
        """Read the raw records of the update topics."""
        return self._read("update_log", schemas.RECORD_SCHEMA)

    def profile_log(self) -> DataFrame:
        """Read the raw profile changelog, where a customer's full profile is republished as it changes."""
        return self._read("profile_log", schemas.RECORD_SCHEMA)

    def all_logs(self) -> DataFrame:
        return self.update_log().union(self.profile_log())

    def requests(self) -> DataFrame:
        """Read ingest requests that have not yet been written to a log."""
        return self._read("update_requests", schemas.REQUEST_SCHEMA)

    def commits(self) -> DataFrame:
        """Read the offsets committed by consumer groups. Rows with the same `commit_id` are duplicates."""
        return self._read("committed_offsets", schemas.COMMIT_SCHEMA)

    def topic_partitions(self) -> DataFrame:
        return self._read("topic_partitions", schemas.TOPIC_PARTITION_SCHEMA)

    def topic_settings(self) -> DataFrame:
        return self._read("topic_settings", schemas.TOPIC_SETTING_SCHEMA)

    def metric_samples(self) -> DataFrame:
        return self._read("metric_samples", schemas.SAMPLE_SCHEMA)

    def reviews(self) -> DataFrame:
        """Read manual review verdicts for pairs of customers who provided the same phone number."""
        return self._read("alert_reviews", schemas.REVIEW_SCHEMA)
