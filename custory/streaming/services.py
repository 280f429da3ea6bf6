"""The live pipeline: three streaming services that communicate only through topics.

requests -> ingest -> update topics -> profiles -> profile topic -> alerts -> alert topic
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from custory.jobs.publish import unwrap_pages
from custory.operators.quality import DropPolicy
from custory.schemas import (
    ALERT_TOPIC,
    PROFILE_TAG_PREFIX,
    PROFILE_TOPIC,
    UPDATE_TAG_PREFIX,
    UPDATE_TOPICS,
)
from custory.sources.topics import Transport
from custory.streaming.alerts import DocumentAlertStream
from custory.streaming.feeds import IngestStream
from custory.streaming.profiles import ProfileStream

SERVICES = ("ingest", "profiles", "alerts")


def build_service_writers(
    requests: DataFrame,
    update_transport: Transport,
    profile_transport: Transport,
    alert_transport: Transport,
    output: str,
    state: str,
    interval: str | None = None,
    update_topics: Mapping[str, str] = UPDATE_TOPICS,
    profile_topic: str = PROFILE_TOPIC,
    alert_topic: str = ALERT_TOPIC,
    update_tag_prefix: str = UPDATE_TAG_PREFIX,
    profile_tag_prefix: str = PROFILE_TAG_PREFIX,
    policy: DropPolicy | None = None,
) -> dict[str, DataStreamWriter]:
    """Return unstarted stream writers keyed by service name. Each service resumes from its own checkpoint.

    The three transports carry the update topics, the profile topic and the alert topic; on Kafka they are the same.
    The `policy` applies to both the profile and alert services.
    """
    spark = requests.sparkSession
    paths = {name: (f"{output}/{name}", f"{state}/{name}") for name in SERVICES}
    ingest_job = IngestStream(
        spark, *paths["ingest"], update_transport, update_topics, update_tag_prefix
    )
    profile_job = ProfileStream(
        spark,
        *paths["profiles"],
        None,
        profile_transport,
        profile_topic,
        profile_tag_prefix,
        policy,
    )
    alert_job = DocumentAlertStream(
        spark, *paths["alerts"], alert_transport, alert_topic, policy
    )
    return {
        "ingest": ingest_job.writer(requests, interval),
        "profiles": profile_job.writer(
            update_transport.subscribe(update_topics.values()), interval
        ),
        "alerts": alert_job.writer(
            unwrap_pages(profile_transport.subscribe([profile_topic])), interval
        ),
    }
