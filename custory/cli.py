"""Command-line interface. Run ``python -m custory <command> --help`` for each job's description and paths."""

import argparse
import math
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custory import schemas
from custory.jobs import ingest, logs, profiles, publish
from custory.metrics import applications, brokers, system
from custory.metrics.operators import build_filtered_dashboard
from custory.operators import consumers, log_stats
from custory.operators.decode import REJECT_REASONS
from custory.operators.events import union_updates, subscribe
from custory.operators.quality import TOLERANT_POLICY, DropPolicy
from custory.queries import OUTPUT_DIR_CONF, get_query_catalog
from custory.session import build_session
from custory.sources.replay import Replay
from custory.sources.tables import Table, read_input_stream, read_input
from custory.sources.topics import Kafka, StoredLog
from custory.stores.histories import HistoryStore
from custory.streaming import activity, alerts, feeds, monitoring
from custory.streaming.consumers import StallStream
from custory.streaming.erasure import ErasureCascade
from custory.streaming.job import DropRateExceeded, run_concurrently
from custory.streaming.profiles import CutoverStream, ProfileStream
from custory.streaming.services import SERVICES, build_service_writers

# Streaming jobs that only require output and state paths, each with its input schema.
STREAMS = {
    "profiles": (ProfileStream, schemas.RECORD_SCHEMA),
    "phone-alerts": (alerts.DocumentAlertStream, schemas.RECORD_SCHEMA),
    "update-feed": (feeds.UpdateFeed, schemas.RECORD_SCHEMA),
    "profile-feed": (feeds.ProfileFeed, schemas.RECORD_SCHEMA),
    "erasure": (ErasureCascade, schemas.RECORD_SCHEMA),
    "traffic": (monitoring.TrafficStream, schemas.RECORD_SCHEMA),
    "current-sharing": (alerts.CurrentSharingStream, schemas.UPDATE_SCHEMA),
    "resend-filter": (activity.ResendFilter, schemas.UPDATE_SCHEMA),
    "paired-changes": (activity.PairedChangeStream, schemas.UPDATE_SCHEMA),
    "sessions": (activity.SessionStream, schemas.UPDATE_SCHEMA),
    "heavy-hitters": (activity.HeavyHitterStream, schemas.UPDATE_SCHEMA),
    "metric-rollup": (monitoring.RollupStream, schemas.SAMPLE_SCHEMA),
    "drop-alarms": (monitoring.DropAlarmStream, schemas.SAMPLE_SCHEMA),
}

DASHBOARDS = {
    "topology": applications.subtopology_nodes,
    "assignments": applications.thread_assigned_tasks,
    "threads": applications.thread_dashboard,
    "thread-rates": applications.thread_rate_comparison,
    "overall-rates": partial(applications.thread_rate_comparison, by=()),
    "tasks": applications.task_dashboard,
    "task-latency": applications.task_latency_ranking,
    "instance-latency": partial(
        applications.task_latency_ranking, by=("task_id", "instance")
    ),
    "nodes": applications.node_throughput_dashboard,
    "node-latency": applications.node_latency_dashboard,
    "caches": applications.record_cache_dashboard,
    "cache-ranking": partial(
        applications.record_cache_dashboard, ranked_by="hit_ratio_avg"
    ),
    "stores": applications.store_traffic_dashboard,
    "store-ranking": applications.store_metric_ranking,
    "listeners": brokers.listener_connections,
    "clients": brokers.client_version_shares,
    "requests": brokers.request_time_breakdown,
    "broker-requests": brokers.broker_request_times,
    "broker-load": brokers.broker_request_load,
    "jvm": system.jvm_dashboard,
    "uptime": system.jvm_uptime_table,
}

CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
OptionSpec = tuple[str, dict]

_COMMANDS: dict[str, tuple[CommandHandler, Sequence[OptionSpec]]] = {}


def command(
    name: str, *options: OptionSpec
) -> Callable[[CommandHandler], CommandHandler]:
    """Register a command handler. Its docstring becomes the help text, and any DataFrame it returns is previewed."""

    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def option(name: str, description: str, **kwargs: object) -> OptionSpec:
    """Build an argparse option spec. The option is required unless it has a default."""
    required_kwargs = (
        {"required": "default" not in kwargs} if name.startswith("--") else {}
    )
    return name, {"help": description, **required_kwargs, **kwargs}


SOURCE_OPTION = option(
    "--source", "Parquet files or folders, or tables that other jobs wrote", nargs="+"
)
OUTPUT_OPTION = option("--output", "where to write the results")
STATE_OPTION = option("--state", "where to keep checkpoints and working tables")
QUARANTINE_OPTION = option(
    "--quarantine", "where to note the records that do not decode"
)
TOPICS_OPTION = option(
    "--topics",
    "the topics to read (default: all in the source)",
    nargs="+",
    default=None,
)
PARTITIONS_OPTION = option(
    "--partitions", "partitions per topic of a stored log", type=int, default=4
)
TOPIC_NAME_OPTIONS = [
    option(f"--{kind}-topic", f"the topic of {kind} updates", default=topic)
    for kind, topic in schemas.UPDATE_TOPICS.items()
]
STREAMING_OPTIONS = [
    SOURCE_OPTION,
    OUTPUT_OPTION,
    STATE_OPTION,
    option(
        "--interval",
        "keep running, with a micro-batch this often (default: catch up and stop)",
        default=None,
    ),
    option(
        "--files-per-batch",
        "the most input files in one micro-batch",
        type=int,
        default=None,
    ),
]
UPDATE_TAG_PREFIX_OPTION = option(
    "--tag-prefix",
    "what consumers expect before an update's type",
    default=schemas.UPDATE_TAG_PREFIX,
)
PROFILE_TAG_PREFIX_OPTION = option(
    "--profile-tag-prefix",
    "likewise for a profile's type",
    default=schemas.PROFILE_TAG_PREFIX,
)
HARD_REASONS_OPTION = option(
    "--hard-reasons",
    "faults that always stop the job",
    nargs="+",
    choices=REJECT_REASONS,
    default=[],
)
THRESHOLD_HELP = "tolerated drops per second and partition"
DROP_POLICY_OPTIONS = [
    option(
        "--threshold", THRESHOLD_HELP, type=float, default=TOLERANT_POLICY.threshold
    ),
    HARD_REASONS_OPTION,
]
OPTIONAL_DROP_POLICY_OPTIONS = [
    option("--threshold", f"{THRESHOLD_HELP} (default: any)", type=float, default=None),
    HARD_REASONS_OPTION,
]
COMMITS_OPTION = option("--commits", "the table of committed offsets")
TIME_HELP = "a time as 'yyyy-MM-dd HH:mm:ss zone'"


def _read(spark: SparkSession, args: argparse.Namespace, schema: str) -> DataFrame:
    return union_updates(*(read_input(spark, path, schema) for path in args.source))


def _read_source_streams(
    spark: SparkSession, args: argparse.Namespace, schema: str
) -> DataFrame:
    return union_updates(
        *(
            read_input_stream(spark, path, schema, args.files_per_batch)
            for path in args.source
        )
    )


def _build_drop_policy(args: argparse.Namespace) -> DropPolicy | None:
    if args.threshold is None and not args.hard_reasons:
        return None
    return DropPolicy(
        math.inf if args.threshold is None else args.threshold,
        hard_reasons=tuple(args.hard_reasons),
    )


def _get_update_topics(args: argparse.Namespace) -> dict[str, str]:
    return {kind: getattr(args, f"{kind}_topic") for kind in schemas.UPDATE_TOPICS}


@command(
    "query",
    option(
        "name",
        "one of the queries below",
        choices=sorted(get_query_catalog()),
        metavar="name",
    ),
    option("--data", "the folder that holds the input tables"),
    option(
        "--output",
        "a folder for the whole result and for all that the job writes",
        default=None,
    ),
)
def run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a dataset folder."""
    spark.conf.set(OUTPUT_DIR_CONF, args.output or "")
    result_df = get_query_catalog()[args.name](spark, args.data)
    return (
        Table(spark, f"{args.output}/result").publish(result_df)
        if args.output
        else result_df
    )


@command(
    "ingest",
    SOURCE_OPTION,
    option("--log", "the stored update log to append to"),
    option("--refused", "where to note refused requests"),
    *TOPIC_NAME_OPTIONS,
    PARTITIONS_OPTION,
    UPDATE_TAG_PREFIX_OPTION,
)
def run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate raw requests and append the accepted ones to the update log."""
    requests_df = _read(spark, args, schemas.REQUEST_SCHEMA)
    topics = _get_update_topics(args)
    receipts_df = ingest.ingest_requests(
        requests_df, args.log, args.refused, topics, args.partitions, args.tag_prefix
    )
    return receipts_df.groupBy("status").count()


@command("profiles", SOURCE_OPTION, TOPICS_OPTION, OUTPUT_OPTION, QUARANTINE_OPTION)
def run_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all customer profiles from raw update records."""
    profiles.build_profiles(
        _read(spark, args, schemas.RECORD_SCHEMA),
        args.output,
        args.quarantine,
        args.topics,
    )


@command("alerts", SOURCE_OPTION, OUTPUT_OPTION, QUARANTINE_OPTION)
def run_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find phone numbers shared by multiple customers in raw profile documents."""
    profiles.alert_shared_phones(
        _read(spark, args, schemas.RECORD_SCHEMA), args.output, args.quarantine
    )


@command(
    "requests-to-alerts",
    SOURCE_OPTION,
    OUTPUT_OPTION,
    *TOPIC_NAME_OPTIONS,
    PARTITIONS_OPTION,
    UPDATE_TAG_PREFIX_OPTION,
)
def run_requests_to_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, build profiles and raise alerts in one batch run."""
    requests_df = _read(spark, args, schemas.REQUEST_SCHEMA)
    profiles.requests_to_alerts(
        requests_df,
        args.output,
        _get_update_topics(args),
        args.partitions,
        args.tag_prefix,
    )


@command("merge-history", SOURCE_OPTION, OUTPUT_OPTION)
def run_merge_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of typed updates into a stored attribute history."""
    HistoryStore(spark, args.output).merge(_read(spark, args, schemas.UPDATE_SCHEMA))


@command(
    "index-phones",
    SOURCE_OPTION,
    OUTPUT_OPTION,
    STATE_OPTION,
    option("--load", "a name for this load, to be reused on a retry"),
)
def run_index_phones(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of typed updates into the stored phone-to-customer index."""
    profiles.index_phone_holders(
        _read(spark, args, schemas.UPDATE_SCHEMA), args.output, args.state, args.load
    )


@command(
    "stream",
    option("job", "the job to run", choices=list(STREAMS)),
    *STREAMING_OPTIONS,
    TOPICS_OPTION,
)
def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job_class, schema = STREAMS[args.job]
    job_class(spark, args.output, args.state).run(
        subscribe(_read_source_streams(spark, args, schema), args.topics), args.interval
    )


@command(
    "backfill",
    option("job", "the job to run", choices=list(STREAMS)),
    SOURCE_OPTION,
    OUTPUT_OPTION,
    STATE_OPTION,
    option(
        "--arrival",
        "the number or time column that orders the source, such as seq or log_offset",
    ),
    option("--parts", "the number of micro-batches", type=int, default=10),
)
def run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a streaming job by replaying a stored table in arrival order before the job goes live."""
    job_class, schema = STREAMS[args.job]
    job_class(spark, args.output, args.state).backfill(
        Replay(_read(spark, args, schema), args.arrival, args.parts)
    )


@command("guarded-profiles", *STREAMING_OPTIONS, TOPICS_OPTION, *DROP_POLICY_OPTIONS)
def run_guarded_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the profile stream, stopping if decode failures violate the drop policy."""
    job = ProfileStream(
        spark, args.output, args.state, args.topics, policy=_build_drop_policy(args)
    )
    job.run(_read_source_streams(spark, args, schemas.RECORD_SCHEMA), args.interval)


@command("guarded-alerts", *STREAMING_OPTIONS, *DROP_POLICY_OPTIONS)
def run_guarded_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream phone alerts from profile documents, stopping if decode failures violate the drop policy."""
    job = alerts.DocumentAlertStream(
        spark, args.output, args.state, policy=_build_drop_policy(args)
    )
    job.run(_read_source_streams(spark, args, schemas.RECORD_SCHEMA), args.interval)


@command(
    "cutover",
    *STREAMING_OPTIONS,
    COMMITS_OPTION,
    option("--group", "the running application's consumer group"),
    PROFILE_TAG_PREFIX_OPTION,
)
def run_cutover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut over from a running profile application, resuming at its committed offsets."""
    job = CutoverStream(spark, args.output, args.state, args.profile_tag_prefix)
    job.restore(
        _read(spark, args, schemas.RECORD_SCHEMA),
        read_input(spark, args.commits, schemas.COMMIT_SCHEMA),
        args.group,
    )
    job.run(_read_source_streams(spark, args, schemas.RECORD_SCHEMA), args.interval)


@command(
    "updates-to-alerts",
    *STREAMING_OPTIONS,
    TOPICS_OPTION,
    option(
        "--only",
        "run just one of the two jobs",
        choices=["profiles", "alerts"],
        default=None,
    ),
    option(
        "--documents",
        "a stored log to pass whole documents through, instead of typed rows",
        default=None,
    ),
    PROFILE_TAG_PREFIX_OPTION,
    *OPTIONAL_DROP_POLICY_OPTIONS,
)
def run_updates_to_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream raw updates into a profile changelog and derive phone alerts from it, using a shared drop policy."""
    policy = _build_drop_policy(args)
    alert_state_path = f"{args.state}/alerts"
    document_log = StoredLog(spark, args.documents) if args.documents else None
    options = {
        "sink": document_log,
        "tag_prefix": args.profile_tag_prefix,
        "policy": policy,
    }
    profile_job = ProfileStream(
        spark, args.output, f"{args.state}/profiles", args.topics, **options
    )
    if document_log:
        alert_job = alerts.DocumentAlertStream(
            spark, f"{args.output}/phone-check", alert_state_path, policy=policy
        )
        changes_df = publish.unwrap_pages(
            document_log.subscribe([schemas.PROFILE_TOPIC])
        )
    else:
        alert_job = alerts.ChangelogAlertStream(spark, args.output, alert_state_path)
        changes_df = profile_job.profiles.changelog.follow()
    writers = {
        "profiles": profile_job.writer(
            _read_source_streams(spark, args, schemas.RECORD_SCHEMA), args.interval
        ),
        "alerts": alert_job.writer(changes_df, args.interval),
    }
    _run_chained_streams(writers, args)


@command(
    "services",
    *STREAMING_OPTIONS,
    option(
        "--bootstrap-servers",
        "Kafka brokers (default: keep the topics as logs under the output)",
        default=None,
    ),
    option("--only", "run just one of the services", choices=SERVICES, default=None),
    *TOPIC_NAME_OPTIONS,
    option(
        "--profile-topic", "the topic of whole profiles", default=schemas.PROFILE_TOPIC
    ),
    option("--alert-topic", "the topic of shared numbers", default=schemas.ALERT_TOPIC),
    PARTITIONS_OPTION,
    UPDATE_TAG_PREFIX_OPTION,
    PROFILE_TAG_PREFIX_OPTION,
    *OPTIONAL_DROP_POLICY_OPTIONS,
)
def run_services(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the ingest, profile and alert services, connected by topics."""
    if args.bootstrap_servers:
        transports = [Kafka(spark, args.bootstrap_servers)] * len(SERVICES)
    else:
        transports = [
            StoredLog(spark, f"{args.output}/{name}/log", args.partitions)
            for name in SERVICES
        ]
    requests_df = _read_source_streams(spark, args, schemas.REQUEST_SCHEMA)
    topics = _get_update_topics(args), args.profile_topic, args.alert_topic
    settings = (
        *topics,
        args.tag_prefix,
        args.profile_tag_prefix,
        _build_drop_policy(args),
    )
    _run_chained_streams(
        build_service_writers(
            requests_df, *transports, args.output, args.state, args.interval, *settings
        ),
        args,
    )


def _run_chained_streams(writers: dict, args: argparse.Namespace) -> None:
    """Run chained streams concurrently if an interval is set; otherwise run each to completion, upstream first."""
    selected_writers = [writers[args.only]] if args.only else list(writers.values())
    for group in (
        [selected_writers]
        if args.interval
        else [[writer] for writer in selected_writers]
    ):
        run_concurrently(group)


@command(
    "topics",
    option("--partitions", "the table of topic partitions"),
    option("--settings", "the table of topic settings"),
    OUTPUT_OPTION,
)
def run_topics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write every topic's partition count and non-default settings as CSV and JSON."""
    partitions_df = read_input(spark, args.partitions, schemas.TOPIC_PARTITION_SCHEMA)
    return logs.write_topic_report(
        partitions_df,
        read_input(spark, args.settings, schemas.TOPIC_SETTING_SCHEMA),
        args.output,
    )


@command(
    "messages-since",
    SOURCE_OPTION,
    option("--since", TIME_HELP),
    option("--topic", "just this topic", default=None),
)
def run_messages_since(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the messages received per topic since a given timestamp."""
    records_df = subscribe(
        _read(spark, args, schemas.RECORD_SCHEMA), [args.topic] if args.topic else None
    )
    return log_stats.messages_since(
        records_df, log_stats.parse_time(spark, args.since)
    ).orderBy("topic")


@command(
    "dashboard",
    option("name", "the dashboard to compute", choices=list(DASHBOARDS)),
    SOURCE_OPTION,
    option("--match", "label=pattern conditions on the series", nargs="+", default=[]),
    option("--since", f"the first tick, {TIME_HELP}", default=None),
    option("--until", f"the last tick, {TIME_HELP}", default=None),
    option("--output", "a table to store the whole dashboard in", default=None),
)
def run_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a dashboard from metric samples."""
    label_matchers = {
        name: pattern
        for name, _, pattern in (condition.partition("=") for condition in args.match)
    }
    since, until = (
        text and log_stats.parse_time(spark, text) for text in (args.since, args.until)
    )
    dashboard_df = build_filtered_dashboard(
        DASHBOARDS[args.name],
        _read(spark, args, schemas.SAMPLE_SCHEMA),
        label_matchers,
        since,
        until,
    )
    return (
        Table(spark, args.output).publish(dashboard_df) if args.output else dashboard_df
    )


@command(
    "lag",
    SOURCE_OPTION,
    COMMITS_OPTION,
    option("--partitions", "the table of topic partitions"),
    OUTPUT_OPTION,
)
def run_lag(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each consumer group's lag behind the log end offsets."""
    commits_df = read_input(spark, args.commits, schemas.COMMIT_SCHEMA)
    records_df = _read(spark, args, schemas.RECORD_SCHEMA)
    lag_df = consumers.consumer_lag(
        commits_df,
        records_df,
        read_input(spark, args.partitions, schemas.TOPIC_PARTITION_SCHEMA),
    )
    return Table(spark, args.output).publish(lag_df).orderBy(F.desc("pending_records"))


@command(
    "stalls",
    *STREAMING_OPTIONS,
    option("--log", "the log that the committing groups read"),
)
def run_stalls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Monitor a stream of offset commits for stalled consumer groups with pending records."""
    job = StallStream(
        spark,
        args.output,
        args.state,
        lambda: read_input(spark, args.log, schemas.RECORD_SCHEMA),
    )
    job.run(_read_source_streams(spark, args, schemas.COMMIT_SCHEMA), args.interval)


@command(
    "repartition",
    SOURCE_OPTION,
    OUTPUT_OPTION,
    option("--partitions", "the new number of partitions per topic", type=int),
)
def run_repartition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a repartitioned copy of a log, preserving per-key record order."""
    logs.repartition_log(
        _read(spark, args, schemas.RECORD_SCHEMA), args.output, args.partitions
    )


@command("compact", SOURCE_OPTION, OUTPUT_OPTION)
def run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a compacted copy of a log, keeping only the latest record for each key."""
    logs.compact_log(_read(spark, args, schemas.RECORD_SCHEMA), args.output)


@command(
    "expire",
    SOURCE_OPTION,
    OUTPUT_OPTION,
    option("--settings", "the table of topic settings"),
    option("--now", TIME_HELP),
)
def run_expire(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a copy of a log without the records that are past their topic's retention period."""
    settings_df = read_input(spark, args.settings, schemas.TOPIC_SETTING_SCHEMA)
    now = log_stats.parse_time(spark, args.now)
    return logs.apply_retention(
        _read(spark, args, schemas.RECORD_SCHEMA), settings_df, now, args.output
    )


@command("erase", SOURCE_OPTION, OUTPUT_OPTION)
def run_erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a copy of a log without the data covered by customer erasure requests."""
    return (
        logs.erase_customers(_read(spark, args, schemas.RECORD_SCHEMA), args.output)
        .groupBy()
        .sum("removed_count")
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="custory", description="Customer histories and alerts on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master (default: that of spark-submit, or local)"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="the number of result rows to preview"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    summaries = (
        f"  {name:31}{query.__doc__.splitlines()[0]}"
        for name, query in sorted(get_query_catalog().items())
    )
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    subparsers.choices["query"].epilog = "\n".join(["queries:", *summaries])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a drop policy violation, 2 on an invalid argument."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("custory", args.master)
    try:
        result_df = args.handler(spark, args)
    except (DropRateExceeded, ValueError) as error:
        print(f"custory: {error}", file=sys.stderr)
        return 1 if isinstance(error, DropRateExceeded) else 2
    if result_df is not None:
        result_df.show(args.show, truncate=60)
    return 0
