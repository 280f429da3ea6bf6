"""Test reports on small synthetic inputs against hand-computed results for boundaries, guard conditions and ties."""

from datetime import date

import pytest

from custory import schemas
from custory.metrics import applications
from custory.queries import get_query_catalog
from tests.support import at, make_df, make_record, collect_sorted_rows, sample, update

SECONDS_PER_DAY = 86_400
FEBRUARY = 31 * SECONDS_PER_DAY
MARCH = 59 * SECONDS_PER_DAY
APRIL = 90 * SECONDS_PER_DAY
TABLE_SCHEMAS = {
    "customer_updates": schemas.UPDATE_SCHEMA,
    "profile_log": schemas.RECORD_SCHEMA,
    "metric_samples": schemas.SAMPLE_SCHEMA,
}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, table_name, rows):
        make_df(spark, rows, TABLE_SCHEMAS[table_name]).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
        return get_query_catalog()[query_name](spark, str(tmp_path))

    return run_query


def get_rows_at_time(dashboard_df, seconds=0):
    return [
        row[1:] for row in collect_sorted_rows(dashboard_df) if row[0] == at(seconds)
    ]


def test_snapshot_cutoff_is_inclusive_and_updates_apply_in_arrival_order(answer):
    rows = [
        update(1, "A", "phone", "111", FEBRUARY),
        update(2, "A", "phone", "222", FEBRUARY + 0.000001),
        update(3, "A", "name", "Ann", 50),
        update(4, "A", "name", "Late", 10),
        update(5, "A", "phone", None, MARCH + 1),
    ]
    snapshots = collect_sorted_rows(
        answer("profiles_as_of", "customer_updates", rows),
        "as_of",
        "first_name",
        "phone_number",
    )
    assert snapshots == [
        (at(FEBRUARY), "Late", "111"),
        (at(MARCH), "Late", "222"),
        (at(APRIL), "Late", None),
    ]


def test_coverage_counts_only_valid_values_and_decreases_when_cleared(answer):
    rows = [
        update(1, "A", "name", "Ann", 0),
        update(2, "A", "email", "a@x.test", 1),
        update(3, "A", "phone", "5", SECONDS_PER_DAY - 0.000001),
        update(4, "B", "email", "none", SECONDS_PER_DAY),
        update(5, "B", "phone", "n/a", SECONDS_PER_DAY),
        update(6, "A", "email", None, 3 * SECONDS_PER_DAY),
    ]
    assert collect_sorted_rows(
        answer("profile_coverage_daily", "customer_updates", rows)
    ) == [
        (date(2025, 1, 1), 1, 1, 1, 1, 1, 1),
        (date(2025, 1, 2), 2, 1, 1, 1, 1, 1),
        (date(2025, 1, 4), 2, 0, 1, 0, 1, 0),
    ]


def test_lateness_uses_whole_milliseconds_and_groups_by_stream_time_date(answer):
    event_times = [
        SECONDS_PER_DAY + 0.0009,
        SECONDS_PER_DAY + 0.0001,
        SECONDS_PER_DAY - 0.001,
        SECONDS_PER_DAY - 3,
        SECONDS_PER_DAY + 5,
    ]
    rows = [
        update(seq, "A", "name", "Ann", seconds)
        for seq, seconds in enumerate(event_times)
    ]
    rows.append(update(9, "A", "name", "Ann", 0, partition_id=1))
    assert collect_sorted_rows(
        answer("update_lateness", "customer_updates", rows * 2)
    ) == [
        (0, date(2025, 1, 2), 5, 2, 1_500.5, 3_000),
        (1, date(2025, 1, 1), 1, 0, None, 0),
    ]


def test_audit_normalizes_time_zones_and_distinguishes_null_from_empty(answer):
    one_am_utc = "2025-01-01T01:00:00Z"
    two_am_cet = "2025-01-01T02:00:00+01:00"
    two_am_utc = "2025-01-01T02:00:00Z"
    payload = {
        "$type": "Customer360",
        "names": [{"start": one_am_utc, "element": {}}],
        "emails": [{"start": one_am_utc, "end": one_am_utc}, {"start": two_am_cet}],
        "phones": [
            {"start": two_am_utc, "end": one_am_utc},
            {"start": two_am_utc},
            {"end": two_am_utc},
        ],
    }
    findings_df = answer(
        "profile_document_audit", "profile_log", [make_record(0, "A", payload)] * 2
    )
    assert collect_sorted_rows(findings_df, "list_name", "finding", "occurrences") == [
        ("names", "name_mismatch", 1),
        ("phones", "broken_link", 2),
        ("phones", "closed_tail", 1),
        ("phones", "inverted", 1),
        ("phones", "missing_start", 1),
    ]


def test_growth_trend_is_fitted_to_deduplicated_finite_samples(answer):
    points = [
        ("s", 0, 10),
        ("s", 10, 40),
        ("s", 10, 5),
        ("s", 20, 40),
        ("s", 30, float("nan")),
        ("lone", 0, 1),
    ]
    rows = [
        sample(
            applications.STORE_METRIC_PREFIX,
            t,
            num_keys,
            metric="estimate-num-keys",
            state_id=s,
        )
        for s, t, num_keys in points
    ]
    assert collect_sorted_rows(
        answer("store_growth_trend", "metric_samples", rows)
    ) == [
        (
            "metric=estimate-num-keys,state_id=s",
            3,
            at(20),
            pytest.approx(1.5),
            pytest.approx(45 + 1.5 * 3_600),
        )
    ]


def test_task_latency_averages_exclude_zero_and_samples_expire_at_five_minutes(answer):
    values_by_metric = {
        "process_latency_avg": [0, 4e6],
        "process_rate": [0, 6],
        "process_total": [1, 2],
        "record_lateness_avg": [0],
    }
    rows = [
        sample(
            applications.TASK_METRIC_PREFIX + name,
            0,
            value,
            task_id=task,
            thread_id=str(thread),
        )
        for name, values in values_by_metric.items()
        for thread, value in enumerate(values)
        for task in ("0_1", "all")
    ]
    dashboard_df = answer("task_dashboard", "metric_samples", rows)
    assert collect_sorted_rows(dashboard_df) == [
        (at(second), "", "0_1", 4, 3, 3, None, None) for second in range(0, 300, 2)
    ]


def test_thread_dashboard_includes_zero_ratios_and_excludes_zero_latencies(answer):
    rows = [
        sample(
            f"{applications.THREAD_METRIC_PREFIX}poll_{name}",
            0,
            value,
            instance=str(value),
        )
        for name in ("ratio", "latency_avg")
        for value in (-1, 0, 1)
    ]
    assert get_rows_at_time(answer("thread_dashboard", "metric_samples", rows)) == [
        ("", "", "poll", None, None, 0.5, 1, None)
    ]


def test_thread_overview_sums_counts_and_averages_latencies_per_job(answer):
    points = [("a", 1, 0), ("a", 2, 4), ("a", 3, 8), ("b", 9, 1)]
    rows = [
        sample(
            f"{applications.THREAD_METRIC_PREFIX}commit_{name}",
            0,
            value,
            job=job,
            thread_id=str(total),
        )
        for job, total, latency in points
        for name, value in {"total": total, "latency_avg": latency}.items()
    ]
    assert get_rows_at_time(answer("thread_overview", "metric_samples", rows)) == [
        ("a", "commit", 6, None, None, 6, None),
        ("b", "commit", 9, None, None, 1, None),
    ]


def test_task_overview_averages_over_series_not_tasks(answer):
    points = [
        ("a", "0_0", 1),
        ("a", "0_0", 2),
        ("a", "0_1", 9),
        ("a", "all", 50),
        ("b", "0_0", 7),
    ]
    rows = [
        sample(
            applications.TASK_METRIC_PREFIX + name,
            0,
            value,
            cluster_id=cluster,
            task_id=task,
            thread_id=str(value),
        )
        for cluster, task, value in points
        for name in ("process_rate", "dropped_records_total")
    ]
    overview_df = answer("task_overview", "metric_samples", rows)
    assert get_rows_at_time(overview_df) == [
        ("a", None, 4, None, None, 12),
        ("b", None, 7, None, None, 7),
    ]


def test_latency_ranking_breaks_rounded_ties_by_task_and_can_group_by_instance(spark):
    points = [
        ("0_1", "x", 2.0000004),
        ("0_2", "x", 0),
        ("0_2", "y", 4),
        ("0_3", "x", -1),
    ]
    rows = [
        sample(
            applications.E2E_LATENCY_PREFIX + "avg", 0, value, task_id=task, instance=i
        )
        for task, i, value in points
    ]
    samples_df = make_df(spark, rows, schemas.SAMPLE_SCHEMA)
    assert get_rows_at_time(applications.task_latency_ranking(samples_df)) == [
        ("", "0_1", 2.0000004, 1),
        ("", "0_2", 2, 2),
    ]
    instance_ranking_df = applications.task_latency_ranking(
        samples_df, ["task_id", "instance"]
    )
    assert [row[-1] for row in get_rows_at_time(instance_ranking_df)] == [2, 1, 3]


def test_store_ranking_is_descending_and_excludes_idle_stores(answer):
    put_rates = {"a": 5, "b": 5.0000004, "c": 9, "d": 0}
    rows = [
        sample(
            applications.STORE_METRIC_PREFIX,
            0,
            v,
            metric="put-rate",
            task_id="0_0",
            state_id=s,
        )
        for s, v in put_rates.items()
    ]
    ranking_df = answer("store_metric_ranking", "metric_samples", rows).select(
        "tick", "state_id", "place"
    )
    assert get_rows_at_time(ranking_df) == [("a", 2), ("b", 3), ("c", 1)]


def test_ranks_caches_by_hit_ratio_and_sums_thread_rates(spark):
    ratios = {"a": 0.9, "b": 0.2}
    labels = {"metric": "hit-ratio-avg", "task_id": "0_0"}
    rows = [
        sample(
            applications.CACHE_METRIC_PREFIX, 0, ratio, record_cache_id=cache, **labels
        )
        for cache, ratio in ratios.items()
    ]
    rows += [
        sample(
            applications.THREAD_METRIC_PREFIX + "poll_total", t, n * t, thread_id=str(n)
        )
        for n in (1, 3)
        for t in (0, 10)
    ]
    samples_df = make_df(spark, rows, schemas.SAMPLE_SCHEMA)
    ranking_df = applications.record_cache_dashboard(
        samples_df, "hit_ratio_avg"
    ).select("tick", "record_cache_id", "place")
    assert get_rows_at_time(ranking_df) == [("a", 2), ("b", 1)]
    assert get_rows_at_time(
        applications.thread_rate_comparison(samples_df, by=()), 10
    ) == [("poll", None, 4)]


def test_listener_connections_include_zeros_and_use_max_of_conflicting_samples(answer):
    points = [
        ("in", "a", 2),
        ("in", "a", 3),
        ("in", "b", 4),
        ("out", "a", 0),
        ("odd", "a", float("inf")),
    ]
    rows = [
        sample(
            "socket_server_metrics_connection_count",
            0,
            n,
            listener=listener,
            instance=i,
        )
        for listener, i, n in points
    ]
    listeners_df = answer("listener_connections", "metric_samples", rows)
    assert get_rows_at_time(listeners_df) == [("", "in", 7, None), ("", "out", 0, None)]


def test_client_shares_are_per_cluster_and_null_without_connections(answer):
    points = [("busy", "java", 3), ("busy", "go", 1), ("idle", "java", 0)]
    metric_name = "socket_server_metrics_connections"
    rows = [
        sample(metric_name, 0, count, cluster_id=cluster, clientSoftwareName=client)
        for cluster, client, count in points
    ]
    assert get_rows_at_time(
        answer("client_version_shares", "metric_samples", rows)
    ) == [
        ("busy", "go", "", 1, 0.25),
        ("busy", "java", "", 3, 0.75),
        ("idle", "java", "", 0, None),
    ]


def test_slowest_broker_tie_is_broken_by_ascending_name(answer):
    metric_name = "network_requestmetrics_99thpercentile"
    millis_by_broker = {"c": 8, "b": 8, "a": 2}
    rows = [
        sample(metric_name, 0, millis, name="TotalTimeMs", instance=broker)
        for broker, millis in millis_by_broker.items()
    ]
    breakdown_df = answer("request_time_breakdown", "metric_samples", rows)
    assert get_rows_at_time(
        breakdown_df.select("tick", "percentile_label", "total_ms", "slowest_instance")
    ) == [("99", 6, "b")]


def test_request_times_are_grouped_by_broker_and_percentile(answer):
    points = [
        ("a", 99, "TotalTimeMs", 2),
        ("a", 999, "LocalTimeMs", 5),
        ("b", 99, "TotalTimeMs", 8),
        ("c", 99, "X", 1),
    ]
    rows = [
        sample(
            f"network_requestmetrics_{percentile}thpercentile",
            0,
            millis,
            name=name,
            instance=broker,
        )
        for broker, percentile, name, millis in points
    ]
    request_times_df = answer("broker_request_times", "metric_samples", rows)
    assert get_rows_at_time(
        request_times_df.select(
            "tick", "instance", "percentile_label", "local_ms", "total_ms"
        )
    ) == [
        ("a", "99", None, 2),
        ("a", "999", 5, None),
        ("b", "99", None, 8),
    ]


def test_cpu_rate_excludes_window_start_and_handles_counter_reset(answer):
    rows = [
        sample("process_cpu_seconds_total", second, cpu_seconds)
        for second, cpu_seconds in [(0, 0), (20, 50), (40, 56), (60, 4)]
    ]
    assert get_rows_at_time(answer("jvm_dashboard", "metric_samples", rows), 60) == [
        ("", "", 0.25, None, None, None)
    ]


def test_uptime_table_includes_partially_reported_instances_and_excludes_stale_ones(
    answer,
):
    rows = [
        sample("java_lang_runtime_uptime", 300, 9, instance="up"),
        sample("java_lang_runtime_uptime", 0, 5, instance="stale"),
        sample("jvm_info", 0.000001, 1, instance="known", version="21"),
    ]
    uptime_df = answer("jvm_uptime_table", "metric_samples", rows)
    assert collect_sorted_rows(
        uptime_df, "instance", "uptime_ms", "runtime_version"
    ) == [("known", None, "21"), ("up", 9, None)]


def test_node_throughput_includes_negative_samples_and_sums_totals_across_clusters(
    answer,
):
    points = [
        ("a", "0_0", "total", 5),
        ("a", "0_0", "total", -1),
        ("b", "0_1", "total", 2),
        ("b", "0_1", "rate", 3),
    ]
    rows = [
        sample(
            f"{applications.NODE_METRIC_PREFIX}process_{statistic}",
            0,
            value,
            cluster_id=cluster,
            task_id=task,
            thread_id=str(i),
        )
        for i, (cluster, task, statistic, value) in enumerate(
            [*points, ("a", "all", "total", 100)]
        )
    ]
    assert get_rows_at_time(
        answer("node_throughput_dashboard", "metric_samples", rows)
    ) == [
        ("a", "0_0", "", 4, None, None, 6, 3),
        ("b", "0_1", "", 2, 3, None, 6, 3),
    ]


def test_node_latency_uses_one_second_step_and_non_negative_samples(answer):
    values_by_statistic = {"avg": [0, 6, -1], "min": [1, 2], "max": [7, 9, -1]}
    rows = [
        sample(applications.E2E_LATENCY_PREFIX + statistic, 0, value, task_id=f"0_{i}")
        for statistic, values in values_by_statistic.items()
        for i, value in enumerate(values)
    ]
    rows.append(sample(applications.E2E_LATENCY_PREFIX + "max", 0, 99, task_id="all"))
    assert get_rows_at_time(
        answer("node_latency_dashboard", "metric_samples", rows), 1
    ) == [("", 6, 3, 1, 1.5, 9, 8)]


def test_store_traffic_sums_fetches_and_gets_as_reads_and_keeps_zero_rates(answer):
    points = [
        ("s", "fetch-rate", 2),
        ("s", "get-rate", 3),
        ("s", "put-rate", 0),
        ("other", "flush-rate", 9),
    ]
    rows = [
        sample(
            applications.STORE_METRIC_PREFIX, 0, value, state_id=store, metric=metric
        )
        for store, metric, value in points
    ]
    assert get_rows_at_time(
        answer("store_traffic_dashboard", "metric_samples", rows)
    ) == [("", "", "s", 0, 5, None, None)]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            "subtopology_nodes",
            [
                ("", "app", "", ["d"]),
                ("", "app", "1", ["a", "b"]),
                ("", "app", "x_1", ["c"]),
            ],
        ),
        ("thread_assigned_tasks", [("", "app", "one", "", ["1_10", "1_2"])]),
    ],
)
def test_topology_lists_active_nodes_of_single_application_instances(
    answer, query, expected
):
    instance_apps = [("one", "app"), ("two", "app"), ("two", "rival")]
    rows = [
        sample(applications.INFO_METRIC, 0, 1, instance=instance, application_id=app_id)
        for instance, app_id in instance_apps
    ]
    nodes = [
        ("1_2", "b", 0, 1),
        ("1_10", "a", 0, 0),
        ("x_1_2", "c", 0, 1),
        ("all", "d", 0, 1),
    ]
    rows += [
        sample(
            applications.NODE_METRIC_PREFIX + "process_total",
            second,
            value,
            instance=host,
            task_id=task,
            processor_node_id=node,
        )
        for task, node, second, value in [
            *nodes,
            ("2_0", "ended", 0, 1),
            ("2_0", "ended", 1, None),
        ]
        for host in ("one", "two", "unclaimed")
    ]
    actual = collect_sorted_rows(answer(query, "metric_samples", rows))
    assert [(*key, list(members)) for *key, members in actual] == expected


def test_request_rates_are_summed_across_brokers_and_queue_sizes_are_per_broker(answer):
    rate_metric = "network_requestmetrics_oneminuterate"
    queue_metric = "network_requestchannel_value"
    rows = [
        sample(rate_metric, 0, 50, name="ErrorsPerSec", request="Fetch"),
        sample(queue_metric, 0, 60, name="Size", processor="0"),
    ]
    for broker, value in {"a": 1, "b": 2}.items():
        rows.append(
            sample(
                rate_metric,
                0,
                value,
                name="RequestsPerSec",
                request="Fetch",
                instance=broker,
            )
        )
        rows.append(sample(queue_metric, 0, value, name="Size", instance=broker))
    assert get_rows_at_time(answer("broker_request_load", "metric_samples", rows)) == [
        ("queues", "", "a", "Size", 1),
        ("queues", "", "b", "Size", 2),
        ("requests", "", "", "Fetch", 3),
    ]
