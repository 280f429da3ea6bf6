"""Tests for physical plan properties that cannot be checked from query results."""

import re

import pytest

from custory.operators import log_upkeep
from custory.plans.staging import stage
from custory.queries import get_query_catalog
from tests.support import at


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query_name: str) -> str:
        get_query_catalog()[query_name](spark, str(data_root / "sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_update_log", 1),
        ("attribute_history", 1),
        ("customer360", 1),
        ("contact_history_repair", 1),
        ("metric_rate", 2),
    ],
)
def test_core_steps_run_in_jvm_and_reuse_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert nodes(plan, "Exchange") - plan.count("RoundRobinPartitioning") == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["explode_profile_phones", "ingest_updates", "payload_field_census"]
)
def test_filters_do_not_duplicate_json_parsing(plan_of, name):
    # A single node contains the initial parse plus two fallback calls for input that exceeds the parser's limits.
    assert [
        line.count("parseJson")
        for line in plan_of(name).splitlines()
        if "parseJson" in line
    ] == [3]


def test_expired_and_erased_records_are_filtered_before_shuffle(awkward, capsys):
    records = awkward.update_log()
    start_offsets = stage(
        log_upkeep.compute_retention_offsets(records, awkward.topic_settings(), at(0))
    )
    retained_by_cutoff = {
        "start_offset": log_upkeep.drop_expired_records(records, start_offsets),
        "erased_until": log_upkeep.drop_erased_records(
            records, stage(log_upkeep.get_erasure_requests(records))
        ),
    }
    for cutoff_column, retained_df in retained_by_cutoff.items():
        retained_df.explain()
        _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange hashpartitioning")
        assert cutoff_column in pre_shuffle_plan


def test_scans_prune_columns_and_push_down_filters(plan_of):
    assert "payload" not in plan_of("messages_since")
    assert re.search(
        r"PushedFilters: \[In\(metric_name", plan_of("listener_connections")
    )
    assert "GreaterThan(ts," in plan_of("jvm_uptime_table")
    assert "phone:struct<phone_number:string>" in plan_of("phone_change_notices")
