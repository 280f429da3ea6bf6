"""Tests that each query with a SQL specification returns the same rows as that SQL does in DuckDB."""

import pytest

from custory.queries import get_query_catalog, list_sql_queries
from tests.support import assert_matches_spec

QUERIES = get_query_catalog()

# Batch queries whose plans change for hot keys or long lists. Streaming queries are covered in test_streams.
SKEW_AWARE_QUERIES = [
    "abuse_link_distance",
    "abuse_risk_scores",
    "alert_changelog",
    "attribute_history",
    "concurrent_phone_sharing",
    "consumer_lag",
    "consumption_delay",
    "contact_history_repair",
    "customer_erasure",
    "drop_rate_gate",
    "golden_records",
    "history_incremental_merge",
    "key_id_conflicts",
    "latency_spikes",
    "log_retention",
    "metric_enrich",
    "metric_label_values",
    "offset_audit",
    "phone_change_notices",
    "phone_handovers",
    "profile_build",
    "profile_changelog",
    "profile_document_diffs",
    "replay_audit",
    "scrape_gaps",
    "shared_email_alerts",
    "shared_phone_alerts",
    "stage_counts",
    "task_ownership_history",
]


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_spec(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_matches_spec(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_skew_handling_preserves_results_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_spec(QUERIES[name](spark, awkward_dir), name, awkward_dir)
