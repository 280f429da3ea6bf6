"""Tests comparing sketch estimates with exact results on the sf0.01 dataset and synthetic edge-case data."""

from datetime import date, timedelta

import pytest

from custory.jobs.analysis import estimate_active_customers
from custory.operators.sketches import estimate_active_keys
from custory.queries import contacts, metrics, streams
from custory.sources.dataset import Dataset
from custory.sources.tables import Table
from tests.support import collect_sorted_rows, connect_duckdb

PHONE_DIGITS_SQL = "regexp_replace(phone.phone_number, '[^0-9]', '', 'g')"


@pytest.fixture(params=["sf0.01", "awkward"])
def dataset(request, spark, data_root, awkward):
    return (
        awkward
        if request.param == "awkward"
        else Dataset(spark, str(data_root / request.param))
    )


@pytest.fixture
def exact(dataset):
    with connect_duckdb(dataset.folder) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def test_active_customer_estimates_are_within_five_percent(
    spark, dataset, exact, tmp_path
):
    keys_by_day = dict(
        exact(
            "SELECT record_ts::DATE, list(record_key) FROM customer_updates WHERE record_key NOTNULL GROUP BY 1"
        )
    )

    def get_expected_count(day: date, window_days: int):
        return pytest.approx(
            len(
                {
                    key
                    for days_ago in range(window_days)
                    for key in keys_by_day.get(day - timedelta(days_ago), [])
                }
            ),
            rel=0.05,
        )

    rows = collect_sorted_rows(
        estimate_active_customers(dataset.updates(), str(tmp_path))
    )
    assert rows == [
        (
            day,
            get_expected_count(day, 1),
            get_expected_count(day, 7),
            get_expected_count(day, 30),
        )
        for day in sorted(keys_by_day)
    ]
    sketches_df = Table(spark, tmp_path).read()
    assert collect_sorted_rows(
        estimate_active_keys(sketches_df, date(2025, 2, 1), date(2025, 2, 11))
    ) == [(get_expected_count(date(2025, 2, 11), 11),)]


def test_known_phone_screen_has_no_false_negatives_and_few_false_positives(
    spark, dataset, exact
):
    expected = exact(
        f"""SELECT {PHONE_DIGITS_SQL} AS digits, count(DISTINCT seq) FILTER (record_ts >= '2025-03-01') AS later,
                   min(record_ts) < '2025-03-01'
            FROM customer_updates WHERE kind = 'phone' AND digits NOTNULL GROUP BY 1 HAVING later > 0 ORDER BY 1"""
    )
    rows = collect_sorted_rows(contacts.known_phone_screen(spark, dataset.folder))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    outcomes = [
        (is_known, predicted_known)
        for (*_, is_known), (*_, predicted_known) in zip(expected, rows, strict=True)
    ]
    assert (True, False) not in outcomes
    assert outcomes.count((False, True)) <= 0.02 * outcomes.count((False, False))


def test_latency_quantiles_are_within_rank_error(spark, dataset, exact):
    groups = exact("""SELECT metric_name, cluster_id, list(value) FROM (
               SELECT metric_name, coalesce(labels['cluster_id'], '') AS cluster_id, max(sample_value) AS value
               FROM metric_samples WHERE contains(metric_name, 'latency')
               GROUP BY 1, 2, ts, list_sort([e FOR e IN map_entries(labels) IF e.value <> '']))
           WHERE isfinite(value) AND value >= 0 GROUP BY 1, 2 ORDER BY 1, 2""")
    for row, (*group_key, values) in zip(
        collect_sorted_rows(metrics.latency_quantiles_approx(spark, dataset.folder)),
        groups,
        strict=True,
    ):
        assert row[:3] == (*group_key, len(values))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * len(values) - 1
            )


@pytest.mark.parametrize("dataset", ["sf0.01"], indirect=True)
def test_all_heavy_hitters_are_detected(spark, dataset, exact):
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            streams.heavy_hitters_stream(spark, dataset.folder)
        )
    }
    for dimension, item_sql in {
        "key": "record_key",
        "phone": f"CASE kind WHEN 'phone' THEN {PHONE_DIGITS_SQL} END",
    }.items():
        counts = dict(
            exact(
                f"SELECT {item_sql} AS item, count(*) FROM customer_updates WHERE item NOTNULL GROUP BY 1"
            )
        )
        total = sum(counts.values())
        for value, count in counts.items():
            if count >= 0.004 * total or (dimension, value) in reported:
                assert count >= 0.002 * total
                assert reported[dimension, value] == (
                    pytest.approx(count, abs=0.001 * total),
                    total,
                )
