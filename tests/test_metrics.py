"""Tests for metric resampling, counter rates and label handling."""

import math
import random
from itertools import pairwise

import pytest

from custory import schemas
from custory.functions.instants import SECOND
from custory.functions.labels import label_text
from custory.metrics.operators import metric_relabel
from custory.metrics.series import (
    build_metric_filter,
    metric_rate,
    select_metrics,
    resample_series,
)
from tests.support import at, make_df, collect_sorted_rows, sample


def select_metric_samples(spark, samples):
    return select_metrics(
        make_df(spark, samples, schemas.SAMPLE_SCHEMA), None, text=label_text()
    )


@pytest.fixture
def ragged() -> dict[float, float | None]:
    """Return irregularly spaced samples that cross many block boundaries with a lookback of a few seconds."""
    rng = random.Random(6)
    return {
        rng.randrange(1_600) / 2: rng.choice([None, math.nan, *range(12)])
        for _ in range(260)
    }


def test_resample_matches_reference_implementation(spark, ragged):
    expected = []
    for tick in range(0, 820, 2):
        latest_time = max(
            (time for time in ragged if tick - 7 < time <= tick), default=None
        )
        if isinstance(ragged.get(latest_time), int):
            expected.append((at(tick), ragged[latest_time], at(latest_time)))
    samples_df = select_metric_samples(
        spark, [sample("m", *item) for item in ragged.items()]
    )
    assert (
        collect_sorted_rows(
            resample_series(samples_df, 2 * SECOND, 7 * SECOND),
            "tick",
            "reading",
            "sample_ts",
        )
        == expected
    )


def test_metric_rate_matches_reference_implementation(spark, ragged):
    expected = []
    for tick in range(0, 820, 2):
        times = sorted(
            time
            for time, value in ragged.items()
            if tick - 9 < time <= tick and isinstance(value, int)
        )
        value_pairs = list(pairwise(ragged[time] for time in times))
        if value_pairs:
            increase = sum(new if new < old else new - old for old, new in value_pairs)
            expected.append(
                (
                    at(tick),
                    increase,
                    sum(new < old for old, new in value_pairs),
                    increase / (times[-1] - times[0]),
                )
            )
    samples_df = select_metric_samples(
        spark, [sample("m", *item) for item in ragged.items()]
    )
    assert (
        collect_sorted_rows(
            metric_rate(samples_df, 2 * SECOND, 9 * SECOND),
            "tick",
            "increase",
            "resets",
            "rate",
        )
        == expected
    )


def test_resample_skips_old_samples_when_step_exceeds_lookback(spark):
    samples_df = select_metric_samples(
        spark,
        [sample("m", time, 1.0) for time in range(5, 1_300, 20)]
        + [sample("m", 598, 2.0)],
    )
    assert collect_sorted_rows(
        resample_series(samples_df, 60 * SECOND, 10 * SECOND), "tick", "reading"
    ) == [(at(600), 2.0)]


def test_conflicting_samples_with_equivalent_labels_are_deduplicated(spark):
    rows = [
        sample("m", 0, 1, a="1", b="2"),
        sample("m", 0, 3, b="2", a="1", c=""),
        sample("m", 0, None, a="1", b="2", c=None),
    ]
    stale_rows = sample("m", 1, 5, a="1", b="2"), sample("m", 1, math.nan, a="1", b="2")
    assert collect_sorted_rows(
        resample_series(select_metric_samples(spark, [*rows, *stale_rows]), SECOND),
        "text",
        "tick",
        "reading",
    ) == [("a=1,b=2", at(0), 3)]


def test_distinct_series_with_same_label_text_are_not_merged(spark):
    rows = [sample("m", 0, 1, a="1", b="2"), sample("m", 0, 3, a="1,b=2")]
    assert collect_sorted_rows(
        resample_series(select_metric_samples(spark, rows), SECOND, SECOND), "reading"
    ) == [(1,), (3,)]


def test_metric_filter_anchors_patterns_and_treats_unset_labels_as_empty(spark):
    rows = [
        sample("m", n, 0, name=name, kind=kind)
        for n, (name, kind) in enumerate(
            [("aMs", None), ("aMsb", ""), ("Ms", ""), ("aMs", "x")]
        )
    ]
    matched_df = make_df(spark, rows, schemas.SAMPLE_SCHEMA).where(
        build_metric_filter("m", equals={"kind": ""}, matches={"name": ".+Ms"})
    )
    assert collect_sorted_rows(matched_df, "ts") == [(at(0),)]


def test_relabel_overwrites_removes_or_preserves_target_label(spark):
    rows = [
        sample("m", n, 0, source=source, target="old")
        for n, source in enumerate(["a_b_c", "_c", "plain"])
    ]
    relabelled = metric_relabel(
        make_df(spark, rows, schemas.SAMPLE_SCHEMA), "target", "$1", "source", "(.*)_.*"
    )
    label_texts = [
        text
        for _, text in collect_sorted_rows(
            select_metrics(relabelled, None, text=label_text()), "ts", "text"
        )
    ]
    assert label_texts == [
        "source=a_b_c,target=a_b",
        "source=_c",
        "source=plain,target=old",
    ]
