"""Tests for models on held-out data and with little or no training data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from custory import schemas
from custory.functions.instants import instant
from custory.models import segments, verdicts
from custory.session import HOT_KEY_ROWS
from custory.sources.dataset import Dataset
from custory.sources.tables import Table
from tests.support import (
    at,
    make_df,
    collect_sorted_rows,
    settings,
    connect_duckdb,
    update,
)


@pytest.fixture(scope="module")
def dataset(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def exact(dataset):
    with connect_duckdb(dataset.folder) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


@pytest.mark.parametrize(
    ("day", "predicted"), [(0, {None}), (103, {"abuse"}), (105, {"abuse", "Abuse"})]
)
def test_verdict_model_handles_little_or_no_training_data(
    awkward, tmp_path, day, predicted
):
    cutoff = at(day * 86_400)
    rows = collect_sorted_rows(
        verdicts.train_verdict_model(
            awkward.reviews(), awkward.updates(), cutoff, str(tmp_path)
        )
    )
    assert (
        len(rows)
        == awkward.reviews().where(F.col("reviewed_at") >= instant(cutoff)).count()
        > 0
    )
    assert all(
        verdict in predicted and (confidence is None) == (verdict is None)
        for _, verdict, confidence in rows
    )


def test_segmentation_converges_with_low_within_cluster_variance(
    spark, dataset, tmp_path
):
    rows = collect_sorted_rows(
        segments.segment_customers(dataset.updates(), str(tmp_path))
    )
    points = np.log1p([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert np.allclose(
        [
            centroid
            for _, centroid in collect_sorted_rows(
                Table(spark, tmp_path).read(), "segment", "centre"
            )
        ],
        centroids,
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_small_input_yields_one_segment_per_distinct_point(
    spark, tmp_path, distinct_points
):
    keys = [
        f"{update_count}-{i}"
        for update_count in range(1, distinct_points + 1)
        for i in range(update_count**2)
        for _ in range(update_count)
    ]
    updates = make_df(
        spark,
        [update(seq, key, "name", "Ann") for seq, key in enumerate(keys)],
        schemas.UPDATE_SCHEMA,
    )
    assignments = collect_sorted_rows(
        segments.segment_customers(updates, str(tmp_path))
        .select("name_updates", "segment")
        .distinct()
    )
    assert assignments == [(segment + 1, segment) for segment in range(distinct_points)]
