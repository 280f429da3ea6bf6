import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from custory.plans import ordered
from custory.plans.ordered import OrderedGroups
from custory.plans.pages import merge_pages, paginate
from custory.plans.skew import find_hot_keys, lookup
from custory.session import HOT_KEY_ROWS
from tests.support import assert_results_equal, make_df, collect_sorted_rows, settings

SCHEMA = "key string, step int, tie int, value int"


def make_skewed_rows(num_rows: int = 300) -> list[dict]:
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", "warm", None, None, "a", "b"]
    values = [None, None, None, 1, 2, 3]
    return [
        {
            "key": rng.choice(keys),
            "step": rng.randrange(20),
            "tie": tie_breaker,
            "value": rng.choice(values),
        }
        for tie_breaker in range(num_rows)
    ]


def group_rows_by_key(rows: list[dict]) -> list[list[dict]]:
    sorted_rows = sorted(
        rows, key=lambda row: (str(row["key"]), row["step"], row["tie"])
    )
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row["key"])]


@pytest.mark.parametrize("hot_key_rows", [4, 1_000_000])
def test_window_functions_match_reference_implementation(spark, hot_key_rows):
    rows, expected = make_skewed_rows(), []
    for group in group_rows_by_key(rows):
        values = [row["value"] for row in group]
        non_null_values = [value for value in values if value]
        for index, row in enumerate(group):
            preceding, cumulative, following = (
                [v for v in frame if v]
                for frame in (values[:index], values[: index + 1], values[index + 1 :])
            )
            boundary_values = [
                frame[pos] if frame else None
                for frame, pos in (
                    (cumulative, 0),
                    (cumulative, -1),
                    (preceding, -1),
                    (following, 0),
                )
            ]
            group_aggregates = (
                len(group),
                max(non_null_values),
                non_null_values[0],
                non_null_values[-1],
            )
            expected.append(
                (
                    row["tie"],
                    index + 1,
                    sum(cumulative),
                    max(cumulative, default=None),
                    *boundary_values,
                    *group_aggregates,
                )
            )

    function_names = [
        "running_max",
        "first_so_far",
        "last_so_far",
        "previous",
        "following",
    ]
    window_functions = {
        "number": ordered.row_number(),
        "total": ordered.running_sum(F.coalesce("value", F.lit(0))),
        **{name: getattr(ordered, name)("value") for name in function_names},
        "size": ordered.group_size(),
        **{
            name: getattr(ordered, name)("value")
            for name in ["group_max", "group_first", "group_last"]
        },
    }
    with settings(spark, {HOT_KEY_ROWS: hot_key_rows}):
        groups = OrderedGroups.of(
            make_df(spark, rows + rows[:40], SCHEMA), ["key"], ["step", "tie"]
        )
    assert bool(groups.hot) == (hot_key_rows == 4)
    assert collect_sorted_rows(
        groups.distinct().annotate(**window_functions).rows(), "tie", *window_functions
    ) == sorted(expected)


@pytest.mark.usefixtures("tiny_limits")
def test_consecutive_runs_are_merged_across_slices(spark):
    rows = [
        row | {"value": row["step"] // 6 % 2}
        for row in make_skewed_rows()
        if row["key"]
    ]
    expected = []
    for group in group_rows_by_key(rows):
        runs = [list(run) for _, run in groupby(group, lambda row: row["value"])]
        next_times = [*(run[0]["step"] for run in runs[1:]), None]
        for run_no, (run, next_time) in enumerate(
            zip(runs, next_times, strict=True), start=1
        ):
            expected.append(
                (
                    run[0]["key"],
                    run_no,
                    len(run),
                    run[0]["step"],
                    run[-1]["step"],
                    next_time,
                )
            )
    result = OrderedGroups.of(
        make_df(spark, rows, SCHEMA), ["key"], ["step", "tie"]
    ).runs("value", "step")
    assert collect_sorted_rows(
        result, "key", "run_no", "run_length", "step", "last_time", "next_time"
    ) == sorted(expected)


@pytest.fixture
def one_third_hot(spark):
    """Yield a DataFrame where a third of the rows share a key and time, so only the tie-breaker can split them."""
    with settings(
        spark,
        {
            HOT_KEY_ROWS: 2_000,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 9_000)
        yield spark.range(150_000).select(
            key.alias("key"), F.lit(0).alias("step"), "id"
        )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("mark").alias("count"))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_window_splits_hot_key_across_tasks(one_third_hot):
    numbered = OrderedGroups.of(one_third_hot, ["key"], ["step", "id"]).annotate(
        mark=ordered.row_number()
    )
    assert largest_task_share(numbered.rows()) < 0.12


def test_join_splits_hot_key_across_tasks(one_third_hot):
    lookup_df = (
        one_third_hot.groupBy("key").agg(F.max("id").alias("mark")).hint("merge")
    )
    assert largest_task_share(lookup(one_third_hot, lookup_df, ["key"])) < 0.12


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    skewed_df = make_df(spark, make_skewed_rows(), SCHEMA)
    lookup_df = make_df(
        spark,
        [{"key": key, "note": str(key)} for key in ("hot", "a", "unused", None)],
        "key string, note string",
    )
    assert find_hot_keys(skewed_df, ["key"])
    assert_results_equal(
        lookup(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="type of id"):
        lookup(spark.range(3), spark.range(3).select(F.col("id").cast("int")), ["id"])


@pytest.mark.usefixtures("tiny_limits")
def test_pagination_respects_page_size_and_round_trips(spark):
    rows = [row for row in make_skewed_rows(60) if row["key"]] + [
        {"key": "single", "step": 0, "tie": 99}
    ]
    pages = paginate(make_df(spark, rows, SCHEMA), ["key"], ["step", "tie"], "tie")
    assert pages.agg(F.max(F.size("items"))).first()[0] == 3
    expected = [
        (group[0]["key"], [row["tie"] for row in group], len(group))
        for group in group_rows_by_key(rows)
    ]
    assert (
        collect_sorted_rows(merge_pages(pages, ["items"]), "key", "items", "item_count")
        == expected
    )
