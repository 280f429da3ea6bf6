"""Operators to aggregate, relabel, join, rank and summarise metric series."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import instant, add_micros
from custory.functions.labels import label, label_text, anchor_pattern
from custory.metrics.series import (
    LOOKBACK,
    deduplicate_samples,
    is_finite,
    select_metrics,
    resample_series,
    get_series_columns,
)
from custory.plans.ordered import OrderedGroups, row_number
from custory.plans.pages import merge_pages, paginate
from custory.plans.skew import HotKeys, lookup
from custory.plans.staging import stage

RANK_DECIMALS = 6


def reading_if(condition: Column) -> Column:
    """Return the reading where `condition` is true, otherwise null so that aggregates skip it."""
    return F.when(condition, F.col("reading"))


def reading_of(metric_name: str) -> Column:
    return reading_if(F.col("metric_name") == metric_name)


def select_named_readings(
    samples: DataFrame, selectors: Mapping[str, tuple[Column, Column]], step: int
) -> DataFrame:
    """Evaluate several selectors in one scan. Each pairs a `build_metric_filter` condition with a filter on `reading`.

    The reading filter is applied after resampling, so a rejected reading does not fall back to an older sample.
    """
    selector_names = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, (condition, _) in selectors.items())
        )
    )
    is_selected = reduce(or_, (condition for condition, _ in selectors.values()))
    passes_filter = reduce(
        or_,
        (
            (F.col("selector") == name) & reading_filter
            for name, (_, reading_filter) in selectors.items()
        ),
    )
    resampled_df = resample_series(
        select_metrics(
            samples, is_selected, selectors=selector_names, label_text=label_text()
        ),
        step,
    )
    exploded_df = resampled_df.select(
        F.explode("selectors").alias("selector"),
        "label_text",
        "tick",
        "reading",
        "sample_ts",
    )
    return exploded_df.where(passes_filter)


def build_filtered_dashboard(
    dashboard: Callable[[DataFrame], DataFrame],
    samples: DataFrame,
    matches: Mapping[str, str],
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Build a dashboard filtered by label patterns and time range, reading only the samples it needs."""
    sample_filter = F.lit(True)
    tick_filter = F.lit(True)
    for name, pattern in matches.items():
        sample_filter &= label(name).rlike(anchor_pattern(pattern))
    if since:
        sample_filter &= F.col("ts") > add_micros(instant(since), -LOOKBACK)
        tick_filter &= F.col("tick") >= instant(since)
    if until:
        sample_filter &= F.col("ts") <= instant(until)
        tick_filter &= F.col("tick") <= instant(until)
    panel_df = dashboard(samples.where(sample_filter))
    return panel_df.where(tick_filter) if "tick" in panel_df.columns else panel_df


def metric_aggregate(
    readings_df: DataFrame, by: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Aggregate across series per tick and `by` group, dropping rows where all `agg_exprs` are null."""
    aggregated_df = readings_df.groupBy("tick", *by).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return aggregated_df.dropna(how="all", subset=list(agg_exprs))


def metric_relabel(
    samples: DataFrame,
    target_label: str,
    replacement: str,
    source_label: str,
    pattern: str,
) -> DataFrame:
    """Set `target_label` to `replacement` where `source_label` fully matches `pattern`.

    `replacement` may reference capture groups ($1, $2, ...). An empty result unsets the label. Samples that do not
    match are unchanged.
    """
    other_labels = F.map_filter("labels", lambda name, _value: name != target_label)
    new_label = F.create_map(
        F.lit(target_label),
        F.regexp_replace(label(source_label), anchor_pattern(pattern), replacement),
    )
    is_match = label(source_label).rlike(anchor_pattern(pattern))
    return samples.withColumn(
        "labels",
        F.when(is_match, F.map_concat(other_labels, new_label)).otherwise(
            F.col("labels")
        ),
    )


def build_info_lookup(
    info_df: DataFrame, join_keys: Sequence[str], label_cols: Sequence[str]
) -> DataFrame:
    """Aggregate an info metric to one row per join key. A `partners` count above 1 means the key is ambiguous."""
    return info_df.groupBy(*join_keys).agg(
        F.count("*").alias("partners"),
        F.min("reading").alias("factor"),
        *(F.min(name).alias(name) for name in label_cols)
    )


def metric_enrich(
    readings_df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join readings to an info lookup, multiplying each by the info value and adding the info labels.

    Readings with no match or multiple matches are dropped, so the join never duplicates rows.
    """
    unique_df = lookup_df.where(F.col("partners") == 1).drop("partners")
    joined_df = hot_keys.join(readings_df, unique_df, also_on=also_on)
    return joined_df.withColumn("reading", F.col("reading") * F.col("factor")).drop(
        "factor"
    )


def metric_align(
    left_df: DataFrame, right_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Full outer join two results on the `by` columns."""
    return left_df.join(right_df, list(by), "full")


def metric_sort(
    panel_df: DataFrame,
    value_col: str,
    partition_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add a 1-based rank as `place`. Values are rounded first so floating-point summation order cannot break ties."""
    rounded_value = F.round(value_col, RANK_DECIMALS)
    keyed_df = stage(panel_df).withColumn(
        "sort_key", -rounded_value if descending else rounded_value
    )
    return (
        OrderedGroups.of(keyed_df, partition_cols, ["sort_key", *tiebreak_cols])
        .annotate(place=row_number())
        .rows()
        .drop("sort_key")
    )


def with_totals(
    panel_df: DataFrame, group_cols: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one task."""
    staged_df = stage(panel_df)
    return lookup(
        staged_df,
        staged_df.groupBy(*group_cols).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        ),
        group_cols,
    )


def metric_reduce(series_df: DataFrame) -> DataFrame:
    """Compute summary statistics over all samples of each series, as shown in a dashboard legend."""
    finite_value = F.when(is_finite(), F.col("sample_value"))
    return (
        deduplicate_samples(series_df)
        .groupBy(*get_series_columns(series_df))
        .agg(
            F.count("*").alias("samples"),
            F.count(finite_value).alias("finite_samples"),
            F.avg(finite_value).alias("mean"),
            F.min(finite_value).alias("lowest"),
            F.max(finite_value).alias("highest"),
            F.sum(finite_value).alias("total"),
            F.max_by(finite_value, "ts").alias("latest"),
            F.max_by(finite_value, F.when(is_finite(), F.col("ts"))).alias(
                "latest_finite"
            ),
        )
    )


def collect_label_values(
    series_df: DataFrame, by: Sequence[str], label_name: str, alias: str
) -> DataFrame:
    """Collect the sorted distinct values of a selected label for each `by` group."""
    values_df = series_df.select(*by, label_name).distinct()
    return values_df.groupBy(*by).agg(
        F.sort_array(F.collect_list(label_name)).alias(alias)
    )


def build_label_catalog(samples: DataFrame, by: str) -> DataFrame:
    """List every non-empty label with its sorted values and series count, for each value of the label `by`."""
    series_df = (
        select_metrics(samples, None, by, entries=F.col("label_set"))
        .drop("ts", "sample_value")
        .distinct()
    )
    group_cols = [by, "label_name"]
    value_counts_df = (
        series_df.select(by, F.inline("entries").alias("label_name", "value"))
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("series"))
    )
    with_totals_df = with_totals(
        value_counts_df, group_cols, series_count=F.sum("series")
    )
    value_lists_df = merge_pages(
        stage(
            paginate(with_totals_df, group_cols, ["value"], "value", ["series_count"])
        ),
        ["items"],
    )
    return value_lists_df.select(
        *group_cols, F.col("items").alias("label_values"), "series_count"
    )
