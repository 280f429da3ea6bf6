"""Metric label expressions. Missing, null and empty labels are treated as unset and returned as ''."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label(name: str) -> Column:
    return F.coalesce(F.col("labels")[name], F.lit(""))


def anchor_pattern(pattern: str) -> str:
    """Anchor `pattern` to match the entire value, with `.` also matching newlines."""
    return rf"(?s)\A(?:{pattern})\z"


def with_label_set(samples_df: DataFrame) -> DataFrame:
    """Add `label_set`, which identifies a metric's series: its non-empty (key, value) label entries, sorted by key."""
    return samples_df.withColumn(
        "label_set",
        F.sort_array(F.filter(F.map_entries("labels"), lambda e: e["value"] != "")),
    )


def label_text(without: Sequence[str] = ()) -> Column:
    """Format `label_set` as comma-separated ``name=value`` pairs, excluding the labels in `without`."""
    entries = (
        F.filter("label_set", lambda entry: ~entry["key"].isin(*without))
        if without
        else F.col("label_set")
    )
    return F.array_join(
        F.transform(
            entries, lambda entry: F.concat(entry["key"], F.lit("="), entry["value"])
        ),
        ",",
    )
