"""Ordered first/last value aggregates. They support map-side aggregation and are unaffected by duplicate rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def position(order_cols: Sequence[str]) -> Column:
    """Combine the ordering columns into a single sort key."""
    return F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)


def first_non_null(value: Column, order_cols: Sequence[str]) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), position(order_cols)))


def last_non_null(value: Column, order_cols: Sequence[str]) -> Column:
    return last_where(value.isNotNull(), value, order_cols)


def last_where(condition: Column, value: Column, order_cols: Sequence[str]) -> Column:
    """Return the value from the last row matching `condition`, even if that value is null."""
    return F.max_by(value, F.when(condition, position(order_cols)))


def lookup_value(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `value` in `mapping`, returning null if the key is missing."""
    return F.coalesce(
        *(F.when(value == source, target) for source, target in mapping.items())
    )
