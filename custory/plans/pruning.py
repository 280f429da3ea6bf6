"""Predicate pushdown for reading a small set of keys from Parquet files sorted by key."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custory.plans.staging import estimate_size_bytes

# Parquet skips pages using their min/max statistics, so small pages reduce the rows read per lookup.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "200"}

_MAX_PROBES = 2_000
_BYTES_PER_PROBE = 8 << 10
# Spark pushes IN lists up to this size down to Parquet as individual values, and longer ones only as a min/max range.
_MAX_PUSHDOWN_VALUES = 10


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Filter a scan of `df` to the string or integer `key_col` values in `keys_df`, if there are few enough.

    This only reduces I/O, so callers must still join on the keys. Returns `df` unfiltered when the point lookups
    would read as much as a full scan.
    """
    probe_limit = min(_MAX_PROBES, estimate_size_bytes(df) // _BYTES_PER_PROBE)
    key_values = [
        row[0] for row in keys_df.select(key_col).dropna().distinct().take(probe_limit)
    ]
    if len(key_values) == probe_limit:
        return df
    predicates = (
        F.col(key_col).isin(key_values[i : i + _MAX_PUSHDOWN_VALUES])
        for i in range(0, len(key_values), _MAX_PUSHDOWN_VALUES)
    )
    return df.where(reduce(or_, predicates, F.lit(False)))
