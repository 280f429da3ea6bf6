"""Skew-tolerant window functions over ordered groups of any size.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module range-partitions hot keys into slices,
evaluates the window within each slice, and uses a one-row summary per slice to carry counts and boundary values
between slices. Without hot keys the plan is a plain window. The result is identical in both cases.

    history = OrderedGroups.of(updates, ["record_key"], ["seq"]).annotate(
        entry_no=row_number(), valid_to=following("valid_from")
    ).rows()
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from custory.functions.picks import first_non_null, last_non_null
from custory.plans.skew import HotKeys, find_hot_keys

_SLICE_COLUMN = "_slice"
_SAMPLES_PER_BOUNDARY = 16
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

_AggregateFn = Callable[[Column | str], Column]
_WindowFn = Callable[[str, WindowSpec], Column]
_SummaryFn = Callable[[Column, Sequence[str]], Column]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice.

    `within` evaluates it inside a slice, `summary` aggregates a slice to one value, `across` computes the carry from
    the slice summaries, and `merge` combines the `within` result with the carry (null if there is none).
    """

    value: Column | str
    within: _WindowFn
    summary: _SummaryFn
    across: _WindowFn
    merge: Callable[[Column, Column], Column]


def _cumulative_window_fn(agg_fn: _AggregateFn, end: int) -> _WindowFn:
    return lambda value, window: agg_fn(value).over(
        window.rowsBetween(Window.unboundedPreceding, end)
    )


def _unordered_summary_fn(agg_fn: _AggregateFn) -> _SummaryFn:
    return lambda value, _order_by: agg_fn(value)


def _first_non_null(value: Column | str) -> Column:
    return F.first(value, ignorenulls=True)


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


def _next_non_null(value: str, window: WindowSpec) -> Column:
    return F.expr(f"lead({value}) IGNORE NULLS").over(window)


def _add_carry(slice_result: Column, carry: Column) -> Column:
    return slice_result + F.coalesce(carry, F.lit(0))


def _prefer_carry(slice_result: Column, carry: Column) -> Column:
    return F.coalesce(carry, slice_result)


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum up to and including the current row. `value` must not be null."""
    return SlicedWindowFunction(
        value,
        _cumulative_window_fn(F.sum, 0),
        _unordered_summary_fn(F.sum),
        _cumulative_window_fn(F.sum, -1),
        _add_carry,
    )


def row_number() -> SlicedWindowFunction:
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        _cumulative_window_fn(F.max, 0),
        _unordered_summary_fn(F.max),
        _cumulative_window_fn(F.max, -1),
        F.greatest,
    )


def first_so_far(value: Column | str) -> SlicedWindowFunction:
    """Return the first non-null value up to and including the current row."""
    return SlicedWindowFunction(
        value,
        _cumulative_window_fn(_first_non_null, 0),
        first_non_null,
        _cumulative_window_fn(_first_non_null, -1),
        _prefer_carry,
    )


def last_so_far(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        value,
        _cumulative_window_fn(_last_non_null, 0),
        last_non_null,
        _cumulative_window_fn(_last_non_null, -1),
        F.coalesce,
    )


def previous(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value before the current row."""
    return SlicedWindowFunction(
        value,
        _cumulative_window_fn(_last_non_null, -1),
        last_non_null,
        _cumulative_window_fn(_last_non_null, -1),
        F.coalesce,
    )


def following(value: Column | str) -> SlicedWindowFunction:
    """Return the first non-null value after the current row."""
    return SlicedWindowFunction(
        value, _next_non_null, first_non_null, _next_non_null, F.coalesce
    )


def _group_aggregate(
    value: Column | str, agg_fn: _AggregateFn, summary_fn: _SummaryFn
) -> SlicedWindowFunction:
    unbounded_window_fn = _cumulative_window_fn(agg_fn, Window.unboundedFollowing)
    return SlicedWindowFunction(
        value, unbounded_window_fn, summary_fn, unbounded_window_fn, _prefer_carry
    )


def group_size() -> SlicedWindowFunction:
    return _group_aggregate(F.lit(1), F.sum, _unordered_summary_fn(F.sum))


def group_max(value: Column | str) -> SlicedWindowFunction:
    return _group_aggregate(value, F.max, _unordered_summary_fn(F.max))


def group_first(value: Column | str) -> SlicedWindowFunction:
    """Return the first non-null value in the group."""
    return _group_aggregate(value, _first_non_null, first_non_null)


def group_last(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value in the group."""
    return _group_aggregate(value, _last_non_null, last_non_null)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by keys and ordered by `order`, ascending with nulls first.

    `sliced` holds the rows of hot keys, if there are any, and `whole` holds all other rows.
    """

    whole: DataFrame
    sliced: DataFrame | None
    hot: HotKeys
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Detect hot keys and slice them. This reads `rows` eagerly, so it should be a scan or a staged table."""
        hot_keys = find_hot_keys(rows, keys)
        if not hot_keys:
            return cls(rows, None, hot_keys, tuple(order_by))
        is_sliced = reduce(
            and_, (F.col(key).isNotNull() for key in keys), hot_keys.match()
        )
        sliced = rows.where(is_sliced).withColumn(
            _SLICE_COLUMN, _slice_index(rows, hot_keys, order_by)
        )
        return cls(rows.where(~is_sliced), sliced, hot_keys, tuple(order_by))

    def rows(self) -> DataFrame:
        return (
            self.whole.unionByName(self.sliced.drop(_SLICE_COLUMN))
            if self.hot
            else self.whole
        )

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Left-join the rows to a lookup table with one row per group."""
        return self.hot.join(self.rows(), lookup_df, "left")

    def where(self, condition: Column) -> "OrderedGroups":
        sliced = self.sliced.where(condition) if self.hot else None
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def distinct(self) -> "OrderedGroups":
        """Deduplicate rows that have the same keys and ordering values.

        In a non-hot group, duplicates are adjacent after sorting, so no extra shuffle is needed. A heavily duplicated
        key becomes hot, and its duplicates are removed before the shuffle.
        """
        is_duplicate = (
            F.lag(F.struct(*self.order))
            .over(self._window())
            .eqNullSafe(F.struct(*self.order))
        )
        whole = (
            self.whole.withColumn("_is_copy", is_duplicate)
            .where(~F.col("_is_copy"))
            .drop("_is_copy")
        )
        return replace(
            self, whole=whole, sliced=self.sliced.distinct() if self.hot else None
        )

    def annotate(self, **window_fns: SlicedWindowFunction) -> "OrderedGroups":
        """Add a new column for each window function. The ordering must have no ties within a group."""
        input_cols = {
            f"_{name}": F.col(fn.value) if isinstance(fn.value, str) else fn.value
            for name, fn in window_fns.items()
        }

        def apply_window_fns(rows: DataFrame, window: WindowSpec) -> DataFrame:
            result_cols = {
                name: fn.within(f"_{name}", window) for name, fn in window_fns.items()
            }
            return (
                rows.withColumns(input_cols).withColumns(result_cols).drop(*input_cols)
            )

        whole = apply_window_fns(self.whole, self._window())
        if not self.hot:
            return replace(self, whole=whole)

        slice_results = apply_window_fns(self.sliced, self._window(_SLICE_COLUMN))
        slice_key = [*self.hot.keys, _SLICE_COLUMN]
        summary_window = Window.partitionBy(*self.hot.keys).orderBy(_SLICE_COLUMN)
        carry_df = (
            self.sliced.withColumns(input_cols)
            .groupBy(slice_key)
            .agg(
                *(
                    fn.summary(F.col(f"_{name}"), self.order).alias(name)
                    for name, fn in window_fns.items()
                )
            )
            .select(
                *slice_key,
                *(
                    fn.across(name, summary_window).alias(f"_{name}")
                    for name, fn in window_fns.items()
                ),
            )
        )
        merged_cols = {
            name: fn.merge(F.col(name), F.col(f"_{name}"))
            for name, fn in window_fns.items()
        }
        return replace(
            self,
            whole=whole,
            sliced=slice_results.join(carry_df, slice_key, "left")
            .withColumns(merged_cols)
            .drop(*input_cols),
        )

    def runs(self, value: str, time_col: str) -> DataFrame:
        """Collapse each run of consecutive rows with the same non-null `value` into its first row.

        Adds `run_no`, `run_length`, `previous_value`, `last_time` (of the run) and `next_time` (of the next run).
        """
        run_starts = self.annotate(
            previous_value=previous(value),
            time_before=previous(time_col),
            row_no=row_number(),
            row_count=group_size(),
            final_time=group_max(time_col),
        ).where(~F.col(value).eqNullSafe(F.col("previous_value")))
        with_next_run = run_starts.annotate(
            run_no=row_number(),
            successor=following(F.struct("row_no", "time_before", time_col)),
        )
        next_run = F.col("successor")
        return (
            with_next_run.rows()
            .withColumn(
                "run_length",
                F.coalesce(next_run["row_no"], F.col("row_count") + 1)
                - F.col("row_no"),
            )
            .withColumn("last_time", F.coalesce(next_run["time_before"], "final_time"))
            .withColumn("next_time", next_run[time_col])
            .drop("time_before", "row_no", "row_count", "final_time", "successor")
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.hot.keys, *extra_keys).orderBy(*self.order)


def _compute_slice_boundaries(
    rows: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
) -> Column:
    """Return a constant sorted array of at most `hot_keys.pieces` boundaries that split the hot rows roughly evenly."""
    fraction = min(
        1.0, hot_keys.pieces * _SAMPLES_PER_BOUNDARY / hot_keys.estimated_rows
    )
    sample_df = rows.sample(fraction, seed=0).where(hot_keys.match()).select(*order_by)
    positions = sample_df.agg(
        F.sort_array(F.collect_set(F.struct(*order_by))).alias("positions")
    )
    stride = F.floor(F.size("positions") / hot_keys.pieces) + 1
    boundaries = F.filter(
        "positions", lambda _position, index: (index + 1) % stride == 0
    )
    # Embed the boundaries in the plan as a literal so that a retried task assigns rows to the same slices.
    boundaries_json = positions.select(
        F.to_json(boundaries, _MICROSECOND_TIMESTAMP_OPTIONS)
    ).first()[0]
    return F.from_json(
        F.lit(boundaries_json),
        ArrayType(sample_df.schema),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )


def _slice_index(rows: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]) -> Column:
    """Return the number of slice boundaries at or before a row's sort key, using binary search."""
    boundaries = _compute_slice_boundaries(rows, hot_keys, order_by)

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= F.struct(*order_by), index + step
        ).otherwise(index)

    steps = F.lit(
        [1 << power for power in reversed(range(hot_keys.pieces.bit_length()))]
    )
    return F.coalesce(F.aggregate(steps, F.lit(0), advance), F.lit(0))
