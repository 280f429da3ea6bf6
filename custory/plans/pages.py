"""Pagination of arbitrarily long arrays into rows of bounded size.

A shared guest account or a placeholder phone number can have more items than fit in one row, so jobs build and store
arrays as numbered pages. Almost every key has a single page. `merge_pages` gives readers a one-row-per-key view.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.functions.instants import floor_div
from custory.plans.ordered import OrderedGroups, group_max, group_size, row_number
from custory.session import PAGE_SIZE


def get_page_number(df: DataFrame, item_no: Column) -> Column:
    """Return the 1-based page number for a 1-based item number."""
    return floor_div(item_no - 1, PAGE_SIZE.of(df.sparkSession)) + 1


def paginate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    item_col: str,
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Collect each key's `item_col` values into (keys, page_no, page_count, items, item_count) rows.

    Items are sorted by `order_by`. Every page also includes the per-key maximum of each column in `max_cols`.
    """
    max_fns = {f"greatest_{name}": group_max(name) for name in max_cols}
    numbered = (
        OrderedGroups.of(df, keys, order_by)
        .annotate(item_no=row_number(), item_count=group_size(), **max_fns)
        .rows()
        .withColumns({name: F.col(f"greatest_{name}") for name in max_cols})
    )
    page_no = get_page_number(df, F.col("item_no")).alias("page_no")
    sorted_items = F.sort_array(F.collect_list(F.struct("item_no", item_col)))[item_col]
    return (
        numbered.groupBy(*keys, page_no, "item_count", *max_cols)
        .agg(sorted_items.alias("items"))
        .withColumn("page_count", get_page_number(df, F.col("item_count")))
    )


def merge_pages(pages: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    """Concatenate `array_cols` across pages into one row per key. All other columns must be constant within a key.

    Single-page keys are not shuffled. A merged row must fit Spark's 2 GB limit; otherwise read the pages directly.
    """
    output_cols = [
        name for name in pages.columns if name not in ("page_no", "page_count")
    ]
    group_cols = [name for name in output_cols if name not in array_cols]
    merged = (
        pages.where(F.col("page_count") > 1)
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("page_no", *array_cols))).alias(
                "pages"
            )
        )
        .withColumns({name: F.flatten(F.col("pages")[name]) for name in array_cols})
    )
    return (
        pages.where(F.col("page_count") == 1)
        .select(*output_cols)
        .unionByName(merged.select(*output_cols))
    )
