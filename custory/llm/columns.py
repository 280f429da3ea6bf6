"""Column expressions and projections shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.plans.staging import estimate_size_bytes, spread

# Text processing is CPU-intensive, so a split of this size is enough to keep a core busy.
_SPLIT_BYTES = 4 << 20


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if `func` references it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def document_key() -> Column:
    """Build a non-null key that identifies documents and sorts them by id (nulls last), then by text hash."""
    doc_id = F.col("doc_id").cast("bigint")
    digest = F.xxhash64(F.col("text").cast("string"))
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), digest.alias("digest")
    ).alias("document")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores if it has fewer files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < num_cores * _SPLIT_BYTES
    return spread(df) if is_small and len(df.inputFiles()) < num_cores else df


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, so other columns are pruned and cannot collide with output columns."""
    return repartition_small_input(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the `document` key and a `row` struct of all input columns. Unpack it with ``select("row.*")``."""
    return docs.select(document_key(), F.struct("*").alias("row"))
