"""Staging of intermediate results in the cluster's shared checkpoint directory, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.sources import files

_MIN_PARTITION_BYTES = 32 << 10
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_run_dir(spark: SparkSession, scratch_root: str) -> str:
    run_dir = f"{scratch_root.rstrip('/')}/custory-{uuid.uuid4().hex}"
    files.create_temp_dir(spark, run_dir)
    return run_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted when the application exits."""
    parent_dir = _scope_dir.get() or _get_run_dir(spark, _get_scratch_root(spark))
    return f"{parent_dir}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged inside the block on exit, so that a long-running stream does not accumulate files."""
    with files.temporary_folder(spark, new_scratch_path(spark, "scope")) as temp_dir:
        token = _scope_dir.set(temp_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `rows` as Parquet and read it back using `spark`, which defaults to the DataFrame's own session.

    This truncates the lineage like ``checkpoint()``, and also gives downstream reads column pruning and accurate sizes.
    """
    spark = spark or rows.sparkSession
    return _written(rows, spark, new_scratch_path(spark, "stage"))


def stage_result(spark: SparkSession, compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute_fn` and clean up its intermediate tables and shuffle files."""
    path = new_scratch_path(spark, "result")
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            return _written(compute_fn(), spark, path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)


def _written(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    # Dictionary encoding rarely helps for key and contact columns, and attempting it slows the write significantly.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job. For a scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(rows: DataFrame, split_bytes: int = 128 << 20) -> DataFrame:
    """Repartition a small input evenly across cores before expensive per-row work.

    A scan cannot split row groups, so an input with only a few has limited parallelism. An input with at least
    `split_bytes` per core already has enough splits and is returned unchanged.
    """
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_PARTITION_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * split_bytes
        else rows
    )


def select_without_inlining(
    rows: DataFrame, kept: list[str], **computed_cols: Column
) -> DataFrame:
    """Select `kept` plus expensive computed columns, preventing downstream filters from re-evaluating them."""
    computed_struct = F.struct(
        *(expr.alias(name) for name, expr in computed_cols.items())
    )
    return rows.select(*kept, F.inline(F.array(computed_struct)))
