"""Hot key detection and salted joins for skewed data.

Sampling only affects how the work is partitioned. Every row is processed regardless of the sample.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custory.plans.staging import estimate_size_bytes
from custory.session import HOT_KEY_ROWS, get_shuffle_partitions

# Assumed compressed row size, used to skip sampling for inputs too small to contain a hot key.
_STORED_ROW_BYTES = 24
_SAMPLES_PER_HOT_KEY = 32
_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 32_768


@dataclass(frozen=True)
class HotKeys:
    """The keys with more rows than an average shuffle partition, and the number of splits to use for them."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    estimated_rows: float
    pieces: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def match(self) -> Column:
        """Return a predicate that matches hot key rows. A hash collision only causes an extra key to be split."""
        return F.xxhash64(*self.keys).isin(*self.hashes)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join `df` to `lookup_df`, salting the hot keys and replicating their few lookup rows for each salt value.

        The salt is a hash of the row, so it is deterministic across task retries. Deduplicate `df` first.
        """
        for key in self.keys:
            # Equal values of different types hash differently, which would lose matches only when a key is hot.
            if df.schema[key].dataType != lookup_df.schema[key].dataType:
                raise TypeError(
                    f"The two sides of a lookup must agree on the type of {key}"
                )
        if not self:
            return df.join(lookup_df, [*self.keys, *also_on], how)
        num_salts = F.when(self.match(), self.pieces).otherwise(1)
        salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, *also_on, "_salt"], how).drop(
            "_salt"
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the hot keys of `df` with one scan of the key columns."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    min_hot_rows = HOT_KEY_ROWS.of(df.sparkSession)
    if estimate_size_bytes(df) < min_hot_rows * _STORED_ROW_BYTES:
        return HotKeys(tuple(keys), (), 0, 0)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_hot_rows)
    sample_threshold = min_hot_rows * fraction
    # Fewer than `num_partitions` keys can exceed the average partition size. The rollup's grand total sorts first.
    top_counts = (
        df.sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("key_hash"))
        .rollup("key_hash")
        .agg(F.count("*").alias("sampled"))
        .where(F.col("sampled") > sample_threshold)
        .orderBy(F.desc("sampled"), F.asc_nulls_first("key_hash"))
        .take(num_partitions + 1)
    )
    hot_key_counts = [
        row
        for row in top_counts[1:]
        if row.sampled * num_partitions > top_counts[0].sampled
    ]
    hot_sample_size = sum(row.sampled for row in hot_key_counts)
    num_splits = min(
        math.ceil(2 * hot_sample_size / sample_threshold),
        _SPLITS_PER_PARTITION * num_partitions,
        _MAX_SPLITS,
    )
    return HotKeys(
        tuple(keys),
        tuple(row.key_hash for row in hot_key_counts),
        hot_sample_size / fraction,
        num_splits,
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one inner, left, semi or anti join that tolerates heavy key skew in `df`.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate on the same key, which is the
    usual case here. `df` is scanned an extra time, so it should be a scan or a staged table.
    """
    return find_hot_keys(df, join_keys).join(df, lookup_df, how)
