"""Compact sketches for approximate counting and membership queries without access to the source rows."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custory.functions.instants import utc_date
from custory.operators.events import drop_null_keys
from custory.plans.skew import lookup
from custory.plans.staging import stage

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per day.
_HLL_LG_CONFIG_K = 14
# 16 bits per item, with 6 hashes into a single 64-bit word, give a false positive rate of about 0.4%.
_BLOOM_BITS_PER_ITEM = 16
_BLOOM_NUM_HASHES = 6


def build_daily_key_sketches(updates: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch per UTC day of the keys that sent an update."""
    # Hash the keys first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("record_key"), _HLL_LG_CONFIG_K)
    return (
        drop_null_keys(updates)
        .groupBy(utc_date("record_ts").alias("report_day"))
        .agg(sketch.alias("sketch"))
    )


def estimate_active_keys(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated number of distinct `keys` in an inclusive date range."""
    sketches_in_range = sketches.where(
        F.col("report_day").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("keys")
    )


def estimate_trailing_active_keys(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct keys in each trailing window, for every day that has a sketch."""
    age = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        ).alias(f"keys_{days}d")
        for days in window_days
    )
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("report_day", age).alias("report_day"))
        .agg(F.min(age).alias("age"), *estimates)
        .where(age == 0)
        .drop("age")
    )


def build_phone_bloom_filter(phones: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the `phone` values as a table of 64-bit words.

    All bits for a phone number fall in one word, so the filter is built with an aggregation and probed with an
    equi-join. This lets it scale beyond a single machine.
    """
    phone_count = phones.agg(F.approx_count_distinct("phone")).first()[0]
    word_count = F.lit(max(1, math.ceil(phone_count * _BLOOM_BITS_PER_ITEM / 64))).cast(
        "bigint"
    )
    words = phones.groupBy(_bloom_word_index(word_count)).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )
    return words.withColumn("word_count", word_count)


def probe_phone_bloom_filter(phones: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add a `maybe_known` flag to distinct phone numbers.

    The flag is true for every number passed to `build_phone_bloom_filter`, and for a few false positives.
    """
    first_row = bloom_filter.select("word_count").first()
    indexed_phones = phones.select(
        "*", _bloom_word_index(F.lit(first_row.word_count if first_row else 1))
    )
    all_bits_set = (
        F.col("bits").bitwiseAND(_bloom_bit_mask()).eqNullSafe(_bloom_bit_mask())
    )
    return indexed_phones.join(bloom_filter, "word_no", "left").select(
        *phones.columns, all_bits_set.alias("maybe_known")
    )


def summarize_frequent_items(counts: DataFrame, num_counters: int) -> DataFrame:
    """Reduce (dimension, item, estimate) rows to a Misra-Gries summary of at most `num_counters` items per dimension.

    A row with a null item holds its dimension's exact total. Summaries can be merged with new counts and reduced
    again. Estimates never overcount, and undercount by at most total / (num_counters + 1).
    """
    merged = stage(
        counts.groupBy("dimension", "item").agg(F.sum("estimate").alias("estimate"))
    )
    # Decrement every item by the (num_counters + 1)-th largest count. That value comes from a histogram of the counts,
    # which stays small: n rows can produce only about sqrt(2n) distinct counts.
    histogram = (
        merged.dropna(subset="item")
        .groupBy("dimension", "estimate")
        .agg(F.count("*").alias("items"))
    )
    cumulative_items = F.sum("items").over(
        Window.partitionBy("dimension").orderBy(F.desc("estimate"))
    )
    decrements = (
        histogram.withColumn(
            "toll",
            F.when(cumulative_items > num_counters, F.col("estimate")).otherwise(0),
        )
        .groupBy("dimension")
        .agg(F.max("toll").alias("toll"))
    )
    reduced_estimate = F.col("estimate") - F.when(F.col("item").isNull(), 0).otherwise(
        F.col("toll")
    )
    summary = lookup(merged, decrements, ["dimension"]).select(
        "dimension", "item", reduced_estimate.alias("estimate")
    )
    return summary.where(F.col("estimate") > 0)


def _bloom_word_index(word_count: Column) -> Column:
    return F.pmod(F.xxhash64("phone"), word_count).alias("word_no")


def _bloom_bit_mask() -> Column:
    phone_hash = F.xxhash64("phone", F.lit("bits"))
    mask = F.lit(0).cast("bigint")
    for hash_index in range(_BLOOM_NUM_HASHES):
        bit_index = (
            F.shiftrightunsigned(phone_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    return mask
