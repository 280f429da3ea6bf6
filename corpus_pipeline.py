"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the schema. Nulls, duplicate
rows and empty tables are handled as documented by each stage's operator, and extra columns are passed through.

    spark-submit corpus_pipeline.py <folder with documents.parquet and benchmark.parquet> <new output folder>
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.llm.decontamination import remove_contaminated
from custory.llm.line_dedup import remove_duplicate_lines
from custory.llm.quality_rules import filter_by_quality
from custory.llm.queries import build_packing_manifest, table, build_training_sequences
from custory.llm.simhash import without_near_duplicates
from custory.plans.staging import stage_result
from custory.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including null and empty documents."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents left empty, and recompute `n_chars` if present."""
    deduped_df = remove_duplicate_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash near-duplicate cluster."""
    return without_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a whole benchmark item or share a word 10-gram with one."""
    return remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the manifest that maps each document's tokens to positions in the training sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    return _run_stages(STAGES, spark, sf_dir)


def export(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write the cleaned documents to `output`/documents and their packed token ids to `output`/sequences."""
    cleaned_df = _run_stages(STAGES[:-1], spark, sf_dir)
    cleaned_df.write.parquet(f"{output}/documents")
    build_training_sequences(cleaned_df).write.parquet(f"{output}/sequences")


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Return the last stage's result. Each stage frees its input after writing, so at most two results are on disk."""
    if not stages:
        return table(spark, sf_dir, "documents")
    *upstream_stages, (_, transform) = stages
    return stage_result(
        spark,
        lambda: transform(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir),
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data", help="the folder that holds the documents and benchmark tables"
    )
    parser.add_argument(
        "output",
        help="a new folder for the kept documents and their training sequences",
    )
    args = parser.parse_args()
    export(build_session("corpus-pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
