"""Run each corpus operator with its production settings on the tables in a dataset directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custory.llm.decontamination import contamination_report
from custory.llm.licenses import scan_licenses
from custory.llm.line_dedup import dedup_lines
from custory.llm.lm_scoring import score_corpus
from custory.llm.packing import (
    chunk_documents,
    pack_sequences,
    assign_chunks_to_sequences,
)
from custory.llm.quality_classifier import fit_grade_model, grade_documents
from custory.llm.quality_rules import quality_report
from custory.llm.simhash import find_near_duplicate_groups
from custory.llm.token_counts import WordPieceAutomaton, count_tokens, read_vocabulary
from custory.llm.tokenizer_files import Encoder, resolve_tokenizer_path

TOXIC, POOR, GOOD = GRADES = range(3)
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map the toxic and quality labels to (doc_id, grade). Toxicity takes precedence; undetermined grades are null."""
    quality_grade = F.when(F.col("quality") == 0, POOR).when(
        F.col("quality") == 1, GOOD
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("toxic") == 0, quality_grade)
    return labels.select("doc_id", grade.alias("grade"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the sequence assignment of each chunk of `docs`, with a checksum in place of its token ids."""
    chunks = chunk_documents(
        docs, Encoder(resolve_tokenizer_path(PACKING_TOKENIZER)), EOS_TOKEN_ID
    )
    return assign_chunks_to_sequences(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` and pack the token ids into training sequences."""
    return pack_sequences(
        docs, Encoder(resolve_tokenizer_path(PACKING_TOKENIZER)), EOS_TOKEN_ID
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely to be neither toxic nor low quality."""
    docs = table(spark, data_dir, "documents")
    model = fit_grade_model(
        docs, labels_to_ratings(table(spark, data_dir, "labels")), len(GRADES)
    )
    return grade_documents(docs, model, min_grade=GOOD)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and how permissive they are."""
    return scan_licenses(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base quality metrics and whether it passes the quality rules."""
    return quality_report(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are within one character or one word of an earlier corpus line."""
    return dedup_lines(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with a count and hash of the matching item ids."""
    report = contamination_report(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>"))), 256
        ).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on 90% of the corpus."""
    return score_corpus(
        table(spark, data_dir, "documents"),
        held_out=F.crc32(F.col("doc_id").cast("string")) % 10 == 0,
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using greedy WordPiece tokenization."""
    automaton = WordPieceAutomaton(
        *read_vocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    )
    return count_tokens(table(spark, data_dir, "documents"), automaton)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences."""
    return build_packing_manifest(table(spark, data_dir, "documents"))
