from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from custory.llm import line_dedup, queries
from custory.llm.tokenizer_files import resolve_tokenizer_path
from custory.plans.staging import stage
from custory.sources import files
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text(70, 30, 30)
FOOTER = "Subscribe to our letter for more stories like this."
LONG_TEXT = generate_text(71, 3_000, 3_000)
SAMPLE_DOCS = [
    (1, f"{generate_text(1, 80)}\n{FOOTER}"),
    (2, f"{generate_text(2, 80)}\n{FOOTER.replace('.', '!')}"),
    (3, "buy now " * 50),
    (4, f"{generate_text(1, 80)}\n{FOOTER}"),
    (5, LONG_TEXT),
    (6, LONG_TEXT + " Thanks."),
    (7, f"{generate_text(7, 80)} {ITEM.replace(' ', ', ')}"),
    (8, LONG_TEXT + " Many thanks again."),
]


def dataset(spark, data_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    documents(spark, [(0, ITEM)] if rows else [], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, tmp_path):
    data_dir = dataset(spark, tmp_path, SAMPLE_DOCS + EDGE_CASE_DOCS)
    docs = source = queries.table(spark, data_dir, "documents")
    removed = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(transform(spark, docs, data_dir))
        assert docs.dtypes == source.dtypes
        removed[name] = {
            row.doc_id
            for row in before.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
    assert removed == {
        "quality_rules": {3, 901, 902, 903, None, -909, 910, 912},
        "line_dedup": {4, 6},
        "simhash_near_dedup": {8, 906},
        "decontamination": {7},
    }
    assert docs.where("doc_id = 2").select("text", "n_chars", "row").first() == (
        generate_text(2, 80),
        len(generate_text(2, 80)),
        "row",
    )

    packed = corpus_pipeline.run(spark, data_dir).where("start = 0").select("doc_id")
    assert (
        packed.count() == docs.count()
        and packed.exceptAll(docs.select("doc_id")).isEmpty()
    )


def test_only_source_and_current_stage_input_remain_on_disk(
    spark, tmp_path, monkeypatch
):
    input_paths, on_disk = [], []

    def record_disk_state(_spark, docs, _data_dir):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        on_disk.append([path.exists() for path in input_paths])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("note", record_disk_state)] * 4)
    assert corpus_pipeline.run(
        spark, dataset(spark, tmp_path, SAMPLE_DOCS)
    ).count() == len(SAMPLE_DOCS)
    assert on_disk[-1] == [True, False, False, True]
    assert [path.exists() for path in input_paths] == [True, False, False, False]


def test_line_dedup_deletes_staged_line_keys_before_generating_variants(
    spark, monkeypatch, staged_tables
):
    on_disk = []
    original_near_repeats = line_dedup._near_repeats

    def spy_near_repeats(candidates, bounds):
        on_disk.extend(
            files.exists(spark, table.path)
            for table in staged_tables
            if "segments" in table.columns
        )
        return original_near_repeats(candidates, bounds)

    monkeypatch.setattr(line_dedup, "_near_repeats", spy_near_repeats)
    deduplicated = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, SAMPLE_DOCS[:2]), ""
    )
    assert dict(deduplicated.collect()) == {
        1: SAMPLE_DOCS[0][1],
        2: generate_text(2, 80),
    }
    assert on_disk == [False, False]


def test_export_writes_retained_documents_and_token_ids(spark, tmp_path):
    corpus_pipeline.export(
        spark, dataset(spark, tmp_path, SAMPLE_DOCS), f"{tmp_path}/out"
    )
    exported_texts = dict(
        spark.read.parquet(f"{tmp_path}/out/documents")
        .select("doc_id", "text")
        .collect()
    )
    assert exported_texts == {
        1: SAMPLE_DOCS[0][1],
        2: generate_text(2, 80),
        5: LONG_TEXT,
    }

    chunks = sorted(
        (
            chunk.doc_id,
            chunk.start,
            np.frombuffer(row.ids, "<u4")[chunk.offset :][: chunk.length].tolist(),
        )
        for row in spark.read.parquet(f"{tmp_path}/out/sequences").collect()
        for chunk in row.pieces
    )
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    for doc_id, text in exported_texts.items():
        *ids, last_id = (
            token
            for chunk_doc_id, _, tokens in chunks
            if chunk_doc_id == doc_id
            for token in tokens
        )
        assert (tokenizer.decode(ids), last_id) == (text, queries.EOS_TOKEN_ID)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return dataset(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize(
    "query",
    [
        queries.document_grades,
        queries.document_licenses,
        queries.quality_verdicts,
        queries.deduplicated_lines,
        queries.benchmark_contamination,
        queries.simhash_groups,
        queries.language_model_scores,
        queries.word_piece_counts,
        queries.packed_pieces,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_folder, query):
    result = query(spark, empty_folder)
    assert result.dtypes[0] == ("doc_id", "bigint") and result.collect() == []
