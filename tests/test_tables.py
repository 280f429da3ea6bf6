import random
import shutil
import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from custory.plans.staging import scratch_scope, stage
from custory.sources import files
from custory.sources.tables import KeyedTable, Table, read_input_stream, read_table
from tests.support import make_df, collect_sorted_rows, settings

SCHEMA = "key string, value bigint"


def make_key_value_df(spark, **values):
    return make_df(
        spark, [{"key": key, "value": value} for key, value in values.items()], SCHEMA
    )


def test_publish_overwrites_content_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    Table(spark, tmp_path).publish(make_key_value_df(spark, a=1))
    paths_before = set(tmp_path.rglob("*"))
    Table(spark, tmp_path).publish(make_key_value_df(spark, b=2))
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [("b", 2)]
    assert paths_before < set(tmp_path.rglob("*"))
    assert {Path(path) for path in Table(spark, tmp_path).obsolete()} == {
        path for path in paths_before if path.is_dir()
    }


def test_unwritten_table_reads_empty_with_schema_and_raises_without(spark, tmp_path):
    assert collect_sorted_rows(Table(spark, tmp_path, SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    table.append(make_key_value_df(spark, a=1))
    failing_df = spark.range(9, numPartitions=3).select(
        F.lit("b").alias("key"), (1 / (F.col("id") - 8)).cast("bigint").alias("value")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, batch="second")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.append(make_key_value_df(spark, b=2), batch="second")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


@pytest.mark.usefixtures("tiny_limits")
def test_replayed_batch_returns_original_rows_after_compaction(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    for i in range(3):
        table.append(make_key_value_df(spark, a=i), batch=f"b-{i}")
    assert collect_sorted_rows(
        table.append(make_key_value_df(spark, z=9), batch="b-1")
    ) == [("a", 1)]
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1), ("a", 2)]
    with pytest.raises(ValueError, match="batch name"):
        table.append(make_key_value_df(spark, z=9), batch="../elsewhere")


@pytest.mark.usefixtures("tiny_limits")
def test_upserts_and_deletes_match_dict_semantics_across_compaction(spark, tmp_path):
    table, expected, rng = (
        KeyedTable(spark, tmp_path, SCHEMA, ["key"]),
        {},
        random.Random(3),
    )
    for i in range(9):
        changes = {key: rng.choice([i, None]) for key in rng.sample("abcde", 3)}
        table.upsert(
            make_key_value_df(spark, **changes), delete_when=F.col("value").isNull()
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len({Path(file).parent for file in table.versions().inputFiles()}) == 2


def test_upsert_best_keeps_highest_value_regardless_of_arrival_order(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.upsert_best(
        make_key_value_df(spark, a=5, b=5, c=5).union(make_key_value_df(spark, a=1)),
        ["value"],
    )
    changes_df = table.upsert_best(
        make_key_value_df(spark, a=4, b=5, c=6, d=1), ["value"]
    )
    assert collect_sorted_rows(changes_df, "key") == [("c",), ("d",)]
    assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 5), ("c", 6), ("d", 1)]


def test_replace_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.upsert(make_key_value_df(spark, a=1, b=2, c=3, z=9))
    changes_df = table.replace(
        table.read(where=F.col("key") < "z"), make_key_value_df(spark, a=1, b=None, d=4)
    )
    assert collect_sorted_rows(changes_df, "key", "_deleted") == [
        ("b", False),
        ("c", True),
        ("d", False),
    ]
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("b", None),
        ("d", 4),
        ("z", 9),
    ]


def test_keyed_table_is_readable_by_path_but_rejected_as_streaming_source(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], newest_by=["value"])
    table.upsert(make_key_value_df(spark, a=5, b=1))
    table.upsert(make_key_value_df(spark, a=2, b=3))
    assert collect_sorted_rows(read_table(spark, tmp_path)) == [("a", 5), ("b", 3)]
    with pytest.raises(ValueError, match="can be withdrawn"):
        read_input_stream(spark, tmp_path, SCHEMA)


def collect_stream_rows(stream_df, tmp_path):
    rows = []
    checkpoint_dir = f"{tmp_path}/checkpoint-{uuid.uuid4().hex}"
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(collect_sorted_rows(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()
    return rows


def test_streaming_read_skips_superseded_and_incomplete_commits(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, tmp_path / "table", SCHEMA)
    table.publish(make_key_value_df(spark, a=1, erased=2))
    table.publish(make_key_value_df(spark, a=1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *_: 1 / 0)
        table.append(make_key_value_df(spark, unfinished=3))
    table.append(make_key_value_df(spark, b=4))
    assert collect_stream_rows(
        read_input_stream(spark, table.path, SCHEMA), tmp_path
    ) == [("a", 1), ("b", 4)]
    assert len(table.obsolete()) == 2

    table.publish(make_key_value_df(spark, a=1))
    with pytest.raises(ValueError, match="can be withdrawn"):
        table.follow()


def test_new_stream_reads_all_rows_after_compaction_and_expiry(spark, tmp_path):
    table = Table(spark, tmp_path / "table", SCHEMA)
    for i in range(33):
        table.append(make_key_value_df(spark, a=i))
    ignore_obsolete = shutil.ignore_patterns(
        *(Path(path).name for path in table.obsolete())
    )
    retained_dir = shutil.copytree(
        table.path, tmp_path / "kept", ignore=ignore_obsolete
    )
    assert len(list(retained_dir.iterdir())) == 2
    assert collect_stream_rows(
        Table(spark, retained_dir, SCHEMA).follow(), tmp_path
    ) == [("a", i) for i in range(33)]


def test_deleted_row_blocks_streaming_reads_and_is_purged_on_rewrite(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.upsert(make_key_value_df(spark, a=1, b=2))
    assert collect_sorted_rows(
        table.upsert(make_key_value_df(spark, b=2), delete_when=F.lit(True)),
        "key",
        "value",
    ) == [("b", None)]
    assert collect_sorted_rows(table.read(where=F.col("value") > 0)) == [("a", 1)]
    with pytest.raises(ValueError, match="can be withdrawn"):
        table.follow()
    table.rewrite()
    assert (
        collect_sorted_rows(table.versions(), "key", "value")
        == collect_sorted_rows(read_table(spark, tmp_path))
        == [("a", 1)]
    )
    assert len(table.obsolete()) == 2


def test_staging_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}):
            unscoped_df = stage(make_key_value_df(spark, a=1))
            files_before = set(tmp_path.rglob("*.parquet"))
            with scratch_scope(spark):
                stage(make_key_value_df(spark, b=2))
                assert set(tmp_path.rglob("*.parquet")) > files_before
    assert files_before and set(tmp_path.rglob("*.parquet")) == files_before
    assert collect_sorted_rows(unscoped_df) == [("a", 1)]
