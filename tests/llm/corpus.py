"""Test document builders. All text in these tests is synthetic, including the spam, insults and chat turns."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_results_equal, make_df, connect_duckdb

Doc = tuple[int | None, str | None]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row document line line_no place fingerprint first key length start ids piece kept score n_words rejection "
    "held_out exact_lines license grade item_id count sequence_id dotted.name"
).split()


def generate_text(seed: int, num_words: int, line_words: int = 12) -> str:
    """Generate sentences of random words, one per line, with almost no overlap between seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, num_words, line_words)
    )


EDGE_CASE_DOCS: list[Doc] = [
    (901, None),
    (902, ""),
    (903, " \t\n\n\x0b\x0c\r "),
    (None, generate_text(904, 30)),
    (None, generate_text(905, 30)),
    (None, None),
    (906, generate_text(906, 40)),
    (906, generate_text(906, 40)),
    (907, generate_text(907, 40)),
    (907, generate_text(908, 40)),
    (-909, "one"),
    (910, "ÉCOLE École école   中文 😀 \x00 İ K\r\nend\u0085"),
    (2**62, generate_text(911, 25_000)),
    (912, "x" * 150_000),
]


def documents(
    spark: SparkSession, rows: Iterable[Doc], id_col: str = "doc_id"
) -> DataFrame:
    return make_df(
        spark,
        [{id_col: doc_id, "text": text} for doc_id, text in rows],
        f"{id_col} bigint, text string",
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_cols = (F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return docs.select(
        *extra_cols, "*", F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples sorted by repr, so results containing nulls can be compared."""
    return sorted(map(tuple, rows), key=repr)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: object) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert_results_equal(result.select(expected.column_names), expected)


def assert_no_python_udfs(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
