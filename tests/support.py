"""Row builders and result comparison helpers. All people, addresses and numbers in the tests are synthetic."""

import json
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custory import schemas, session
from custory.queries import load_query_sql

START = datetime(2025, 1, 1, tzinfo=UTC)

TINY_LIMITS = {
    session.HOT_KEY_ROWS: 4,
    session.PAGE_SIZE: 3,
    session.BUCKET_SIZE: 2,
    session.COMPACT_AFTER: 2,
}


@contextmanager
def settings(
    spark: SparkSession, overrides: Mapping[session.Setting | str, object]
) -> Iterator[None]:
    new_conf = {
        getattr(setting, "name", setting): str(value)
        for setting, value in overrides.items()
    }
    previous_conf = {name: spark.conf.get(name, None) for name in new_conf}
    for name, value in new_conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def update(
    seq: int,
    key: str | None,
    kind: str,
    value: str | None,
    seconds: float | None = None,
    **overrides,
) -> dict:
    """Build a typed update row. `value` is a first name, email address or phone number; None omits the element."""
    elements = {
        "name": {"person": {"first_name": value, "last_name": "Doe"}},
        "email": {"email": {"email_type": "home", "address": value}},
        "phone": {"phone": {"phone_type": "home", "phone_number": value}},
    }
    return {
        "seq": seq,
        "record_key": key,
        "topic": schemas.UPDATE_TOPICS.get(kind, "names"),
        "partition_id": 0,
        "record_ts": at(seq if seconds is None else seconds),
        "kind": kind,
        "customer_id": key,
        **(elements.get(kind, {}) if value is not None else {}),
        **overrides,
    }


def make_record(
    offset: int,
    key: str | None,
    payload: dict | str | None,
    seconds: float | None = None,
    **overrides,
) -> dict:
    return {
        "topic": "phones",
        "partition_id": 0,
        "log_offset": offset,
        "record_ts": at(offset if seconds is None else seconds),
        "record_key": key,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        **overrides,
    }


def make_phone_payload(customer_id: str | None, phone_number: str | None) -> dict:
    return {
        "$type": "PhoneUpdated",
        "customerId": customer_id,
        "phone": {"type": "home", "phoneNumber": phone_number},
    }


def document(customer_id: str | None, *phone_history: tuple[str, float | None]) -> dict:
    """Build a profile document with the given (phone number, start in seconds) history entries."""
    phones = [
        {
            "start": None if start is None else at(start).isoformat(),
            "element": {"phoneNumber": phone_number},
        }
        for phone_number, start in phone_history
    ]
    return {"$type": "Customer360", "customerId": customer_id, "phones": phones}


def sample(
    metric: str, seconds: float, value: float | None, /, **labels: str | None
) -> dict:
    return {
        "metric_name": metric,
        "labels": list(labels.items()),
        "ts": at(seconds),
        "sample_value": value,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting structs to tuples and timestamps to UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the rows returned by all of its scans, using Spark task metrics."""

    def get_input_records_by_stage() -> dict[int, int]:
        context = spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        jvm_iterator = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(400)
            .iterator()
        )
        stages = iter(lambda: jvm_iterator.hasNext() and jvm_iterator.next(), False)
        return {stage.stageId(): stage.inputRecords() for stage in stages}

    baseline_stage_id = max(get_input_records_by_stage(), default=-1)
    action()
    return sum(
        row_count
        for stage_id, row_count in get_input_records_by_stage().items()
        if stage_id > baseline_stage_id
    )


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_spec(
    actual: DataFrame, query_name: str, data_dir: Path | str
) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_results_equal(
            actual, connection.sql(load_query_sql(query_name)).to_arrow_table()
        )


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error from summation order."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        ),
        strict=True,
    )
    return sorted(rows, key=_sort_key)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple | list):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
