import os
from collections.abc import Iterator
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from custory.plans import staging
from custory.session import build_session
from custory.sources.dataset import Dataset
from tests.awkward import write_edge_case_dataset
from tests.support import TINY_LIMITS, settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "custory-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # A half-hour UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, awkward_dir: str) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small test inputs exercise the large-scale code paths."""
    with settings(spark, TINY_LIMITS):
        yield


@pytest.fixture
def staged_tables(monkeypatch: pytest.MonkeyPatch) -> list[SimpleNamespace]:
    """Record the `path`, `columns` and row count (`rows`) of each staging table as it is written."""
    tables, original_write = [], staging._written

    def write_and_record(df, spark, path):
        staged_df = original_write(df, spark, path)
        tables.append(
            SimpleNamespace(
                path=path, columns=staged_df.columns, rows=staged_df.count()
            )
        )
        return staged_df

    monkeypatch.setattr(staging, "_written", write_and_record)
    return tables
