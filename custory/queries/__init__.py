"""Entry points for running every job and report against a dataset directory.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Any tables, models and reports that a job produces
are written to new directories under ``spark.custory.outputDir``. If that is not set, they are deleted when the Spark
application exits.

For results that can be expressed in SQL, ``sql/`` has the DuckDB equivalent, written independently of the Spark plan.
"""

import importlib
import inspect
import pkgutil
import re
import uuid
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from custory.plans.staging import new_scratch_path

OUTPUT_DIR_CONF = "spark.custory.outputDir"

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for a query's output."""
    output_dir = spark.conf.get(OUTPUT_DIR_CONF, None)
    return (
        f"{output_dir}/{name}-{uuid.uuid4().hex[:8]}"
        if output_dir
        else new_scratch_path(spark, name)
    )


def get_query_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL equivalent."""
    entries = resources.files(__name__).joinpath("sql").iterdir()
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    )


def load_query_sql(name: str) -> str:
    """Load a query's DuckDB SQL, prepending the shared CTEs listed in its ``-- uses:`` line."""
    ctes: dict[str, str] = {}

    def load_with_dependencies(path: str) -> str:
        sql = (
            resources.files(__name__)
            .joinpath(f"sql/{path}.sql")
            .read_text(encoding="utf-8")
        )
        for cte_name in (
            cte_name
            for line in _USES_PATTERN.findall(sql)
            for cte_name in line.split(", ")
        ):
            if cte_name not in ctes:
                ctes[cte_name] = load_with_dependencies(f"shared/{cte_name}")
        return sql

    statement = load_with_dependencies(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
