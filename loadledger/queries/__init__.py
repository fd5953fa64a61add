"""The library's jobs and reports, ready to run on a directory of warehouse stock tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. A job that modifies a table runs on its own sandbox copy
and reads the result back from there, so the input directory is never modified. Where the result can be expressed in
SQL, `sql/<name>.sql` holds a DuckDB reference query that the tests compare against.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from loadledger.queries import (
    control,
    diagnostics,
    lineage,
    loads,
    predictions,
    registration,
    reports,
    streams,
    targets,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    control,
    registration,
    loads,
    upkeep,
    targets,
    reports,
    diagnostics,
    lineage,
    streams,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Return the reference SQL, keyed by query name. The SQL reads from views named after the tables."""
    scripts = files(__name__).joinpath("sql").iterdir()
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }
