"""Named queries: functions that take `(spark, data_dir)` and read the datasets in `sources.datasets`.

Each query applies the library's operators and jobs to those datasets. Additional parameters default
to example values. Output is written to a new working directory unless a `location` is given; rerunning
a query at the same location overwrites or resumes the previous run.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

MODULES = (
    "reports",
    "exports",
    "maintenance",
    "change_logs",
    "audits",
    "results",
    "streams",
    "sales",
    "networks",
    "models",
    "building_blocks",
)


def get_named_queries() -> dict[str, Callable]:
    """Return all named queries (the public functions defined in `MODULES`), keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines a named query's expected result. It is not designed to scale."""
    return with_shop_relations(_read_sql_file(name))


def with_shop_relations(statement: str) -> str:
    """Prefix a DuckDB query with the shared relation definitions used by all reference SQL."""
    return f"{_read_sql_file('shop_relations')}SELECT * FROM (\n{statement})"


def _read_sql_file(stem: str) -> str:
    return (resources.files(__name__) / "sql" / f"{stem}.sql").read_text("utf-8")
