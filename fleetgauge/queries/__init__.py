"""Job and report entry points, each taking a Spark session and a data folder.

Each reads the input tables defined in ``sources.catalog`` and returns a DataFrame. Queries
that write tables also take an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(name: str) -> str | None:
    """Load a query's independent DuckDB reference SQL, or None if SQL can't express the query.

    A ``$other`` placeholder in a file expands recursively to the contents of ``other.sql``.
    """
    sql_file = resources.files(__name__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return re.sub(
        r"\$(\w+)",
        lambda match: load_reference_sql(match[1]),
        sql_file.read_text(encoding="utf-8"),
    )
