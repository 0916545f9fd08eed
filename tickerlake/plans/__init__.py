"""Named queries. Each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables defined in ``schemas.TABLE_SCHEMAS``. Queries that write output use
a new directory under ``spark.checkpoint.dir`` and return the data read back from it. To keep the output,
call the underlying job with your own paths.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used as a reference in tests.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MODULES = (
    "ingest",
    "pages",
    "raw_zone",
    "combined",
    "warehouse",
    "prices",
    "filings",
    "learned",
    "streams",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
