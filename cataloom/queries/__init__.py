"""Named queries that run each job on a directory of input tables with default settings.

Each query takes `(spark, data_dir)` and returns a flat DataFrame. Inputs are read-only; jobs that
publish tables write to a new directory under `spark.checkpoint.dir`. To choose the output
directory, call the job directly from `plans`, `learning` or `streaming`.

The `sql` directory contains a DuckDB SQL reference implementation of each exact query.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cataloom.queries import crawling, loading, modelling, reporting, steps, streams

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: function
        for module in (reporting, crawling, loading, streams, modelling, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
