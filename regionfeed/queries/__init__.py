"""Registry of all jobs and reports, each runnable against a directory of landed tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write output use
a new directory under ``spark.checkpoint.dir`` and return the written data; call the underlying
function directly to set the directory and other options. ``sql/`` contains DuckDB SQL reference
implementations of most queries, which the tests compare against the Spark results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from regionfeed.queries import (
    archive,
    feeds,
    landings,
    reports,
    streams,
    timelines,
)

_QUERIES = {
    name: function
    for module in (archive, feeds, landings, reports, streams, timelines)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def query_names() -> list[str]:
    return sorted(_QUERIES)


def get_query(name: str) -> Callable[..., DataFrame]:
    return _QUERIES[name]
