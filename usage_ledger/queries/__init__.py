"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries only wire the library's transforms and jobs to the input tables. Those that write output take an
optional ``target`` directory. The reference SQL in ``sql/`` defines the expected results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from usage_ledger.queries import gateway, learning, marts, monitoring, spend, streams


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in (gateway, streams, marts, spend, monitoring, learning)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
