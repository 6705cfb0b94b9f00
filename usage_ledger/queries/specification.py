"""Reference DuckDB SQL over the input tables, defining the expected result of each query.

These statements favour clarity over performance, and the tests compare the Spark queries against
them. A file can include another as a subquery with a ``${name}`` placeholder.
"""

import re
from importlib.resources import files

_SQL = files(__package__) / "sql"


def has_reference_sql(name: str) -> bool:
    return (_SQL / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load a query's reference SQL, recursively expanding ``${name}`` placeholders."""
    template = (_SQL / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: f"(\n{load_reference_sql(match[1])})", template
    )
