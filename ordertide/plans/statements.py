"""Reference implementations of the queries in plain DuckDB SQL over the feeds.

The files in ``sql`` share no code with the Spark queries, and the tests compare their results.
A ``{{name}}`` placeholder in a file expands to the named statement as a subquery.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared subqueries."""
    return sorted(path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir())


def load_statement(name: str) -> str:
    """Load the named SQL statement with all references expanded."""
    return expand_references((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
