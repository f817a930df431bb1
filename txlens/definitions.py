"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its `sql` directory. They favour clarity over speed, and the tests check
the Spark jobs against them. A `$name` placeholder expands to the statement in `name.sql`.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


class _SqlResolver(dict):
    def __missing__(self, name: str) -> str:
        return sql_definition(name)


def sql_definition(name: str) -> str:
    """Load the statement in `name.sql`, recursively expanding its placeholders."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL definition is named {name!r}")
    return Template(path.read_text(encoding="utf-8")).substitute(_SqlResolver())
