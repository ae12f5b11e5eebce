"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favour readability over speed. Tests compare each query with the statement of the
same name. ``{{ name }}`` expands to another statement in this package, inlined as a subquery.
"""

import re
from importlib import resources


def load(name: str) -> str:
    """Load the SQL statement ``name``, recursively inlining the statements it references."""
    statement = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\{\{ (\w+) \}\}", lambda match: f"(\n{load(match[1])})", statement)


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )
