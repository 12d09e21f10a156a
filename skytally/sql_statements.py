"""Load the DuckDB equivalents of this package's queries, used to cross-check their results.

Each statement is stored next to its query as ``<name>.sql`` and reads the input tables as views. An ``{{other}}``
placeholder includes the statement of that name as a subquery.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its includes."""
    (path,) = _PACKAGE.rglob(f"{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
