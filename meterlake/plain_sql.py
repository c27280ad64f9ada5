"""Reference implementations of the queries in single-node SQL for DuckDB.

Each statement is in the ``sql`` directory next to the code it describes. It defines the expected
result as directly as possible, ignoring scalability, and the tests compare the Spark job to it.

In a statement, ``$name`` expands to the contents of ``name.sql``, and ``$name(column)`` also
substitutes ``column`` for ``ARG``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\$([a-z_]+)(?:\(([\w.\[\]]+)\))?")


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return any(_PACKAGE.glob(f"*/sql/{name}.sql"))


def load_statement(name: str) -> str:
    """Load the named statement, fully expanded. It queries views named after the tables."""
    return expand_placeholders(f"${name}")


def expand_placeholders(text: str) -> str:
    """Recursively expand the placeholders in ``text``."""

    def expand_match(match: re.Match[str]) -> str:
        name, argument = match.groups()
        (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
        fragment = path.read_text(encoding="utf-8").strip()
        return expand_placeholders(
            fragment.replace("ARG", argument) if argument else fragment
        )

    return _PLACEHOLDER.sub(expand_match, text)
