"""DuckDB reference SQL for the expected query results.

The statements follow the definitions as directly as possible, with all-pairs joins and whole-table windows, so
they share no logic with the Spark plans that they verify. The tables must be registered as views of the same names.
"""

import re
from importlib.resources import files

from clickledger.functions.text import WHITESPACE

_SQL_DIR = files(__package__) / "sql"
_WHITESPACE_SQL = (
    "(" + " || ".join(f"chr({ord(character)})" for character in WHITESPACE) + ")"
)


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if path.name.endswith(".sql")
    )


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL, including the shared CTEs."""
    return with_shared_ctes((_SQL_DIR / f"{name}.sql").read_text("utf-8"))


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs in ``sql/terms``, built on the feed if the statement references it, otherwise on ``hits``."""
    source = (
        "feed" if re.search(r"\b(checked_files|feed_hits)\b", statement) else "hits"
    )
    ctes = ",\n".join(
        (_SQL_DIR / "terms" / f"{name}.sql").read_text("utf-8")
        for name in (source, "credit")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})".replace(
        "$SPACE", _WHITESPACE_SQL
    )
