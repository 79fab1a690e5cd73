"""DuckDB SQL reference implementations of the queries, to verify the Spark code independently.

The statements expect each landed table to be registered as a view of the same name.
``decoded_inputs.sql`` defines their shared CTEs.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_FOLDER = files(__name__)
_SHARED_CTE_FILE = "decoded_inputs"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    filenames = (
        entry.name for entry in _SQL_FOLDER.iterdir() if entry.name.endswith(".sql")
    )
    return sorted(
        {name.removesuffix(".sql") for name in filenames} - {_SHARED_CTE_FILE}
    )


def load_statement(query_name: str) -> str:
    """Load the complete SQL statement for a query, including the shared CTEs."""
    return with_decoded_inputs(_read_sql_file(query_name))


def with_decoded_inputs(select_sql: str) -> str:
    """Prepend the shared CTEs to a SELECT statement."""
    return f"WITH {_read_sql_file(_SHARED_CTE_FILE)}\nSELECT * FROM (\n{select_sql}\n)"


def _read_sql_file(name: str) -> str:
    return _SQL_FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")
