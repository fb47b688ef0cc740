"""DuckDB reference SQL that defines the expected query results independently of Spark."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*/*.sql"))


def load_expected_sql(query_name: str) -> str:
    """Load a query's reference SQL with the shared relations prepended.

    The SQL expects views with the same names as the input tables.
    """
    (path,) = _SQL_DIR.glob(f"*/{query_name}.sql")
    shared_sql = (_SQL_DIR / "shared_relations.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
