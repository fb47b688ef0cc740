"""Reference DuckDB SQL that defines the expected results of some queries independently of Spark."""

from pathlib import Path


def get_expected_sql(query_name: str) -> str:
    """Return the query's reference SQL, which reads from views named after the input tables."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")
