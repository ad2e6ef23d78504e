"""The retail models: staging, sales, funnel, recommendations, supply, reports, checks."""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the query `name` returns, over views named like the raw
    tables.  It serves as an independent statement of the result for testing."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
