"""Reference SQL that states what some jobs return, in DuckDB's dialect.

Each ``.sql`` file sits beside the module whose job it describes and reads
the raw tables (or relations named after other reference queries). The
tests run it with DuckDB over the same Parquet tables and compare results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def load(module: str, name: str) -> str:
    """Text of ``<package folder of module>/<name>.sql``, e.g. load("operators", "daily_metrics")."""
    return (_ROOT / module / f"{name}.sql").read_text()


def compose(final_sql: str, **relations: str) -> str:
    """Prefix ``final_sql`` with named relations: WITH a AS (...), ... SELECT * FROM (final)."""
    if not relations:
        return final_sql
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in relations.items())
    return f"WITH {parts}\nSELECT * FROM (\n{final_sql}\n) AS result"
