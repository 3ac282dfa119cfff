"""Reference SQL of the analyses, for checking the Spark jobs with DuckDB.

Each ``sql/<name>.sql`` file states, in plain SQL over the tables
``placement_lines``, ``palette_colors`` and ``loaded_files``, what one
analysis returns. They share ``sql/parsed_lines.sql``, which removes header
lines and parses the rest (CTEs ``kept``, ``parsed`` and ``valid``). The SQL
favors clarity over speed and is meant for small test folders.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "parsed_lines"


def reference_sql(name: str) -> str:
    """The complete query of ``sql/<name>.sql`` with the shared parsing prefix."""
    prefix = (SQL_DIR / f"{PREFIX}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{prefix}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PREFIX)
