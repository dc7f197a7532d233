"""Reference SQL for the HR queries, for DuckDB over the landing tables.

Each ``sql/<query>.sql`` file is one SELECT over the shared definitions in
``sql/base.sql`` (snapshots, change logs, parameter days). The landing tables
are expected as views named after them. Outputs that include ``row_hash``
leave it out, since DuckDB has no XXH64; the tests check it separately.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def query_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "base")


def reference_sql(name: str) -> str:
    """Full DuckDB statement for one query: the shared definitions, then its SELECT."""
    base = _strip_comments((SQL_DIR / "base.sql").read_text())
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text()).strip()
    if body.upper().startswith("WITH "):
        body = body[5:]
        return f"WITH {base},\n{body}"
    return f"WITH {base}\n{body}"
