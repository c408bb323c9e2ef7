"""Reference SQL for the jobs whose result SQL can state exactly.

Each statement in ``sql/`` runs in DuckDB over the input tables registered as views under their
table names; tests compare it with the job's result. ``{request_outcomes}`` inside a statement
stands for the statement in ``request_outcomes.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    shared = (SQL_DIR / "request_outcomes.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem == "request_outcomes":
            continue
        out[path.stem] = path.read_text().replace("{request_outcomes}", shared)
    return out
