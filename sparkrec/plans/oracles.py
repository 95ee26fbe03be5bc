"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file beside the plan modules computes, over views named like
the input tables, what the job of the same name returns. The test-suite runs it
with DuckDB and compares the rows with the Spark job's. A file may use another
job's result as a table by writing ``{{other_job}}``; it is replaced by that
job's SQL in parentheses.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    sql = raw[name]
    for other in raw:
        token = "{{" + other + "}}"
        if token in sql:
            if other in seen:
                raise ValueError(f"circular SQL reference: {other}")
            sql = sql.replace(token, "(" + _expand(other, raw, seen + (name,)) + ")")
    return sql


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file beside the plans."""
    raw = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    return {name: _expand(name, raw) for name in raw}
