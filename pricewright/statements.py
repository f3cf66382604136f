"""Reference queries in plain DuckDB SQL, used to validate job results on a single machine.

Each job's query lives in the `sql` directory next to its code and reads the input tables as views.
An optional first line, `-- uses: a, b`, lists the CTEs it needs from `plans/sql/shared`.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "shared"


def duckdb_statements() -> dict[str, str]:
    """Return the self-contained SQL statement for each job that has one, keyed by job name."""
    return {
        path.stem: with_shared_ctes(path.read_text())
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement depends on, directly or transitively."""
    cte_sql = ",\n".join(
        f"{name} AS NOT MATERIALIZED (\n{sql})"
        for name, sql in _resolve_shared_ctes(statement).items()
    )
    return f"WITH {cte_sql}\nFROM (\n{statement})" if cte_sql else statement


def _resolve_shared_ctes(statement: str) -> dict[str, str]:
    header = re.match(r"-- uses: (.+)", statement)
    ctes = {}
    for name in header[1].split(", ") if header else []:
        sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text()
        ctes |= _resolve_shared_ctes(sql) | {name: sql}
    return ctes
