"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, in DuckDB over the input tables
registered as views under their own names, what the Spark job of the same
name returns.  Shared common-table expressions live in ``sql/fragments`` and
are pulled in by a ``-- include: <fragment>`` line (each at most once).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = SQL_DIR / "fragments"
INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.M)


def expand(sql: str, seen: set[str] | None = None) -> str:
    seen = set() if seen is None else seen

    def sub(m: re.Match) -> str:
        name = m.group(1)
        if name in seen:
            return ""
        seen.add(name)
        return expand((FRAGMENTS / f"{name}.sql").read_text(), seen).rstrip("\n")

    return INCLUDE.sub(sub, sql)


def oracle_queries() -> dict[str, str]:
    return {p.stem: expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
