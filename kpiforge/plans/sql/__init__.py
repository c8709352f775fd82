"""Reference SQL for the jobs, written for DuckDB over the same tables as views.

Each ``<name>.sql`` states in plain SQL what the Spark job of that name
returns; tests run both and compare. Shared steps live in
``<fragment>.ctes.sql`` files holding comma-separated CTE definitions, and a
query pulls one in with an ``@fragment`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The complete SQL text for ``name`` with its fragments inlined."""
    text = (_DIR / f"{name}.sql").read_text()

    def expand(match: re.Match) -> str:
        return (_DIR / f"{match.group(1)}.ctes.sql").read_text().strip()

    while re.search(r"^\s*@(\w+)", text, flags=re.M):
        text = re.sub(r"^\s*@(\w+)", expand, text, flags=re.M)
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.name.endswith(".ctes.sql"))
