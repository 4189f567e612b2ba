"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file computes one query over views named after the tables.  It is written
in a different shape from the Spark operators (self-joins instead of range
frames, a full grid instead of gap runs), so comparing the two checks both.
A file may include another with ``{{name}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def reference_sql(name: str) -> str:
    """SQL text of query ``name`` with its includes expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text).strip().rstrip(";")


def names() -> list[str]:
    """Queries that have reference SQL (fragments start with an underscore)."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
