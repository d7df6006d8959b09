"""SQL statements of query results, kept beside the code that computes them.

Each ``<name>.sql`` file in the package states in plain SQL (DuckDB dialect,
over the raw tables registered as views) what one query returns.  Tests run
the statement and compare it with the DataFrame job.  A file may embed another
statement as a subquery by writing ``{{other_name}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_files())


def statement(name: str) -> str:
    text = _files()[name].read_text()
    return _INCLUDE.sub(lambda m: "(\n" + statement(m.group(1)) + "\n)", text)
