"""Reference implementations of the queries in plain DuckDB SQL over the raw tables, used to verify their results.

Each file under ``sql`` contains one statement, is named for what it computes, and may reference others by name.
They favour obvious correctness over performance. DuckDB divides in double precision, so ratios are computed
from integers and rounded to an integer, which keeps rounding ties (.5) exact.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in Path(__file__).with_name("sql").rglob("*.sql")
}


def has_sql_query(name: str) -> bool:
    return name in _SQL_FILES


def build_sql_query(name: str) -> str:
    """Build the named statement as a self-contained query over the raw tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_SQL_FILES[cte_name].read_text()})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    referenced_tables = dict.fromkeys(
        re.findall(r"(?:FROM|JOIN) (\w+)", _SQL_FILES[name].read_text())
    )
    return [
        *(
            dep
            for table in referenced_tables
            if table in _SQL_FILES
            for dep in _resolve_dependencies(table)
        ),
        name,
    ]
