"""DuckDB SQL reference implementations of the queries, run against the snapshot's tables.

Each ``.sql`` file next to a query contains one SELECT, written for readability rather than scale.
A first line such as ``-- uses: stg_messages, dim_channels`` lists other files it reads as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"-- uses: (.+)")


def names() -> set[str]:
    """Return the names of all SQL statements, including helpers."""
    return set(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a self-contained statement with all its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        uses_match = _USES_PATTERN.match(sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
