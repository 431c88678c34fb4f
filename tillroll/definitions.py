"""Reference SQL definitions of the queries, used to validate results on a second engine.

Each ``sql`` directory in the library holds one DuckDB statement per result. A statement declares
its dependencies in a ``-- uses:`` line, where ``a as b`` substitutes statement ``a`` for ``b``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Return the SQL for ``name`` with its dependencies as CTEs, to run on raw table views."""
    statements: dict[str, str] = {}

    def add_statement(reference: str) -> None:
        source, _, alias = reference.partition(" as ")
        sql = _SQL_FILES[source].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_statement(dependency)
        statements.setdefault(alias or source, sql)

    add_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"
