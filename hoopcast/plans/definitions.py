"""Reference queries in DuckDB SQL that the tests compare job results against.

A file declares dependencies with a `-- uses: a, b` line, which includes them as CTEs with those
names. `x=a` includes a.sql under the alias x, so one fragment can run on different inputs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_definition(name: str) -> str:
    """Build a single query over the input tables from `<name>.sql` and its dependencies."""
    ctes: dict[str, str] = {}
    body = _read_definition(name, ctes)
    if not ctes:
        return body
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"


def _read_definition(name: str, ctes: dict[str, str]) -> str:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            alias, _, file_stem = dependency.partition("=")
            if alias not in ctes:
                ctes[alias] = _read_definition(file_stem or alias, ctes)
    return sql
