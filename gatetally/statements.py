"""Reference SQL implementations that the tests use to compute expected results.

The statements use the DuckDB dialect and refer to the input tables by name. Each is stored in the
`sql` directory next to the code it verifies. A statement declares its dependencies in a comment:
`-- Uses: first, second`.
"""

import re
from pathlib import Path

_USES = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def build_statement(name: str, **table_overrides: str) -> str:
    """Build the named statement, including its transitive dependencies as CTEs.

    `table_overrides` maps input table names to the statements to read in their place.
    """
    ctes: dict[str, str] = {}
    for override in table_overrides.values():
        _collect_dependencies(override, ctes)
    ctes |= {table: f"FROM {override}" for table, override in table_overrides.items()}
    _collect_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for dependencies in _USES.findall(sql):
        for dependency in dependencies.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes[name] = sql
