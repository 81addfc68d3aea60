"""Reference SQL definitions of the jobs' expected output.

Most jobs have a sibling ``.sql`` file of the same name, written in DuckDB SQL for clarity rather than speed. Tests
compare each job against its definition. A ``-- uses: a, b`` directive includes other definitions as named CTEs.
"""

import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions() -> dict[str, str]:
    """Return each definition, keyed by name, as a self-contained query over the extract tables."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                [
                    *(cte for dep in direct_deps for cte in resolve_dependencies(dep)),
                    name,
                ]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
