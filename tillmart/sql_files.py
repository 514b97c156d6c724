"""DuckDB SQL reference implementations that document the queries and are tested against them.

Each package stores its statements in ``sql/<name>.sql``. A ``-- uses:`` line declares a statement's dependencies.
"""

import re
from pathlib import Path

STATEMENT_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = " ".join(
        re.findall(r"^-- uses: (.*)$", STATEMENT_FILES[name].read_text(), re.MULTILINE)
    ).split()
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained query over the source tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{STATEMENT_FILES[cte_name].read_text()})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
