"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` folder. They favor clarity over scalability, and
the tests compare the Spark jobs' output against them. A ``-- uses: a, b as c`` directive includes
other definitions as CTEs, in this case ``a`` under its own name and ``b`` aliased as ``c``.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_definition_files(extra_roots: Sequence[Path] = ()) -> dict[str, Path]:
    """Map definition names to SQL files in this library and any extra roots with the same layout."""
    roots = [Path(__file__).parent, *extra_roots]
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def load_definition(name: str, extra_roots: Sequence[Path] = ()) -> str:
    """Return the named definition as a self-contained SQL statement, with its dependencies as CTEs."""
    files = find_definition_files(extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        source, _, alias = reference.partition(" as ")
        sql = files[source].read_text(encoding="utf-8")
        for directive in _USES_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or source, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
