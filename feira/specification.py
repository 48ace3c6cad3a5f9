"""Reference DuckDB SQL that specifies the expected result of each query.

Each package has one file per result in its ``sql`` folder. The statements favour clarity over
scalability and share no logic with the Spark code, so tests can use them as an independent
reference. They refer to source tables and to other statements by file name.
"""

import re
from functools import cache
from pathlib import Path

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return all SQL statements, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_specification_sql(name: str) -> str:
    """Build a standalone query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by ``name``."""
    dependencies = (
        ref
        for ref in TABLE_REFERENCE_PATTERN.findall(statements()[name])
        if ref in statements()
    )
    return [
        *dict.fromkeys(
            cte for ref in dependencies for cte in _resolve_dependencies(ref)
        ),
        name,
    ]
