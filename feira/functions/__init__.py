"""Column expressions for the warehouse's string, timestamp, money and location rules.

All of them use Spark built-in functions, so they run in generated JVM code, and none depends on
the session time zone. Arguments are column names or SQL expressions: a SQL expression needs a
single JVM call, whereas each ``Column`` operator needs several.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword, for ``select`` and ``agg``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in columns.items()
    ]


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in(expr: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for the given string values."""
    return f"{expr} IN ({', '.join(map(quoted, values))})"
