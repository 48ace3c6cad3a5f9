"""Product categories and sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default labels for a missing category, in the source language and in English.
DEFAULT_CATEGORY = "sin_categoria"
DEFAULT_CATEGORY_ENGLISH = "without_category"


def category_or_default(category: str) -> Column:
    return F.expr(f"coalesce({category}, '{DEFAULT_CATEGORY}')")


def size_class(grams: str) -> Column:
    """Bucket a weight into a size class. A weight of 0 means unknown."""
    return F.expr(f"""CASE WHEN {grams} = 0 THEN 'desconocido'
                 WHEN {grams} < 500 THEN 'pequeno'
                 WHEN {grams} < 2000 THEN 'mediano'
                 ELSE 'grande' END""")


def volume(length: str, height: str, width: str) -> Column:
    """Return the exact product of three integer dimensions, or null on 64-bit overflow."""
    return F.expr(f"try_multiply(bigint({length}) * {height}, {width})")
