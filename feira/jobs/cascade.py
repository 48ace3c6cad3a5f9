"""Prevent a reload of one star schema from corrupting the other; they share three dimensions."""

import logging

from feira.operators.stacking import count_table_rows
from feira.plans.dimensions import DIMENSION_TABLES
from feira.sources.tables import Tables
from feira.sources.warehouse import TableFolder

log = logging.getLogger(__name__)

# Maps each fact table to the summary tables aggregated from it using the same keys.
DEPENDENT_TABLES = {
    "fct_orders": (),
    "fct_order_items": ("fct_sales_monthly", "fct_customer_summary"),
}


def truncate_facts_if_orphaned(
    star: TableFolder, new_dims: Tables, fact_table: str
) -> None:
    """Truncate a fact table and its summaries unless ``new_dims`` preserves every surrogate key."""
    if fact_table not in star:
        return
    unmatched_members = {
        table: star[table].join(
            new_dims[table], [f"{entity}_id", f"{entity}_key"], "left_anti"
        )
        for entity, table in DIMENSION_TABLES.items()
        if table in star
    }
    # A load interrupted after truncating a dimension leaves no keys to compare against.
    truncated_dims = (
        table
        for table in unmatched_members
        if star[table].isEmpty() and not new_dims[table].isEmpty()
    )
    if any(truncated_dims) or any(count_table_rows(unmatched_members).values()):
        log.warning(
            "Emptying %s, whose members get other keys. Build its star again.",
            fact_table,
        )
        for table in (*DEPENDENT_TABLES[fact_table], fact_table):
            star.truncate(table)
