"""Item star schema with SCD Type 2 dimensions, resolved as of each sale's purchase time."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.concurrency import run_parallel
from feira.functions import alias_columns
from feira.functions.orders import PURCHASE_COL
from feira.functions.times import month_key
from feira.jobs import DEFAULT_RUN_TIME, LoadError
from feira.jobs.history import update_history
from feira.jobs.item_merge import merge_rows
from feira.jobs.item_star import fill_calendar, get_calendar_ranges
from feira.operators.merge import with_audit_timestamps
from feira.operators.skew import find_hot_keys_by_column, find_hot_keys, salted_join
from feira.operators.stacking import count_table_rows
from feira.operators.temporal import as_of_join
from feira.plans.dimensions import listed
from feira.plans.history import SCD2_SPECS
from feira.plans.item_fact import ITEM_FACT_COLUMNS, build_item_fact_rows
from feira.plans.stars import VERSIONED_FACT
from feira.quality.references import ForeignKey, audit_foreign_keys
from feira.sources.layout import MONTH
from feira.sources.scratch import materialize, temporary_copies
from feira.sources.tables import DataFolder, Tables
from feira.sources.warehouse import TableFolder

# The versioned attribute reported for each dimension.
REPORT_ATTRIBUTES = {
    "customer": "customer_state",
    "product": "product_category_name_english AS category",
    "seller": "seller_state",
}


def item_star_with_history(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the three SCD2 dimensions and the item fact, and return items with their versions.

    A purchase that predates a member's first version resolves to that version. On later runs,
    retained versions and items keep their surrogate keys, and only items whose references changed
    are written. Reports on the target then use the state or category as of each purchase.
    """
    tables = DataFolder(spark, data_dir)
    star = TableFolder(spark, target_dir)
    with temporary_copies():
        steps = {
            dimension: partial(update_history, spec, tables, star, run_time)
            for dimension, spec in SCD2_SPECS.items()
        }
        steps["days"] = partial(
            fill_calendar, star, get_calendar_ranges(spark, tables), run_time
        )
        steps["items"] = partial(_build_provisional_items, tables)
        items = _resolve_version_keys(run_parallel(spark, steps)["items"], tables, star)
        if VERSIONED_FACT in star:
            merge_rows(
                star,
                VERSIONED_FACT,
                "order_fact_key",
                items,
                star[VERSIONED_FACT],
                run_time,
            )
        else:
            star.replace(VERSIONED_FACT, with_audit_timestamps(items, run_time))
    _validate_versions(star)
    return _report_resolved_items(star)


def _build_provisional_items(tables: Tables) -> DataFrame:
    """Build item rows with provisional dimension keys, which are much smaller than natural keys."""
    items = build_item_fact_rows(
        tables, {}, reviews=True, payments=True, also=[PURCHASE_COL]
    )
    return materialize(
        items.withColumn("_item", F.monotonically_increasing_id()), "items"
    )


def _resolve_version_keys(items: DataFrame, tables: Tables, star: Tables) -> DataFrame:
    """Replace provisional keys with the SCD2 surrogate keys valid at purchase time.

    The as-of joins carry only the row ID, member key and timestamp, so measures are shuffled once.
    """
    keys = [spec.key for spec in SCD2_SPECS.values()]
    hot_keys = find_hot_keys_by_column(items, *keys)
    resolved_df = items.drop(*keys)
    for dimension, spec in SCD2_SPECS.items():
        natural_key = spec.member_id
        surrogate_key = spec.key
        dim_df = star[spec.table].select(natural_key, "valid_from", surrogate_key)
        source_df = listed(tables, dimension).withColumnRenamed(
            surrogate_key, "_member"
        )
        versions = salted_join(
            dim_df,
            source_df,
            natural_key,
            find_hot_keys(dim_df, natural_key),
            surrogate_key,
        )
        sales = items.selectExpr("_item", f"{surrogate_key} AS _member", PURCHASE_COL)
        matched_df = as_of_join(
            sales,
            versions.drop(natural_key),
            "_member",
            PURCHASE_COL,
            hot_keys[surrogate_key],
        )
        resolved_df = resolved_df.join(
            matched_df.select("_item", f"version.{surrogate_key}").hint("merge"),
            "_item",
        )
    return resolved_df.select(*ITEM_FACT_COLUMNS, month_key(PURCHASE_COL).alias(MONTH))


def _validate_versions(star: Tables) -> None:
    def find_duplicates(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(column).count().filter("count > 1")

    foreign_keys = {
        dimension: ForeignKey(spec.key, spec.table, spec.key)
        for dimension, spec in SCD2_SPECS.items()
    }
    audit_df = audit_foreign_keys(star[VERSIONED_FACT], star, foreign_keys)
    violations = {
        "kinds of fact keys without a version": audit_df.filter("orphans > 0")
    }
    for dimension, spec in SCD2_SPECS.items():
        versions = star[spec.table]
        violations[f"{dimension} keys of several versions"] = find_duplicates(
            versions, spec.key
        )
        current_df = versions.filter("is_current")
        violations[f"{dimension}s with several current versions"] = find_duplicates(
            current_df, spec.member_id
        )
    if errors := [
        f"{count} {label}"
        for label, count in count_table_rows(violations).items()
        if count
    ]:
        raise LoadError(f"The star has {', '.join(errors)}.")


def _report_resolved_items(star: Tables) -> DataFrame:
    items, report_columns = star[VERSIONED_FACT], []
    hot_keys = find_hot_keys_by_column(
        items, *(spec.key for spec in SCD2_SPECS.values())
    )
    for dimension, spec in SCD2_SPECS.items():
        validity_columns = alias_columns(
            **{f"{dimension}_{name}": name for name in ("valid_from", "is_current")}
        )
        versions = star[spec.table].select(
            spec.key,
            spec.member_id,
            *validity_columns,
            F.expr(REPORT_ATTRIBUTES[dimension]),
        )
        items = salted_join(
            items, versions, spec.key, hot_keys[spec.key], "order_fact_key"
        )
        report_columns += versions.columns[1:]
    return items.select(
        "order_id", "order_item_id", *report_columns, "total_order_value"
    )
