"""Registry of CLI entry points, keyed by name.

An entry point is a public function defined in one of these modules that takes a session followed
by a data location, and returns a DataFrame.
"""

import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from feira.jobs import (
    clean,
    daily_load,
    daily_run,
    database,
    export,
    extract,
    fact_merge,
    full_run,
    history,
    item_merge,
    item_star,
    load,
    load_audit,
    months,
    new_exports,
    run_log,
    stage,
    statistics,
    transform,
    verify,
    versioned_star,
    views,
)
from feira.learning import backtest, churn, late_delivery, segments
from feira.plans import (
    calendars,
    cleaning,
    dimensions,
    identity,
    item_fact,
    locations,
    order_fact,
    source_views,
    summaries,
)
from feira.quality import arrivals, fact_checks, references, source_checks
from feira.reports import (
    ad_hoc,
    baskets,
    categories,
    cohorts,
    customers,
    delivery,
    funnel,
    overview,
    sales,
    satisfaction,
    sellers,
)
from feira.streaming import daily_sales, orders

LOCATION_PARAMS = ("data_dir", "csv_dir", "target_dir", "source")

CommandGroups = Mapping[str, Sequence[ModuleType]]

COMMAND_GROUPS: CommandGroups = {
    "Full loads": (
        full_run,
        extract,
        stage,
        clean,
        transform,
        load,
        item_star,
        database,
    ),
    "Incremental loads": (
        daily_run,
        new_exports,
        daily_load,
        fact_merge,
        item_merge,
        run_log,
    ),
    "Months and histories": (months, history, versioned_star),
    "Streams": (orders, daily_sales),
    "Views, queries and exports": (views, ad_hoc, export),
    "Checks": (
        verify,
        load_audit,
        statistics,
        source_checks,
        references,
        fact_checks,
        arrivals,
    ),
    "Cleaned tables": (cleaning, source_views, locations, identity),
    "Star tables": (dimensions, calendars, order_fact, item_fact, summaries),
    "Sales reports": (overview, sales, categories, sellers, baskets, funnel),
    "Customer reports": (customers, cohorts, delivery, satisfaction),
    "Models": (segments, late_delivery, churn, backtest),
}


def discover_entry_points(
    *modules: ModuleType,
) -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            leading_params = list(inspect.signature(function).parameters)[:2]
            if is_local_public and any(
                leading_params == ["spark", param] for param in LOCATION_PARAMS
            ):
                yield name, function


ENTRY_POINTS = dict(
    discover_entry_points(
        *(module for group in COMMAND_GROUPS.values() for module in group)
    )
)
