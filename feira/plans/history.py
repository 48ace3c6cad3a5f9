"""Type 2 slowly changing dimensions: one row per version of a customer, seller or product."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.places import region
from feira.functions.products import size_class
from feira.functions.times import timestamp
from feira.operators.dedupe import first_per_key
from feira.operators.temporal import to_validity_intervals
from feira.plans.cleaning import CLEANING_RULES, clean_table
from feira.plans.dimensions import with_english_category
from feira.sources.tables import Tables

# Initial versions are valid from HISTORY_START. Current versions are valid until END_OF_TIME.
HISTORY_START = datetime(2016, 1, 1)
END_OF_TIME = datetime(9999, 12, 31)

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


@dataclass(frozen=True)
class Scd2Spec:
    """Specification of one SCD Type 2 dimension.

    ``tracked`` maps each column whose change creates a version to its name in the change feed.
    ``describe`` adds the derived columns. ``attributes`` lists both sets in output order.
    """

    kind: str
    tracked: Mapping[str, str]
    attributes: tuple[str, ...]
    describe: Callable[[DataFrame, Tables], DataFrame]

    @property
    def table(self) -> str:
        return f"dim_{self.kind}s_history"

    @property
    def messages(self) -> str:
        """Name of the table storing changes from all batches, as the feed may not retain them."""
        return f"{self.kind}_messages"

    @property
    def member_id(self) -> str:
        return f"{self.kind}_id"

    @property
    def key(self) -> str:
        return f"{self.kind}_key"

    def first_versions(self, tables: Tables) -> DataFrame:
        """Build one current version per cleaned member, using ``line_no`` as the surrogate key."""
        snapshot = clean_table(tables, f"{self.kind}s", in_place=True)
        snapshot = snapshot.withColumnRenamed("line_no", self.key)
        versions = self.describe(mark_as_current(snapshot, HISTORY_START), tables)
        return versions.select(
            self.key, self.member_id, *self.attributes, *VALIDITY_COLUMNS
        )

    def changes(self, tables: Tables) -> DataFrame:
        """Return this dimension's change messages, normalised with the source table's rules."""
        messages = (
            tables["dimension_changes"]
            .filter(f"entity = '{self.kind}'")
            .filter(F.col("changed_at") > timestamp(HISTORY_START))
            .select(
                "change_id",
                "received_at",
                *alias_columns(
                    **{self.member_id: "entity_id"},
                    valid_from="changed_at",
                    **self.tracked,
                ),
            )
        )
        rules = CLEANING_RULES[f"{self.kind}s"].normalise
        normalised_cols = {
            name: rules[name](name) for name in self.tracked if name in rules
        }
        return messages.withColumns(normalised_cols)

    def versions(
        self, first_versions: DataFrame, changes: DataFrame, tables: Tables
    ) -> DataFrame:
        """Build the full version history of the given members, without surrogate keys.

        Arrival order does not matter. For changes with the same member and timestamp, the highest
        ``change_id`` is kept. A change creates a version only if a tracked value differs from the
        previous version.
        """
        state_cols = [self.member_id, "valid_from", *self.tracked]
        deduped = first_per_key(
            changes, [self.member_id, "valid_from"], "change_id DESC"
        )
        states = first_versions.select(*state_cols).unionByName(
            deduped.select(*state_cols)
        )
        intervals = to_validity_intervals(
            states, self.member_id, list(self.tracked)
        ).withColumns(
            {
                "valid_to": F.coalesce("valid_to", timestamp(END_OF_TIME)),
                "is_current": F.isnull("valid_to"),
            }
        )
        return self.describe(intervals, tables).select(
            self.member_id, *self.attributes, *VALIDITY_COLUMNS
        )


def mark_as_current(members: DataFrame, valid_from: datetime) -> DataFrame:
    """Mark every row as its member's current version."""
    validity_values = (timestamp(valid_from), timestamp(END_OF_TIME), F.lit(True))
    return members.withColumns(dict(zip(VALIDITY_COLUMNS, validity_values)))


def _build_address_scd2_spec(kind: str) -> Scd2Spec:
    tracked = {
        f"{kind}_{field}": field for field in ("zip_code_prefix", "city", "state")
    }

    def with_region(versions: DataFrame, _: Tables) -> DataFrame:
        return versions.withColumn(f"{kind}_region", region(f"{kind}_state"))

    return Scd2Spec(kind, tracked, (*tracked, f"{kind}_region"), with_region)


def _enrich_products(versions: DataFrame, tables: Tables) -> DataFrame:
    translated = with_english_category(versions, tables)
    return translated.withColumn(
        "product_weight_category", size_class("product_weight_g")
    )


CUSTOMER_SCD2 = _build_address_scd2_spec("customer")
SELLER_SCD2 = _build_address_scd2_spec("seller")
PRODUCT_SCD2 = Scd2Spec(
    "product",
    tracked={name: name for name in ("product_category_name", "product_weight_g")},
    attributes=(
        "product_category_name",
        "product_category_name_english",
        "product_weight_g",
        "product_weight_category",
    ),
    describe=_enrich_products,
)
SCD2_SPECS = {spec.kind: spec for spec in (CUSTOMER_SCD2, PRODUCT_SCD2, SELLER_SCD2)}
