"""The customer, product, seller and geolocation dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.places import region
from feira.functions.products import DEFAULT_CATEGORY_ENGLISH, size_class, volume
from feira.operators.numbering import (
    BlockSizes,
    compute_block_sizes,
    with_row_numbers,
    with_rank_by_blocks,
)
from feira.operators.sizes import broadcast_if_small
from feira.plans.cleaning import (
    CLEANING_RULES,
    clean_table,
    select_source_columns,
    with_types,
)
from feira.sources.schemas import PRODUCT_MEASURES
from feira.sources.tables import DataFolder, Tables

# Each kind has a source table <kind>s, a natural key <kind>_id and a surrogate key <kind>_key.
DIMENSION_TABLES = {
    "customer": "dim_customers",
    "product": "dim_products",
    "seller": "dim_sellers",
}


def members(tables: Tables, kind: str, in_place: bool = False) -> DataFrame:
    """Return a dimension's rows with provisional surrogate keys.

    The provisional key is the member's ``line_no``: unique and in the final order, but with gaps.
    This is sufficient for reports and avoids the extra pass that dense keys require.
    """
    df = clean_table(tables, f"{kind}s", in_place).withColumnRenamed(
        "line_no", f"{kind}_key"
    )
    if kind != "product":
        return df.withColumn(f"{kind}_region", region(f"{kind}_state"))
    return with_english_category(df, tables).select(
        "product_key",
        "product_id",
        "product_category_name",
        "product_category_name_english",
        *PRODUCT_MEASURES,
        *alias_columns(
            product_volume_cm3=volume(
                "product_length_cm", "product_height_cm", "product_width_cm"
            ),
            product_size=size_class("product_weight_g"),
        ),
    )


def listed(tables: Tables, kind: str) -> DataFrame:
    """Return only the ids and provisional keys of :func:`members`, aggregating to avoid a sort."""
    first_is_valid = f"min_by({CLEANING_RULES[f'{kind}s'].valid}, line_no)"
    return (
        tables[f"{kind}s"]
        .groupBy(f"{kind}_id")
        .agg(F.expr(f"if({first_is_valid}, min(line_no), NULL) AS {kind}_key"))
        .filter(f"{kind}_key IS NOT NULL")
    )


def count_members(tables: Tables, kind: str) -> BlockSizes:
    """Compute the block sizes needed to convert a dimension's provisional keys to dense keys."""
    return compute_block_sizes(listed(tables, kind), f"{kind}_key")


def with_dense_keys(rows: DataFrame, kind: str, block_sizes: BlockSizes) -> DataFrame:
    return with_rank_by_blocks(rows, f"{kind}_key", f"{kind}_key", block_sizes)


def surrogate_keys(tables: Tables, kind: str) -> DataFrame:
    """Return only the natural and surrogate keys of :func:`dimension`."""
    return with_dense_keys(listed(tables, kind), kind, count_members(tables, kind))


def dimension(tables: Tables, kind: str) -> DataFrame:
    """Build a dimension with surrogate keys 1 to n in source order."""
    return with_dense_keys(
        members(tables, kind, in_place=True), kind, count_members(tables, kind)
    )


def with_english_category(products: DataFrame, tables: Tables) -> DataFrame:
    """Add the English category name using an exact, case-sensitive lookup."""
    english_col = "product_category_name_english"
    translations = tables["category_translation"].select(
        "product_category_name", english_col
    )
    translated = products.join(
        broadcast_if_small(translations), "product_category_name", "left"
    )
    return translated.fillna({english_col: DEFAULT_CATEGORY_ENGLISH})


def build_geolocation_dimension(tables: Tables) -> DataFrame:
    """Return all points, including duplicates, with exact coordinates, region and a dense key."""
    points = with_types(select_source_columns(tables, "geolocation"), "geolocation")
    enriched = points.withColumn(
        "geolocation_region", region("upper(geolocation_state)")
    )
    return with_row_numbers(enriched, "geolocation_key")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned customer accounts with their region and a dense surrogate key."""
    return dimension(DataFolder(spark, data_dir), "customer")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned products with English category, volume, size class and dense surrogate key."""
    return dimension(DataFolder(spark, data_dir), "product")


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sellers with their region and a dense surrogate key."""
    return dimension(DataFolder(spark, data_dir), "seller")


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geolocation points with exact coordinates, their region and a surrogate key."""
    return build_geolocation_dimension(DataFolder(spark, data_dir))
