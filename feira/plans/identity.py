"""Identity resolution: group person ids that share a customer account."""

from pyspark.sql import DataFrame, SparkSession

from feira.functions import alias_columns
from feira.operators.components import connected_components
from feira.operators.skew import find_hot_keys, salted_join
from feira.sources.scratch import materialize
from feira.sources.tables import DataFolder


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each person id with its group's minimum id, id count and account count.

    Edges link each person id on an account to the account's minimum id, avoiding pairwise edges.
    The account is attributed to that minimum id, so it is counted once per group. Only linked ids
    are included in the graph.
    """
    pairs = customers.select("customer_id", "customer_unique_id").distinct()
    accounts = (
        customers.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                owner="min(customer_unique_id)", highest="max(customer_unique_id)"
            )
        )
    )
    shared = accounts.filter("owner < highest")
    hot_keys = find_hot_keys(customers, "customer_id")
    edges = salted_join(
        pairs, shared, "customer_id", hot_keys, spread_by="customer_unique_id"
    )
    components = connected_components(edges.select("customer_unique_id", "owner"))

    nodes = customers.selectExpr("customer_unique_id AS node", "0L AS accounts")
    persons = materialize(
        nodes.unionByName(accounts.selectExpr("owner AS node", "1L AS accounts"))
        .groupBy("node")
        .agg(*alias_columns(accounts="sum(accounts)"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS customer_unique_id", "coalesce(root, node) AS group_id", "accounts"
        ),
        "persons",
    )
    groups = persons.groupBy("group_id").agg(
        *alias_columns(group_size="count(*)", group_accounts="sum(accounts)")
    )
    return salted_join(
        persons,
        groups,
        "group_id",
        find_hot_keys(components, "root"),
        spread_by="customer_unique_id",
    ).select("customer_unique_id", "group_id", "group_size", "group_accounts")


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group person ids that are linked, directly or transitively, by duplicate account rows.

    Count groups instead of ids to count each person once.
    """
    return resolve_identities(DataFolder(spark, data_dir)["customers"])
