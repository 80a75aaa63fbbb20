"""Identity resolution for customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ordermill.operators.components import connected_components
from ordermill.operators.joins import enrich, drop_null_keys
from ordermill.operators.skew import salt_hot_keys
from ordermill.scratch import materialize, release


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected through shared person ids.

    To avoid generating all pairs, each account is linked to an anchor: the lowest account id with
    the same person id. Each person id counts towards the group that contains its anchor.
    """
    accounts = drop_null_keys(customers, "customer_id")
    identified_accounts = drop_null_keys(accounts, "customer_unique_id")
    anchors = materialize(
        identified_accounts.groupBy("customer_unique_id").agg(
            F.min("customer_id").alias("anchor")
        )
    )
    edges = enrich(
        salt_hot_keys(identified_accounts, "customer_unique_id"),
        anchors,
        "customer_unique_id",
        "inner",
    )
    components = connected_components(
        edges.selectExpr("customer_id AS a", "anchor AS b")
    )
    members = materialize(
        accounts.selectExpr("customer_id AS node", "0 AS person_ids")
        .union(anchors.selectExpr("anchor", "1"))
        .groupBy("node")
        .agg(F.sum("person_ids").alias("person_ids"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS customer_id",
            "coalesce(component, node) AS component",
            "person_ids",
        )
    )
    release(anchors, components)
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("account_count"),
        F.sum("person_ids").alias("person_id_count"),
    )
    enriched = enrich(salt_hot_keys(members, "component"), groups, "component", "inner")
    return enriched.drop("component", "person_ids")
