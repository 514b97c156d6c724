"""Identity resolution using connected components of customer IDs, loyalty cards, emails and devices."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.operators.graph import connected_components
from tillmart.operators.lookups import lookup_join
from tillmart.plans import staging
from tillmart.plans.identity import CRM_IDENTIFIERS, CUSTOMER_ID, EMAIL
from tillmart.plans.models import Models
from tillmart.storage.scratch import materialize

WEB_IDENTIFIERS = {EMAIL: "customer_email", "DEVICE": "anonymous_id"}


def _build_edges(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Link each ``type:value`` identifier in a row to the row's first one. A single identifier yields a self-loop."""
    nodes = [
        F.when(F.col(col) != "", F.concat(F.lit(f"{id_type}:"), col))
        for id_type, col in columns.items()
    ]
    return df.select(
        F.coalesce(*nodes).alias("anchor"), F.explode(F.array(*nodes)).alias("node")
    ).dropna()


def build_identity_clusters(
    customer_changes: DataFrame, web_events: DataFrame
) -> DataFrame:
    """Return each identifier with its cluster ID (the smallest identifier in the cluster) and cluster size."""
    edges = materialize(
        _build_edges(customer_changes, CRM_IDENTIFIERS)
        .union(_build_edges(web_events, WEB_IDENTIFIERS))
        .distinct()
    )
    members = materialize(
        edges.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    id_type = F.substring_index("node", ":", 1)
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_if(id_type == CUSTOMER_ID).alias("crm_customers"),
    )
    return lookup_join(members, clusters, ["component"]).select(
        id_type.alias("identifier_type"),
        F.substr("node", F.length(id_type) + 2).alias("identifier_value"),
        "cluster_id",
        "cluster_size",
        "crm_customers",
    )


def identity_graph_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build identity clusters from all CRM records, including historical versions, and all web events."""
    models = Models.open(spark, data_dir)
    return build_identity_clusters(
        models.staged(staging.CUSTOMER_CHANGES), models.staged(staging.WEB_EVENTS)
    )
