"""Cluster handles into identities (one person's addresses) and contact circles (people who share chats)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions.addresses import address
from chatstrata.functions.basics import is_non_empty
from chatstrata.operators import links
from chatstrata.scaling.components import connected_components
from chatstrata.scaling.joins import skew_join
from chatstrata.schemas import CONTACT_KEY
from chatstrata.sinks.scratch import materialize


def _node_id(*columns: str) -> Column:
    """Build a JSON node ID that includes the column names, so IDs of different node types cannot collide."""
    return F.to_json(F.struct(*columns))


def cluster_identities(handles: DataFrame) -> DataFrame:
    """Resolve handles across all archives into one identity per person.

    Handles are linked by a shared address (``id`` or ``uncanonicalized_id``), or by a shared contact card within
    one archive. Nodes are addresses and cards rather than handles, so an address in a million archives is one node.
    """
    address_variants = F.array_compact(
        F.array(address("id"), address("uncanonicalized_id"))
    )
    handle_addresses = handles.select(
        *CONTACT_KEY, "person_centric_id", address_variants.alias("addresses")
    )
    handle_addresses = handle_addresses.filter(F.size("addresses") > 0).withColumn(
        "address", F.col("addresses")[0]
    )
    handle_addresses = handle_addresses.withColumn("node", _node_id("address"))
    exploded_addresses = handle_addresses.withColumn("address", F.explode("addresses"))

    address_edges = exploded_addresses.select("node", _node_id("address"))
    card_edges = handle_addresses.filter(is_non_empty("person_centric_id")).select(
        "node", _node_id("archive_id", "person_centric_id")
    )
    components = connected_components(
        address_edges.union(card_edges).toDF("a", "b").distinct()
    )

    members = materialize(
        skew_join(handle_addresses, components, ["node"]).select(
            *CONTACT_KEY, "addresses", "component"
        )
    )
    identities = (
        members.select("component", F.posexplode("addresses").alias("place", "address"))
        .groupBy("component")
        .agg(
            F.min("address").alias("identity_address"),
            F.count_if(F.col("place") == 0).alias("handle_count"),
            F.count_distinct("address").alias("address_count"),
        )
    )
    return skew_join(members.drop("addresses"), identities, ["component"]).drop(
        "component"
    )


def find_contact_circles(archives: Archives) -> DataFrame:
    """Group each archive's handles into circles connected by shared chats, labelled by their smallest handle ID.

    The graph is bipartite (handles and chats), so a large group adds one edge per member rather than one per pair.
    """
    edges = (
        links.get_valid_memberships(archives)
        .distinct()
        .select(_node_id(*CONTACT_KEY), _node_id("archive_id", "chat_id"))
    )
    parsed_ids = F.from_json("node", "archive_id string, handle_id long, chat_id long")
    nodes = materialize(
        connected_components(edges.toDF("a", "b"))
        .select("component", parsed_ids.alias("ids"))
        .select("component", "ids.*")
    )
    circles = nodes.groupBy("component").agg(
        F.min("handle_id").alias("circle_id"),
        F.count("handle_id").alias("circle_size"),
        F.count("chat_id").alias("chat_count"),
    )
    handle_circles = skew_join(nodes.dropna(subset="handle_id"), circles, ["component"])
    return archives.handles.join(handle_circles, CONTACT_KEY, "left").select(
        *CONTACT_KEY,
        F.coalesce("circle_id", "handle_id").alias("circle_id"),
        F.coalesce("circle_size", F.lit(1)).alias("circle_size"),
        F.coalesce("chat_count", F.lit(0)).alias("chat_count"),
    )
