"""Graph queries over contact relationships within and across archives."""

from pyspark.sql import DataFrame, SparkSession

from chatstrata.operators import graph, identities
from chatstrata.operators.keywords import get_watch_terms
from chatstrata.sources.tables import read_archives, read_table


def contact_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph of message exchanges across all archives, without double-counting overlapping snapshots."""
    return graph.build_contact_graph(
        read_archives(spark, data_dir), read_table(spark, data_dir, "archive_list")
    )


def mutual_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mutual contacts of each pair of addresses that exchange messages."""
    return graph.count_mutual_contacts(_load_contact_arcs(spark, data_dir))


def contact_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each address."""
    return graph.compute_page_rank(_load_contact_arcs(spark, data_dir))


def watched_contact_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's hop distance from the nearest watchlist address."""
    return graph.compute_hop_distances(
        _load_contact_arcs(spark, data_dir),
        get_watch_terms(read_table(spark, data_dir, "watch_terms"), "address"),
    )


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of addresses that mostly message each other."""
    return graph.detect_communities(_load_contact_arcs(spark, data_dir))


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster handles that belong to the same person across all archives."""
    return identities.cluster_identities(read_table(spark, data_dir, "handles"))


def contact_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each archive's contacts into circles: connected components linked by shared chats."""
    return identities.find_contact_circles(read_archives(spark, data_dir))


def _load_contact_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.contact_arcs(
        read_archives(spark, data_dir), read_table(spark, data_dir, "archive_list")
    )
