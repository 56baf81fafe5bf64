"""Test graph queries against brute-force reference implementations."""

import itertools
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatstrata.operators import graph as operators
from chatstrata.plans import graphs
from chatstrata.sinks.scratch import materialize
from tests.brute_force import build_adjacency, find_connected_components, distances
from tests.support import assert_same_rows, run_sql, collect_tuples


@pytest.fixture(
    params=[("spark", "data_dir"), ("scaled_out", "awkward_dir")],
    ids=["shared", "awkward"],
)
def case(request):
    return tuple(map(request.getfixturevalue, request.param))


def load_contact_graph(data_dir):
    return build_adjacency(collect_tuples(run_sql(data_dir, "contact_arcs")))


def address(raw_address):
    lowered = (raw_address or "").encode().lower().decode()
    return lowered if "@" in lowered else re.sub("[^a-z0-9]", "", lowered)


def make_arcs_df(spark, edges):
    return spark.createDataFrame(
        [*edges, *(edge[::-1] for edge in edges)], ["address", "neighbour"]
    )


def test_page_rank(case):
    graph = load_contact_graph(case[1])
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        scores = {
            node: 0.15 / len(graph)
            + 0.85
            * sum(scores[neighbour] / len(graph[neighbour]) for neighbour in neighbours)
            for node, neighbours in graph.items()
        }

    actual = collect_tuples(graphs.contact_influence(*case))

    assert {node: score for node, _, score in actual} == pytest.approx(scores, rel=1e-9)
    assert all(degree == len(graph[node]) for node, degree, _ in actual)


def test_hops_from_watched_addresses(case):
    graph = load_contact_graph(case[1])
    terms = pq.read_table(f"{case[1]}/watch_terms.parquet").to_pylist()
    sources = {
        address(term["term"]) for term in terms if term["term_kind"] == "address"
    } & graph.keys()
    paths = [
        (hops, source, node)
        for source in sources
        for node, hops in distances(graph, source).items()
    ]
    nearest = {
        node: (node, hops, source) for hops, source, node in sorted(paths, reverse=True)
    }

    assert sources
    assert_same_rows(graphs.watched_contact_hops(*case), nearest.values())


def test_traversal_step_avoids_reshuffling_arcs_and_splits_hub_across_partitions(
    scaled_out,
):
    arcs = make_arcs_df(scaled_out, [("hub", f"rim-{i}") for i in range(2000)])
    nodes = materialize(operators.compute_degrees(arcs))

    with operators.walking(arcs, nodes) as step:
        step_df = step(nodes).select("address", F.spark_partition_id())
        plan = step_df._jdf.queryExecution().executedPlan().toString()
        hub_row_counts = Counter(
            partition_id
            for source, partition_id in step_df.collect()
            if source == "hub"
        )

    assert plan.count("ENSURE_REQUIREMENTS") == 1 and "Broadcast" not in plan
    assert hub_row_counts.total() == 2000 and max(hub_row_counts.values()) < 1000


def test_identity_clusters_match_connected_components(case):
    addresses_by_handle, edges = {}, []
    for handle in pq.read_table(f"{case[1]}/handles.parquet").to_pylist():
        key = (handle["archive_id"], handle["handle_id"])
        if addresses := {
            address(handle["id"]),
            address(handle["uncanonicalized_id"]),
        } - {""}:
            addresses_by_handle[key] = addresses
            edges += [(key, normalized_address) for normalized_address in addresses]
            if handle["person_centric_id"]:
                edges.append((key, (handle["archive_id"], handle["person_centric_id"])))
    expected = []
    for component in find_connected_components(edges):
        handles = component & addresses_by_handle.keys()
        addresses = set().union(*(addresses_by_handle[key] for key in handles))
        expected += [
            (*key, min(addresses), len(handles), len(addresses)) for key in handles
        ]

    assert_same_rows(graphs.contact_identity_clusters(*case), expected)


def test_communities_have_high_modularity_and_are_independent_of_partitioning(
    spark, scaled_out, data_dir
):
    graph = load_contact_graph(data_dir)
    actual = collect_tuples(graphs.contact_communities(spark, data_dir))
    community = {node: label for node, _, label, _ in actual}
    sizes = Counter(community.values())
    volumes = Counter(community[node] for node in graph for _ in graph[node])
    internal_arcs = sum(
        community[node] == community[neighbour]
        for node in graph
        for neighbour in graph[node]
    )

    assert sorted(actual) == sorted(
        (node, len(graph[node]), community[node], sizes[community[node]])
        for node in graph
    )
    assert all(community[label] == label <= node for node, label in community.items())
    assert (
        internal_arcs / volumes.total()
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        > 0.5
    )
    assert_same_rows(graphs.contact_communities(scaled_out, data_dir), actual)


def test_communities_recover_cliques_connected_by_hub(spark):
    cliques = [[f"{prefix}{i}" for i in range(6)] for prefix in "abcd"]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [("hub", node) for clique in cliques for node in clique[:3]]

    actual = dict(
        collect_tuples(
            operators.detect_communities(make_arcs_df(spark, edges)).select(
                "address", "community"
            )
        )
    )

    assert all(actual[node] == clique[0] for clique in cliques for node in clique)


def test_mutual_contacts_in_wheel_graph(spark):
    rim = [f"rim-{i:04d}" for i in range(2000)]
    spokes = [("hub", node) for node in rim]
    rim_edges = [*itertools.pairwise(rim), (rim[0], rim[-1])]

    assert_same_rows(
        operators.count_mutual_contacts(make_arcs_df(spark, spokes + rim_edges)),
        [(*edge, 2, 2000, 3) for edge in spokes]
        + [(*edge, 1, 3, 3) for edge in rim_edges],
    )
