"""Test connected components and shortest paths on chain, star and random graphs spread over several tasks."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from lotatlas.algorithms import graphs
from tests.plain import breadth_first_search
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def passes(monkeypatch):
    """Record the label of each table the graph algorithms stage, so tests can count iterations."""
    labels, original_stage = [], graphs.stage
    monkeypatch.setattr(
        graphs,
        "stage",
        lambda df, label: labels.append(label) or original_stage(df, label),
    )
    return labels


def make_shuffled_names(count, prefix):
    """Return node names whose sort order is unrelated to their position in a chain."""
    return [
        f"{prefix}{number}"
        for number in random.Random(prefix).sample(range(10**6), count)
    ]


def make_edges_df(spark, edges):
    return spark.createDataFrame(
        pa.Table.from_pylist([{"src": src, "dst": dst} for src, dst in edges])
    )


def test_connected_components(spark, passes):
    chain = make_shuffled_names(1500, "chain")
    spokes = make_shuffled_names(600, "spoke")
    ring = make_shuffled_names(40, "ring")
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "hub") for spoke in spokes),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges += [("a", "b"), ("b", "a"), ("a", "b"), ("alone", "alone")]
    nodes_by_component = defaultdict(list)
    for row in collect_rows(graphs.connected_components(make_edges_df(spark, edges))):
        nodes_by_component[row["component"]].append(row["node"])
    expected = [chain, [*spokes, "hub"], ring, ["a", "b"], ["alone"]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert passes.count("components") <= 12


def test_shortest_paths(spark, passes):
    chain = make_shuffled_names(300, "chain")
    random_nodes = make_shuffled_names(60, "tangle")
    rng = random.Random(0)
    edges = {
        *zip(chain, chain[1:]),
        *((rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(120)),
    }
    edges |= {
        (chain[-1], chain[100]),
        (chain[10], chain[30]),
        ("island", "shore"),
        ("shore", "island"),
    }
    edges |= {("second", "tie"), ("first", "tie")}
    origins = [chain[0], *random_nodes[:3], "first", "second", "without edges"]
    paths_df = graphs.shortest_paths(
        make_edges_df(spark, edges), spark.createDataFrame(pa.table({"node": origins}))
    )
    assert {
        row["node"]: (row["depth"], row["origin"]) for row in collect_rows(paths_df)
    } == breadth_first_search(edges, origins)
    assert passes.count("depths") <= 12


def test_back_edges_to_origin_do_not_slow_convergence(spark, passes):
    chain = ["a start", *make_shuffled_names(300, "chain")]
    edges = {*zip(chain, chain[1:]), *((node, chain[0]) for node in chain)}
    paths_df = graphs.shortest_paths(
        make_edges_df(spark, edges),
        spark.createDataFrame(pa.table({"node": chain[:1]})),
    )
    assert [row["node"] for row in collect_rows(paths_df.orderBy("depth"))] == chain
    assert passes.count("depths") <= 12
