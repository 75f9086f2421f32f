"""Tests comparing the graph algorithms with brute-force results."""

from random import Random

from flowsentry.operators.components import connected_components
from flowsentry.operators.graphs import trace_attack_spread
from flowsentry.storage.scratch import Steps
from tests.support.build import SERVER_A, SERVERS, at, make_attack, make_df, make_log_df
from tests.support.compare import collect_sorted_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(2)
    chain = rng.sample(range(200), 200)
    star_edges = [(999, leaf) for leaf in range(200, 400)]
    random_edges = [
        (rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)
    ]
    edges = [
        (max(pair), min(pair))
        for pair in (*zip(chain, chain[1:]), *star_edges, *random_edges)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for node, parent in edges:
        merged = components[node] | components[parent]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    with Steps(spark, "test") as intermediate_tables:
        components_df = connected_components(
            make_df(spark, edges, "node int, parent int"), intermediate_tables
        )
        assert collect_sorted_rows(components_df) == expected


def test_earliest_and_shortest_attack_paths_can_differ(spark):
    attacks = [
        (0, SERVER_A, "a"),
        (1, "a", "b"),
        (1, "b", "c"),
        (50, SERVER_A, "c"),
        (20, "c", "only after the early chain"),
        (0, "c", "never"),
        (60, "c", "a"),
        (60, "c", SERVER_A),
    ]
    flows_df = make_log_df(
        spark,
        (make_attack(second, src_ip=src, dst_ip=dst) for second, src, dst in attacks),
    )
    assert collect_sorted_rows(trace_attack_spread(flows_df, SERVERS)) == [
        ("a", at(0), 1),
        ("b", at(1), 2),
        ("c", at(1), 1),
        ("only after the early chain", at(20), 4),
    ]
