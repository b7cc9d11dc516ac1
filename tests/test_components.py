import random

from meterlake.operators.components import find_connected_components


def reference_roots(edges: list[tuple]) -> dict:
    roots = {(graph, node): node for graph, *endpoints in edges for node in endpoints}
    while any(roots[graph, src] != roots[graph, dst] for graph, src, dst in edges):
        for graph, src, dst in edges:
            roots[graph, src] = roots[graph, dst] = min(
                roots[graph, src], roots[graph, dst]
            )
    return {key: root for key, root in roots.items() if key[1] != root}


def test_connected_components_match_min_label_propagation(spark_without_broadcast):
    rng = random.Random(5)
    chain = rng.sample(range(150), 150)
    edges = [
        *(("chain", src, dst) for src, dst in zip(chain, chain[1:], strict=False)),
        *(("hub", 500, spoke) for spoke in range(1000)),
        *(("sparse", rng.randrange(300), rng.randrange(300)) for _ in range(170)),
        *[("repeats", 2, 1), ("repeats", 1, 2), ("repeats", 3, 3)],
    ]
    edges_df = spark_without_broadcast.createDataFrame(
        edges, "graph string, one int, other int"
    )
    actual = find_connected_components(edges_df, ["graph"]).collect()
    expected = reference_roots(edges)
    assert len(actual) == len(expected)
    assert {(row.graph, row.node): row.root for row in actual} == expected
