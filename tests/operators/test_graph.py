import random
from itertools import pairwise
from unittest import mock

import pytest

from smeltery.operators import graph
from smeltery.operators.graph import component_roots, shortest_paths
from tests.comparison import tuples

RNG = random.Random(4)
GRAPHS = {
    "empty": [],
    "odd": [(1, 1), (1, 2), (1, 2), (2, 1), (None, 3), (3, None), (4, 4)],
    "long chain": list(pairwise(RNG.sample(range(70), 70))),
    "hub": [(0, spoke) for spoke in range(1, 30)]
    + [(spoke, 0) for spoke in range(15, 45)]
    + [(7, 50), (50, 51)],
    "tangle": [(RNG.randrange(60), RNG.randrange(60)) for _ in range(75)],
}


def distances_from(start: int, edges: list[tuple]) -> dict[int, int]:
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in edges:
            if source == node and target is not None and target not in distances:
                distances[target] = distances[node] + 1
                frontier.append(target)
    return distances


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
@pytest.mark.parametrize("paths_per_task", [10**7, 0], ids=["whole", "split"])
def test_shortest_paths_match_breadth_first_search(
    frame, monkeypatch, links, paths_per_task
):
    monkeypatch.setattr("smeltery.operators.graph.PATHS_PER_TASK", paths_per_task)
    starts = {source for source, _ in links} - {None}
    expected = [
        (start, end, hops)
        for start in starts
        for end, hops in distances_from(start, links).items()
        if hops
    ]
    assert tuples(shortest_paths(frame(links, "source int, target int"))) == sorted(
        expected
    )


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_root_is_minimum_node_of_connected_component(frame, links):
    undirected_edges = links + [edge[::-1] for edge in links]
    roots = {
        node: min(distances_from(node, undirected_edges))
        for node, _ in undirected_edges
        if node is not None
    }
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert tuples(component_roots(frame(links, "source int, target int"))) == expected


def test_each_pair_is_materialized_once_across_iterations(frame):
    with mock.patch.object(
        graph, "materialize_measured", wraps=graph.materialize_measured
    ) as materialize_spy:
        paths_df = shortest_paths(
            frame([*pairwise(range(9)), (8, 0)], "source int, target int")
        )
    assert materialize_spy.call_count > 3
    assert (
        sum(call.args[0].count() for call in materialize_spy.call_args_list)
        == paths_df.count()
        == 9 * 8
    )
