import random
from itertools import pairwise

from starloom.operators.components import connected_components
from tests.compare import collect_sorted_rows


def test_labels_long_chains_stars_and_cycles_with_minimum_node_id(frame):
    chain = random.Random(0).sample(range(-100, 100), 200)
    star = [(500, leaf) for leaf in range(300, 400)]
    cycle = [(601, 602), (602, 603), (603, 601), (602, 601)]
    edges = frame([*pairwise(chain), *star, *cycle, (700, 700)], "a long, b long")
    assert collect_sorted_rows(connected_components(edges)) == [
        *((node, -100) for node in range(-99, 100)),
        *((node, 300) for node in (*range(301, 400), 500)),
        (602, 601),
        (603, 601),
    ]


def test_empty_graph_returns_no_rows(frame):
    assert connected_components(frame([], "a long, b long")).isEmpty()
