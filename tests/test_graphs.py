from itertools import pairwise
from random import Random

import pytest

from liveboard.operators.graphs import connected_components, find_forest_roots
from liveboard.sources.scratch import scratch_root
from liveboard.sources.tables import create_small_table
from tests.support import to_multiset


def test_finds_forest_roots_at_any_depth(spark):
    chain = Random(1).sample(range(1000), 70)
    edges = [(child, parent) for parent, child in pairwise(chain)] + [
        (2001, 2000),
        (2002, 2000),
    ]
    roots_df = find_forest_roots(
        create_small_table(spark, edges, "node bigint, parent bigint")
    )
    expected = [(node, chain[0], depth) for depth, node in enumerate(chain) if depth]
    assert sorted(to_multiset(roots_df).elements()) == sorted(
        [*expected, (2001, 2000, 1), (2002, 2000, 1)]
    )


def test_find_forest_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_forest_roots(
            create_small_table(
                spark, [(1, 2), (2, 3), (3, 1)], "node bigint, parent bigint"
            )
        )


def test_connected_components_match_set_union_reference(spark):
    rng = Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    edges += [*pairwise(rng.sample(range(1000, 1040), 40)), (5000, 5000), edges[0]]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    scratch_entries_before = scratch_root(spark).names()
    components_df = connected_components(
        create_small_table(spark, [*edges, (None, 1)], "a bigint, b bigint")
    )
    assert len(scratch_root(spark).names()) == len(scratch_entries_before) + 1
    assert to_multiset(components_df) == {
        (node, min(component)): 1
        for node, component in component_by_node.items()
        if node != min(component)
    }
