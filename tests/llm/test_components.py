import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clipwise.llm.components import find_component_roots, to_star_edges
from clipwise.session import configured, create_local_df
from tests.llm.corpora import reference_component_ids


@settings(deadline=None)
@given(st.sets(st.tuples(st.integers(0, 24), st.integers(0, 24))))
def test_star_edges_map_each_node_to_component_minimum(edges):
    expected = reference_component_ids(
        list(range(25)), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    actual = dict(
        zip(
            *to_star_edges(*np.array(list(edges), np.int64).reshape(-1, 2).T),
            strict=True
        )
    )
    assert actual == {node: root for node, root in enumerate(expected) if node != root}


def test_finds_long_path_and_hub_components_across_partitions(
    spark, without_broadcasts
):
    path = random.Random(0).sample(range(-100, 200), 300)
    edges = [
        *pairwise(path),
        *((leaf, 9999) for leaf in range(1000, 3000)),
        (5000, 5000),
        (None, 1),
    ]
    with configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        roots = find_component_roots(
            create_local_df(spark, edges, "a long, b long")
        ).collect()
    expected = {
        **dict.fromkeys(range(-99, 200), -100),
        **dict.fromkeys([*range(1001, 3000), 9999], 1000),
    }
    assert (len(roots), dict(roots)) == (len(expected), expected)
