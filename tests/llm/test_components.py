"""Connected components of made-up graphs."""

import numpy as np
import pytest

from regioncast.llm import components

EDGES = "a long, b long"


@pytest.fixture
def saved(monkeypatch):
    """Tables saved so far: one for the edges, two for each round."""
    calls = []
    monkeypatch.setattr(components, "cut_lineage", lambda df, save=components.cut_lineage: calls.append(1) or save(df))
    return calls


def test_a_star_settles_in_one_round(spark, saved):
    found = components.connected_components(spark.createDataFrame([(i, 3) for i in range(4, 2000)], EDGES)).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(3, 2000), 3) and len(found) == 1997
    assert len(saved) == 3


def test_paths_and_random_graphs(spark, saved):
    random = np.random.default_rng(5)
    edges = [(i, i + 1) for i in range(300)] + [(7000, 7000)] + (1000 + random.integers(0, 900, (600, 2))).tolist()
    one, two = np.array(edges).T
    root = components.local_roots(7001, one, two)
    found = components.connected_components(spark.createDataFrame([tuple(map(int, e)) for e in edges], EDGES)).collect()
    assert sorted((r.node, r.component) for r in found) == [(int(i), int(root[i])) for i in np.unique(edges)]
    assert len(saved) < 40
