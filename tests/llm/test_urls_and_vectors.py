"""URL verdicts and vector groups on small made-up tables."""

import numpy as np

from regioncast.llm import neighbours, urls


def test_rules_come_first_and_trees_judge_the_rest(spark):
    made = [f"http://h{i}.example.{top}/{lang}/{i}?a=1" for i in range(60) for top, lang in (("com", "en"), ("com", "de"), ("net", "es"), ("org", "en"))]
    odd = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x#y", "http://example.com", "http://aexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(odd + made)), "page_id long, url string")
    found = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert len(found) == len(odd + made) and {r.verdict for r in found.values()} == {"allow", "block"}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(7)] == [
        ("", "", None), ("", "", None), ("", "", None), ("", "", None), ("www.example.com", "/en/x", "www.example.com/en/"),
        ("example.com", "", None), ("aexample.com", "/en/", "com/")]
    assert {r.verdict for r in found.values() if r.rule == "net/es/"} == {"block"}
    assert urls.judge_urls(pages.where("page_id < 3")).select("verdict").distinct().collect() == [("allow",)]
    assert urls.judge_urls(pages.where("page_id < 0")).count() == 0


def test_vector_groups_match_all_pairs(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + random.normal(size=(20, 16)) * 0.15, base[:5], np.repeat(base[:1], 9, axis=0)])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    one, two = np.nonzero(near)
    root = neighbours.local_roots(len(near), one, two)
    for leaf_rows in (1000, 8):
        found = {r.vec_id: r for r in neighbours.near_vectors(table, leaf_rows=leaf_rows, spill=0.8).collect()}
        assert [(found[i].n_links, found[i].component_id) for i in range(len(near))] == list(zip(near.sum(axis=1) - 1, root, strict=True))
        assert all((found[200 + i].n_links, found[200 + i].kept) == (0, True) for i in range(len(odd)))
    assert neighbours.near_vectors(table.where("vec_id < 0")).count() == 0


def test_branches_in_blocks_and_tiles_count_every_link_once(spark, monkeypatch):
    random = np.random.default_rng(4)
    base = random.normal(size=(30, 16))
    vectors = np.repeat(base, 4, axis=0) + random.normal(size=(120, 16)) * 0.1
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", 40 * 16)
    monkeypatch.setattr(neighbours, "TILE_ROWS", 7)
    found = {r.vec_id: r for r in neighbours.near_vectors(table, leaf_rows=4, spill=0.8).collect()}
    assert [found[i].n_links for i in range(len(near))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(near))] == neighbours.local_roots(len(near), *np.nonzero(near)).tolist()


def test_vectors_travel_once_to_each_branch(spark, monkeypatch):
    sent, repartition = [], type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", lambda rows, *by: sent.append(rows.count()) or repartition(rows, *by))
    vectors = np.random.default_rng(5).normal(size=(400, 16)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert neighbours.near_vectors(table, leaf_rows=25).count() == 400
    assert sent == [400 * neighbours.TREES]


def test_deep_trees_find_most_near_pairs_in_leaves_that_stay_small():
    """Trees far deeper than their sample can fit: pairs just within the threshold still meet, at any dimension."""
    for size in (16, 128):
        random = np.random.default_rng(size)
        base = random.normal(size=(20_000, size))
        base /= np.linalg.norm(base, axis=1, keepdims=True)
        other = random.normal(size=base.shape)
        other -= np.einsum("ij,ij->i", other, base)[:, None] * base
        near = 0.905 * base + np.sqrt(1 - 0.905**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
        met, largest, places = np.zeros(len(base), bool), 0, 0
        for seed in range(neighbours.TREES):
            tree = neighbours.plant(base[:500], 9, seed)
            (one, a), (two, b) = (neighbours.leaves(v, tree, neighbours.SPILL / np.sqrt(size)) for v in (base, near))
            met[np.intersect1d(one << 32 | a, two << 32 | b) >> 32] = True
            largest, places = max(largest, np.bincount(a).max()), places + len(a)
        assert met.mean() >= 0.9
        assert places <= 8 * neighbours.TREES * len(base) and largest <= 30 * len(base) / 2**9
