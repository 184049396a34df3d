"""Merkle proofs against a plain version that builds whole trees; all documents are made up for the tests."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from regioncast.llm import manifest


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def _path(levels, place, digest):
    beside = []
    for level in levels[:-1]:
        run, at = level[place // 16 * 16:place // 16 * 16 + 16], place % 16
        beside += run[:at] + run[at + 1:]
        digest, place = _digest("".join([*run[:at], digest, *run[at + 1:]])), place // 16
    return "".join(beside), digest


def _plain(rows):
    """Per (doc_id, leaf): subroot, root, digest of the siblings, folded root; rows are (doc_id, source, leaf, now)."""
    order = lambda value: (value is not None, value.encode() if isinstance(value, str) else value or 0)
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda r: (order(r[1]), order(r[0]), r[2])):
        sources[row[1]].append(row)
    trees = {name: _levels([r[2] for r in own]) for name, own in sources.items()}
    top, found = _levels([tree[-1][0] for tree in trees.values()]), []
    for place, (name, own) in enumerate(sources.items()):
        for i, (doc, _, leaf, now) in enumerate(own):
            low, folded = _path(trees[name], i, now)
            high, folded = _path(top, place, folded)
            found.append((doc, leaf, trees[name][-1][0], top[-1][0], _digest(low + high), folded))
    return sorted(found, key=str)


def _proved(spark, rows):
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, now string")
    return sorted(map(tuple, manifest.prove_leaves(leaves.withColumn("row", F.lit("clashes"))).collect()), key=str)


def test_proofs_match_whole_trees(spark):
    """A source over several blocks, many small ones, null sources and ids, a source of one document, and repeated rows."""
    rows = [(i * 7 % 9001, "large", _digest(f"l{i}"), _digest(f"l{i}" if i % 3 else "changed")) for i in range(9001)]
    rows += [(i, f"s{i % 300}", _digest(f"s{i}"), _digest(f"s{i}")) for i in range(900)]
    rows += [(1, None, _digest("n"), _digest("n")), (None, "é", _digest("e"), _digest("e")), (5, "only", _digest("o"), _digest("o"))]
    rows += [(3, "twice", _digest("t"), _digest("t"))] * 2 + [(3, "twice", _digest("u"), _digest("other"))]
    assert _proved(spark, rows) == _plain(rows)


def test_small_trees(spark):
    for rows in ([], [(1, "a", _digest("1"), _digest("1"))], [(i, "a", _digest(str(i)), _digest(str(i))) for i in range(17)]):
        assert _proved(spark, rows) == _plain(rows)


def test_missing_nodes_are_the_fewest(spark):
    assert manifest.missing_nodes(0, 15, 16) == []
    assert manifest.missing_nodes(0, 0, 3) == [(0, 1), (0, 2)]
    assert manifest.missing_nodes(16, 31, 40) == [(1, 0), (1, 2)]


def test_leaf_digests_tell_nulls_from_empty_texts(spark):
    row = spark.createDataFrame([(12, None, "é")], "a int, b string, c string").select(manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c")).alias("d")).first()
    assert row.d == _digest("2:12-2:é")
