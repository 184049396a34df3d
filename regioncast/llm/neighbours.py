"""Near-duplicate vectors by a forest of random-projection trees, confirmed by exact cosine.

Each tree splits the vectors again and again at random directions. A vector close to a split goes to both sides,
so near vectors seldom part, and the trees make up for each other. Vectors that meet in a leaf are compared.
A vector travels once to each branch of leaves that it belongs to, not once to each leaf.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.llm.components import connected_components, if_small, local_roots
from regioncast.session import cut_lineage

TREES = 8
#: Width of the margin at a split, in standard deviations of a random unit vector's projection.
SPILL = 0.24
NODE_VECTORS = 16
LEAF_ROWS = 1000
TRAINING_VECTORS = 20_000
#: A branch, which one task compares, holds the leaves under a node so many levels up.
BRANCH_LEVELS = 4
#: Components of all vectors that a task holds at once; larger branches are compared in pairs of blocks.
BLOCK_NUMBERS = 4_000_000
TILE_ROWS = 1000


def plant(sample: np.ndarray, depth: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Directions and cuts of each level of a tree; a cut is the median of the sampled vectors that reach its node.

    A tree may be deeper than the sample can tell nodes apart. Below that level, the nodes under the same last fitted node share the cut that halves
    its sampled vectors, and a level has one direction. So the tree's size does not follow the number of vectors.
    """
    random, node, levels = np.random.default_rng(seed), np.zeros(len(sample), np.int64), []
    fitted = int(np.log2(max(len(sample) / NODE_VECTORS, 1)))
    for level in range(depth):
        ways = random.normal(size=(1 << level if level <= fitted else 1, sample.shape[1]))
        ways /= np.linalg.norm(ways, axis=1, keepdims=True)
        cuts = np.zeros(1 << min(level, fitted))
        top = _fitted_node(node, level, cuts)
        at = np.einsum("ij,ij->i", sample, ways[top % len(ways)])
        for n in np.unique(top):
            cuts[n] = np.median(at[top == n])
        node = 2 * node + (at > cuts[top])
        levels.append((ways, cuts))
    return levels


def _fitted_node(node: np.ndarray, level: int, cuts: np.ndarray) -> np.ndarray:
    """The last node above each node, or itself, that has a cut of its own."""
    return node >> (level - (len(cuts).bit_length() - 1))


def leaves(vectors: np.ndarray, tree: list[tuple[np.ndarray, np.ndarray]], margin: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) of every leaf that each vector belongs to."""
    row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for level, (ways, cuts) in enumerate(tree):
        top = _fitted_node(node, level, cuts)
        off = np.einsum("ij,ij->i", vectors[row], ways[top % len(ways)]) - cuts[top]
        both = np.flatnonzero(np.abs(off) < margin)
        side = (off > 0).astype(np.int64)
        row, node = np.concatenate([row, row[both]]), np.concatenate([2 * node + side, 2 * node[both] + 1 - side[both]])
    return row, node


def _unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _leaf_members(cells: list[np.ndarray], branch: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf of a branch with the rows that belong to it, by the leaves of each row."""
    row, cell = np.repeat(np.arange(len(cells)), list(map(len, cells))), np.concatenate(cells)
    here = cell >> BRANCH_LEVELS == branch
    row, cell = row[here], cell[here]
    for one in np.unique(cell):
        yield int(one), row[cell == one]


def _close_pairs(unit: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows (one < two) of cosine ``cosine`` or more, a tile at a time."""
    for a in range(0, len(unit), TILE_ROWS):
        for b in range(a, len(unit), TILE_ROWS):
            one, two = np.nonzero(unit[a:a + TILE_ROWS] @ unit[b:b + TILE_ROWS].T >= cosine)
            one, two = one + a, two + b
            later = one < two
            if later.any():
                yield one[later], two[later]


def _cells_below(cells: list[np.ndarray], cell: int) -> np.ndarray:
    """The cells before ``cell`` that each row belongs to, filled up with -1."""
    table = np.full((len(cells), max(map(len, cells))), -1, np.int64)
    for i, own in enumerate(cells):
        table[i, :len(own)] = np.where(own < cell, own, -1)
    return table


def _first_meetings(table: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which pairs (one, two) share no earlier cell in ``table``, so that each pair counts once in the whole forest."""
    fresh = np.ones(len(one), bool)
    for low in range(0, len(one), 20_000):
        a, b = table[one[low:low + 20_000]], table[two[low:low + 20_000]]
        fresh[low:low + 20_000] = ~((a[:, :, None] == b[:, None, :]) & (a[:, :, None] >= 0)).any(axis=(1, 2))
    return fresh


def near_vectors(table: DataFrame, cosine: float = 0.9, trees: int = TREES, spill: float = SPILL,
                 leaf_rows: int = LEAF_ROWS, training_vectors: int = TRAINING_VECTORS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``table`` (vec_id, embedding).

    Vectors of cosine ``cosine`` or more link, if a tree brings them together; every link is confirmed in double
    precision. Null, zero and non-finite vectors, and those with null or non-finite parts, link with nothing; vectors of different
    dimensions never link. Equal vectors are compared once and count as linked. Cuts are fitted on about ``training_vectors`` vectors at most; all
    are indexed. Branches that stay large are compared block by block, so none is skipped.
    """
    spark = table.sparkSession
    number = "float" if table.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>").alias("v"))
    sound = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    keyed = rows.where(sound).select("vec_id", "v", F.size("v").alias("size"), F.xxhash64("v").alias("k1"), F.xxhash64(F.lit(1), "v").alias("k2"))
    keys = ["size", "k1", "k2"]
    classes = cut_lineage(keyed.groupBy(*keys).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    lone = cut_lineage(keyed.join(classes.select(*keys, "first", "copies"), keys).where("vec_id = first").dropDuplicates(["vec_id"])
                       .select("vec_id", "v", "size", "copies"))
    sizes = {r["size"]: r["count"] for r in lone.groupBy("size").count().collect()}
    forests = {}
    for size, count in sizes.items():
        share = training_vectors / count * (1 << 20)
        chosen = lone.where((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share))
        sample = np.array([r["v"] for r in chosen.orderBy("vec_id").select("v").collect()], float).reshape(-1, size)
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        depth = max(0, int(np.ceil(np.log2(max(count, 1) / leaf_rows))))
        forests[size] = [plant(sample, depth, seed) for seed in range(trees)]
    model = spark.sparkContext.broadcast(forests)

    def place(batches):
        for batch in batches:
            kinds = batch.column(2).to_numpy()
            for size in np.unique(kinds):
                part = batch.filter(pa.array(kinds == size))
                unit = _unit(np.asarray(part.column(1).flatten()).reshape(-1, size))
                found = [leaves(unit, tree, spill / np.sqrt(size)) for tree in model.value[int(size)]]
                row = np.concatenate([r for r, _ in found])
                cell = np.concatenate([(t << 32) + leaf for t, (_, leaf) in enumerate(found)]) + (int(size) << 40)
                order = np.lexsort((cell, row))
                bounds = np.searchsorted(row[order], np.arange(len(unit) + 1))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part.column(0), "copies": part.column(3), "cells": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(cell[order])),
                    "v": part.column(1)})

    placed = (lone.mapInArrow(place, f"vec_id long, copies long, cells array<long>, v array<{number}>")
              .withColumn("branches", F.array_distinct(F.transform("cells", lambda c: F.shiftright(c, BRANCH_LEVELS)))))
    numbers = F.count("*") * F.shiftright("branch", 40 - BRANCH_LEVELS)
    counts = cut_lineage(placed.select(F.explode("branches").alias("branch")).groupBy("branch")
                         .agg(F.ceil(numbers / BLOCK_NUMBERS).cast("int").alias("blocks")).where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
    met = (placed.withColumn("branch", F.explode("branches")).join(if_small(counts), "branch", "left").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .select("branch", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "vec_id", "copies", "cells", "v"))

    def compare(batches):
        def close(key, held):
            branch, low, high = key
            side, ids, copies = (np.concatenate([np.asarray(b.column(i)) for b in held]) for i in (3, 4, 5))
            vectors = np.concatenate([np.asarray(b.column(7).flatten()) for b in held]).reshape(len(ids), -1)
            cells = [np.asarray(c.values) for b in held for c in b.column(6)]
            links, ends = np.zeros(len(ids)), []
            for cell, members in _leaf_members(cells, branch):
                unit, own_cells = _unit(vectors[members]), _cells_below([cells[i] for i in members], cell)
                for one, two in _close_pairs(unit, cosine):
                    keep = (side[members[one]] != side[members[two]]) | (low == high)
                    one, two = one[keep], two[keep]
                    fresh = _first_meetings(own_cells, one, two)
                    one, two = members[one[fresh]], members[two[fresh]]
                    links += np.bincount(one, copies[two], len(ids)) + np.bincount(two, copies[one], len(ids))
                    nodes, place = np.unique(np.concatenate([one, two]), return_inverse=True)
                    ends.append((nodes, nodes[local_roots(len(nodes), *place.reshape(2, -1))]))
            some = np.flatnonzero(links)
            if not len(some):
                return None
            roots = local_roots(len(ids), *(np.concatenate(e) for e in zip(*ends, strict=True)))
            return pa.RecordBatch.from_pydict({"a": pa.array(ids[some]), "b": pa.array(ids[roots][some]), "links": pa.array(links[some].astype(np.int64))})

        key, held = None, []
        for batch in batches:
            names = np.stack([np.asarray(batch.column(i)).astype(np.int64) for i in range(3)], axis=1)
            cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist(), len(names)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                if tuple(names[a]) != key:
                    if held and (out := close(key, held)):
                        yield out
                    key, held = tuple(names[a].tolist()), []
                held.append(batch.slice(a, b - a))
        if held and (out := close(key, held)):
            yield out

    group = ["branch", "low", "high"]
    # A fixed number, as branches are small to send but long to compare, and adaptive execution would merge them into few tasks.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    found = cut_lineage(met.repartition(tasks, *group).sortWithinPartitions(*group).mapInArrow(compare, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("a", "b")).withColumnRenamed("node", "first")
    members = (keyed.select("vec_id", *keys).join(classes, keys).join(links, "first", "left").join(parts, "first", "left")
               .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings of cosine 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
