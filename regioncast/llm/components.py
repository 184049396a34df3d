"""Connected components, of an edge table by repeated Spark joins and of a few rows in memory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.session import cut_lineage


BROADCAST_ROWS = 1_000_000
LOWEST_FIRST = 2


def if_small(keys: DataFrame) -> DataFrame:
    """``keys``, a few numbers a row, marked for broadcast if it has been counted to fit; beyond that Spark shuffles both sides."""
    return F.broadcast(keys) if keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else keys


def local_roots(count: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The lowest row each of ``count`` rows is connected with by the pairs (one, two)."""
    root = np.arange(count)
    while True:
        low = root.copy()
        np.minimum.at(low, one, root[two])
        np.minimum.at(low, two, root[one])
        low = np.minimum(low, low[low])
        if (low == root).all():
            return root
        root = low


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node reachable.

    Every round each node moves to a neighbour and the edges follow. In the first two rounds that is the lowest node,
    which settles stars around their lowest node at once; later it is the one of lowest random rank, so the graph shrinks by
    a constant factor whatever its shape. A hub is only ever one partial minimum per task. Nulls must not occur; loops and
    repeated edges are harmless; no edges give no rows.
    """
    edges = cut_lineage(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    homes, rounds = [], 0
    while not edges.where("a <> b").isEmpty():
        rank = lambda c: F.struct((F.xxhash64(F.lit(rounds), F.col(c)) if rounds >= LOWEST_FIRST else F.col(c)).alias("r"), F.col(c).alias("v"))
        both = edges.select(F.explode(F.array("a", "b")).alias("node"), F.least(rank("a"), rank("b")).alias("to"))
        home = cut_lineage(both.groupBy("node").agg(F.min("to").getField("v").alias("home")))
        homes.append(home)
        edges = cut_lineage(
            edges.join(home.withColumnRenamed("node", "a"), "a").select(F.col("home").alias("a"), "b")
            .join(home.withColumnRenamed("node", "b"), "b").select("a", F.col("home").alias("b"))
            .where("a <> b").distinct())
        rounds += 1
    if not homes:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    found = homes[-1]
    for home in reversed(homes[:-1]):
        after = found.select(F.col("node").alias("home"), F.col("home").alias("last"))
        found = home.join(after, "home", "left").select("node", F.coalesce("last", "home").alias("home"))
    smallest = found.groupBy("home").agg(F.min("node").alias("component"))
    return found.join(smallest, "home").select("node", "component")
