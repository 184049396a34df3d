"""A Merkle tree over documents, and a short proof for each that it belongs to the data set.

Each source has a tree over its documents in order of doc_id, and a last tree joins the sources' roots. A node is the SHA-256 of up
to 16 children. Proofs come from octopus multiproofs: blocks of consecutive documents work out which nodes
they need but cannot derive from their own documents, fetch that shared set once, derive all
other nodes themselves and expand it into one proof for each document.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regioncast.llm.components import if_small
from regioncast.session import cut_lineage

ARITY = 16
CHUNK_LEVELS = 3
CHUNK = ARITY ** CHUNK_LEVELS
DIGEST = 64
SOURCES = -1
NODES = "tree long, level int, place long, digest string, size long"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place (from 0) in the order of ``order``; only one count per partition is summed in one task."""
    inside = F.lit((1 << 33) - 1)
    placed = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33).alias("_part")
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = placed.groupBy(part).agg(F.count("*").alias("n")).select("_part", before.alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("row", F.col("_before") + F.col("_at").bitwiseAND(inside)).drop("_at", "_part", "_before"))


def parents(size: int) -> int:
    return -(-size // ARITY)


def missing_nodes(first: int, last: int, size: int) -> list[tuple[int, int]]:
    """(level, place) of every node that completes the paths from nodes ``first`` to ``last`` of ``size`` up to the root."""
    found, level = [], 0
    while size > 1:
        low, high = first // ARITY * ARITY, min((last // ARITY + 1) * ARITY, size)
        found += [(level, place) for place in [*range(low, first), *range(last + 1, high)]]
        first, last, size, level = first // ARITY, last // ARITY, parents(size), level + 1
    return found


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs_above(own: dict[int, str], fetched: dict[tuple[int, int], str], size: int, levels: int | None = None) -> tuple[list[dict[int, str]], dict[int, str]]:
    """The runs of joined digests over ``own`` nodes, level by level, and the nodes that remain (the root, unless ``levels`` ends it before)."""
    runs: list[dict[int, str]] = []
    while size > 1 and (levels is None or len(runs) < levels):
        level = len(runs)
        runs.append({run: "".join(own[i] if i in own else fetched[level, i] for i in range(run * ARITY, min((run + 1) * ARITY, size)))
                     for run in dict.fromkeys(place // ARITY for place in own)})
        own, size = {run: digest_of(text) for run, text in runs[-1].items()}, parents(size)
    return runs, own


def siblings_and_fold(runs: list[dict[int, str]], place: int, digest: str) -> tuple[str, str]:
    """The digests beside the path from ``place`` to the root, and the root that follows from ``digest`` and them."""
    beside = []
    for level in runs:
        text, at = level[place // ARITY], place % ARITY * DIGEST
        beside += [text[:at], text[at + DIGEST:]]
        digest, place = digest_of(f"{beside[-2]}{digest}{beside[-1]}"), place // ARITY
    return "".join(beside), digest


def _by_tree(leaves: pa.Table) -> dict[int, tuple[int, dict[int, str]]]:
    """Size and own leaves of every tree in a block."""
    trees: dict[int, tuple[int, dict[int, str]]] = {}
    for tree, size, place, leaf in zip(*(leaves[c].to_pylist() for c in ("tree", "size", "place", "leaf")), strict=True):
        trees.setdefault(tree, (size, {}))[1][place] = leaf
    return trees


def tops_and_wanted(sources: int):
    """Of a block of leaves: the top node of each chunk, and the nodes it has to fetch (without digest; size holds the block)."""
    def work(leaves: pa.Table) -> pa.Table:
        trees, block, rows = _by_tree(leaves), leaves["block"][0].as_py(), []
        for tree, (size, own) in trees.items():
            runs, tops = runs_above(own, {}, size, CHUNK_LEVELS)
            for _ in runs:
                size = parents(size)
            rows += [(tree, len(runs), place, digest, size) for place, digest in tops.items()]
            rows += [(tree, level, place, None, block) for level, place in missing_nodes(min(own), max(own), trees[tree][0])]
        rows += [(SOURCES, level, place, None, block) for level, place in missing_nodes(min(trees), max(trees), sources)]
        names = ["tree", "level", "place", "digest", "size"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int64()]
        return pa.table({name: pa.array(column, kind) for name, kind, column in zip(names, types, zip(*rows, strict=True), strict=True)})

    return work


def climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` and all nodes above them; a tree's root is the node of size 1."""
    found = nodes
    while not (below := nodes.where("size > 1")).isEmpty():
        joined = F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"]))
        nodes = cut_lineage(below.groupBy("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("place") / ARITY).alias("parent"),
                                          F.ceil(F.col("size") / ARITY).alias("above"))
                            .agg(F.sha2(joined, 256).alias("digest")).select("tree", "level", F.col("parent").alias("place"), "digest", F.col("above").alias("size")))
        found = found.unionByName(nodes)
    return found


def expand_proofs(sources: int):
    """Of a block of leaves and the nodes it fetched: each leaf's proof and the root that follows from its digest as it is now."""
    def work(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        nodes: dict[int, dict[tuple[int, int], str]] = {}
        for tree, level, place, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place", "digest")), strict=True):
            nodes.setdefault(tree, {})[level, place] = digest
        own = {tree: runs_above(leaf, nodes.get(tree, {}), size) for tree, (size, leaf) in _by_tree(leaves).items()}
        subroots = {tree: top[0] for tree, (_, top) in own.items()}
        above, root = runs_above(subroots, nodes.get(SOURCES, {}), sources)
        rows = []
        for tree, place, now in zip(*(leaves[c].to_pylist() for c in ("tree", "place", "now")), strict=True):
            low, folded = siblings_and_fold(own[tree][0], place, now)
            high, folded = siblings_and_fold(above, tree, folded)
            rows.append((subroots[tree], root[0], digest_of(low + high), folded))
        columns = zip(*rows, strict=True)
        return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"]}
                        | {name: pa.array(c, pa.string()) for name, c in zip(("subroot", "root", "proof_sha256", "folded_root"), columns, strict=True)})

    return work


def prove_leaves(leaves: DataFrame) -> DataFrame:
    """A proof for each row of ``leaves``: doc_id, source, leaf (its digest when the tree is built) and now (its digest today).

    Returns doc_id, leaf, its source's subroot, the root, the digest of the proof's siblings and folded_root, which equals root if
    the row is unchanged. A null source or doc_id comes first; rows of equal source and doc_id follow their digests. No rows give no rows.
    """
    placed = numbered(leaves.select(F.col("doc_id").cast("long"), "source", "leaf", "now"), "source", "doc_id", "leaf")
    trees = numbered(placed.groupBy("source").agg(F.min("row").alias("first"), F.count("*").alias("size")), "source")
    trees = cut_lineage(trees.select(F.col("source").alias("_source"), F.col("row").alias("tree"), "first", "size"))
    sources = trees.count()
    place = F.col("row") - F.col("first")
    block = F.floor((F.col("row") - place % CHUNK) / CHUNK)
    rows = cut_lineage(placed.join(if_small(trees), F.col("source").eqNullSafe(F.col("_source")))
                       .select("doc_id", "leaf", "now", "tree", "size", place.alias("place"), block.alias("block")))
    reported = cut_lineage(rows.groupBy("block").applyInArrow(tops_and_wanted(sources), NODES))
    nodes = climb(reported.where("digest is not null"))
    subroots = nodes.where("size = 1").select(F.lit(SOURCES).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
                                             "digest", F.lit(sources).cast("long").alias("size"))
    nodes = nodes.unionByName(climb(subroots)).select("tree", "level", "place", "digest")
    wanted = reported.where("digest is null").select("tree", "level", "place", F.col("size").alias("block"))
    fetched = wanted.join(nodes, ["tree", "level", "place"])
    return rows.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(expand_proofs(sources), PROOFS)


def proved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document after the letters A-Z of every fifth were lower-cased; only unchanged texts verify."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    now = F.when(changed, leaf_digest(*rest, F.translate("text", capitals, capitals.lower())))
    leaves = docs.select("doc_id", "source", leaf_digest(*rest, F.col("text")).alias("leaf"), now.alias("now"))
    proofs = prove_leaves(leaves.withColumn("now", F.coalesce("now", "leaf")))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
