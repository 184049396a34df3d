"""Exact Jaccard similarity join of texts on word shingles, by metric-space regions.

Jaccard distance is a metric, so documents near each other lie at nearly equal distances from any
third set, a pivot. The join uses that at three levels:

1. Pivots over all documents. Most texts lie at distance 1 from each other, where whole documents make
   poor pivots, so each text's rarest shingles choose them: two texts within the radius cannot
   differ in more shingles than the radius allows, so they share one of the first few. The
   smallest document holding the shingle is the pivot of the region. The distance to the empty set
   bounds the sizes of partners: a text joins the region's size band and the next one.
2. Regions that are still large split around sampled members: every text goes to the cell of its nearest
   member and, within twice the radius of the boundary, to the neighbouring cells as well. This repeats
   until cells fit a task; cells that this would not divide are compared block by block.
3. Inside a cell all pairs are compared exactly and leave as a spanning forest, never as pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.llm.components import connected_components, if_small, local_roots
from regioncast.llm.words import Hasher
from regioncast.session import cut_lineage

SKETCH_BITS = 20
PART_BITS = 14
PIVOTS = 8
CELL_ROWS = 1000
MAX_SPLITS = 3


def _needed(n, percent: int):
    """Smallest number of common shingles that a text of n shingles has with any partner."""
    return -(-n * percent // 100)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How often the shingles of each sketch cell occur in all texts; merged part by part in Spark."""
    def count(batches):
        hasher, total = Hasher(fold_case=True), np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for part in hasher.texts(batch.column(0)):
                cells = hasher.windows(part.hashes, words) >> np.uint64(64 - SKETCH_BITS)
                total += np.bincount(cells.astype(np.int64), minlength=len(total))
        parts = total.astype(np.uint32).reshape(-1, 1 << PART_BITS)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()),
                                          "counts": [p.tobytes() for p in parts]})

    def merge(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(list(sums), pa.int32()),
            "counts": pa.array([np.minimum(s, 2**32 - 1).astype(np.uint32).tobytes() for s in sums.values()], pa.binary())})

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(merge, schema).collect()
    total = np.zeros((1 << (SKETCH_BITS - PART_BITS), 1 << PART_BITS), np.uint32)
    for row in rows:
        total[row["part"]] = np.frombuffer(row["counts"], np.uint32)
    return total.reshape(-1)


def _members(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: n, a key equal for equal shingle sets, and its rarest shingles in a global order."""
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, words))

    def prefixes(batches):
        hasher, often = Hasher(fold_case=True), frequency.value
        for batch in batches:
            row = 0
            for part in hasher.texts(batch.column(1)):
                sizes, keys, rarest = [], [], []
                for i in range(len(part.bounds) - 1):
                    own = hasher.shingles(part.hashes[part.of(i)], words)
                    n = len(own)
                    sizes.append(n)
                    keys.append(int(hasher._spans(own, np.array([0]), np.array([n])).view(np.int64)[0]) if n else 0)
                    take = min(n, n - _needed(n, percent) + 1 + n // 20) if n else 0
                    cells = often[(own >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                    if take < n:
                        first = np.flatnonzero(cells <= np.partition(cells, take - 1)[take - 1])
                        own, cells = own[first], cells[first]
                    rarest.append(own[np.lexsort((own, cells))[:take]].view(np.int64))
                lengths = np.cumsum([0, *map(len, rarest)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(row, len(sizes)), "n": pa.array(sizes, pa.int32()),
                    "key": pa.array(keys, pa.int64()),
                    "rarest": pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(rarest)))})
                row += len(sizes)

    return docs.select("doc_id", "text").mapInArrow(prefixes, "doc_id long, n int, key long, rarest array<long>")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets of distinct values."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    kept = shared[value]
    owner, value = owner[kept], place[value[kept]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    width = 4096
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(value, [low, low + width])
        block = np.zeros((len(sets), width), np.float32)
        block[owner[a:b], value[a:b] - low] = 1
        total += block @ block.T
    return total


def _regions(batches, columns: int):
    """Lists of rows with equal leading values, from batches sorted by their first ``columns`` columns."""
    key, held = None, []
    for batch in batches:
        frame = [c.to_pylist() if i < columns + 2 else c for i, c in enumerate(batch.columns)]
        for i in range(batch.num_rows):
            own = tuple(c[i] for c in frame[:columns])
            if own != key and held:
                yield key, held
                held = []
            key = own
            held.append([c[i] for c in frame[columns:columns + 2]] + [np.asarray(frame[-1][i].values)])
    if held:
        yield key, held


def _by_region(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def _plausible(rows: DataFrame, percent: int) -> DataFrame:
    """Cells of members that may link, judged by half of each hash of their rarest shingles.

    Halves can only make two texts look more alike. A cell is named by its members, so regions that find the same ones agree.
    """
    def judge(batches):
        for _, held in _regions(batches, 2):
            n = np.array([h[1] for h in held])
            sets = [np.unique(h[2]) for h in held]
            left = n - np.array([len(s) for s in sets])
            need = np.ceil(percent * (n[:, None] + n[None, :]) / (100 + percent) - 1e-9)
            one, two = np.nonzero(np.triu(overlaps(sets) + np.maximum(left[:, None], left[None, :]) >= need, 1))
            root = local_roots(len(held), one, two)
            cells: dict[int, list[int]] = {}
            for i in np.union1d(one, two).tolist():
                cells.setdefault(int(root[i]), []).append(held[i][0])
            if cells:
                yield pa.RecordBatch.from_pydict({
                    "cell": pa.array([hash(tuple(sorted(c))) for c in cells.values() for _ in c], pa.int64()),
                    "doc_id": pa.array([i for c in cells.values() for i in c], pa.int64())})

    return _by_region(rows, ["pivot", "band"]).mapInArrow(judge, "cell long, doc_id long")


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    n = np.array([len(s) for s in sets])
    common = overlaps(sets).astype(np.float64)
    return 100 * common >= percent * (n[:, None] + n[None, :] - common)


def _split(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Move the members of each cell to the Voronoi cells of a few of its members, with boundary windows."""
    chosen = cells.groupBy("cell").agg(F.array_distinct(F.array(*(
        F.min(F.struct(F.xxhash64("doc_id", F.lit(i)), "doc_id"))["doc_id"] for i in range(PIVOTS)))).alias("ids"))
    pivots = (chosen.select("cell", F.explode("ids").alias("doc_id")).join(sets, "doc_id")
              .groupBy("cell").agg(F.collect_list("shingles").alias("pivots")))
    radius = 1 - percent / 100

    def place(batches):
        known: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            cells_, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out = []
            for i, (cell, doc) in enumerate(zip(cells_, ids, strict=True)):
                if cell not in known:
                    known = {cell: [np.asarray(p.values) for p in batch.column(3)[i]]}
                own = np.asarray(batch.column(2)[i].values)
                far = []
                for p in known[cell]:
                    common = np.isin(own, p, assume_unique=True).sum()
                    far.append(1 - common / (len(own) + len(p) - common))
                out += [(cell, hash((cell, j)), doc) for j, d in enumerate(far)
                        if d <= min(far) + 2 * radius + 1e-9]
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.int64()) for k in range(3)], ["parent", "cell", "doc_id"])

    return (cells.join(sets, "doc_id").join(pivots, "cell").select("cell", "doc_id", "shingles", "pivots")
            .mapInArrow(place, "parent long, cell long, doc_id long"))


def _blocks(cells: DataFrame, rows: int) -> DataFrame:
    """Cells that stay large, as pairs of blocks: every two members meet in one of them."""
    count = F.ceil(F.col("members") / F.lit(rows / 2)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), count).cast("int")
    meets = F.explode(F.sequence(F.lit(0), count - 1))
    return (cells.select("cell", "doc_id", own.alias("own"), meets.alias("other"))
            .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "doc_id"))


def _with_size(cells: DataFrame) -> DataFrame:
    return cells.join(cells.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1"), "cell")


def near_duplicate_links(docs: DataFrame, members: DataFrame, words: int, percent: int,
                         cell_rows: int = CELL_ROWS) -> DataFrame:
    """Edges (a, b) between representatives that connect exactly what links of ``percent`` connect."""
    first = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    tokens = members.select("doc_id", "n", first.alias("first"), F.posexplode("rarest").alias("place", "token"))
    pivots = (tokens.groupBy("token").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
              .where("pivot < last").select("token", "pivot"))
    # Partners share one of the first shingles, and in the longer list one more for each that it adds to the smaller text.
    enough = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / 20)
    early = F.when(F.col("place") < F.col("first"), F.col("pivot"))
    shared = (tokens.join(pivots, "token").groupBy("doc_id", "n").agg(F.count("*").alias("common"), F.collect_set(early).alias("pivots"))
              .where(F.col("common") >= enough))
    band = F.floor(F.log("n") / -np.log(percent / 100 - 1e-9)).cast("int")
    regions = cut_lineage(shared.select("doc_id", band.alias("own"), F.explode("pivots").alias("pivot"))
                          .select("pivot", "doc_id", "own", F.explode(F.array("own", F.col("own") + 1)).alias("band")))
    # Two texts of the same band meet there, so the next band matters only if it has texts of its own.
    useful = (regions.groupBy("pivot", "band").agg(F.count("*").alias("members"), F.max("own").alias("top"))
              .where("members > 1 and top = band").drop("top"))
    sized = cut_lineage(regions.join(useful, ["pivot", "band"]).drop("own"))
    half = F.transform("rarest", lambda h: F.shiftright(h, 32).cast("int"))
    small = _plausible(members.join(if_small(sized.where(F.col("members") <= cell_rows)), "doc_id")
                       .select("pivot", "band", "doc_id", "n", half.alias("rarest")), percent)
    large = sized.where(F.col("members") > cell_rows).select(F.xxhash64("pivot", "band").alias("cell"), "doc_id")
    cells = cut_lineage(small.unionByName(large).distinct())

    def shingle(batches):
        hasher = Hasher(fold_case=True)
        for batch in batches:
            row = 0
            for part in hasher.texts(batch.column(1)):
                count = len(part.bounds) - 1
                sets = [hasher.shingles(part.hashes[part.of(i)], words).view(np.int64) for i in range(count)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(row, count),
                    "shingles": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()),
                                                         pa.array(np.concatenate(sets)))})
                row += count

    sets = cut_lineage(docs.select("doc_id", "text").join(if_small(cells.select("doc_id").distinct()), "doc_id", "left_semi")
                       .mapInArrow(shingle, "doc_id long, shingles array<long>"))
    done, cells = [], cut_lineage(_with_size(cells))
    for _ in range(MAX_SPLITS):
        large = cells.where(F.col("members") > cell_rows)
        if large.isEmpty():
            break
        done.append(cells.where(F.col("members") <= cell_rows).select("cell", "doc_id"))
        parts = cut_lineage(_split(large, sets, percent))
        # Where most members lie near every boundary, the parts hold more than they divide.
        useful = (parts.groupBy(F.col("parent").alias("cell")).agg(F.count("*").alias("placed"))
                  .join(large.select("cell", "members").distinct(), "cell").where("placed <= 2 * members").select("cell"))
        done.append(_blocks(large.join(useful, "cell", "left_anti"), cell_rows))
        inside = parts.join(useful.withColumnRenamed("cell", "parent"), "parent", "left_semi").select("cell", "doc_id")
        cells = cut_lineage(_with_size(inside))
    done += [_blocks(cells.where(F.col("members") > cell_rows), cell_rows), cells.where(F.col("members") <= cell_rows).select("cell", "doc_id")]
    leaves = done[0]
    for more in done[1:]:
        leaves = leaves.unionAll(more)
    leaves = cut_lineage(leaves)

    def compare(batches):
        for _, held in _regions(batches, 1):
            ids = np.array([h[0] for h in held])
            one, two = np.nonzero(np.triu(_linked([h[2] for h in held], percent), 1))
            if len(one):
                some = np.union1d(one, two)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[local_roots(len(ids), one, two)][some])], ["a", "b"])

    return (_by_region(sets.join(if_small(leaves), "doc_id").select("cell", "doc_id", F.size("shingles").alias("n"), "shingles"),
                       ["cell"]).mapInArrow(compare, "a long, b long"))


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two texts link when their sets of ``words``-word shingles, A-Z lower-cased, have a Jaccard similarity of
    ``percent`` hundredths or more; component_id is the smallest doc_id reachable over links. A text
    with fewer words is one shingle; a null, empty or blank text has none and links with nothing. Texts
    with equal sets link and are compared once. Rows that repeat a doc_id come back once each. Extra
    columns are ignored; an empty table gives an empty result.
    """
    members = cut_lineage(_members(docs, words, percent))
    classes = members.where("n > 0").groupBy("key", "n").agg(F.min("doc_id").alias("class_id"))
    first = members.join(if_small(classes.select(F.col("class_id").alias("doc_id"))), "doc_id", "left_semi")
    found = connected_components(near_duplicate_links(docs, first, words, percent, cell_rows))
    return (members.select("doc_id", "n", "key").join(classes, ["key", "n"], "left")
            .join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "class_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
