"""Removes passages that another document already holds, found by the hashes of word windows.

Only few windows repeat, so most are ruled out before anything is grouped. Each window is named by
its anchor, the smallest hash among the shorter word runs inside it: equal windows have equal anchors. A
count-min sketch of the anchors therefore never counts a window too low. It is one wide row of cells,
counted per partition and merged in a shuffle, so it grows with the corpus and is never held in one place. A second pass
groups the windows whose estimate is two or more by their full 128-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.llm.words import Hasher
from regioncast.session import cut_lineage

CELL_BITS = 40
NO_ID = (1 << 63) - 1


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        x, done = np.minimum(x[:-done], x[done:]), 2 * done
    return np.minimum(x[: len(x) - (width - done)], x[width - done:]) if done < width else x


def _cells(hasher: Hasher, hashes: np.ndarray, window: int) -> np.ndarray:
    """The sketch cell of each window's anchor."""
    run = (window + 1) // 2
    return (_sliding_min(hasher.windows(hashes, run), window - run + 1) >> np.uint64(64 - CELL_BITS)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()),
                                    pa.array(np.concatenate(arrays).view(np.int64)))


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """Per document with a window: keys equal for equal word sequences, and its distinct anchor cells."""
    def scan(batches):
        hasher, second = Hasher(), Hasher(seed=2)
        for batch in batches:
            for part in hasher.texts(batch.column(1)):
                rows = [i for i in range(len(part.bounds) - 1) if part.bounds[i + 1] - part.bounds[i] >= window]
                if not rows:
                    continue
                own = [part.hashes[part.of(i)] for i in rows]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(pa.array([part.first_row + i for i in rows])),
                    "key": pa.array([int(hasher.windows(x, len(x)).view(np.int64)[0]) for x in own], pa.int64()),
                    "key2": pa.array([int(second.windows(x, len(x)).view(np.int64)[0]) for x in own], pa.int64()),
                    "cells": _lists([np.unique(_cells(hasher, x, window)) for x in own])})

    return docs.mapInArrow(scan, "doc_id long, key long, key2 long, cells array<long>")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every row of ``docs`` (doc_id, text).

    A word goes when a run of ``window`` words around it also starts in a document of smaller doc_id, judged on the
    texts as given. Words are unchanged; kept ones are joined by one space before hashing. Null,
    empty and blank texts have no words, texts shorter than the window keep all of theirs, and a passage
    repeated only inside its own document stays. A null doc_id counts as the largest. Extra columns are
    ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    anchors = cut_lineage(_anchors(texts, window))
    firsts = anchors.groupBy("key", "key2").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    lone = anchors.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    cells = lone.select("doc_id", F.explode("cells").alias("cell"))
    often = cells.groupBy("cell").agg(F.count("*").alias("estimate")).where("estimate > 1").select("cell")
    suspect = cut_lineage(cells.join(often, "cell").groupBy("doc_id").agg(F.collect_list("cell").alias("cells")))
    # Texts that share an id with one that is no copy are judged by their windows.
    copies = (anchors.join(firsts.where("copies > 1"), ["key", "key2"]).where("doc_id > first").select("doc_id").distinct()
              .join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_anti").withColumn("copy", F.lit(True)))

    def windows(batches):
        hasher, second = Hasher(), Hasher(seed=2)
        for batch in batches:
            wanted = batch.column(2)
            for part in hasher.texts(batch.column(1)):
                ones, twos = [], []
                for i in range(len(part.bounds) - 1):
                    own = part.hashes[part.of(i)]
                    hit = np.isin(_cells(hasher, own, window), np.asarray(wanted[part.first_row + i].values))
                    one, at = np.unique(hasher.windows(own, window)[hit], return_index=True)
                    ones.append(one)
                    twos.append(second.windows(own, window)[hit][at])
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(part.first_row, len(ones)),
                                                  "one": _lists(ones), "two": _lists(twos)})

    shuffled = texts.repartition("doc_id")
    found = (shuffled.join(suspect, "doc_id").select("doc_id", "text", "cells")
             .mapInArrow(windows, "doc_id long, one array<long>, two array<long>")
             .select("doc_id", F.explode(F.arrays_zip("one", "two")).alias("w")).select("doc_id", "w.one", "w.two"))
    owners = found.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = (found.join(owners, ["one", "two"]).where("doc_id > first")
                .groupBy("doc_id").agg(F.collect_list("one").alias("gone")))

    def keep(batches):
        hasher = Hasher()
        for batch in batches:
            gone, copy = batch.column(2), batch.column(3)
            totals, removed, digests = [], [], []
            for part in hasher.texts(batch.column(1)):
                ends = part.ends
                for i in range(len(part.bounds) - 1):
                    span, row = part.of(i), part.first_row + i
                    n = span.stop - span.start
                    out = np.zeros(n, bool)
                    if copy[row].as_py() and n >= window:
                        out[:] = True
                    elif gone[row].is_valid:
                        hit = np.isin(hasher.windows(part.hashes[span], window).view(np.int64), np.asarray(gone[row].values))
                        cover = np.zeros(n + 1, np.int64)
                        cover[:len(hit)] += hit
                        cover[window:window + len(hit)] -= hit
                        out = np.cumsum(cover[:n]) > 0
                    words = part.data[part.starts[span.start]:ends[span.stop - 1]].tobytes().split() if n else []
                    if out.any():
                        words = [words[k] for k in np.flatnonzero(~out)]
                    totals.append(n)
                    removed.append(int(out.sum()))
                    digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_words": pa.array(totals, pa.int64()),
                                              "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())})

    return (shuffled.join(repeated, "doc_id", "left").join(copies, "doc_id", "left")
            .select("doc_id", "text", "gone", "copy")
            .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_sha256 string")
            .withColumn("doc_id", F.expr(f"nullif(doc_id, {NO_ID}L)")))


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """Every document with the words left after removing passages that earlier documents hold."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
