"""Mixes sources to target weights by choosing whole documents whose sizes add up to each budget."""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regioncast.llm.words import WORD_MATCH
from regioncast.session import cut_lineage

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
KNAPSACK_BUDGET = 1 << 15
LAST_ITEMS = 4
ROUNDINGS = 16
SLOTS = 4096


def share_out(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Split the total of ``sizes`` by weight; a share stops at ``most`` times its size and the excess is shared anew."""
    shares, open_, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0], float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            shares[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(shares[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return shares


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each length to take, of ``counts`` at most, for a sum as near below ``budget`` as can be.

    Every length gives its proportional share; fractions add up from the longest length down, so that lengths with few
    items give some too, and are rounded up as far as the budget allows. The last few items are left to a bounded knapsack,
    solved by dynamic programming over reachable sums.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    order = np.argsort(-lengths)
    taken, rest = np.zeros_like(counts), budget
    last = min(LAST_ITEMS * total // int(counts.sum()), KNAPSACK_BUDGET)
    while rest > last:
        fit = order[lengths[order] <= rest - last]
        left = counts[fit] - taken[fit]
        open_ = int((lengths[fit] * left).sum())
        if not open_:
            break
        # Python's integers, as products of counts and words can exceed 64 bits.
        upto = np.cumsum(left).astype(object) * min(rest - last, open_) * ROUNDINGS
        for start in reversed(range(ROUNDINGS)):
            more = np.diff(((upto + start * open_) // (ROUNDINGS * open_)).astype(np.int64), prepend=0)
            if (lengths[fit] * more).sum() <= rest - last:
                break
        if not more.any():
            break
        taken[fit] += more
        rest -= int((lengths[fit] * more).sum())
    for i in order:
        if rest <= KNAPSACK_BUDGET:
            break
        more = min(int(counts[i] - taken[i]), (rest - KNAPSACK_BUDGET) // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    reached, steps, mask = 1, [], (1 << (rest + 1)) - 1
    for i in order[(lengths[order] <= rest) & (counts[order] > taken[order])]:
        left, batch = min(int(counts[i] - taken[i]), rest // int(lengths[i])), 1
        while left > 0 and not reached >> rest & 1:
            batch = min(batch, left)
            steps.append((reached, i, batch))
            reached |= reached << (batch * int(lengths[i])) & mask
            left, batch = left - batch, batch * 2
    at = reached.bit_length() - 1
    for before, i, batch in reversed(steps):
        if not before >> at & 1:
            taken[i] += batch
            at -= batch * int(lengths[i])
    return taken


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, copies) for every row of ``docs`` (doc_id, source, text).

    size counts words. Sources in code-point order, null last, weigh ``weights`` in turn and share out the size of
    the whole table; no source is taken more than ``most`` times over. A source's whole copies apply to
    all its documents; for the rest, documents are counted by exact length, lengths are chosen to fill the budget,
    and a seeded order picks which documents of a length go in. Reruns agree. Null and blank texts have
    size 0 and add nothing. Equal rows may be told apart only by chance, but as many are taken.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_MATCH)), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("null"))
    sized = cut_lineage(docs.select("doc_id", "source", size.alias("size"), key.alias("key")))
    lengths = cut_lineage(sized.groupBy("key", "size").agg(F.count("*").alias("n")))
    sources = sorted((r["key"] == "null", r["key"], int(r["words"])) for r in
                     lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect())
    shares = share_out([s for *_, s in sources], [w for w, _ in zip(cycle(weights), sources, strict=False)], most)
    plan = docs.sparkSession.createDataFrame(
        [(k, s, float(t)) for (_, k, s), t in zip(sources, shares, strict=True)], "key string, source_size long, target double")

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        words, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        whole = min(int(target // words), most) if words else 0
        some = group["size"] > 0
        extra = np.zeros(len(group), np.int64)
        if words and whole < most:
            extra[some] = choose_counts(group["size"][some].to_numpy(), group["n"][some].to_numpy(), round(target) - whole * words)
        return group[["key", "size"]].assign(whole=whole, extra=extra)

    chosen = (lengths.join(F.broadcast(plan), "key").groupBy("key")
              .applyInPandas(fill, "key string, size long, whole int, extra long"))
    order = F.xxhash64("doc_id", F.lit(seed))
    slotted = sized.withColumns({"order": order, "slot": F.pmod(order, F.lit(SLOTS))})
    slots = slotted.groupBy("key", "size", "slot").agg(F.count("*").alias("n"))
    before = slots.select("key", "size", "slot", (F.sum("n").over(Window.partitionBy("key", "size").orderBy("slot")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("key", "size", "slot").orderBy("order", "doc_id")) + F.col("before")
    copies = F.when(F.col("size") > 0, F.col("whole") + (place <= F.col("extra")).cast("int")).otherwise(0)
    return (slotted.join(before, ["key", "size", "slot"]).join(chosen, ["key", "size"]).withColumn("copies", copies)
            .join(F.broadcast(plan), "key")
            .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """How much of every document goes into a mix of all sources weighted 5, 2, 1 in turn."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
