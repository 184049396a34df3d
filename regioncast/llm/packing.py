"""Packs documents into padded batches, with length buckets that waste the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regioncast.llm.tokens import default_vocabulary, read_definition, token_counts
from regioncast.session import cut_lineage

BUCKETS = 16
BATCH_TOKENS = 1 << 16
SHARD_ROWS = 100_000


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """Upper lengths of the ``buckets`` ranges at most that minimise padding, for ascending distinct lengths.

    Dynamic programming over the histogram: the best split of the first j lengths into k ranges extends a best
    split into k - 1. The best place of the last cut never moves back as j grows, so each half is searched on its side of it.
    """
    size, items = len(lengths), np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost, cuts = np.where(np.arange(size + 1) == 0, 0.0, np.inf), []
    for _ in range(min(buckets, size)):
        after, cut = np.full(size + 1, np.inf), np.zeros(size + 1, np.int64)
        work = [(1, size, 0, size - 1)]
        while work:
            low, high, first, last = work.pop()
            if low > high:
                continue
            j = (low + high) // 2
            begin = np.arange(first, min(last, j - 1) + 1)
            total = cost[begin] + lengths[j - 1] * (items[j] - items[begin])
            best = int(np.argmin(total))
            after[j], cut[j] = total[best], begin[best]
            work += [(low, j - 1, first, int(begin[best])), (j + 1, high, int(begin[best]), last)]
        cost = after
        cuts.append(cut)
    uppers, j = [], size
    for cut in reversed(cuts):
        uppers.append(lengths[j - 1])
        j = cut[j]
    return np.array(uppers[::-1])


def pack_batches(sized: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, seed: int = 7,
                 shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``sized`` (doc_id, n_tokens) with bucket_tokens, padding and batch_id for every row.

    Documents are padded to their bucket's longest length, and a batch holds as many as fit in ``batch_tokens``, one at
    least. Batches form in a seeded order inside shards of a bucket, so a bucket of any size is spread over tasks;
    only the last batch of a shard may be partly filled. A null length counts as 0. Repeated rows are each packed.
    Only the histogram, a row per distinct length, passes through Spark's driver.
    """
    sized = sized.withColumn("n_tokens", F.coalesce("n_tokens", F.lit(0)).cast("long"))
    rows = sorted(map(tuple, sized.groupBy("n_tokens").agg(F.count("*")).collect()))
    lengths, counts = np.array(rows, np.int64).reshape(-1, 2).T
    uppers = best_buckets(lengths, counts, buckets) if len(rows) else np.array([0])
    members = np.add.reduceat(counts, np.searchsorted(lengths, [lengths[0], *(uppers[:-1] + 1)])) if len(rows) else np.array([0])
    ranges = sized.sparkSession.createDataFrame(
        [(int(b), int(u), int(max(1, batch_tokens // max(u, 1))), int(-(-m // shard_rows)) or 1)
         for b, (u, m) in enumerate(zip(uppers, members, strict=True))], "bucket int, bucket_tokens long, room long, shards int")
    bucket = sum((F.col("n_tokens") > int(u)).cast("int") for u in uppers[:-1]) if len(uppers) > 1 else F.lit(0)
    order = F.xxhash64("doc_id", F.lit(seed))
    placed = (sized.withColumn("bucket", bucket).join(F.broadcast(ranges), "bucket")
              .withColumns({"order": order, "shard": F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.col("shards"))}))
    place = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("order", "doc_id")) - 1
    return placed.select(
        "doc_id", "n_tokens", "bucket_tokens", (F.col("bucket_tokens") - F.col("n_tokens")).alias("padding"),
        F.concat_ws("-", "bucket", "shard", F.floor(place / F.col("room"))).alias("batch_id"))


def pack_documents(docs: DataFrame, definition: str, **options) -> DataFrame:
    """Count the tokens of every text of ``docs`` (doc_id, text), an end id included, and pack them."""
    return pack_batches(cut_lineage(token_counts(docs, definition)), **options)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """The padded batch that every document goes to."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_definition(default_vocabulary()))
