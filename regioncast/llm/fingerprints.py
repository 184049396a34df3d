"""Winnowed fingerprints of texts, and how alike two of them are.

Hashes of k consecutive words slide over the text; every window of w hashes keeps its smallest, the rightmost of
equals, with its position. Two texts that share w + k - 1 words in a row are sure to share a kept hash.
Everything is a column expression and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regioncast.llm.components import if_small
from regioncast.llm.words import WORD_MATCH
from regioncast.session import cut_lineage

GRAM = 4
WINDOW = 12
POSITION_BITS = 24
BLOCK_ROWS = 1024
ONE_TASK_IDS = 100_000


def word_hashes(text: Column) -> Column:
    """The hash of each word; a null text has none."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_MATCH), F.lit(0)), lambda w: F.xxhash64(w))


def gram_keys(hashes: Column, gram: int = GRAM) -> Column:
    """A hash for each run of ``gram`` words, its position in the low bits so that of equal hashes the rightmost is least.

    A text with fewer words is one run, one without words none. Positions wrap after 16 million words.
    """
    last = (1 << POSITION_BITS) - 1
    place = lambda value, i: F.shiftleft(F.shiftright(value, POSITION_BITS), POSITION_BITS).bitwiseOR(
        (F.lit(last) - F.pmod(i, F.lit(last + 1))).cast("long"))
    runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - gram),
                       lambda i: place(F.xxhash64(*(F.get(hashes, i + j) for j in range(gram))), i))
    return (F.when(F.size(hashes) >= gram, runs)
            .when(F.size(hashes) > 0, F.array(place(F.xxhash64(hashes), F.lit(0)))).otherwise(F.array().cast("array<long>")))


def winnow(keys: Column, window: int = WINDOW) -> Column:
    """The distinct minima of all windows, in text order; a shorter list is one window."""
    minima = F.transform(F.sequence(F.lit(0), F.size(keys) - window),
                         lambda i: F.least(*(F.get(keys, i + j) for j in range(window))))
    return F.when(F.size(keys) >= window, F.array_distinct(minima)).when(F.size(keys) > 0, F.array(F.array_min(keys))).otherwise(keys)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of the column ``text``: kept hashes with their positions, as longs."""
    return (docs.withColumn("_hashes", word_hashes(F.col(text))).withColumn("_keys", gram_keys(F.col("_hashes")))
            .withColumn(name, winnow(F.col("_keys"))).drop("_hashes", "_keys"))


def likeness(one: Column, two: Column) -> Column:
    """Shared part of the distinct hashes of two fingerprints, 0 to 1; two empty ones are alike."""
    hashes = lambda keys: F.transform(keys, lambda k: F.shiftright(k, POSITION_BITS))
    union = F.size(F.array_union(hashes(one), hashes(two)))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(hashes(one), hashes(two))) / union)


def _previous(ids: DataFrame) -> DataFrame:
    """(id, before) for distinct longs: the next lower id, and for the lowest one the highest."""
    if ids.count() <= ONE_TASK_IDS:
        order = Window.orderBy("id")
        last = F.max("id").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        return ids.select("id", F.coalesce(F.lag("id").over(order), last).alias("before"))
    blocked = ids.withColumn("block", F.floor(F.col("id") / BLOCK_ROWS))
    ends = blocked.groupBy("block").agg(F.max("id").alias("end"))
    across = (_previous(ends.select(F.col("block").alias("id"))).withColumnRenamed("id", "block")
              .join(ends.withColumnRenamed("block", "before"), "before").select("block", "end"))
    inside = F.lag("id").over(Window.partitionBy("block").orderBy("id"))
    return blocked.withColumn("inside", inside).join(across, "block").select("id", F.coalesce("inside", "end").alias("before"))


def beside_next(docs: DataFrame, prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``prepare(docs)`` with a column next: the row of next higher doc_id as a struct; the last is followed by the first.

    Rows are dealt out in blocks of neighbouring ids, and the first row of each block goes to the block before it as
    well, so one shuffle suffices and no task holds more than a block. Rows of equal ids follow each other; null ids come first.
    """
    rows = docs.withColumn("_block", F.floor(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 60))) / BLOCK_ROWS))
    firsts = cut_lineage(rows.groupBy(F.col("_block").alias("id")).agg(F.min("doc_id").alias("first")))
    heads = firsts.join(_previous(firsts.select("id")), "id").select("first", F.col("before").alias("_block"))
    again = rows.drop("_block").join(if_small(heads), F.col("doc_id").eqNullSafe(F.col("first"))).drop("first")
    both = prepare(rows.withColumn("_head", F.lit(False)).unionByName(again.withColumn("_head", F.lit(True))))
    own = [c for c in both.columns if c not in ("_block", "_head")]
    order = Window.partitionBy("_block").orderBy("_head", "doc_id")
    return both.withColumn("next", F.lead(F.struct(*own)).over(order)).where("not _head").select(*own, "next")


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its fingerprint, that of an edited text, and how near the edit and the next text are.

    The edit replaces the last quarter of the code points by as many from the start of the next document. Null texts are
    empty; a lone document is its own next. Equal texts have equal fingerprints.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = beside_next(texts, lambda d: with_fingerprint(d, "text", "print"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = (pairs.withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.concat(F.col("text").substr(F.lit(1), F.col("n_chars").cast("int") - quarter),
                                             F.col("next.text").substr(F.lit(1), quarter))))
    written = lambda keys: F.array_join(F.transform(keys, F.hex), ",")
    return with_fingerprint(edited, "edited", "edited_print").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written(F.col("print")).alias("fingerprint"),
        written(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next.print")).alias("near_next"))


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the document that follows."""
    return compare_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
