"""Prepares a document table for training: language, near duplicates, secrets, source mix and batches.

Every stage takes (spark, docs, data_dir) and works on all documents that the stage before it kept. ``run`` writes each
result as Parquet in the shared work folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm import credentials, jaccard, language, mixing, packing, tokens
from regioncast.llm.components import if_small
from regioncast.session import cut_lineage, new_work_dir


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language; name the language of those without a label.

    If no document has a label, there is nothing to learn names from: texts with letters stay, without a label.
    """
    found = language.identify_languages(docs, docs, language.read_pieces(language.default_pieces()))
    named = F.col("lang_pred") != language.UNKNOWN
    return (found.where(named | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", F.when(named, F.col("lang_pred")))).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of lowest id of each group that shares four fifths of its five-word shingles.

    Ids may repeat or be missing: id and text together tell rows apart, and of rows equal in both one stays.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    repeated = cut_lineage(rows.groupBy("_row").count().where("count > 1").select("_row"))
    if not repeated.isEmpty():
        one = (rows.join(if_small(repeated), "_row", "left_semi").groupBy("_row")
               .agg(F.min(F.struct(*docs.columns)).alias("_one")).select("_one.*", "_row"))
        rows = rows.join(if_small(repeated), "_row", "left_anti").unionByName(one)
    found = cut_lineage(jaccard.jaccard_components(rows.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
                        .select(F.col("doc_id").alias("_row"), "component_id"))
    lowest = F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "_row"))["_row"]
    groups = cut_lineage(found.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
                         .agg(F.count("*").alias("members"), lowest.alias("kept")).where("members > 1"))
    others = cut_lineage(found.join(if_small(groups), "component_id").where("_row <> kept").select("_row"))
    return rows.join(if_small(others), "_row", "left_anti").select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mask."""
    return credentials.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources reach their weights."""
    copies = mixing.mix_sources(docs).select("doc_id", "copies").dropDuplicates(["doc_id"])
    times = F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))
    return (docs.join(copies, "doc_id", "left").where("copies is null or copies > 0")
            .withColumn("_copy", times).select(*docs.columns))


def pack_into_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The padded batch of every document; a repeated document has a row for each time."""
    return packing.pack_documents(docs, tokens.read_definition(tokens.default_vocabulary()))


STAGES = [
    ("language_id", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_credentials),
    ("source_mix", mix_documents),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
