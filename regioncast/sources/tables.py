"""Published tables and text stage files.

A published table is a folder holding one or more complete versions and a ``_published`` folder of
small manifests. Writing a version never touches the live one; the manifest that makes it live
is created under a temporary name and renamed into place, so a reader sees either the previous
complete version or the new complete version, never a partial write. The newest manifest wins,
which is how a rerun replaces the published output.

Text stage files are comma-separated with a header, the time column first, times written as
``yyyy-MM-dd HH:mm:ss``. They are read back by header name against a declared schema.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regioncast.functions import parse_pickup_time

_MANIFESTS = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _write_text_atomically(spark: SparkSession, folder: str, name: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, folder)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")):
        raise OSError(f"could not publish manifest {folder}/{name}")


def write_manifest(spark: SparkSession, folder: str, name: str, content: dict) -> None:
    """Create the JSON file ``folder/name`` atomically (written aside, then renamed into place)."""
    _write_text_atomically(spark, folder, name, json.dumps(content))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def latest_json(spark: SparkSession, folder: str) -> dict | None:
    """The newest (by name) JSON file in ``folder``, parsed; None if there is none."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return None
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(jpath) if s.getPath().getName().endswith(".json")
    )
    if not names:
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(
        jvm.java.io.InputStreamReader(fs.open(jvm.org.apache.hadoop.fs.Path(f"{folder}/{names[-1]}")), "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return json.loads("\n".join(lines))


def latest_manifest(spark: SparkSession, path: str) -> dict | None:
    """The manifest of the live version of a published table, or None if nothing is published."""
    return latest_json(spark, f"{path}/{_MANIFESTS}")


def new_version() -> str:
    """A version name that sorts after all earlier ones."""
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_parquet(
    df: DataFrame, path: str, fingerprint: str = "", partition_by: list[str] | None = None, version: str | None = None, **meta
) -> dict:
    """Write ``df`` as a new version of the table at ``path`` and make it live atomically."""
    spark = df.sparkSession
    version = version or new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{version}")
    manifest = {"version": version, "fingerprint": fingerprint, "published_at": time.time(), **meta}
    _write_text_atomically(spark, f"{path}/{_MANIFESTS}", f"{version}.json", json.dumps(manifest))
    return manifest


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The live version of a published table."""
    manifest = latest_manifest(spark, path)
    if manifest is None:
        raise FileNotFoundError(f"no published table at {path}")
    return spark.read.parquet(f"{path}/{manifest['version']}")


STAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_stage_csv(df: DataFrame, path: str, time_col: str = "tpep_pickup_datetime", order_by: list[str] | None = None) -> None:
    """Write a stage table as header-first comma-separated text, the time column first.

    Doubles are written in their shortest round-trip form, nulls as empty fields. The target
    folder must not exist yet; an existing one is never replaced.
    """
    cols = [time_col] + [c for c in df.columns if c != time_col] if time_col in df.columns else df.columns
    out = df.select(*cols)
    if order_by:
        out = out.orderBy(*order_by)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("timestampNTZFormat", STAGE_TIME_FORMAT)
        .csv(path)
    )


def read_stage_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a text stage table by header name into ``schema``; a missing declared column fails.

    Fields are read as text (no inference) and cast strictly, so a malformed value raises rather
    than becoming null.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"stage file {path} lacks declared columns: {missing}")
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(parse_pickup_time(F.col(f.name), STAGE_TIME_FORMAT).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
