"""Tables kept in named parts, each replaced as a whole.

A part is written aside and goes live with a manifest that names the current version of every part, so readers see the table
before or after a replacement, never between. Other parts are neither read nor rewritten. One writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from regioncast.sources import tables

MANIFESTS = "_parts"


def parts(spark: SparkSession, table_dir: str) -> dict[str, dict]:
    """What is known of each part by name: its version and the facts it was stored with."""
    return (tables.latest_json(spark, f"{table_dir}/{MANIFESTS}") or {}).get("parts", {})


def put_parts(rows: DataFrame, table_dir: str, names: Iterable[str], **facts) -> None:
    """Store ``rows``, which have a column ``part``, as the parts ``names`` in place of their earlier versions."""
    spark, version = rows.sparkSession, tables.new_version()
    rows.write.partitionBy("part").parquet(f"{table_dir}/{version}")
    live = parts(spark, table_dir) | {name: {"version": version, **facts} for name in names}
    tables.write_manifest(spark, f"{table_dir}/{MANIFESTS}", f"{version}.json", {"parts": live})


def read_parts(spark: SparkSession, table_dir: str, schema: str, names: Iterable[str] | None = None) -> DataFrame:
    """The rows of the parts ``names``, or of all; parts stored without rows have none."""
    live = parts(spark, table_dir)
    folders = [f"{table_dir}/{live[n]['version']}/part={n}" for n in (live if names is None else names)]
    found = [f for f in folders if tables.path_exists(spark, f)]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
