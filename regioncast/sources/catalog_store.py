"""Storage of the model catalogue: a seed table plus appended batches, one folder per batch.

A batch is written under a hidden temporary name and renamed into place, so readers see whole
batches only. Appending a batch id that is already present does nothing, which makes a resumed
registration idempotent. One writer appends at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.operators.catalog import CATALOG_COLUMNS, CATALOG_SCHEMA


class CatalogStore:
    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/batches")
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def batches(self) -> list[str]:
        _, fs, path = self._fs()
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path) if not s.getPath().getName().startswith("."))

    def read(self) -> DataFrame:
        parts = []
        if self.seed is not None:
            parts.append(self.seed.select(*[F.col(c) for c in CATALOG_COLUMNS]))
        for b in self.batches():
            parts.append(self.spark.read.parquet(f"{self.root}/batches/{b}").select(*CATALOG_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], CATALOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(
            "run_id", "name", "kind", F.col("region").cast("int").alias("region"),
            F.col("version").cast("int").alias("version"), "location", F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        )

    def append(self, rows: DataFrame, batch_id: str) -> bool:
        """Append ``rows`` as batch ``batch_id``; False if that batch is already present."""
        if batch_id in self.batches():
            return False
        jvm, fs, path = self._fs()
        tmp = f"{self.root}/batches/.tmp-{batch_id}-{uuid.uuid4().hex[:8]}"
        rows.select(*CATALOG_COLUMNS).coalesce(1).write.mode("errorifexists").parquet(tmp)
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(tmp), jvm.org.apache.hadoop.fs.Path(f"{self.root}/batches/{batch_id}")):
            raise OSError(f"could not publish catalogue batch {batch_id}")
        return True

    def batch(self, batch_id: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/batches/{batch_id}").select(
            "run_id", "name", "kind", F.col("region").cast("int").alias("region"),
            F.col("version").cast("int").alias("version"), "location", F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        )
