"""The staged forecast run: raw trip files to registered models, resumable and idempotent.

Stages run strictly in dependency order and communicate only through published tables:

    ingest -> extract -> features -> train -> evaluate -> register -> log_preprocessors

Each stage publishes its tables atomically (see ``regioncast.sources.tables``), then a stage
marker recording a fingerprint of its parameters, the library version, the source tables and
the versions of the tables it read. A stage whose marker carries the current fingerprint is
complete and is not redone; after a stop, a rerun starts at the first stage without one. The
catalogue stages use the stage fingerprint as their batch id, so a resumed run never appends
the same registration twice.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import regioncast
from regioncast import config
from regioncast.operators import boosting, catalog, cleaning, features, regions
from regioncast.plans import forecast as fc
from regioncast.plans import training
from regioncast.sources import tables
from regioncast.sources.catalog_store import CatalogStore
from regioncast.sources.models import save_model_table

STAGES = ("ingest", "extract", "features", "train", "evaluate", "register", "log_preprocessors")
DEFAULT_PARAMS = {
    "n_regions": config.N_REGIONS,
    "seed": config.SEED,
    "fill": config.EMPTY_FILL,
    "train_months": list(config.TRAIN_MONTHS),
    "test_months": list(config.TEST_MONTHS),
    "tree_cutoff": config.TREE_CUTOFF,
    "source_files": list(config.MONTHLY_FILES),
}


def source_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the listing (path, length, modification time) of the source tables."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            entries.append((p, -1, -1))
            continue
        it = fs.listFiles(path, True)
        while it.hasNext():
            s = it.next()
            entries.append((s.getPath().toString(), s.getLen(), s.getModificationTime()))
    return hashlib.sha256(json.dumps(sorted(entries)).encode()).hexdigest()


#: The source tables and parameters that each stage reads itself.
READS = {
    "ingest": (["trips"], ["source_files"]),
    "extract": ([], ["n_regions", "seed", "fill"]),
    "features": ([], ["train_months", "test_months"]),
    "train": (["tuning_results"], ["n_regions", "tree_cutoff", "seed"]),
    "evaluate": ([], []),
    "register": (["model_registry"], []),
    "log_preprocessors": ([], []),
}


class StageRun:
    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str, params: dict | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.work_dir = work_dir.rstrip("/")
        self.params = {**DEFAULT_PARAMS, **(params or {})}
        self.ran: list[str] = []
        self.skipped: list[str] = []

    # -- bookkeeping ------------------------------------------------------------------------
    def _marker_dir(self, stage: str) -> str:
        return f"{self.work_dir}/{stage}/_stage"

    def marker(self, stage: str) -> dict | None:
        return tables.latest_json(self.spark, self._marker_dir(stage))

    def fingerprint(self, stage: str, upstream: list[str]) -> str:
        sources, params = READS[stage]
        parts = {
            "stage": stage,
            "version": regioncast.__version__,
            "params": {p: self.params[p] for p in params},
            "sources": source_fingerprint(self.spark, [f"{self.data_dir}/{n}.parquet" for n in sources]),
            "upstream": {u: (self.marker(u) or {}).get("fingerprint") for u in upstream},
        }
        return hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()

    def table(self, stage: str, name: str) -> DataFrame:
        m = self.marker(stage)
        if m is None:
            raise RuntimeError(f"stage {stage} has not completed")
        return self.spark.read.parquet(m["tables"][name])

    def table_path(self, stage: str, name: str) -> str:
        return self.marker(stage)["tables"][name]

    def _publish(self, stage: str, fp: str, outputs: dict[str, DataFrame]) -> None:
        paths = {}
        for name, df in outputs.items():
            folder = f"{self.work_dir}/{stage}/{name}"
            # A registered location names one region's folder of a model table.
            manifest = tables.publish_parquet(df, folder, fingerprint=fp, partition_by=["region"] if name in ("prophet", "xgboost") else None)
            paths[name] = f"{folder}/{manifest['version']}"
        marker = {"fingerprint": fp, "tables": paths}
        tables.write_manifest(self.spark, self._marker_dir(stage), f"{time.time_ns():020d}-{fp[:12]}.json", marker)

    def stage(self, name: str, upstream: list[str], body: Callable[[str], dict[str, DataFrame]]) -> None:
        fp = self.fingerprint(name, upstream)
        m = self.marker(name)
        if m is not None and m.get("fingerprint") == fp:
            self.skipped.append(name)
            return
        self._publish(name, fp, body(fp))
        self.ran.append(name)

    # -- the stages -------------------------------------------------------------------------
    def ingest(self, fp: str) -> dict[str, DataFrame]:
        raw = fc.raw_trips(self.spark, self.data_dir, self.params["source_files"])
        return {"cleaned_trips": cleaning.clean_trips(raw)}

    def extract(self, fp: str) -> dict[str, DataFrame]:
        trips = self.table("ingest", "cleaned_trips")
        scaler = regions.fit_scaler(trips)
        scaler_dir = f"{self.work_dir}/extract/_fit-{fp[:12]}-{uuid.uuid4().hex[:8]}"
        save_model_table(scaler, scaler_dir, "scaler")
        scaler = self.spark.read.parquet(f"{scaler_dir}/scaler")
        centres = regions.fit_regions(trips, scaler, k=self.params["n_regions"], seed=self.params["seed"])
        demand = fc.demand_from_assigned(regions.assign_regions(trips, centres, scaler), fill=self.params["fill"])
        smoothed, _ = fc.smoothed_series(demand)
        return {"scaler": scaler, "kmeans": centres, "series": smoothed}

    def features(self, fp: str) -> dict[str, DataFrame]:
        rows = features.feature_rows(self.table("extract", "series"))
        split = features.month_split(rows, self.params["train_months"], self.params["test_months"])
        return {"splits": split}

    def train(self, fp: str) -> dict[str, DataFrame]:
        splits = self.table("features", "splits")
        params = boosting.resolve_params(fc.table(self.spark, self.data_dir, "tuning_results"), self.params["n_regions"])
        model_dir = f"{self.work_dir}/train/_models-{fp[:12]}-{uuid.uuid4().hex[:8]}"
        summary = training.train_models(splits, params, model_dir, cutoff=self.params["tree_cutoff"], seed=self.params["seed"])
        return {
            "summary": summary,
            "prophet": self.spark.read.parquet(f"{model_dir}/prophet"),
            "xgboost": self.spark.read.parquet(f"{model_dir}/xgboost"),
        }

    def evaluate(self, fp: str) -> dict[str, DataFrame]:
        splits = self.table("features", "splits")
        model_dir = f"{self.work_dir}/evaluate/_models-{fp[:12]}-{uuid.uuid4().hex[:8]}"
        for kind in ("prophet", "xgboost"):
            save_model_table(self.table("train", kind), model_dir, kind)
        return {"metrics": training.evaluate_models(splits, model_dir)}

    def _catalog(self) -> CatalogStore:
        return CatalogStore(self.spark, f"{self.work_dir}/catalog", seed=fc.table(self.spark, self.data_dir, "model_registry"))

    def _batch(self, kind: str, fp: str) -> str:
        """The same when a stopped stage resumes, another in every work folder."""
        return f"{kind}-{hashlib.sha256(f'{self.work_dir}/{fp}'.encode()).hexdigest()[:24]}"

    def register(self, fp: str) -> dict[str, DataFrame]:
        store = self._catalog()
        batch = self._batch("register", fp)
        if batch not in store.batches():
            locations = {k: self.table_path("train", k) for k in ("prophet", "xgboost")}
            rows = catalog.registration_rows(store.read(), self.table("train", "summary"), locations, batch)
            store.append(rows, batch)
        return {"registered": store.batch(batch)}

    def log_preprocessors(self, fp: str) -> dict[str, DataFrame]:
        store = self._catalog()
        batch = self._batch("preprocessors", fp)
        if batch not in store.batches():
            for kind in ("scaler", "kmeans"):
                if self.table("extract", kind).limit(1).count() == 0:
                    raise ValueError(f"the {kind} table is empty; nothing is logged")
            locations = {k: self.table_path("extract", k) for k in ("scaler", "kmeans")}
            store.append(catalog.preprocessor_rows(self.spark, locations, batch), batch)
        return {"logged": store.batch(batch)}

    def run(self, stop_after: str | None = None) -> DataFrame:
        plan = [
            ("ingest", []),
            ("extract", ["ingest"]),
            ("features", ["extract"]),
            ("train", ["features"]),
            ("evaluate", ["train", "features"]),
            ("register", ["train"]),
            ("log_preprocessors", ["extract"]),
        ]
        for name, upstream in plan:
            self.stage(name, upstream, getattr(self, name))
            if name == stop_after:
                break
        return self.table("evaluate", "metrics") if self.marker("evaluate") else None


def run_forecast_stages(spark: SparkSession, data_dir: str, work_dir: str, params: dict | None = None, stop_after: str | None = None) -> DataFrame:
    """Run or resume every stage; returns the per-region metrics (region, mape, rank)."""
    out = StageRun(spark, data_dir, work_dir, params).run(stop_after=stop_after)
    if out is None:
        return None
    return out.select(F.col("region").cast("int"), "mape", F.col("rank").cast("int"))
