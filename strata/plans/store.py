"""A folder-based warehouse store with all-or-nothing runs.

Every run writes its tables under a folder of its own and never touches a folder that
readers may be using. Dimensions are written whole (they are small and upserted); facts
are insert-only, so a run writes only the rows it appended and the table is the list of
its parts. A run becomes visible when its manifest, a one-row JSON record naming every
table's parts, is written; readers always take the manifest with the highest sequence
number. A run that stops before its manifest leaves nothing visible. The manifest also
says which business months a fact part holds, so that readers can skip the others.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from strata.plans.warehouse import DIMENSIONS, FACTS, SURROGATES, LoadRun
from strata.session import folder_names
from strata.sources import layouts
from strata.sources.extracts import SOURCES

MONTH = "cast(date_key DIV 100 AS int)"
DELIVERY = "_delivery"  # names the folders of staging tables written for several deliveries at once
STAGING_BY_LABEL = {s.label: s.staging_table for s in SOURCES}
STAGED_COLUMNS = {s.label: s.layout + layouts.COORDINATE_NUMBERS for s in SOURCES}


@dataclass
class Manifest:
    seq: int
    run_id: str
    batch_id: int | None
    tables: dict[str, list[str]]
    staging: dict[str, str]
    high_water: dict[str, int]
    counts: dict[str, int] = field(default_factory=dict)
    withdrawn: list[int] = field(default_factory=list)
    months: dict[str, list[int]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)


class WarehouseStore:
    """Warehouse tables under ``root``; see the module notes for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, dict] = {}  # what each table written here holds, by path

    # reading ------------------------------------------------------------------------------
    def manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("record string").text(f"{self.root}/_manifests/*")
        except AnalysisException:
            return None

    def latest(self) -> Manifest | None:
        m = self.manifests()
        if m is None:
            return None
        row = (m.select(F.get_json_object("record", "$.seq").cast("bigint").alias("seq"), "record")
               .orderBy(F.col("seq").desc()).limit(1).collect())
        if not row:
            return None
        return Manifest(**json.loads(row[0]["record"]))

    def published(self) -> frozenset[str]:
        """The names under which runs were made visible so far: a quick way to see whether there are new ones."""
        return folder_names(self.spark, f"{self.root}/_manifests")

    @staticmethod
    def publication(manifest: Manifest) -> str:
        return f"{manifest.seq:010d}"

    def history(self) -> DataFrame:
        """Every committed run's manifest as rows (seq, batch_id, record)."""
        m = self.manifests()
        return m.select(F.get_json_object("record", "$.seq").cast("bigint").alias("seq"),
                        F.get_json_object("record", "$.batch_id").cast("int").alias("batch_id"), "record")

    def committed_batches(self) -> set[int]:
        """The delivery numbers committed so far (a short list)."""
        if self.manifests() is None:
            return set()
        return {r["batch_id"] for r in self.history().select("batch_id").distinct().collect()} - {None, 0}

    def fork(self, root: str, before: int | None = None) -> WarehouseStore:
        """A new store that starts from this one's committed runs, or from those ahead of delivery ``before``.

        Only the manifests are written; both stores read the same table parts, which no run
        ever changes.
        """
        records = self.history()
        if before is not None:
            records = records.filter(F.col("seq") < records.filter(F.col("batch_id") == before).agg(F.min("seq")).first()[0])
        records.select("record").coalesce(1).write.mode("errorifexists").text(f"{root.rstrip('/')}/_manifests/forked")
        return WarehouseStore(self.spark, root)

    def _staged_parts(self, without: list[int]) -> dict[str, dict[int, str]]:
        """The staging tables that delivery runs wrote: source label, run number, path."""
        out: dict[str, dict[int, str]] = {}
        for row in self.history().filter(F.col("batch_id") > 0).select("record").collect():
            run = json.loads(row["record"])
            for label, path in run["staging"].items():
                own = run["run_id"] in path or path.endswith(f"/{DELIVERY}={run['batch_id']}")
                if own and run["batch_id"] not in without:
                    out.setdefault(label, {})[run["seq"]] = path
        return out

    def delivered(self) -> dict[str, DataFrame]:
        """The staged rows of every committed delivery that was not withdrawn, by source label."""
        return {label: self.spark.read.parquet(*parts.values())
                for label, parts in self._staged_parts(self.latest().withdrawn).items()}

    def last_staging(self, without: list[int]) -> dict[str, str]:
        """The latest staging table of each source that came with another delivery than those in ``without``."""
        return {label: parts[max(parts)] for label, parts in self._staged_parts(without).items()}

    @staticmethod
    def part_of_row() -> Column:
        """The stored part that a fact row was read from, as its path below the runs."""
        return F.regexp_extract("_metadata.file_path", r"/runs/(.*)/[^/]*\z", 1)

    def read(self, manifest: Manifest | None, months: Collection[int] | None = None) -> dict[str, DataFrame]:
        """The tables of a run; with ``months`` (yyyymm), without stored parts of other months.

        A part is read whole if it holds one of the months, or if its months are not known,
        so callers still filter by date.
        """
        if manifest is None:
            return {}
        out = {}
        for name, paths in manifest.tables.items():
            schema = layouts.schema(layouts.WAREHOUSE_TABLES[name])
            if months is not None:
                paths = [p for p in paths if p not in manifest.months or not set(months).isdisjoint(manifest.months[p])]
            out[name] = (self.spark.read.schema(schema).parquet(*paths) if paths
                         else self.spark.createDataFrame([], schema))
        return out

    def read_staging(self, manifest: Manifest) -> dict[str, DataFrame]:
        return {label: self.spark.read.parquet(path) for label, path in manifest.staging.items()}

    # writing ------------------------------------------------------------------------------
    def _write(self, df: DataFrame, path: str) -> str:
        df.write.mode("errorifexists").parquet(path)
        return path

    def _write_measured(self, name: str, df: DataFrame, path: str) -> None:
        """Write a table and note, on the way, its largest surrogate and what a manifest records of it."""
        found = [F.max(SURROGATES[name][0]).alias("top")] if name in SURROGATES else []
        if name in FACTS:
            found += [F.count(F.lit(1)).alias("rows"), F.collect_set(F.expr(MONTH)).alias("months")]
        if name == "dim_equipment":
            found.append(F.count_if("is_current").alias("current"))
        seen = Observation()
        self._write(df.observe(seen, *found) if found else df, path)
        self._written[path] = seen.get if found else {}

    def materializer(self, run_id: str):
        """A function that writes one table of a run and reads it back (cutting its lineage)."""
        def materialize(name: str, df: DataFrame) -> DataFrame:
            path = f"{self.root}/runs/{run_id}/{name}"
            self._write_measured(name, df, path)
            return self.spark.read.schema(df.schema).parquet(path)
        return materialize

    def stage_deliveries(self, staged: dict[str, DataFrame]) -> dict[str, dict[int, str]]:
        """Write a staging table per delivery, reading each extract once: paths by source label and delivery.

        Nothing is visible until the run of a delivery names its tables in its manifest.
        """
        root = f"{self.root}/staged/{uuid.uuid4().hex[:12]}"

        def write(label: str) -> dict[int, str]:
            path, seen = f"{root}/{STAGING_BY_LABEL[label]}", Observation()
            rows = staged[label].withColumn(DELIVERY, F.col("batch_id")).hint("rebalance", DELIVERY)
            rows.observe(seen, F.collect_set(DELIVERY).alias("deliveries")).write.partitionBy(DELIVERY).parquet(path)
            return {b: f"{path}/{DELIVERY}={b}" for b in seen.get["deliveries"]}
        with ThreadPoolExecutor(max(1, len(staged))) as pool:
            return dict(zip(staged, pool.map(write, staged)))

    def staged_ahead(self, paths: dict[str, str]) -> dict[str, DataFrame]:
        return {label: self.spark.read.schema(STAGED_COLUMNS[label]).parquet(path) for label, path in paths.items()}

    def new_run_id(self, seq: int) -> str:
        return f"{seq:08d}-{uuid.uuid4().hex[:8]}"

    def replace_rows(self, name: str, parts: list[str], ids: DataFrame, fresh: DataFrame, path: str) -> list[str]:
        """The parts of a fact without the rows of ``ids`` and with ``fresh`` rows in their place.

        Parts that hold none of the ids stay as they are; what is left of the others becomes
        one new part under ``path``.
        """
        schema, key = layouts.schema(layouts.WAREHOUSE_TABLES[name]), SURROGATES[name][1]
        hit = {r[0] for r in (self.spark.read.schema(schema).parquet(*parts).select(key, self.part_of_row().alias("_folder"))
                              .join(ids, key, "left_semi").select("_folder").distinct().collect())} if parts else set()
        touched = [p for p in parts if p.split("/runs/")[1] in hit]
        out = [p for p in parts if p not in touched]
        if touched:
            left = self.spark.read.schema(schema).parquet(*touched).join(ids, key, "left_anti")
            out.append(self._write(left.select(*schema.names), f"{path}/left"))
        return [*out, self._write(fresh.select(*schema.names), f"{path}/fresh")]

    def publish(self, *manifests: Manifest) -> None:
        """Make runs visible, all at once: from now on readers take the tables of the last."""
        records = F.array(*[F.lit(m.to_json()) for m in manifests])
        self.spark.range(0, 1, 1, 1).select(F.explode(records).alias("record")).write.mode("errorifexists").text(
            f"{self.root}/_manifests/{self.publication(manifests[-1])}")

    def commit(self, run: LoadRun, run_id: str, previous: Manifest | None, batch_id: int | None = None,
               staged: dict[str, str] | None = None) -> Manifest:
        """Write what the run has not written yet, then publish its manifest.

        ``staged`` holds the paths of staging tables that were written ahead.
        """
        seq = 0 if previous is None else previous.seq + 1
        base = f"{self.root}/runs/{run_id}"
        tables = {} if previous is None else {k: list(v) for k, v in previous.tables.items()}
        staging = {} if previous is None else dict(previous.staging)
        for label, df in run.staged.items():
            path = (staged or {}).get(label) or f"{base}/{STAGING_BY_LABEL[label]}"
            if path not in self._written and label not in (staged or {}):
                self._write(df, path)
            staging[label] = path
        for name in DIMENSIONS:
            df = run.tables.get(name)
            if df is None:
                continue
            if run.rebuilt and name not in run.rebuilt and name in tables:
                continue
            path = f"{base}/{name}"
            if path not in self._written:
                self._write_measured(name, df, path)
            tables[name] = [path]
        for name in FACTS:
            tables.setdefault(name, [])
            if name in run.new_facts:
                path = f"{base}/{name}"
                if path not in self._written:
                    self._write_measured(name, run.new_facts[name], path)
                tables[name] = tables[name] + [path]
        if batch_id is None and previous is not None:
            batch_id = previous.batch_id  # a full load does not undo the record of the deliveries
        manifest = Manifest(seq, run_id, batch_id, tables, staging, dict(run.high_water),
                            withdrawn=[] if previous is None else previous.withdrawn)
        # Only what this run wrote can raise a high-water mark or a fact count. Surrogates are
        # never handed out twice, so the largest key per table is kept.
        mine = {name: self._written[parts[-1]] for name, parts in tables.items() if parts and parts[-1].startswith(f"{base}/")}
        manifest.high_water |= {t: max(int(manifest.high_water.get(t, 0)), int(mine[t]["top"] or 0)) for t in SURROGATES if t in mine}
        before, known = ({}, {}) if previous is None else (previous.counts, dict(previous.months))
        manifest.counts = {name: int(before.get(name, 0)) + mine.get(name, {}).get("rows", 0) for name in FACTS}
        manifest.counts["current_equipment"] = mine.get("dim_equipment", before).get(
            "current" if "dim_equipment" in mine else "current_equipment", 0)
        known |= {tables[name][-1]: sorted(mine[name]["months"]) for name in FACTS if name in mine}
        manifest.months = {p: known[p] for name in FACTS for p in tables[name] if p in known}
        self.publish(manifest)
        return manifest
