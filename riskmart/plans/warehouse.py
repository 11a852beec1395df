"""Write-audit-publish for the warehouse on plain Parquet.

Each load writes full versions of the tables it changes under
``<root>/gold/<table>/<load_id>``, reads them back, audits them, and only
then commits a load record ``<root>/_loads/<seq>/record.json``: a file written
under a temporary name and renamed into place, so the commit is a single
atomic rename. Every publish names the snapshot of tables that it was built on, and
fails if another load was committed since, so no writer overwrites another's work. Readers resolve the highest committed sequence once and read
the table versions it names; until a load commits, readers stay on the
previous load, and a failed or stopped load leaves nothing visible.
Tables a load does not change keep the version named by the previous
record; tables never loaded are the given base tables.

Catalog views can follow the warehouse (``follow``): each publish points them at the new load.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators import quality
from riskmart.schemas import WAREHOUSE_SCHEMAS
from riskmart.sources import fs
from riskmart.sources.tables import WAREHOUSE_TABLES, table_path


class AuditFailed(RuntimeError):
    """A load broke a warehouse rule; nothing was published."""


@dataclass
class LoadRecord:
    seq: int
    load_id: str
    batch_id: str | None
    tables: dict[str, list[str]]
    extras: dict[str, str] = field(default_factory=dict)
    info: dict = field(default_factory=dict)


class LoadConflict(RuntimeError):
    """Another writer published a load since this job read the warehouse."""


class Snapshot(dict):
    """The tables of one committed load by name, with that load's number and the paths of the tables."""

    def __init__(self, seq: int, paths: dict[str, list[str]], tables: dict[str, DataFrame]):
        super().__init__(tables)
        self.seq = seq
        self.paths = paths


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base_dir: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir
        self.loads_dir = f"{self.root}/_loads"
        self.views_dir = f"{self.root}/_views"

    # ---- reading -------------------------------------------------------
    def records(self) -> list[LoadRecord]:
        out = []
        for name in fs.list_children(self.spark, self.loads_dir):
            if name.startswith("_") or name.startswith("."):
                continue
            path = f"{self.loads_dir}/{name}/record.json"
            text = fs.read_text(self.spark, path) if fs.exists(self.spark, path) else ""
            if not text:  # a writer stopped before it committed
                continue
            d = json.loads(text)
            out.append(LoadRecord(d["seq"], d["load_id"], d.get("batch_id"), d["tables"],
                                  d.get("extras", {}), d.get("info", {})))
        return sorted(out, key=lambda r: r.seq)

    def current(self) -> LoadRecord | None:
        recs = self.records()
        return recs[-1] if recs else None

    def table_paths(self, record: LoadRecord | None = None) -> dict[str, list[str]]:
        """Per table, the Parquet paths that together form its version in a load, by default the current one."""
        cur = record or self.current()
        return {name: list((cur.tables.get(name) if cur else None) or [table_path(self.base_dir, name)])
                for name in WAREHOUSE_TABLES}

    def table(self, name: str, paths: dict[str, list[str]] | None = None) -> DataFrame:
        """A table's current version; empty if it was never loaded, with nulls in columns that it lacks."""
        parts = (paths or self.table_paths())[name]
        schema = WAREHOUSE_SCHEMAS[name]
        if parts == [table_path(self.base_dir, name)] and not fs.exists(self.spark, parts[0]):
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.parquet(*parts)
        return stored.select(*[(F.col(f.name) if f.name in stored.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                               for f in schema.fields])

    def tables(self) -> Snapshot:
        """A consistent snapshot: all tables of one committed load."""
        last = self.current()
        paths = self.table_paths(last)
        return Snapshot(last.seq if last else 0, paths, {name: self.table(name, paths) for name in WAREHOUSE_TABLES})

    def create_empty(self) -> LoadRecord:
        """Publish all tables without rows, as the first load of a new warehouse."""
        return self.publish(self.tables(), {name: self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
                                            for name in WAREHOUSE_TABLES}, None, info={"job": "create_empty"})

    # ---- views -----------------------------------------------------------
    def follow(self, view: str, statement: str) -> None:
        """Define a catalog view over the current load, and again over each load published from now on.

        ``statement`` is a query with table names in braces. It is kept with the warehouse, so publishes of other jobs
        move the view as well. A job that stops between its commit and that step leaves the view on the previous load until
        the next publish or ``point_views``.
        """
        path = f"{self.views_dir}/{view}.sql"
        if not fs.create_text(self.spark, path, statement) and fs.read_text(self.spark, path) != statement:
            raise ValueError(f"view {view} is defined otherwise in this warehouse")
        self.point_views()

    def point_views(self) -> None:
        """Point every followed view at the current load."""
        paths = self.table_paths()
        sources = {name: self._source(name, paths[name]) for name in WAREHOUSE_TABLES}
        for name in fs.list_children(self.spark, self.views_dir):
            if name.endswith(".sql") and not name.startswith((".", "_")):
                statement = fs.read_text(self.spark, f"{self.views_dir}/{name}").format(**sources)
                self.spark.sql(f"CREATE OR REPLACE VIEW {name.removesuffix('.sql')} AS {statement}")

    def _source(self, name: str, paths: list[str]) -> str:
        """A table's files as the source of a query."""
        if paths == [table_path(self.base_dir, name)] and not fs.exists(self.spark, paths[0]):
            columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in WAREHOUSE_SCHEMAS[name].fields)
            return f"(SELECT {columns} WHERE false)"
        return "(" + " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in paths) + ")"

    # ---- publishing ----------------------------------------------------
    def publish(self, based_on: Snapshot, changes: dict[str, DataFrame], batch_id: str | None, *,
                appends: dict[str, DataFrame] | None = None,
                expected_fact_rows: int | None = None, extras: dict[str, DataFrame] | None = None,
                info: dict | None = None, clean_tables: tuple[str, ...] = ()) -> LoadRecord:
        """Write, audit, then atomically commit a new load; raise AuditFailed to publish nothing.

        ``based_on`` is the snapshot that the changes were computed from; LoadConflict tells that it is no longer current.
        ``changes`` replace whole tables; ``appends`` add a segment to an
        append-only table (the at-risk log) without rewriting earlier rows.
        Every check on a table in ``clean_tables`` (a freshly built fact)
        must pass outright; on any other table the load may not add
        violations, since rows it did not write are not its to fix.
        """
        appends = appends or {}
        self._require_current(based_on)
        # A number whose record was never finished stays unused.
        taken = [int(name) for name in fs.list_children(self.spark, self.loads_dir) if name.isdigit()]
        seq = max([based_on.seq, *taken]) + 1
        load_id = f"{seq:010d}-{uuid.uuid4().hex[:8]}"
        current_paths = based_on.paths
        written: dict[str, list[str]] = {}
        for name, df in list(changes.items()) + list(appends.items()):
            path = f"{self.root}/gold/{name}/{load_id}"
            df.select(*[f.name for f in WAREHOUSE_SCHEMAS[name].fields]).write.mode("errorifexists").parquet(path)
            written[name] = current_paths[name] + [path] if name in appends else [path]
        extra_paths: dict[str, str] = {}
        for name, df in (extras or {}).items():
            path = f"{self.root}/loads_data/{name}/{load_id}"
            df.write.mode("errorifexists").parquet(path)
            extra_paths[name] = path
        after_paths = {**current_paths, **written}
        after = {name: self.table(name, after_paths) for name in WAREHOUSE_TABLES}
        self._audit(based_on, after, set(changes) | set(appends), set(clean_tables), expected_fact_rows)
        record = {"seq": seq, "load_id": load_id, "batch_id": batch_id,
                  "published_at": dt.datetime.now(dt.timezone.utc).isoformat(),
                  "tables": after_paths,
                  "extras": extra_paths, "info": info or {}}
        self._require_current(based_on)
        # Only one writer can create the record of a load.
        if not fs.create_text(self.spark, f"{self.loads_dir}/{seq:010d}/record.json", json.dumps(record)):
            raise LoadConflict(f"load {seq} was committed by another writer")
        self.point_views()
        return LoadRecord(seq, load_id, batch_id, record["tables"], extra_paths, info or {})

    def _require_current(self, based_on: Snapshot) -> None:
        last = self.current()
        if last and last.seq != based_on.seq:
            raise LoadConflict(f"load {last.seq} was committed after this job read load {based_on.seq}")

    def _audit(self, before: dict[str, DataFrame], after: dict[str, DataFrame], changed: set[str],
               clean: set[str], expected_fact_rows: int | None) -> None:
        new = quality.warehouse_audit(after, only=changed).select(
            "check_name", "table_name", "target", F.col("violations").alias("after"))
        old = quality.warehouse_audit(before, only=changed - clean).select(
            "check_name", "table_name", "target", F.col("violations").alias("before"))
        rows = new.join(old, ["check_name", "table_name", "target"], "left").collect()
        failures = []
        for r in rows:
            table, after_n, before_n = r["table_name"], r["after"], r["before"] or 0
            if table in clean and after_n > 0:
                failures.append(f"{r['check_name']} {table}.{r['target']}: {after_n}")
            elif table in changed and table not in clean and after_n > before_n:
                failures.append(f"{r['check_name']} {table}.{r['target']}: +{after_n - before_n}")
        if expected_fact_rows is not None and "fact_student_scores" in changed:
            got = after["fact_student_scores"].count()
            if got != expected_fact_rows:
                failures.append(f"fact rows {got} != staged rows {expected_fact_rows}")
        if failures:
            raise AuditFailed("; ".join(failures))
