"""Refresh jobs: bronze -> silver -> gold under one batch id, and the jobs built on it.

``medallion_refresh`` archives and judges every landing, scores the clean
rows of accepted landings, writes them to silver, grows both dimensions,
rebuilds the fact with lineage and publishes all tables in one atomic
commit, storing the run counters and processed landings with the load
record. ``refresh_each_landing`` gives the result of refreshing landing by
landing in arrival order, computed set-wise in one run (see its docstring).
``incremental_refresh`` refreshes only landings no committed load has
processed yet.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.expressions import match_key, trim_spaces, uuid_from
from riskmart.operators import bronze, star
from riskmart.operators.model import score_rows
from riskmart.operators.numbering import next_id, number_rows
from riskmart.plans import lake
from riskmart.plans.training import UNKNOWN_VERSION, ModelRegistry, train_risk_model
from riskmart.plans.warehouse import LoadRecord, Warehouse
from riskmart.schemas import CATEGORY_FIELDS, DEMOGRAPHIC_FIELDS, FACT_COLUMNS, INTERVENTION_FIELDS
from riskmart.session import ROWS_AT_ONCE, broadcast_if_small, tasks_for, written


class NoAcceptedLanding(RuntimeError):
    """No landing of the run passed validation; nothing is published. ``status`` holds the judged landings."""

    def __init__(self, message: str, status: DataFrame):
        super().__init__(message)
        self.status = status


@dataclass
class RunContext:
    """One run's identity: batch id, UTC run time, and the model with its version."""
    batch_id: str
    run_time: dt.datetime
    model: PipelineModel | None
    model_version: str

    @staticmethod
    def create(model: PipelineModel | None, model_version: str, batch_id: str | None = None,
               run_time: dt.datetime | None = None) -> "RunContext":
        run_time = run_time or dt.datetime.now(dt.timezone.utc)
        if run_time.tzinfo is None:
            run_time = run_time.replace(tzinfo=dt.timezone.utc)
        return RunContext((batch_id or str(uuid.uuid4())).lower(), run_time, model, model_version)

    @property
    def load_time(self) -> dt.datetime:
        """Run time as a zone-less UTC timestamp, as the warehouse stores it."""
        return self.run_time.astimezone(dt.timezone.utc).replace(tzinfo=None)

    @property
    def run_date(self) -> dt.date:
        return self.run_time.astimezone(dt.timezone.utc).date()


@dataclass
class Lake:
    """Folder layout of one lake: archive, quarantine, silver and the warehouse."""
    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/bronze_archive"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/warehouse"

    def warehouse(self, spark: SparkSession, base_dir: str) -> Warehouse:
        return Warehouse(spark, self.gold, base_dir)


def run_metrics(status: DataFrame, scored: DataFrame) -> DataFrame:
    """Per landing: lines ingested, dropped for null scores, loaded, predicted at risk."""
    predicted = scored.groupBy("landing_id").agg(F.count_if(F.col("predicted_risk") == 1).alias("predicted_at_risk"))
    loaded = F.when(F.col("accepted"), F.col("kept_lines")).otherwise(F.lit(0)).cast("long")
    out = (status.select("landing_id", "lines", "null_score_lines", "kept_lines", "accepted")
           .join(predicted, "landing_id", "left")
           .select("landing_id",
                   F.col("lines").cast("long").alias("rows_ingested"),
                   F.col("null_score_lines").cast("long").alias("rows_dropped"),
                   loaded.alias("rows_loaded"),
                   F.when(F.col("accepted"), F.coalesce("predicted_at_risk", F.lit(0))).otherwise(F.lit(0))
                   .cast("long").alias("predicted_at_risk")))
    return out.withColumn("predicted_pct", F.coalesce(
        F.try_divide(F.lit(100.0) * F.col("predicted_at_risk"), F.col("rows_loaded").cast("double")), F.lit(0.0)))


def processed_landings(wh: Warehouse) -> DataFrame | None:
    """Landings some committed load has already processed (the refresh ledger)."""
    paths = [r.extras["processed"] for r in wh.records() if "processed" in r.extras]
    if not paths:
        return None
    return wh.spark.read.parquet(*paths).select("landing_id").distinct()


def stage_batch(spark: SparkSession, lk: Lake, landed_files: DataFrame, score_records: DataFrame,
                ctx: RunContext) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Archive, parse, judge, quarantine, score and write silver. Returns (status, silver batch, lines)."""
    lake.archive_bronze(spark, lk.archive, landed_files, score_records, ctx.run_date, ctx.batch_id)
    lines = written(bronze.parsed_lines(score_records), "lines")
    status = broadcast_if_small(written(bronze.landing_status(landed_files, lines), "landings"))
    lake.quarantine(status, lk.quarantine, ctx.batch_id)
    clean = bronze.clean_rows(lines, status)
    if clean.isEmpty():
        record_run_metrics(lk, ctx.batch_id, run_metrics(status, clean.withColumn("predicted_risk", F.lit(0))))
        raise NoAcceptedLanding(f"batch {ctx.batch_id}: no landing was accepted", status)
    scored = score_rows(ctx.model, clean).drop("probability")
    silver = lake.write_silver(scored.drop("landed_at"), lk.silver, ctx.run_time, ctx.batch_id)
    landed = status.select("landing_id", "landed_at")
    return status, silver.join(landed, "landing_id"), lines


def run_log(lk: Lake, batch_id: str) -> str:
    return f"{lk.root}/runs/batch_id={batch_id}"


def record_run_metrics(lk: Lake, batch_id: str, metrics: DataFrame) -> str:
    """Keep a run's counters in the run log, published or not (write-once per batch)."""
    path = f"{run_log(lk, batch_id)}/run_metrics"
    lake.write_once(metrics, path)
    return path


def load_star_schema(tables: dict[str, DataFrame], staged: DataFrame, batch_id: str, load_time: dt.datetime,
                     model_version: str, first_student: int = 1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Grow both dimensions and build the new fact from scored staged rows (nothing written).

    Both upserts read the distinct category texts of the batch, counted in
    one pass over the staged rows; a member's spelling is the same whether
    chosen among rows or among their distinct texts.
    """
    texts = written(staged.groupBy(*CATEGORY_FIELDS).agg(F.count(F.lit(1)).alias("rows")), "texts")
    demo = star.upsert_dimension(tables["dim_demographics"], texts, "demographic_id", DEMOGRAPHIC_FIELDS)
    intv = star.upsert_dimension(tables["dim_interventions"], texts, "intervention_id", INTERVENTION_FIELDS)
    return demo, intv, star.build_fact(staged, demo, intv, batch_id, load_time, model_version, first_student)


def medallion_refresh(spark: SparkSession, lk: Lake, base_dir: str, landed_files: DataFrame,
                      score_records: DataFrame, ctx: RunContext, skip_processed: bool = False) -> LoadRecord:
    """One full refresh under ctx.batch_id; returns the committed load record.

    A rerun with a batch id that is already published returns that load
    unchanged. With ``skip_processed``, landings recorded by earlier loads
    are left out (incremental refresh).
    """
    wh = lk.warehouse(spark, base_dir)
    for rec in wh.records():
        if rec.batch_id == ctx.batch_id or ("landing_log" in rec.extras and rec.info["run_batch"] == ctx.batch_id):
            return rec
    tables = wh.tables()
    if skip_processed:
        done = processed_landings(wh)
        if done is not None:
            landed_files = landed_files.join(done, "landing_id", "left_anti")
            score_records = score_records.join(done, "landing_id", "left_anti")
    try:
        status, staged, _ = stage_batch(spark, lk, landed_files, score_records, ctx)
    except NoAcceptedLanding as rejected:
        if skip_processed:  # so that later runs don't judge these landings again
            wh.publish(tables, {}, None, extras={"processed": _processed(rejected.status, ctx)}, info={"run_batch": ctx.batch_id})
        raise
    staged = lake.register_staging(staged)
    staged_rows = staged.count()
    demo, intv, fact = load_star_schema(tables, staged, ctx.batch_id, ctx.load_time, ctx.model_version)
    metrics_path = record_run_metrics(lk, ctx.batch_id, run_metrics(status, staged))
    return wh.publish(
        tables, {"dim_demographics": demo, "dim_interventions": intv, "fact_student_scores": fact},
        ctx.batch_id, expected_fact_rows=staged_rows, clean_tables=("fact_student_scores",),
        extras={"run_metrics": spark.read.parquet(metrics_path), "processed": _processed(status, ctx)},
        info={"run_time": ctx.run_time.isoformat(), "model_version": ctx.model_version, "staged_rows": staged_rows})


def first_load(spark: SparkSession, lk: Lake, csv_files: DataFrame, registry: ModelRegistry, batch_id: str | None = None,
               run_time: dt.datetime | None = None, **forest_overrides) -> LoadRecord:
    """Start from delivered CSV files alone: an empty warehouse, landed files, a first model, and the first refresh.

    The tables exist, without rows, before anything is loaded, and stay so if no file is accepted.
    """
    base = f"{lk.root}/landed"
    wh = lk.warehouse(spark, base)
    if wh.current() is None:
        wh.create_empty()
    landed, lines = lake.land_csv_files(csv_files, base)
    ctx = RunContext.create(None, UNKNOWN_VERSION, batch_id, run_time)
    lake.archive_files(csv_files, lk.archive, ctx.run_date, ctx.batch_id)
    status = written(bronze.stored_status(landed, lines), "landings")
    if status.where("accepted").isEmpty():
        lake.quarantine(status, lk.quarantine, ctx.batch_id)
        raise NoAcceptedLanding(f"batch {ctx.batch_id}: no landing was accepted", status)
    trained, _ = train_risk_model(bronze.training_set(landed, lines), registry, **forest_overrides)
    return medallion_refresh(spark, lk, base, landed, lines, RunContext.create(trained.model, trained.version, ctx.batch_id, ctx.run_time))


@dataclass
class StoredBatch:
    """The silver rows of one published batch, with what its load recorded about them."""
    batch_id: str
    model_version: str
    size: int
    rows: DataFrame


def stored_batch(spark: SparkSession, lk: Lake, wh: Warehouse, batch_id: str) -> StoredBatch:
    """A batch of a refresh, or of one landing of a landing-by-landing refresh, also if later landings replaced its fact.

    An unknown batch is an error.
    """
    batch_id = batch_id.lower()
    record = next((r for r in wh.records() if r.batch_id == batch_id and "staged_rows" in r.info), None)
    landing = None
    if record is None:
        ledger = _ledger(wh)
        landing = None if ledger is None else ledger.where((F.col("batch_id") == batch_id) & (F.col("status") == "published")).first()
        if landing is None:
            raise ValueError(f"no refresh was published as batch {batch_id}")
        record = next(r for r in wh.records() if r.info.get("run_batch") == landing["run_batch"])
    run = record.batch_id if landing is None else landing["run_batch"]
    day = dt.datetime.fromisoformat(record.info["run_time"]).astimezone(dt.timezone.utc).date()
    landed = spark.read.parquet(f"{lake.archive_folder(lk.archive, day, run)}/landings").select("landing_id", "landed_at")
    silver = lake.read_silver_batch(spark, lk.silver, day, run)
    if landing is not None:
        silver = silver.where(F.col("landing_id") == landing["landing_id"])
    return StoredBatch(batch_id, record.info["model_version"], record.info["staged_rows"] if landing is None else landing["fact_rows"],
                       silver.join(landed, "landing_id"))


def replay_batch(spark: SparkSession, lk: Lake, base_dir: str, batch_id: str, replay_time: dt.datetime) -> LoadRecord:
    """Publish an earlier refresh's fact again, from its stored silver batch.

    Keys, flags and lineage are those of that refresh; only ``load_date`` is new. Dimensions keep all members. An unknown
    batch is an error and changes nothing.
    """
    wh = lk.warehouse(spark, base_dir)
    tables = wh.tables()
    batch = stored_batch(spark, lk, wh, batch_id)
    fact = star.build_fact(batch.rows, tables["dim_demographics"], tables["dim_interventions"], batch.batch_id, replay_time, batch.model_version)
    return wh.publish(tables, {"fact_student_scores": fact}, None, expected_fact_rows=batch.size,
                      clean_tables=("fact_student_scores",), info={"job": "replay_batch", "replayed": batch.batch_id})


def rescore_batch(spark: SparkSession, lk: Lake, base_dir: str, batch_id: str, model: PipelineModel, model_version: str) -> DataFrame:
    """Score the published students of a refresh again with another model and publish the new flags in one load.

    Returns each student's line with the flags and versions of both models; the load keeps these rows as ``rescored``.
    Nothing else in the fact changes.
    """
    wh = lk.warehouse(spark, base_dir)
    tables = wh.tables()
    rows = star.surrogate_row_ids(stored_batch(spark, lk, wh, batch_id).rows)
    fact = tables["fact_student_scores"]
    before = fact.select("student_id", F.col("predicted_risk").alias("previous_risk"), F.col("model_version").alias("previous_model_version"))
    scored = score_rows(model, rows.select("landing_id", "line_no", "student_id", *CATEGORY_FIELDS)).join(before, "student_id")
    changes = written(scored.select("landing_id", "line_no", "student_id", "previous_risk", "predicted_risk", "previous_model_version",
                            F.lit(model_version).alias("model_version")), "changes")
    renewed = fact.drop("predicted_risk", "model_version").join(changes.select("student_id", "predicted_risk", "model_version"), "student_id")
    record = wh.publish(tables, {"fact_student_scores": renewed.select(*FACT_COLUMNS)}, None, expected_fact_rows=fact.count(),
                        extras={"rescored": changes}, info={"job": "rescore_batch", "model_version": model_version})
    return spark.read.parquet(record.extras["rescored"])


def _processed(status: DataFrame, ctx: RunContext) -> DataFrame:
    return status.select("landing_id", "accepted", F.lit(ctx.batch_id).alias("batch_id"))


def landing_batch_id(run_batch: str) -> F.Column:
    """Per-landing batch id of a landing-by-landing run, derived from the run's id."""
    return uuid_from(F.lit(run_batch), F.col("landing_id"))


def _members_in_sequence(scored: DataFrame, dim: DataFrame, id_col: str, fields) -> DataFrame:
    """New members with the landing sequence that first holds them and their ids.

    A member is stored as spelled in the first landing (in sequence) that
    holds it: the smallest trimmed spelling among that landing's rows. Ids
    continue the dimension in (first sequence, spelling) order, which is
    what one upsert per landing in arrival order assigns.
    """
    keys = [f"_key_{c}" for c in fields]
    texts = scored.groupBy(*fields, "seq").agg(F.count(F.lit(1)).alias("_rows"))
    keyed = texts.withColumns({f"_key_{c}": match_key(c) for c in fields})
    per_landing = keyed.groupBy(*keys, "seq").agg(
        F.min(F.struct(*[trim_spaces(c).alias(c) for c in fields])).alias("_spelling"))
    first = per_landing.groupBy(*keys).agg(F.min(F.struct("seq", "_spelling")).alias("_first"))
    held = dim.withColumns({f"_key_{c}": match_key(c) for c in fields}).select(*keys).distinct()
    fresh = (first.join(held, keys, "left_anti")
             .select(F.col("_first.seq").alias("first_seq"),
                     *[F.col(f"_first._spelling.{c}").alias(c) for c in fields]))
    return number_rows(fresh, ["first_seq", *fields], id_col, start=next_id(dim, id_col))


def refresh_each_landing(spark: SparkSession, lk: Lake, base_dir: str, landed_files: DataFrame,
                         score_records: DataFrame, ctx: RunContext) -> DataFrame:
    """The outcome of refreshing landing by landing in (landed_at, landing_id) order.

    Processing landings one at a time, each as a full refresh, is a chain of
    dependent loads; at scale that is millions of sequential jobs. The same
    end state follows set-wise, because a landing's acceptance does not
    depend on other landings and dimension growth is determined by the
    first landing in sequence that holds each member: one run computes the
    sequence, the members each landing adds (with the ids the sequential
    upserts give them), the per-landing counts, and the fact of the last
    accepted landing, and publishes them in one atomic commit together with
    a ledger row per landing. Landings already in the ledger are skipped,
    so a rerun after a stop resumes where the committed state ends.
    Silver holds all landings of a run in one batch folder, in ranges of landings: one folder for each
    landing would be millions of small files. ``stored_batch`` reads a single landing's batch from it.
    Returns one row per landing of the ledger.
    """
    wh = lk.warehouse(spark, base_dir)
    tables = wh.tables()
    done = processed_landings(wh)
    if done is not None:
        landed_files = landed_files.join(done, "landing_id", "left_anti")
        score_records = score_records.join(done, "landing_id", "left_anti")
    prior_ledger = _ledger(wh)
    if prior_ledger is not None and landed_files.isEmpty():
        return prior_ledger.select("landing_id", "seq", "status", "fact_rows", "new_demographics", "new_interventions")
    base_seq = 0 if prior_ledger is None else int(prior_ledger.agg(F.max("seq")).first()[0] or 0)
    run_batch = ctx.batch_id
    if any(r.info.get("run_batch") == run_batch for r in wh.records()):
        # Later landings under an id that was published before get folders of their own, so that earlier ones stay.
        run_batch = str(uuid.uuid5(uuid.NAMESPACE_OID, f"{ctx.batch_id}/{base_seq}"))
    lake.archive_bronze(spark, lk.archive, landed_files, score_records, ctx.run_date, run_batch)
    lines = written(bronze.parsed_lines(score_records), "lines")
    status = number_rows(bronze.landing_status(landed_files, lines), ["landed_at", "landing_id"], "seq", start=base_seq + 1)
    status = broadcast_if_small(status.withColumn("batch_id", landing_batch_id(ctx.batch_id)))
    lake.quarantine(status, lk.quarantine, run_batch)
    # A landing with a third of all rows is still split by line.
    ranged = (score_rows(ctx.model, bronze.clean_rows(lines, status)).repartitionByRange(tasks_for(lines, ROWS_AT_ONCE), "landing_id", "line_no")
              .sortWithinPartitions("landing_id", "line_no"))
    silver = lake.write_silver(ranged, lk.silver, ctx.run_time, run_batch).drop("dt", "batch_id")
    scored = silver.join(status.select("landing_id", "landed_at", "seq"), "landing_id")
    record_run_metrics(lk, run_batch, run_metrics(status, scored))
    new_demo = _members_in_sequence(scored, tables["dim_demographics"], "demographic_id", DEMOGRAPHIC_FIELDS)
    new_intv = _members_in_sequence(scored, tables["dim_interventions"], "intervention_id", INTERVENTION_FIELDS)
    demo = tables["dim_demographics"].unionByName(new_demo.select(*tables["dim_demographics"].columns))
    intv = tables["dim_interventions"].unionByName(new_intv.select(*tables["dim_interventions"].columns))
    counts = scored.groupBy("landing_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    ledger = (status.select("landing_id", "seq", "accepted", "batch_id")
              .join(counts, "landing_id", "left")
              .join(new_demo.groupBy(F.col("first_seq").alias("seq")).agg(F.count(F.lit(1)).alias("new_demographics")),
                    "seq", "left")
              .join(new_intv.groupBy(F.col("first_seq").alias("seq")).agg(F.count(F.lit(1)).alias("new_interventions")),
                    "seq", "left")
              .select("landing_id", "seq",
                      F.when(F.col("accepted"), F.lit("published")).otherwise(F.lit("rejected")).alias("status"),
                      F.when(F.col("accepted"), F.coalesce("fact_rows", F.lit(0))).otherwise(F.lit(0))
                      .cast("long").alias("fact_rows"),
                      F.coalesce("new_demographics", F.lit(0)).cast("long").alias("new_demographics"),
                      F.coalesce("new_interventions", F.lit(0)).cast("long").alias("new_interventions"),
                      "batch_id", F.lit(run_batch).alias("run_batch"))
              .checkpoint(eager=True))
    last = ledger.where(F.col("status") == "published").agg(F.max("seq")).first()[0]
    processed = ledger.select("landing_id", (F.col("status") == "published").alias("accepted"), "batch_id")
    info = {"run_batch": run_batch, "run_time": ctx.run_time.isoformat(), "model_version": ctx.model_version}
    if last is None:
        # Every landing was rejected: no table changes, but the ledger is recorded so
        # a rerun does not judge these landings again.
        wh.publish(tables, {}, None, extras={"landing_log": ledger, "processed": processed}, info=info)
    else:
        last_rows = scored.where(F.col("seq") == last)
        last_batch = ledger.where(F.col("seq") == last).first()["batch_id"]
        fact = star.build_fact(last_rows, demo, intv, last_batch, ctx.load_time, ctx.model_version)
        wh.publish(tables, {"dim_demographics": demo, "dim_interventions": intv, "fact_student_scores": fact},
                   last_batch, expected_fact_rows=last_rows.count(), clean_tables=("fact_student_scores",),
                   extras={"landing_log": ledger, "processed": processed}, info=info)
    return _ledger(wh).select("landing_id", "seq", "status", "fact_rows", "new_demographics", "new_interventions")


def _ledger(wh: Warehouse) -> DataFrame | None:
    paths = [r.extras["landing_log"] for r in wh.records() if "landing_log" in r.extras]
    if not paths:
        return None
    return wh.spark.read.parquet(*paths)


def current_fact(wh: Warehouse) -> DataFrame:
    return wh.tables()["fact_student_scores"].select(*FACT_COLUMNS)
