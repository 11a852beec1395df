"""Named queries over a data folder: each takes (spark, root) and returns a DataFrame.

``root`` holds the landed-file tables (landed_files, score_records) and the
warehouse as it stands (dim_demographics, dim_interventions,
fact_student_scores, at_risk_report), one Parquet dataset per table.
Queries that write (archives, silver, warehouse loads) work in a fresh lake
folder under the session's work root, so the given tables are never
modified and repeated calls do not interfere. Run parameters (batch ids,
run times) are fixed here so results repeat; the library functions take
them as arguments.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.expressions import at_risk_flag
from riskmart.operators import bronze, evaluate, quality, reports, star, versions
from riskmart.operators.arrival import out_of_order_landings as overtaken_landings
from riskmart.operators import model as M
from riskmart.plans import corrections, lake, maintenance, refresh, training
from riskmart.plans.refresh import Lake, RunContext
from riskmart.plans.warehouse import Warehouse
from riskmart.schemas import DEMOGRAPHIC_FIELDS, FACT_COLUMNS, INTERVENTION_FIELDS
from riskmart.session import broadcast_if_small, fresh_dir, work_root, written
from riskmart.sources import tables as tb

# Run parameters of the named queries.
RUN_BATCH_ID = "5f0c9a2e-8b1d-4c3a-9e7f-1a2b3c4d5e6f"
SECOND_BATCH_ID = "7a1d3e5f-2c4b-4d6e-8f9a-0b1c2d3e4f5a"
RUN_TIME = dt.datetime(2026, 6, 23, 5, 0, 0, tzinfo=dt.timezone.utc)
LOOKUP_BATCH_ID = "a9e3c5d1-2f7b-4a60-b8c4-5e1d0f3a7b92"
INCREMENTAL_CUT = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

_MODELS: dict[str, training.TrainedModel] = {}


# ---- inputs ---------------------------------------------------------------

def _bronze(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tb.landed_files(spark, root), tb.score_records(spark, root)


def _warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: tb.read_table(spark, root, name) for name in tb.WAREHOUSE_TABLES}


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return bronze.clean_bronze(*_bronze(spark, root))


def _training(spark: SparkSession, root: str) -> DataFrame:
    return bronze.training_set(*_bronze(spark, root))


def _stored_training(spark: SparkSession, root: str) -> DataFrame:
    return written(_training(spark, root), "training")


def _model_root(spark: SparkSession, root: str) -> str:
    key = hashlib.sha256(os.path.abspath(root).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/riskmart/models/{key}"


def current_model(spark: SparkSession, root: str) -> training.TrainedModel:
    """The risk model trained on this folder's landings, trained once and then reused.

    The registry folder is shared by all queries over the same data: a
    model registered there by an earlier run is loaded instead of refit.
    """
    key = os.path.abspath(root)
    if key in _MODELS:
        return _MODELS[key]
    registry = training.ModelRegistry(spark, _model_root(spark, root))
    latest = registry.latest()
    if latest is not None:
        model = registry.load(latest["model_version"])
        trained = training.TrainedModel(model, latest["model_version"], latest["model_path"], latest)
    else:
        trained, _ = training.train_risk_model(_training(spark, root), registry)
    _MODELS[key] = trained
    return trained


def _context(spark: SparkSession, root: str, batch_id: str = RUN_BATCH_ID) -> RunContext:
    trained = current_model(spark, root)
    return RunContext.create(trained.model, trained.version, batch_id, RUN_TIME)


# ---- bronze ---------------------------------------------------------------

def parse_bronze_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed line under the fixed eight-field schema: null tokens as nulls, scores as doubles, a
    flag for non-numeric score text.
    """
    return bronze.parse_bronze_lines(tb.score_records(spark, root))


def validate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: header width, extra-field, non-numeric, null-category and over-long lines, kept lines,
    and the accept decision. Rejected landings go to the quarantine with their reasons.
    """
    lk = Lake(fresh_dir(spark, "validate_landings"))
    status = written(bronze.stored_status(*_bronze(spark, root)), "landings")
    lake.quarantine(status, lk.quarantine, RUN_BATCH_ID)
    return bronze.decisions(status)


def clean_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Lines a refresh keeps: accepted landings, all three scores present, text untouched, with source file and
    landing time.
    """
    return bronze.clean_bronze(*_bronze(spark, root))


def column_count_guard(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose header or lines are not exactly eight fields wide."""
    return bronze.column_count_guard(*_bronze(spark, root))


def risk_label(spark: SparkSession, root: str) -> DataFrame:
    """At-risk label (math or reading below 50; nulls compare as false) for every distinct line."""
    return bronze.risk_label(tb.score_records(spark, root))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Lines of parseable landings with the five category fields and the label; null scores kept."""
    return bronze.training_set(*_bronze(spark, root))


def bronze_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing: stored rows, lines, repeats, null-score lines, fractional and out-of-range scores, untrimmed
    text, accept decision.
    """
    return bronze.bronze_quality_report(*_bronze(spark, root))


def check_score_range(spark: SparkSession, root: str) -> DataFrame:
    """Per score column, landed lines whose score is missing, non-numeric or outside 0-100."""
    return bronze.check_score_range(tb.score_records(spark, root))


def out_of_order_landings(spark: SparkSession, root: str) -> DataFrame:
    """Landings overtaken by a later-exported landing that arrived first, with the count and the delay in
    seconds.
    """
    return overtaken_landings(tb.landed_files(spark, root))


def dedupe_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the compacted landing table to a new folder and return it read back."""
    out = f"{fresh_dir(spark, 'dedupe_landed_lines')}/score_records"
    bronze.dedupe_landed_lines(tb.score_records(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def archive_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Write-once raw copy of every landing under the run date and batch; archive name, header and distinct lines
    per landing.
    """
    lf, sr = _bronze(spark, root)
    lk = Lake(fresh_dir(spark, "archive_bronze"))
    return lake.archive_bronze(spark, lk.archive, lf, sr, RUN_TIME.date(), RUN_BATCH_ID)


# ---- model ----------------------------------------------------------------

def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Training rows per label and the at-risk rate."""
    return M.class_balance(_training(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Every training row labelled train or test: exact 20% per label, seeded and partition-independent."""
    return M.stratified_split(_stored_training(spark, root)).select("landing_id", "line_no", "is_at_risk", "split")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced weight of each label over the train rows."""
    split = M.stratified_split(_stored_training(spark, root))
    return M.class_weights(split.where(F.col("split") == "train"))


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Indicator positions of the five fields (levels in code-point order, null last) for every training row.
    """
    rows = _stored_training(spark, root)
    return M.one_hot_encode(rows, M.one_hot_levels(rows))


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the forest on the train part of this folder's landings; its feature importances by encoded field level.

    Every call fits anew. The model is kept apart from the registered ones, which the scoring queries use.
    """
    split = M.stratified_split(_stored_training(spark, root))
    model = M.fit_forest(M.weighted_train_rows(split).checkpoint(eager=True))
    version, path = training.ModelRegistry(spark, fresh_dir(spark, "train_forest")).save(model)
    return training.forest_summary(spark, training.TrainedModel(model, version, path, {}))


def train_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit, evaluate, save and register a model for this folder; later queries use it."""
    registry = training.ModelRegistry(spark, _model_root(spark, root))
    trained, _ = training.train_risk_model(_training(spark, root), registry)
    _MODELS[os.path.abspath(root)] = trained
    return training.registry_frame(spark, trained.registry_row)


def predict_risk(spark: SparkSession, root: str) -> DataFrame:
    """The model's 0/1 at-risk prediction for every clean row."""
    scored = M.score_rows(current_model(spark, root).model, _clean(spark, root))
    return scored.select("landing_id", "line_no", "predicted_risk")


def predict_probability(spark: SparkSession, root: str) -> DataFrame:
    """The model's at-risk probability (and the matching 0/1 prediction) for every clean row."""
    scored = M.score_rows(current_model(spark, root).model, _clean(spark, root))
    return scored.select("landing_id", "line_no", "probability", "predicted_risk")


def holdout_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The current model on the test part of the split it was trained with (the split is repeatable)."""
    trained = current_model(spark, root)
    test = M.stratified_split(_stored_training(spark, root)).where(F.col("split") == "test")
    scored = M.score_rows(trained.model, test)
    return evaluate.confusion_matrix(scored.select(F.col("is_at_risk").alias("actual"),
                                                   F.col("predicted_risk").alias("predicted")))


def model_version_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The version a refresh stamps for the current model: registry, else content hash, else unknown."""
    trained = current_model(spark, root)
    registry = training.ModelRegistry(spark, _model_root(spark, root))
    registered = registry.version_of(trained.path)
    content = training.content_version(spark, trained.path)
    return spark.createDataFrame(
        [(trained.path, registered, content)],
        "model_path string, registered_version string, content_version string").withColumn(
        "model_version", F.coalesce("registered_version", "content_version", F.lit(training.UNKNOWN_VERSION)))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of model probabilities over clean rows on a fixed score grid, within 0.005 of exact."""
    scored = M.score_rows(current_model(spark, root).model, _clean(spark, root))
    labelled = scored.select(at_risk_flag().alias("actual"), "probability")
    return evaluate.approx_roc_auc(labelled, "actual", "probability")


# ---- warehouse checks and reports ------------------------------------------

def performance_by_education(spark: SparkSession, root: str) -> DataFrame:
    """The reporting view: students and exact mean overall score per parental education level."""
    w = _warehouse(spark, root)
    return reports.performance_by_education(w["fact_student_scores"], w["dim_demographics"])


def performance_by_intervention(spark: SparkSession, root: str) -> DataFrame:
    """Students, exact mean overall score and actual at-risk count per lunch type and preparation course."""
    w = _warehouse(spark, root)
    return reports.performance_by_intervention(w["fact_student_scores"], w["dim_interventions"])


def risk_by_demographic_group(spark: SparkSession, root: str) -> DataFrame:
    """Actual versus predicted at-risk counts and rates per gender and race/ethnicity group."""
    w = _warehouse(spark, root)
    return reports.risk_by_demographic_group(w["fact_student_scores"], w["dim_demographics"])


def fact_with_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with the attributes of their demographic member."""
    w = _warehouse(spark, root)
    return reports.fact_with_demographics(w["fact_student_scores"], w["dim_demographics"])


def batch_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of one load, batch id compared ignoring case."""
    return reports.batch_lookup(_warehouse(spark, root)["fact_student_scores"], LOOKUP_BATCH_ID)


def batch_lineage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per load: rows, first and last load time, source files, model versions, predicted at-risk rows."""
    return reports.batch_lineage_summary(_warehouse(spark, root)["fact_student_scores"])


def stale_at_risk_entries(spark: SparkSession, root: str) -> DataFrame:
    """At-risk log rows whose student key is gone from the fact or now holds other scores."""
    w = _warehouse(spark, root)
    return reports.stale_at_risk_entries(w["at_risk_report"], w["fact_student_scores"])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in dimension attributes, batch id and load date."""
    return quality.check_not_null(_warehouse(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated surrogate keys and natural (case- and space-insensitive) keys."""
    return quality.check_unique(_warehouse(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys that point to no dimension row, with the rows holding them."""
    return quality.check_foreign_keys(_warehouse(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its declared length; batch ids not in UUID form."""
    return quality.check_domains(_warehouse(spark, root))


def check_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stored predictions are 0 or 1 at a plausible rate."""
    return quality.check_predictions(_warehouse(spark, root)["fact_student_scores"])


def warehouse_audit(spark: SparkSession, root: str) -> DataFrame:
    """All warehouse checks in one table with pass or fail; the same audit gates every publish."""
    return quality.warehouse_audit(_warehouse(spark, root))


def duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys held by more than one dimension member."""
    w = _warehouse(spark, root)
    return quality.duplicate_members(w["dim_demographics"], w["dim_interventions"])


def member_merge_map(spark: SparkSession, root: str) -> DataFrame:
    """Each near-duplicate member mapped to the surviving (smallest) id."""
    w = _warehouse(spark, root)
    return quality.member_merge_map(w["dim_demographics"], w["dim_interventions"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Stored predictions against actual labels, all four cells."""
    return evaluate.confusion_matrix(evaluate.fact_outcomes(_warehouse(spark, root)["fact_student_scores"]))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages of stored predictions.
    """
    return evaluate.classification_report(evaluate.fact_outcomes(_warehouse(spark, root)["fact_student_scores"]))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of stored predictions against actual labels."""
    outcomes = evaluate.fact_outcomes(_warehouse(spark, root)["fact_student_scores"])
    return evaluate.roc_auc(outcomes, "actual", "predicted")


def model_performance_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells, precision, recall and AUC per stored model version."""
    return evaluate.model_performance_by_version(_warehouse(spark, root)["fact_student_scores"])


# ---- star loading -----------------------------------------------------------

def distinct_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged demographic members in their stored spelling, with row counts."""
    return star.distinct_members(_clean(spark, root))


def new_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Staged demographic members the dimension does not hold yet."""
    return star.new_demographics(_clean(spark, root), tb.read_table(spark, root, "dim_demographics"))


def new_interventions(spark: SparkSession, root: str) -> DataFrame:
    """Staged intervention members the dimension does not hold yet."""
    return star.new_interventions(_clean(spark, root), tb.read_table(spark, root, "dim_interventions"))


def _fresh_warehouse(spark: SparkSession, root: str, purpose: str) -> tuple[Lake, Warehouse]:
    lk = Lake(fresh_dir(spark, purpose))
    return lk, lk.warehouse(spark, root)


def dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The demographic dimension grown by new members, published as a new version."""
    _, wh = _fresh_warehouse(spark, root, "dimension_upsert")
    return maintenance.upsert_members(wh, "dim_demographics", _clean(spark, root), "demographic_id", DEMOGRAPHIC_FIELDS)


def intervention_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The intervention dimension grown by new members, published as a new version."""
    _, wh = _fresh_warehouse(spark, root, "intervention_upsert")
    return maintenance.upsert_members(wh, "dim_interventions", _clean(spark, root), "intervention_id", INTERVENTION_FIELDS)


def resolve_star_keys(spark: SparkSession, root: str) -> DataFrame:
    """Demographic and intervention ids of every staged row after both upserts."""
    clean = _clean(spark, root)
    w = _warehouse(spark, root)
    demo = star.upsert_dimension(w["dim_demographics"], clean, "demographic_id", DEMOGRAPHIC_FIELDS)
    intv = star.upsert_dimension(w["dim_interventions"], clean, "intervention_id", INTERVENTION_FIELDS)
    return star.resolve_keys(clean, demo, intv).select("landing_id", "line_no", "demographic_id", "intervention_id")


def surrogate_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense student ids over staged rows in arrival order."""
    return star.surrogate_row_ids(written(_clean(spark, root).select(*star.STAGED_ORDER), "clean")).select("landing_id", "line_no", "student_id")


def write_silver_batch(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows scored by the current model, written under dt and batch_id, read back for this batch only.
    """
    ctx = _context(spark, root)
    lk = Lake(fresh_dir(spark, "write_silver_batch"))
    scored = M.score_rows(ctx.model, _clean(spark, root)).drop("probability", "landed_at")
    return lake.write_silver(scored, lk.silver, ctx.run_time, ctx.batch_id)


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """One scored batch loaded: both dimensions grown, the fact replaced with lineage, audited and published.
    """
    ctx = _context(spark, root)
    lk, wh = _fresh_warehouse(spark, root, "load_star_schema")
    scored = written(M.score_rows(ctx.model, _clean(spark, root)).drop("probability"), "scored")
    tables = wh.tables()
    demo, intv, fact = refresh.load_star_schema(tables, scored, ctx.batch_id, ctx.load_time, ctx.model_version)
    wh.publish(tables, {"dim_demographics": demo, "dim_interventions": intv, "fact_student_scores": fact},
               ctx.batch_id, expected_fact_rows=scored.count(), clean_tables=("fact_student_scores",))
    return refresh.current_fact(wh)


# ---- jobs ---------------------------------------------------------------------

def medallion_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The fact readers see after a full refresh (the previous one if the run published nothing)."""
    lk, wh = _fresh_warehouse(spark, root, "medallion_refresh")
    lf, sr = _bronze(spark, root)
    try:
        refresh.medallion_refresh(spark, lk, root, lf, sr, _context(spark, root))
    except refresh.NoAcceptedLanding:
        pass
    return refresh.current_fact(wh)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Counters a full refresh keeps in its run log, read back."""
    lk, _ = _fresh_warehouse(spark, root, "run_metrics")
    lf, sr = _bronze(spark, root)
    ctx = _context(spark, root)
    try:
        refresh.medallion_refresh(spark, lk, root, lf, sr, ctx)
    except refresh.NoAcceptedLanding:
        pass
    return spark.read.parquet(f"{refresh.run_log(lk, ctx.batch_id)}/run_metrics").select(
        "landing_id", "rows_ingested", "rows_dropped", "rows_loaded", "predicted_at_risk", "predicted_pct")


def refresh_each_landing(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of refreshing landing by landing in arrival order: status, fact rows and members added per
    landing.
    """
    lk, _ = _fresh_warehouse(spark, root, "refresh_each_landing")
    lf, sr = _bronze(spark, root)
    return refresh.refresh_each_landing(spark, lk, root, lf, sr, _context(spark, root))


def publish_load(spark: SparkSession, root: str) -> DataFrame:
    """The fact readers see after the landing-by-landing refresh: the last published landing's load."""
    lk, wh = _fresh_warehouse(spark, root, "publish_load")
    lf, sr = _bronze(spark, root)
    refresh.refresh_each_landing(spark, lk, root, lf, sr, _context(spark, root))
    return refresh.current_fact(wh)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Two refreshes split at a landing-time cut, each processing only unprocessed landings; the demographic
    dimension afterwards.
    """
    lk, wh = _fresh_warehouse(spark, root, "incremental_refresh")
    lf, sr = _bronze(spark, root)
    first = lf.where(F.col("landed_at") <= F.lit(INCREMENTAL_CUT))
    first_lines = sr.join(first.select("landing_id"), "landing_id", "left_semi")
    runs = [(first, first_lines, RUN_BATCH_ID), (lf, sr, SECOND_BATCH_ID)]
    for landed, lines, batch in runs:
        try:
            refresh.medallion_refresh(spark, lk, root, landed, lines, _context(spark, root, batch),
                                      skip_processed=True)
        except refresh.NoAcceptedLanding:
            pass
    return wh.table("dim_demographics")


def identify_at_risk_students(spark: SparkSession, root: str) -> DataFrame:
    """Appends a log row for every current fact row with math or reading below 50; returns the new rows."""
    _, wh = _fresh_warehouse(spark, root, "identify_at_risk_students")
    return maintenance.identify_at_risk_students(wh, RUN_TIME.replace(tzinfo=None))


def merge_duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Removes near-duplicate members, repoints fact keys and publishes both together; returns the fact."""
    _, wh = _fresh_warehouse(spark, root, "merge_duplicate_members")
    maintenance.merge_duplicate_members(wh)
    return wh.table("fact_student_scores").select(*FACT_COLUMNS)


def migrate_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Merges duplicates, backfills missing batch ids and load dates, requires unique member keys, publishes;
    rerun-safe.
    """
    _, wh = _fresh_warehouse(spark, root, "migrate_lineage")
    maintenance.migrate_lineage(wh, RUN_TIME.replace(tzinfo=None))
    return wh.table("fact_student_scores").select(*maintenance.MIGRATION_COLUMNS)


# ---- delivered files -----------------------------------------------------------

def land_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Every data record of the delivered CSV files, landed in the layout that all refresh jobs read."""
    return lake.land_csv_files(tb.read_table(spark, root, "csv_files"), fresh_dir(spark, "land_csv_files"))[1]


def first_load_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """The first published fact of a new installation that has nothing but delivered CSV files."""
    lk = Lake(fresh_dir(spark, "first_load_from_csv"))
    registry = training.ModelRegistry(spark, f"{lk.root}/models")
    try:
        refresh.first_load(spark, lk, tb.read_table(spark, root, "csv_files"), registry, RUN_BATCH_ID, RUN_TIME)
    except refresh.NoAcceptedLanding:
        pass
    return refresh.current_fact(lk.warehouse(spark, f"{lk.root}/landed"))


def compare_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """What each corrected file changed: student records kept, added and removed against the version before it."""
    files = tb.read_table(spark, root, "csv_files")
    return versions.compare_versions(files, lake.land_csv_files(files, fresh_dir(spark, "compare_file_versions"))[1])


def apply_corrected_files(spark: SparkSession, root: str) -> DataFrame:
    """The fact after a load of each file's first version and a second load of all corrected ones."""
    lk, wh = _fresh_warehouse(spark, root, "apply_corrected_files")
    registry = training.ModelRegistry(spark, f"{lk.root}/models")
    before = wh.tables()
    wh.publish(before, {"fact_student_scores": before["fact_student_scores"].limit(0)}, None, info={"job": "start without students"})
    files = tb.read_table(spark, root, "csv_files")
    first = versions.file_versions(files).where("previous_file_id is null").select("file_id")
    corrections.apply_files(spark, lk, root, files.join(first, "file_id", "left_semi"), registry, RUN_BATCH_ID, RUN_TIME)
    corrections.apply_files(spark, lk, root, files.join(first, "file_id", "left_anti"), registry, SECOND_BATCH_ID, RUN_TIME + dt.timedelta(days=1))
    return refresh.current_fact(wh)


# ---- after a refresh ------------------------------------------------------------

def education_view_after_refresh(spark: SparkSession, root: str) -> DataFrame:
    """What the education view shows once a refresh has published, without being defined again."""
    lk, wh = _fresh_warehouse(spark, root, "education_view_after_refresh")
    wh.follow(reports.EDUCATION_VIEW, reports.EDUCATION_REPORT)
    try:
        refresh.medallion_refresh(spark, lk, root, *_bronze(spark, root), _context(spark, root))
    except refresh.NoAcceptedLanding:
        pass
    return spark.table(reports.EDUCATION_VIEW)


def replay_silver_batch(spark: SparkSession, root: str) -> DataFrame:
    """The fact after a second refresh was taken back by replaying the first one's silver batch."""
    lk, wh = _fresh_warehouse(spark, root, "replay_silver_batch")
    landed, lines = _bronze(spark, root)
    early = landed.where(F.col("landed_at") <= F.lit(INCREMENTAL_CUT))
    for part, batch in ((early, RUN_BATCH_ID), (landed.join(early, "landing_id", "left_anti"), SECOND_BATCH_ID)):
        try:
            refresh.medallion_refresh(spark, lk, root, part, lines.join(part, "landing_id", "left_semi"), _context(spark, root, batch))
        except refresh.NoAcceptedLanding:
            pass
    if any(r.batch_id == RUN_BATCH_ID for r in wh.records()):
        refresh.replay_batch(spark, lk, root, RUN_BATCH_ID, RUN_TIME + dt.timedelta(days=1))
    return refresh.current_fact(wh)


def rescore_after_retrain(spark: SparkSession, root: str) -> DataFrame:
    """Every published student with the flags of a model trained on earlier exports and of one trained on all."""
    lk, _ = _fresh_warehouse(spark, root, "rescore_after_retrain")
    landed, lines = _bronze(spark, root)
    registry = training.ModelRegistry(spark, f"{lk.root}/models")
    rows = _stored_training(spark, root)
    early = rows.join(broadcast_if_small(landed.where(F.col("exported_at") < F.lit(INCREMENTAL_CUT)).select("landing_id")), "landing_id", "left_semi")
    old, _ = training.train_risk_model(early, registry)
    refresh.medallion_refresh(spark, lk, root, landed, lines, RunContext.create(old.model, old.version, RUN_BATCH_ID, RUN_TIME))
    new, _ = training.train_risk_model(rows, registry)
    return refresh.rescore_batch(spark, lk, root, RUN_BATCH_ID, new.model, new.version)


# ---- more reports ------------------------------------------------------------------

def flag_before_scores(spark: SparkSession, root: str) -> DataFrame:
    """Early warning: the model's risk for every line that still lacks a score."""
    return M.score_rows(current_model(spark, root).model, bronze.lines_before_scores(*_bronze(spark, root)))


def backtest_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Month by month, how a model trained on exports before 2026 does on later ones."""
    return training.backtest(_training(spark, root), tb.landed_files(spark, root), INCREMENTAL_CUT)


def compare_risk_definitions(spark: SparkSession, root: str) -> DataFrame:
    """At-risk students and model quality with and without the writing score in the definition."""
    return training.compare_definitions(bronze.scored_training_set(*_bronze(spark, root)))


def at_risk_trend(spark: SparkSession, root: str) -> DataFrame:
    """Students in need per day of the at-risk log and subject, each counted once a day."""
    return reports.at_risk_trend(tb.read_table(spark, root, "at_risk_report"))


def landing_score_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and range of every landing's scores, column by column."""
    return bronze.score_profile(*_bronze(spark, root))


def member_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Spellings in accepted landings that match an existing member only without spaces and case."""
    clean, w = written(_clean(spark, root), "clean"), _warehouse(spark, root)
    return star.drifted_spellings(clean, w["dim_demographics"], "demographics", "demographic_id", DEMOGRAPHIC_FIELDS).unionByName(
        star.drifted_spellings(clean, w["dim_interventions"], "interventions", "intervention_id", INTERVENTION_FIELDS))


# ---- streams --------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = fresh_dir(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"
