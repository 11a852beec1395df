"""The edge rows end to end: refresh into an empty warehouse, the at-risk log and the education view."""

from __future__ import annotations

import datetime as dt

from riskmart.operators import bronze, reports
from riskmart.operators import model as M
from riskmart.plans import maintenance, refresh
from riskmart.plans.refresh import Lake, RunContext
from riskmart.schemas import WAREHOUSE_SCHEMAS
from riskmart.session import fresh_dir
from riskmart.sources import tables as tb
from tests.builders import edge_landing


def empty_warehouse(spark) -> str:
    folder = fresh_dir(spark, "empty-warehouse")
    for name, schema in WAREHOUSE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(tb.table_path(folder, name))
    return folder


def test_edge_rows_through_refresh_log_and_view(spark, sf0001):
    lf, sr = edge_landing(spark)
    # Any small model will do: the checks below do not depend on predictions.
    training = bronze.training_set(tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001))
    model = M.fit_forest(M.weighted_train_rows(M.stratified_split(training)), numTrees=3)
    base = empty_warehouse(spark)
    lake = Lake(fresh_dir(spark, "edge-lake"))
    ctx = RunContext.create(model, "edge-version", None, dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))
    refresh.medallion_refresh(spark, lake, base, lf, sr, ctx)
    wh = lake.warehouse(spark, base)
    tables = wh.tables()
    fact = tables["fact_student_scores"].orderBy("student_id").collect()
    assert len(fact) == 5
    assert [(r["math_score"], r["reading_score"], r["writing_score"]) for r in fact] == [
        (80, 80, 80), (80, 80, 80), (49, 90, 90), (50, 50, 10), (72, 49, 70)]
    assert tables["dim_demographics"].count() == 3
    assert tables["dim_interventions"].count() == 1
    assert fact[2]["demographic_id"] == fact[3]["demographic_id"]
    assert len({r["batch_id"] for r in fact}) == 1 and fact[0]["batch_id"] == ctx.batch_id
    log = maintenance.identify_at_risk_students(wh, dt.datetime(2026, 7, 2))
    assert sorted(r["student_id"] for r in log.collect()) == [3, 5]
    view = reports.performance_by_education(wh.table("fact_student_scores"), wh.table("dim_demographics"))
    got = {r["parental_education"]: (r["total_students"], r["average_overall_score"]) for r in view.collect()}
    assert got == {"bachelor's degree": (2, 80.0), "High School": (2, 56.5), 'college, "other"': (1, 63.67)}
