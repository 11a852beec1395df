"""Warehouse jobs: loads, audited publish, reruns, the at-risk log, merges and migration."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskmart.operators import bronze, quality
from riskmart.operators import model as M
from riskmart.plans import lake, maintenance, refresh
from riskmart.plans.refresh import Lake, NoAcceptedLanding, RunContext
from riskmart.plans.warehouse import AuditFailed, LoadConflict, Warehouse
from riskmart.schemas import FACT_COLUMNS
from riskmart.session import fresh_dir
from riskmart.sources import tables as tb
from tests.builders import HEADER, landings, lines, ts

RUN = dt.datetime(2026, 7, 1, 6, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def small_model(spark, sf0001):
    lf, sr = tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001)
    split = M.stratified_split(bronze.training_set(lf, sr))
    return M.fit_forest(M.weighted_train_rows(split), numTrees=5)


def ctx(model, batch=None, run=RUN):
    return RunContext.create(model, "test-version", batch, run)


def new_lake(spark, name):
    return Lake(fresh_dir(spark, name))


def test_whitespace_variants_across_two_loads_are_one_member(spark, sf0001, small_model):
    lk = new_lake(spark, "whitespace")
    wh = lk.warehouse(spark, sf0001)
    first = (landings(spark, [(1, "one.csv", ts(1), ts(1, 1), HEADER)]),
             lines(spark, [(1, 1, "male", "group A", "high school", "standard", "none", "70", "70", "70", None)]))
    second = (landings(spark, [(2, "two.csv", ts(2), ts(2, 1), HEADER)]),
              lines(spark, [(2, 1, "male  ", " group A", "high school ", "standard", "none", "75", "75", "75", None)]))
    refresh.medallion_refresh(spark, lk, sf0001, *first, ctx(small_model))
    ids_after_first = wh.table("dim_demographics").collect()
    refresh.medallion_refresh(spark, lk, sf0001, *second, ctx(small_model))
    demo = wh.table("dim_demographics")
    assert sorted(ids_after_first) == sorted(demo.collect())
    matching = demo.where((F.lower(F.trim("gender")) == "male") & (F.lower(F.trim("race_ethnicity")) == "group a")
                          & (F.lower(F.trim("parental_education")) == "high school"))
    fact = wh.table("fact_student_scores").collect()
    assert len(fact) == 1 and fact[0]["source_file"] == "two.csv" and fact[0]["math_score"] == 75
    assert fact[0]["demographic_id"] == min(r["demographic_id"] for r in matching.collect())


def test_identical_rows_stay_separate_facts_with_lineage(spark, sf0001, small_model):
    lk = new_lake(spark, "lineage")
    row = ("female", "group B", "bachelor's degree", "standard", "none", "80", "80", "80", None)
    lf = landings(spark, [(9, "test.csv", ts(3), ts(3, 1), HEADER)])
    sr = lines(spark, [(9, i, *row) for i in range(1, 6)])
    batch = "0a1b2c3d-4e5f-4a6b-8c7d-9e0f1a2b3c4d"
    refresh.medallion_refresh(spark, lk, sf0001, lf, sr, ctx(small_model, batch))
    fact = lk.warehouse(spark, sf0001).table("fact_student_scores").collect()
    assert len(fact) == 5
    assert {r["batch_id"] for r in fact} == {batch}
    assert sorted(r["student_id"] for r in fact) == [1, 2, 3, 4, 5]
    assert {r["model_version"] for r in fact} == {"test-version"}
    assert {r["load_date"] for r in fact} == {RUN.replace(tzinfo=None)}


def test_failed_audit_leaves_previous_load_visible(spark, sf0001, small_model):
    lk = new_lake(spark, "audit")
    wh = lk.warehouse(spark, sf0001)
    lf, sr = tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001)
    record = refresh.medallion_refresh(spark, lk, sf0001, lf, sr, ctx(small_model))
    before = wh.table("fact_student_scores").count()
    bad = wh.table("fact_student_scores").withColumn("batch_id", F.lit("not-a-uuid"))
    with pytest.raises(AuditFailed):
        wh.publish(wh.tables(), {"fact_student_scores": bad}, "not-a-uuid", clean_tables=("fact_student_scores",))
    with pytest.raises(AuditFailed):
        wh.publish(wh.tables(), {"fact_student_scores": wh.table("fact_student_scores")}, None,
                   expected_fact_rows=before + 1, clean_tables=("fact_student_scores",))
    assert wh.current().seq == record.seq
    assert wh.table("fact_student_scores").count() == before


def test_rerun_with_same_batch_keeps_the_published_load(spark, sf0001, small_model):
    lk = new_lake(spark, "rerun")
    lf, sr = tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001)
    first = refresh.medallion_refresh(spark, lk, sf0001, lf, sr, ctx(small_model, "11111111-2222-4333-8444-555555555555"))
    again = refresh.medallion_refresh(spark, lk, sf0001, lf, sr, ctx(small_model, "11111111-2222-4333-8444-555555555555"))
    assert again.seq == first.seq
    metrics = spark.read.parquet(first.extras["run_metrics"])
    status = bronze.validate_landings(lf, sr)
    loaded = status.where("accepted").agg(F.sum("kept_lines")).first()[0]
    assert metrics.agg(F.sum("rows_loaded")).first()[0] == loaded
    assert lk.warehouse(spark, sf0001).table("fact_student_scores").count() == loaded


def test_no_accepted_landing_publishes_nothing(spark, sf0001, small_model):
    lk = new_lake(spark, "rejected")
    lf = landings(spark, [(3, "seven.csv", ts(4), ts(4, 1), "a,b,c,d,e,f,g")])
    sr = lines(spark, [(3, 1, "female", "group A", "x", "standard", "none", "70", "70", None, None)])
    with pytest.raises(NoAcceptedLanding):
        refresh.medallion_refresh(spark, lk, sf0001, lf, sr, ctx(small_model))
    assert lk.warehouse(spark, sf0001).current() is None


def test_at_risk_job_twice_doubles_the_log(spark, sf0001):
    lk = new_lake(spark, "at_risk")
    wh = lk.warehouse(spark, sf0001)
    base = wh.table("at_risk_report").count()
    first = maintenance.identify_at_risk_students(wh, dt.datetime(2026, 7, 1))
    second = maintenance.identify_at_risk_students(wh, dt.datetime(2026, 7, 8))
    n = first.count()
    assert n == second.count() > 0
    assert wh.table("at_risk_report").count() == base + 2 * n
    assert second.agg(F.min("log_id")).first()[0] == first.agg(F.max("log_id")).first()[0] + 1


def test_migration_is_idempotent_and_leaves_unique_members(spark, sf0001):
    lk = new_lake(spark, "migrate")
    wh = lk.warehouse(spark, sf0001)
    stamp = dt.datetime(2026, 7, 1)
    maintenance.migrate_lineage(wh, stamp)
    once = wh.table("fact_student_scores").select(*FACT_COLUMNS).collect()
    maintenance.migrate_lineage(wh, stamp + dt.timedelta(days=1))
    twice = wh.table("fact_student_scores").select(*FACT_COLUMNS).collect()
    assert sorted(once) == sorted(twice)
    assert all(r["batch_id"] is not None and r["load_date"] is not None for r in once)
    base = tb.read_table(spark, sf0001, "fact_student_scores")
    filled = [r["batch_id"] for r, b in zip(sorted(once), sorted(base.collect())) if b["batch_id"] is None]
    assert len(filled) == len(set(filled))
    dups = quality.duplicate_members(wh.table("dim_demographics"), wh.table("dim_interventions"))
    assert dups.count() == 0


def test_landing_by_landing_matches_sequential_refreshes(spark, sf0001, small_model):
    lf, sr = tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001)
    order = [r["landing_id"] for r in lf.orderBy("landed_at", "landing_id").collect()]
    chosen = order[:5]
    lf5 = lf.where(F.col("landing_id").isin(chosen))
    sr5 = sr.where(F.col("landing_id").isin(chosen))
    seq_lake = new_lake(spark, "sequential")
    for i, landing in enumerate(chosen):
        try:
            refresh.medallion_refresh(spark, seq_lake, sf0001, lf5.where(F.col("landing_id") == landing),
                                      sr5.where(F.col("landing_id") == landing),
                                      ctx(small_model, f"00000000-0000-4000-8000-00000000000{i}"))
        except NoAcceptedLanding:
            pass
    set_lake = new_lake(spark, "setwise")
    ledger = refresh.refresh_each_landing(spark, set_lake, sf0001, lf5, sr5, ctx(small_model))
    seq_wh, set_wh = seq_lake.warehouse(spark, sf0001), set_lake.warehouse(spark, sf0001)
    assert sorted(seq_wh.table("dim_demographics").collect()) == sorted(set_wh.table("dim_demographics").collect())
    assert sorted(seq_wh.table("dim_interventions").collect()) == sorted(set_wh.table("dim_interventions").collect())
    keep = ["student_id", "demographic_id", "intervention_id", "math_score", "reading_score", "writing_score",
            "predicted_risk", "source_file"]
    assert (sorted(seq_wh.table("fact_student_scores").select(*keep).collect())
            == sorted(set_wh.table("fact_student_scores").select(*keep).collect()))
    assert [r["seq"] for r in ledger.orderBy("seq").collect()] == [1, 2, 3, 4, 5]
    again = refresh.refresh_each_landing(spark, set_lake, sf0001, lf5, sr5, ctx(small_model, None))
    assert again.count() == 5


def test_landings_are_sorted_in_tasks_of_bounded_size(spark, sf0001, small_model, monkeypatch):
    monkeypatch.setattr(refresh, "ROWS_AT_ONCE", 200)
    lk = new_lake(spark, "bounded")
    refresh.refresh_each_landing(spark, lk, sf0001, tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001), ctx(small_model))
    # Each task writes the rows that it has sorted to a file of its own.
    assert len(lake.read_silver(spark, lk.silver).inputFiles()) > 16


def test_archive_is_write_once_and_a_new_batch_adds_copies(spark, sf0001):
    from riskmart.plans import lake
    lf, sr = tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001)
    root = fresh_dir(spark, "archive")
    day = dt.date(2026, 7, 1)
    first = lake.archive_bronze(spark, root, lf, sr, day, "aaaaaaaa-0000-4000-8000-000000000000")
    names = {r["landing_id"]: r["archive_name"] for r in first.collect()}
    assert all(n.startswith("2026-07-01_aaaaaaaa_") for n in names.values())
    # A rerun of the same batch with other content keeps the first copy.
    lake.archive_bronze(spark, root, lf, sr.where("line_no = 1"), day, "aaaaaaaa-0000-4000-8000-000000000000")
    again = {r["landing_id"]: r["data_lines"] for r in
             lake.archive_bronze(spark, root, lf, sr, day, "aaaaaaaa-0000-4000-8000-000000000000").collect()}
    assert again == {r["landing_id"]: r["data_lines"] for r in first.collect()}
    lake.archive_bronze(spark, root, lf, sr, day, "bbbbbbbb-0000-4000-8000-000000000000")
    stored = spark.read.parquet(f"{root}/dt=2026-07-01/batch=aaaaaaaa-0000-4000-8000-000000000000/lines").count()
    assert stored == sr.count()
    assert spark.read.parquet(f"{root}/dt=2026-07-01/batch=bbbbbbbb-0000-4000-8000-000000000000/lines").count() == stored


def test_silver_rerun_replaces_only_its_batch(spark, sf0001, small_model):
    from riskmart.plans import lake
    clean = bronze.clean_bronze(tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001))
    scored = M.score_rows(small_model, clean).drop("probability", "landed_at")
    root = fresh_dir(spark, "silver")
    lake.write_silver(scored, root, RUN, "batch-one")
    lake.write_silver(scored, root, RUN, "batch-two")
    back = lake.write_silver(scored, root, RUN, "batch-one")
    assert back.count() == clean.count()
    assert lake.read_silver(spark, root).count() == 2 * clean.count()


def test_second_of_two_overlapping_publishes_fails(spark, sf0001):
    root = fresh_dir(spark, "two-writers")
    one, two = Warehouse(spark, root, sf0001), Warehouse(spark, root, sf0001)
    new = lambda tables, id_: tables["dim_interventions"].unionAll(
        spark.createDataFrame([(id_, f"lunch {id_}", "none")], "i long, l string, t string"))
    seen_one, seen_two = one.tables(), two.tables()
    one.publish(seen_one, {"dim_interventions": new(seen_one, 9001)}, None)
    with pytest.raises(LoadConflict):
        two.publish(seen_two, {"dim_interventions": new(seen_two, 9002)}, None)
    assert {r[0] for r in Warehouse(spark, root, sf0001).table("dim_interventions").collect()} & {9001, 9002} == {9001}


def test_batches_with_a_common_prefix_have_their_own_archives(spark, sf0001):
    root, day = fresh_dir(spark, "archives"), dt.date(2026, 1, 1)
    landed, lines = tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001)
    lake.archive_bronze(spark, root, landed, lines.where("line_no = 1"), day, "aaaaaaaa-0000-4000-8000-000000000001")
    second = lake.archive_bronze(spark, root, landed, lines, day, "aaaaaaaa-0000-4000-8000-000000000002")
    assert second.agg({"data_lines": "sum"}).first()[0] == lines.select("landing_id", "line_no").distinct().count()


def test_a_warehouse_may_start_empty_or_without_lineage(spark, sf0001):
    root = fresh_dir(spark, "old-warehouse")
    assert new_lake(spark, "empty").warehouse(spark, root).table("fact_student_scores").count() == 0
    for name in ("dim_demographics", "dim_interventions", "fact_student_scores"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").drop("batch_id", "load_date").write.parquet(f"{root}/{name}.parquet")
    wh = new_lake(spark, "no_lineage").warehouse(spark, root)
    maintenance.migrate_lineage(wh, dt.datetime(2026, 7, 1))
    fact = wh.table("fact_student_scores")
    assert fact.count() > 0
    assert fact.where("batch_id is null or load_date is null").count() == 0
