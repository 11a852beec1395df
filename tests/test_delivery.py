"""Delivered CSV files, the first load from them, and what follows a publish, with known answers.

All files, names and scores are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from riskmart.operators import bronze, reports, star, versions
from riskmart.operators import model as M
from riskmart.plans import lake, maintenance, refresh, training
from riskmart.plans.refresh import Lake, NoAcceptedLanding, RunContext
from riskmart.plans.warehouse import LoadConflict, Warehouse
from riskmart.schemas import AT_RISK_REPORT, DEMOGRAPHIC_FIELDS, SCORE_RECORDS
from riskmart.session import fresh_dir
from riskmart.sources import csv_files, fs
from riskmart.sources import tables as tb
from tests.builders import HEADER, landings, lines, ts

RUN = dt.datetime(2026, 7, 1, 6, 0, tzinfo=dt.timezone.utc)
FILES = "file_id long, file_name string, exported_at timestamp, landed_at timestamp, content string"
ONE, TWO = "11111111-0000-4000-8000-000000000000", "22222222-0000-4000-8000-000000000000"


@pytest.fixture(scope="module")
def small_model(spark, sf0001):
    training_rows = bronze.training_set(tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001))
    return M.fit_forest(M.weighted_train_rows(M.stratified_split(training_rows)), numTrees=5)


def delivered(spark, *contents, name="a.csv"):
    return spark.createDataFrame([(k, name, ts(k), ts(k, 5), text) for k, text in enumerate(contents, 1)], FILES)


def test_records_with_quotes_line_breaks_short_and_long_rows(spark):
    text = ('﻿"h1","h,2"\r\n m ,group A,"a ""b"", c","x\r\ny",none,1,2,3\r\n\r\n   \r\n'
            'NA,5" tall,,\r"","  ",c,d,e,1,2,3,\n1,2,3,4,5,6,7,8,9,"1,0"\n" "')
    landed, found = lake.land_csv_files(delivered(spark, text, "", "h\n"), fresh_dir(spark, "quotes"))
    assert [tuple(r)[1:] for r in found.orderBy("line_no").collect()] == [
        (1, " m ", "group A", 'a "b", c', "x\r\ny", "none", "1", "2", "3", None),
        (2, "NA", '5" tall', None, None, None, None, None, None, None),
        (3, None, "  ", "c", "d", "e", "1", "2", "3", ""),
        (4, "1", "2", "3", "4", "5", "6", "7", "8", "9,1,0"),
        (5, " ", *[None] * 8)]
    assert {r.landing_id: r.header_line for r in landed.collect()} == {1: "h1,h 2", 2: "", 3: "h"}


def test_landed_lines_written_as_csv_land_again_unchanged(spark, sf0001):
    stored = tb.score_records(spark, sf0001).where("overflow is null").distinct().orderBy("landing_id", "line_no").limit(3000).collect()
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_ALL)
    writer.writerows([HEADER.split(","), *([x or "" for x in r[2:10]] for r in stored)])
    found = csv_files.landed_lines(delivered(spark, out.getvalue())).orderBy("line_no").collect()
    assert [r[2:] for r in found] == [(*(x or None for x in r[2:10]), None) for r in stored]


def test_versions_compare_as_multisets_of_parsed_records(spark):
    row = "f,A,hs,std,none,"
    files = delivered(spark, f"{HEADER}\n{row}1,2,3\n{row}1,2,3\n{row}4,5,6\nm,A,hs,std,none,NA,5,6\n",
                      f"{HEADER},x\r\nm,A,hs,std,none,x,5.0,6,7\r\n\"f\",A,hs,std,none,1.0,2,3\r\n{row}9,9,9\r\n", HEADER, f"{HEADER}\n{row}1,1,1")
    files = files.unionAll(delivered(spark, "h\n1", name="b.csv").withColumn("file_id", F.lit(9).cast("long")))
    changes = versions.compare_versions(files, csv_files.landed_lines(files))
    assert sorted(tuple(r) for r in changes.collect()) == [(2, "a.csv", 1, 2, 1, 2), (3, "a.csv", 2, 0, 0, 3), (4, "a.csv", 3, 0, 1, 0)]


def test_first_load_starts_from_nothing(spark):
    good = "\n".join([HEADER, *(f"{g},group A,high school,standard,none,{30 + 5 * k},{90 - k},70" for k in range(12) for g in ("female", "male"))])
    files = delivered(spark, good, f"{HEADER}\nfemale,group A,high school,standard,none,abc,1,2")
    lk = Lake(fresh_dir(spark, "first-load"))
    registry = training.ModelRegistry(spark, f"{lk.root}/models")
    refresh.first_load(spark, lk, files, registry, ONE, RUN, numTrees=3)
    tables = lk.warehouse(spark, f"{lk.root}/landed").tables()
    fact = tables["fact_student_scores"].collect()
    assert sorted(r.student_id for r in fact) == list(range(1, 25))
    assert {(r.source_file, r.batch_id, r.model_version) for r in fact} == {("a.csv", ONE, registry.latest()["model_version"])}
    assert sorted(tuple(r) for r in tables["dim_demographics"].collect()) == [(1, "female", "group A", "high school"), (2, "male", "group A", "high school")]
    assert tables["at_risk_report"].count() == 0
    assert [r.reasons for r in spark.read.parquet(f"{lk.quarantine}/batch_id={ONE}").collect()] == [["non_numeric_scores", "no_kept_lines"]]
    kept = spark.read.parquet(f"{lake.archive_folder(lk.archive, RUN.date(), ONE)}/files").collect()
    assert {r.content for r in kept} == {r.content for r in files.collect()}


def test_first_load_without_accepted_files_leaves_an_empty_warehouse(spark):
    lk = Lake(fresh_dir(spark, "nothing"))
    with pytest.raises(NoAcceptedLanding):
        refresh.first_load(spark, lk, delivered(spark, "a,b\n1,2"), training.ModelRegistry(spark, f"{lk.root}/models"), ONE, RUN)
    assert all(t.count() == 0 and t.columns for t in lk.warehouse(spark, f"{lk.root}/landed").tables().values())


def one_landing(spark, id_, education, math="70"):
    return (landings(spark, [(id_, f"{id_}.csv", ts(id_), ts(id_, 1), HEADER)]),
            lines(spark, [(id_, k, "female", "group A", education, "standard", "none", math, "70", "70", None) for k in range(1, 4)]))


def test_the_education_view_follows_each_publish(spark, sf0001, small_model):
    lk, view = Lake(fresh_dir(spark, "view")), "education_in_test"
    Warehouse(spark, lk.gold, sf0001).follow(view, reports.EDUCATION_REPORT)
    levels = lambda: {tuple(r) for r in spark.table(view).collect()}
    w = lk.warehouse(spark, sf0001).tables()
    before = {tuple(r) for r in reports.performance_by_education(w["fact_student_scores"], w["dim_demographics"]).collect()}
    assert levels() == before
    with pytest.raises(NoAcceptedLanding):
        refresh.medallion_refresh(spark, lk, sf0001, *one_landing(spark, 1, "new level", "abc"), RunContext.create(small_model, "v", ONE, RUN))
    assert levels() == before
    refresh.medallion_refresh(spark, lk, sf0001, *one_landing(spark, 2, "new level", "49.9"), RunContext.create(small_model, "v", TWO, RUN))
    assert levels() == {("new level", 3, 63.0)}
    empty = Warehouse(spark, fresh_dir(spark, "none"), fresh_dir(spark, "no-tables"))
    empty.follow("education_of_nobody", reports.EDUCATION_REPORT)
    assert spark.table("education_of_nobody").count() == 0


def test_a_job_fails_if_another_load_was_committed_while_it_ran(spark, sf0001, monkeypatch):
    root = fresh_dir(spark, "overlap")
    staged = one_landing(spark, 1, "first new")[1], one_landing(spark, 1, "second new")[1]
    add = lambda rows: maintenance.upsert_members(Warehouse(spark, root, sf0001), "dim_demographics", rows, "demographic_id", DEMOGRAPHIC_FIELDS)
    upsert = star.upsert_dimension

    def overtaken(*args):
        monkeypatch.setattr(star, "upsert_dimension", upsert)
        add(staged[1])
        return upsert(*args)

    monkeypatch.setattr(star, "upsert_dimension", overtaken)
    with pytest.raises(LoadConflict):
        add(staged[0])
    levels = {r.parental_education for r in Warehouse(spark, root, sf0001).table("dim_demographics").collect()}
    assert "second new" in levels and "first new" not in levels


def test_a_stopped_writer_blocks_nobody(spark, sf0001):
    wh = Warehouse(spark, fresh_dir(spark, "stopped"), sf0001)
    fs.write_text(spark, f"{wh.loads_dir}/{1:010d}/record.json", "")
    record = wh.publish(wh.tables(), {"dim_interventions": wh.table("dim_interventions")}, None)
    assert wh.current().seq == record.seq == 2


def test_rejected_landings_are_judged_once(spark, sf0001, small_model):
    lk = Lake(fresh_dir(spark, "judged-once"))
    rejected = one_landing(spark, 1, "x", "abc")
    with pytest.raises(NoAcceptedLanding):
        refresh.medallion_refresh(spark, lk, sf0001, *rejected, RunContext.create(small_model, "v", ONE, RUN), skip_processed=True)
    wh = lk.warehouse(spark, sf0001)
    assert [r.landing_id for r in refresh.processed_landings(wh).collect()] == [1]
    assert wh.table("fact_student_scores").count() == tb.read_table(spark, sf0001, "fact_student_scores").count()


def test_an_earlier_batch_comes_back_and_a_new_model_changes_only_flags(spark, sf0001, small_model):
    lk = Lake(fresh_dir(spark, "replay"))
    wh = lk.warehouse(spark, sf0001)
    for id_, batch in ((1, ONE), (2, TWO)):
        refresh.medallion_refresh(spark, lk, sf0001, *one_landing(spark, id_, f"level {id_}"), RunContext.create(small_model, f"v{id_}", batch, RUN))
        if id_ == 1:
            first = sorted(tuple(r) for r in wh.table("fact_student_scores").drop("load_date").collect())
    members = wh.table("dim_demographics").count()
    with pytest.raises(ValueError):
        refresh.replay_batch(spark, lk, sf0001, "33333333-0000-4000-8000-000000000000", RUN)
    for day in (1, 2):
        refresh.replay_batch(spark, lk, sf0001, ONE, RUN + dt.timedelta(days=day))
        fact = wh.table("fact_student_scores")
        assert sorted(tuple(r) for r in fact.drop("load_date").collect()) == first
        assert {r.load_date.day for r in fact.collect()} == {1 + day}
    assert wh.table("dim_demographics").count() == members
    changes = refresh.rescore_batch(spark, lk, sf0001, ONE, small_model, "v9").collect()
    assert len(changes) == 3 and all(r.previous_risk == r.predicted_risk and r.previous_model_version == "v1" for r in changes)
    assert {r.model_version for r in wh.table("fact_student_scores").collect()} == {"v9"}


def test_the_batch_of_one_landing_comes_back(spark, sf0001, small_model):
    lk = Lake(fresh_dir(spark, "landing-batches"))
    run = RunContext.create(small_model, "first", ONE, RUN)
    parts = [one_landing(spark, k, education, math) for k, education, math in ((1, "high school", "61"), (2, "some college", "62"), (3, "master's degree", "63"))]
    (landed, lines), (more, more_lines), later = parts
    refresh.refresh_each_landing(spark, lk, sf0001, landed.union(more), lines.union(more_lines), run)
    # A later run under the same id leaves the rows of the earlier one in place.
    ledger = refresh.refresh_each_landing(spark, lk, sf0001, *later, run)
    assert sorted((r.landing_id, r.seq, r.status) for r in ledger.collect()) == [(1, 1, "published"), (2, 2, "published"), (3, 3, "published")]
    silver = lake.read_silver(spark, lk.silver)
    assert sorted(r.landing_id for r in silver.collect()) == [1, 1, 1, 2, 2, 2, 3, 3, 3] and silver.select("batch_id").distinct().count() == 2
    wh = lk.warehouse(spark, sf0001)
    assert [r.math_score for r in refresh.current_fact(wh).collect()] == [63] * 3
    for landing, math in ((1, 61), (3, 63), (2, 62)):
        batch = spark.range(landing, landing + 1).select(F.col("id").alias("landing_id")).select(refresh.landing_batch_id(ONE)).first()[0]
        refresh.replay_batch(spark, lk, sf0001, batch, RUN + dt.timedelta(days=1))
        fact = refresh.current_fact(wh).orderBy("student_id").collect()
        assert [(r.student_id, r.math_score, r.batch_id, r.model_version) for r in fact] == [(k, math, batch, "first") for k in (1, 2, 3)]


def test_later_exports_do_not_change_a_backtest(spark, sf0001):
    landed, rows = tb.landed_files(spark, sf0001), bronze.training_set(tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001))
    cut = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    later = landed.where(F.col("exported_at") >= F.lit(cut)).select("landing_id")
    turned = rows.join(later, "landing_id", "left_anti").unionByName(
        rows.join(later, "landing_id", "left_semi").withColumn("is_at_risk", 1 - F.col("is_at_risk")))
    one, two = ({r.month: r for r in training.backtest(x, landed, cut, numTrees=3).collect()} for x in (rows, turned))
    assert one.keys() == two.keys() and len(one) > 1
    for month, r in one.items():
        other = two[month]
        assert (r.lines, r.predicted_at_risk, r.at_risk) == (other.lines, other.predicted_at_risk, other.lines - other.at_risk)
        assert r.roc_auc == pytest.approx(1 - other.roc_auc)
    with pytest.raises(ValueError):
        training.backtest(rows, landed, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))


def test_definitions_agree_on_students(spark):
    rows = [(1, k, "f", "A", str(k % 3), "s", "n", 40.0 if k % 4 == 0 else 60.0, None if k % 5 == 0 else 60.0, 10.0 if k % 6 == 0 else 90.0) for k in range(240)]
    schema = "landing_id long, line_no long, gender string, race_ethnicity string, parental_education string, lunch_type string, " \
             "test_preparation_course string, math_score double, reading_score double, writing_score double"
    one, two = training.compare_definitions(spark.createDataFrame(rows, schema), numTrees=2).orderBy(F.length("definition")).collect()
    assert (one.students, one.at_risk, two.students, two.at_risk) == (240, 60, 240, 80)
    assert 0 <= two.roc_auc <= 1
    same = training.compare_definitions(spark.createDataFrame([(*r[:7], 90.0, 90.0, 90.0) for r in rows[:5]], schema)).collect()
    assert all(r.roc_auc is None and r.at_risk == 0 for r in same)


def test_lines_without_scores_are_flagged_like_complete_ones(spark, sf0001, small_model, monkeypatch):
    landed = landings(spark, [(1, "a.csv", ts(1), ts(1), HEADER), (2, "b.csv", ts(2), ts(2), HEADER), (3, "c.csv", ts(3), ts(3), "a,b")])
    who = ("female", None, "high school", "standard", "none")
    stored = lines(spark, [(1, 1, *who, None, "50", "1", None), (1, 1, *who, None, "50", "1", None), (1, 2, "f", "g", "h", "i", "j", "1", "2", "3", None),
                           (2, 1, *who, "NA", None, None, None), (3, 1, *who, None, None, None, None)])
    open_ = bronze.lines_before_scores(landed, stored)
    flagged = M.score_rows(small_model, open_)
    got = sorted((r.landing_id, r.line_no, r.source_file, r.probability, r.predicted_risk) for r in flagged.collect())
    assert [g[:3] for g in got] == [(1, 1, "a.csv"), (2, 1, "b.csv")] and got[0][3:] == got[1][3:]
    monkeypatch.setattr(M, "BROADCAST_BYTES", 0)  # copies of each scored combination are joined instead
    assert sorted((r.landing_id, r.line_no, r.source_file, r.probability, r.predicted_risk) for r in M.score_rows(small_model, open_).collect()) == got


def test_a_fit_reads_a_bounded_number_of_rows(spark, sf0001):
    split = M.stratified_split(bronze.training_set(tb.landed_files(spark, sf0001), tb.score_records(spark, sf0001)))
    whole, part = M.weighted_train_rows(split), M.weighted_train_rows(split, max_rows=1000)
    assert whole.count() == split.where("split = 'train'").count() and 850 < part.count() < 1150
    weights = lambda rows: {tuple(r) for r in rows.select("is_at_risk", "weight").distinct().collect()}
    assert weights(whole) == weights(part)


def test_trend_counts_a_student_once_a_day(spark):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    log = spark.createDataFrame([(1, at(1, 1), 1, 40, 60, "x"), (2, at(1, 2), 1, 40, 40, "x"), (3, at(1, 2), 2, None, 40, "x"), (4, at(2, 1), 1, 40, None, None),
                                 (5, None, 1, 1, 1, "x"), (6, at(2, 1), None, 1, 1, "x")], AT_RISK_REPORT)
    assert sorted(tuple(r) for r in reports.at_risk_trend(log).collect()) == [(dt.date(2026, 1, 1), 2, 0, 1, 1, 1), (dt.date(2026, 1, 2), 1, 1, 0, 0, 0)]


def test_score_profile_and_drifted_spellings(spark):
    landed = landings(spark, [(1, "a.csv", ts(1), ts(1), HEADER), (2, "b.csv", ts(2), ts(2), HEADER)])
    stored = lines(spark, [(1, 1, "Male ", "a", "b", "c", "d", " 85", "x", "NA", None), (1, 1, "Male ", "a", "b", "c", "d", " 85", "x", "NA", None),
                           (1, 2, "male", "a", "b", "c", "d", "1e2", "-1", None, None), (9, 1, "m", "a", "b", "c", "d", "1", "1", "1", None)])
    profile = {(r.landing_id, r.score_column): tuple(r)[2:] for r in bronze.score_profile(landed, stored).collect()}
    none = (0, None, None, None)
    assert profile == {(1, "math_score"): (2, 92.5, 85.0, 100.0), (1, "reading_score"): (1, -1.0, -1.0, -1.0), (1, "writing_score"): none,
                       **{(2, c): none for c in ("math_score", "reading_score", "writing_score")}}
    dim = spark.createDataFrame([(7, "male", "a", "b"), (5, "MALE", "a", "b")], "demographic_id long, gender string, race_ethnicity string, parental_education string")
    drift = star.drifted_spellings(stored.distinct(), dim, "demographics", "demographic_id", DEMOGRAPHIC_FIELDS)
    assert [tuple(r) for r in drift.collect()] == [("demographics", 1, ["Male ", "a", "b"], 5, 1)]
    assert csv_files.landed_lines(delivered(spark).limit(0)).count() == 0 and SCORE_RECORDS.names == stored.columns
