"""Corrected files replace their own students and nobody else's. All files and scores are made up for the tests."""

from __future__ import annotations

import datetime as dt

from riskmart.plans import corrections, refresh, training
from riskmart.plans.refresh import Lake
from riskmart.session import fresh_dir
from tests.builders import HEADER, ts

RUN = dt.datetime(2026, 7, 1, 6, 0, tzinfo=dt.timezone.utc)
FILES = "file_id long, file_name string, exported_at timestamp, landed_at timestamp, content string"


def csv_text(*maths, education="high school"):
    return "\n".join([HEADER, *(f"female,group A,{education},standard,none,{m},60,70" for m in maths)])


def test_corrections_replace_only_their_own_students(spark):
    lk = Lake(fresh_dir(spark, "corrections"))
    base = fresh_dir(spark, "no-tables")
    registry = training.ModelRegistry(spark, f"{lk.root}/models")
    wh = lk.warehouse(spark, base)
    wh.create_empty()
    rows = lambda: {r.student_id: tuple(r) for r in refresh.current_fact(wh).collect()}
    maths = lambda: {k: (r[9], r[3]) for k, r in rows().items()}

    def deliver(run, *files):
        given = spark.createDataFrame([(i, name, ts(day), ts(i), text) for i, name, day, text in files], FILES)
        return corrections.apply_files(spark, lk, base, given, registry, f"{run:08d}-0000-4000-8000-000000000000", RUN + dt.timedelta(days=run), numTrees=2)

    first = [(1, "a.csv", 5, csv_text(10, 90, 20)), (2, "b.csv", 5, csv_text(30, 80)), (3, "A.csv", 5, csv_text(40)), (4, "c.csv", 5, csv_text("abc"))]
    assert deliver(1, *first) is not None
    assert maths() == {1: ("a.csv", 10), 2: ("a.csv", 90), 3: ("a.csv", 20), 4: ("b.csv", 30), 5: ("b.csv", 80), 6: ("A.csv", 40)}
    before, loads = rows(), len(wh.records())

    # The same files again, an older version that comes late, and a rejected correction change nothing.
    assert deliver(2, *first) is None
    assert deliver(3, (7, "a.csv", 4, csv_text(1)), (8, "b.csv", 9, csv_text("x"))) is None
    assert rows() == before and len(wh.records()) == loads
    rejected = spark.read.parquet(f"{lk.quarantine}/batch_id=00000003-0000-4000-8000-000000000000").collect()
    assert [(r.landing_id, r.reasons) for r in rejected] == [(8, ["non_numeric_scores", "no_kept_lines"])]

    # Of two new versions only the latest accepted one loads; equal export times are told apart by the id.
    deliver(4, (9, "a.csv", 6, csv_text(11)), (10, "a.csv", 6, csv_text(12, 13, education="new level")), (11, "a.csv", 7, "h\n1"), (12, "c.csv", 6, csv_text(50)))
    assert maths() == {4: ("b.csv", 30), 5: ("b.csv", 80), 6: ("A.csv", 40), 7: ("a.csv", 12), 8: ("a.csv", 13), 9: ("c.csv", 50)}
    after = rows()
    assert all(after[k] == before[k] for k in (4, 5, 6))
    assert {r.parental_education for r in wh.table("dim_demographics").collect()} == {"high school", "new level"}
