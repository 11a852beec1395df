"""Overtaken landings against a pairwise count on small made-up timestamps."""

from __future__ import annotations

import datetime as dt
import random

from riskmart.operators.arrival import out_of_order_landings, overtaken_counts
from riskmart.schemas import LANDED_FILES


def made_up_landings(spark, n=300, seed=5):
    rng = random.Random(seed)
    base = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        exported = base + dt.timedelta(hours=rng.randint(0, 400))
        delay = rng.choice([0, 1, 2, 3, 5]) if rng.random() < 0.8 else rng.randint(24, 600)
        rows.append((i, f"f{i}.csv", exported, exported + dt.timedelta(hours=delay), "a,b,c,d,e,f,g,h"))
    rows.append((n, "tie.csv", rows[0][2], rows[0][3], "a,b,c,d,e,f,g,h"))  # exact tie with landing 0
    return spark.createDataFrame(rows, LANDED_FILES), rows


def pairwise(rows):
    return {l[0]: sum(1 for m in rows if m[2] > l[2] and m[3] < l[3]) for l in rows}


def test_counts_match_pairwise_for_one_and_many_buckets(spark):
    df, rows = made_up_landings(spark)
    expected = pairwise(rows)
    for bucket_rows in (1000, 25, 7):
        got = {r["landing_id"]: r["overtaken_by"] for r in overtaken_counts(df, bucket_rows).collect()}
        assert got == expected


def test_report_rows_and_delay(spark):
    df, rows = made_up_landings(spark)
    expected = {k: v for k, v in pairwise(rows).items() if v > 0}
    report = {r["landing_id"]: r for r in out_of_order_landings(df, bucket_rows=20).collect()}
    assert set(report) == set(expected)
    for landing_id, r in report.items():
        assert r["overtaken_by"] == expected[landing_id]
        assert r["delay_seconds"] == int((r["landed_at"] - r["exported_at"]).total_seconds())
