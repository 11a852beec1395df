"""Stored zone-less times keep their wall-clock value whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from riskmart.functions.expressions import ntz_literal


def test_ntz_literals_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        naive = dt.datetime(2026, 6, 23, 5, 0, 0)
        aware = dt.datetime(2026, 6, 23, 5, 0, 0, tzinfo=dt.timezone(dt.timedelta(hours=2)))
        row = spark.range(1).select(ntz_literal(naive).alias("a"), ntz_literal(aware).alias("b")).first()
        assert row["a"] == naive
        assert row["b"] == dt.datetime(2026, 6, 23, 3, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
