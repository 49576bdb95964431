"""Laws of the file, preview and completeness jobs, checked on the sample tables and built rows."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netkpi.functions.expressions import parse_time
from netkpi.plans import huawei, links, nokia
from netkpi.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_preview_rows_are_input_rows_and_reproducible(spark, tables):
    a = huawei.counter_sample_preview(spark, tables, 10, seed=7)
    b = huawei.counter_sample_preview(spark, tables, 10, seed=7)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert len(rows_a) == 10 and rows_a == sorted(map(tuple, b.collect()), key=str)
    assert a.exceptAll(read_table(spark, tables, "huawei_counters")).count() == 0


T0 = dt.datetime(2026, 3, 31)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 6 * 60)), min_size=1, max_size=25))
def test_closed_hours_match_brute_force(spark, rows):
    times = [(t, T0 + dt.timedelta(minutes=m)) for t, m in rows]
    df = spark.createDataFrame(times, "source_table string, period_start_time timestamp_ntz")
    got = sorted(map(tuple, nokia.closed_hours(df).collect()))
    distinct = set(times)
    want = sorted((t, h) for t, h in distinct
                  if any(u == t and h + dt.timedelta(hours=1) <= n < h + dt.timedelta(hours=2) for u, n in distinct))
    assert got == want


def test_wall_clock_times_in_a_skipped_hour_stay(spark):
    """Clocks in Santiago skip from 00:00 to 01:00 on 2026-09-06."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([("2026-09-06 00:30:00",), ("2026-09-06 00:30",), (None,)], "t string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
        found = [r[0] for r in rows.select(parse_time("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2026-09-06 00:30:00", None, None]


def test_weekly_report_has_every_link_on_every_day(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    detail = links.link_weekly_report(spark, tables).where("total = 0")
    daily = {r["n"] for r in detail.select("fecha", *links.REPORT_COLUMNS[:6]).distinct().groupBy("fecha").agg(F.count("*").alias("n")).collect()}
    assert detail.select("fecha").distinct().count() == 7 and len(daily) == 1
