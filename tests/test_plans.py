"""Physical plans: filters reach the scans, no Python UDFs, column pruning."""

import datetime as dt
import os

import pytest

from netkpi.operators.rollup import hierarchy_totals
from netkpi.plans import links
from netkpi.sources.tables import read_table
from tests.jobs import job


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["link_daily_report", "link_clean_5min", "huawei_15min_kpis", "nokia_hourly_kpis",
                                  "access_report_hourly", "access_report_15min", "interface_changes"])
def test_no_python_in_plan(spark, tables, name):
    p = plan(job(name)(spark, tables))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_day_filter_and_projection_reach_the_scan(spark, tables):
    # The cleaning stores these samples once; this is the plan that reads the source.
    traffic, inventory = (read_table(spark, tables, t) for t in ("link_traffic", "link_inventory"))
    text = plan(links.known_links(links.day_samples(traffic, ["2026-04-01"]), links.latest_inventory(inventory)))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date" in text or "In(file_date" in text
    assert "ReadSchema: struct<devif:bigint,time:string,input:double,output:double,file_date:date>" in text


def test_hour_filter_reaches_counter_scan(spark, tables):
    text = plan(job("nokia_hour_extract")(spark, tables))
    assert "GreaterThanOrEqual(period_start_time" in text


def test_link_cleaning_has_no_window_over_a_whole_series(spark, tables):
    # Statistics are partial aggregates; a hot link is reduced before any shuffle.
    # The one kind of window runs over counted values, not over samples.
    text = plan(job("link_clean_5min")(spark, tables))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert "HashAggregate" in text and all("Window [sum(__count" in line for line in windows)


def test_subtotals_move_each_rate_once_for_all_levels(spark):
    slot = dt.datetime(2026, 3, 31)
    series = spark.createDataFrame([(1, slot, "IN", 2.0), (2, slot, "IN", 3.0)], "devif long, slot_start timestamp_ntz, direccion string, mbps double")
    inventory = spark.createDataFrame([(d, *"cijklmno", 1.0) for d in (1, 2)], "devif long, empresa string, instancia_0 string, instancia_1 string, "
                                      "instancia_2 string, localidad_a string, localidad_b string, extremo_a string, extremo_b string, capacidad double")
    totals = hierarchy_totals(series, inventory)
    moved = [line for line in plan(totals).splitlines() if "Exchange hashpartitioning" in line and "slot_start" in line]
    assert len(moved) == 1 and {(r.bw_mbps, r.capacidad) for r in totals.collect()} == {(5.0, 2.0)}
