"""Scheduled runs, stored days and archive loads: what one run writes, and that repeating it changes nothing."""

import csv
import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from netkpi.operators.rollup import hierarchy_totals
from netkpi.plans import archives, changes, huawei, links, nokia, publish, schedule
from netkpi.plans.probes import VALUE_COLUMNS
from tests.compare import diff, rows_of_spark

FIRST_RUN = 493_056 * 3600  # a full hour in seconds


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def counts(df, *keys):
    return {tuple(r)[:-1]: r[-1] for r in df.groupBy(*keys).count().collect()}


def test_each_feed_publishes_once_its_last_hour_is_old_enough(spark):
    due = {f"{h:02d}": schedule.due_feeds(spark, f"2026-04-01 {h:02d}:00:00") for h in range(24)}
    assert {h: d for h, d in due.items() if d} == {
        "05": [("nokia_hourly", "2026-03-31")], "06": [("huawei_hourly", "2026-03-31")], "11": [("huawei_15min", "2026-03-31")]}


def test_scheduled_day_holds_the_feeds_rows_of_that_day(spark, tables):
    got = schedule.cell_kpi_scheduled_run(spark, tables).persist()
    day = F.to_date("period_start_time") == F.lit("2026-03-31").cast("date")
    columns = ["site", "cell", "tech", "period_start_time", "vol", "thrput", "ccusers", "user_thrput"]
    jobs = {"huawei_15min": huawei.huawei_15min_kpis, "huawei_hourly": huawei.huawei_hourly_kpis, "nokia_hourly": nokia.nokia_hourly_kpis}
    for feed, job in jobs.items():
        mine, wanted = got.where(F.col("feed") == feed).select(columns), job(spark, tables).where(day).select(columns)
        assert mine.exceptAll(wanted).isEmpty() and wanted.exceptAll(mine).isEmpty() and not wanted.isEmpty()
    assert got.where("feed = 'huawei_15min' and enodeid is not null").isEmpty()


def test_repeated_run_replaces_its_day_alone(spark, tables, tmp_path):
    out = str(tmp_path)
    schedule.publish_due_feeds(spark, tables, out, "2026-04-01 05:00:00")
    schedule.publish_due_feeds(spark, tables, out, "2026-04-02 05:00:00")
    before = counts(schedule.published_kpis(spark, out), "date", "run_time")
    assert len(before) == 2
    schedule.publish_due_feeds(spark, tables, out, "2026-04-01 05:00:00")
    assert counts(schedule.published_kpis(spark, out), "date", "run_time") == before


def test_readiness_waits_for_tables_that_are_not_written(spark, tables, tmp_path):
    paths = {feed: f"{tmp_path}/{feed}" for feed in schedule.DELAY_HOURS}
    assert schedule.readiness(spark, paths).isEmpty()
    rows = [("a", dt.datetime(2026, 4, 1, h)) for h in (0, 0, 1)] + [("b", dt.datetime(2026, 4, 1, 0))]
    spark.createDataFrame(rows, "cell string, period_start_time timestamp_ntz").write.parquet(paths["nokia_hourly"])
    assert [tuple(r) for r in schedule.readiness(spark, paths).collect()] == [(dt.date(2026, 4, 1), 2, 0, 0, False, False)]
    spark.createDataFrame(rows[:1], "cell string, period_start_time timestamp_ntz").write.parquet(paths["huawei_15min"])
    assert [tuple(r) for r in schedule.readiness(spark, paths).collect()] == [(dt.date(2026, 4, 1), 2, 0, 1, False, True)]


def test_week_is_built_from_stored_days_without_samples(spark, tables, tmp_path):
    store, inventory_only = f"{tmp_path}/days", f"{tmp_path}/tables"
    days = links.week_days(2026, 14)
    for day in days[:2], days[2:], days[1:2]:  # a repeated day replaces itself
        links.store_days(spark, tables, store, list(day))
    spark.read.parquet(f"{tables}/link_inventory.parquet").write.parquet(f"{inventory_only}/link_inventory.parquet")
    for job in links.link_week_utilisation, links.link_weekly_peak_by_company, links.link_weekly_report:
        stored, direct = job(spark, inventory_only, store=store), job(spark, tables)
        assert diff(rows_of_spark(stored), rows_of_spark(direct)) is None


def test_missing_capacities_and_rates_count_as_nothing(spark):
    labels = {"empresa": "e", "instancia_0": "t", "instancia_1": "i", "instancia_2": "j", "localidad_a": "l", "extremo_a": "a", "localidad_b": "b", "extremo_b": "x"}
    inventory = spark.createDataFrame([(1, None, *labels.values())], "devif long, capacidad double, " + ", ".join(f"{c} string" for c in labels))
    series = spark.createDataFrame([(1, 1, "IN", 5.0), (1, 1, "OUT", None)], "devif long, slot_start int, direccion string, mbps double")
    found = hierarchy_totals(series, inventory, [(7, [])])
    assert {(r.direccion, r.capacidad, r.bw_mbps) for r in found.collect()} == {("IN", 0.0, 5.0), ("OUT", 0.0, 0.0)}


def _archive(folder, name, rows):
    text = io.StringIO()
    csv.writer(text).writerows([["report"], VALUE_COLUMNS, *rows])
    with zipfile.ZipFile(os.path.join(folder, name), "w") as z:
        z.writestr("probes.csv", text.getvalue())


def test_archives_are_loaded_once(spark, tmp_path):
    """Made-up probe archives: a good one, a region with two, one that arrives later, one that isn't listed."""
    folder, table, ledger = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ledger")
    os.mkdir(folder)
    good = ["2026-04-01", "10:15", "site, 1", "3", "20", "10", "15", "90", "100"]
    _archive(folder, "P_R01_20260401.zip", [good, good, [*good[:8], ""], ["", *good[1:]]])
    _archive(folder, "P_R02_20260401.zip", [good])
    _archive(folder, "P_R09_20260401.zip", [good])
    names = ["P_R01_20260401.zip", "P_R02_20260401.zip", "P_R02_20260401_resent.zip", "P_R03_20260401.zip", "P_R04_20261341.zip"]
    listing = spark.createDataFrame([(f"twamp/{n}",) for n in names], "path string")

    def load():
        failed = archives.load_archives(spark, listing, folder, table, ledger, preamble=1)
        return [tuple(r) for r in failed.collect()], counts(archives.loaded_measurements(spark, table), "region")

    day = dt.date(2026, 4, 1)
    assert load() == ([("R02", day, 2)], {("R01",): 2})
    assert load() == ([("R02", day, 2)], {("R01",): 2})
    _archive(folder, "P_R03_20260401.zip", [good])
    assert load() == ([("R02", day, 2)], {("R01",): 2, ("R03",): 1})
    assert archives.loaded_measurements(spark, table).first().enodeb == "site, 1"


def test_changes_run_by_run_equal_the_whole_feed(spark, tables, tmp_path):
    """Three runs land a made-up third of the files each; every run is done twice."""
    counters, dictionary = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("huawei_counters", "counter_dictionary"))
    values = huawei.counter_values(counters, dictionary, 15).withColumn("run", F.pmod(F.xxhash64("file_name"), F.lit(3)).cast("int")).persist()
    hour = F.timestamp_seconds(F.lit(FIRST_RUN) + F.col("run") * 3600)
    whole = changes.kpi_changes(huawei.cell_maxima(values.withColumn("run_time", hour), also=("run_time",)))
    store, feed = str(tmp_path / "maxima"), []
    for run in range(3):
        when = spark.range(1).select(F.timestamp_seconds(F.lit(FIRST_RUN + run * 3600)).cast("string")).first()[0]
        twice = [rows_of_spark(changes.land_maxima(spark, values.where(F.col("run") == run), store, when, run)) for _ in range(2)]
        assert diff(*twice) is None
        feed += twice[0]
    assert diff(feed, rows_of_spark(whole)) is None
    assert len({r[1:5] for r in feed if r[5] == "new"}) == sum(r[5] == "new" for r in feed) and any(r[5] == "corrected" for r in feed)
    assert diff(rows_of_spark(changes.current_kpis(spark, store)), rows_of_spark(huawei.huawei_15min_kpis(spark, tables))) is None


def test_counter_hours_take_the_topology_of_their_hour(spark, tables, tmp_path):
    """A made-up later version renames every site; earlier hours keep the old names."""
    day = "2026-03-31"
    path = publish.publish_cell_topology(spark, tables, str(tmp_path), f"{day} 00:00:00")
    renamed = nokia.cell_topology(spark, tables).withColumns({"site": F.lit("new"), "version": F.lit(2026033112)})
    renamed.write.mode("append").partitionBy("version").parquet(path)
    found = nokia.kpis_with_stored_topology(spark, tables, path, day).persist()
    assert {(r.hour < 12, r.new) for r in found.select(F.hour("period_start_time").alias("hour"), (F.col("site") == "new").alias("new")).distinct().collect()} == {(True, False), (False, True)}
    assert found.count() == nokia.nokia_hourly_kpis(spark, tables, day).count()
    assert nokia.kpis_with_stored_topology(spark, tables, path, "2026-03-30").isEmpty()  # before the first version


def test_links_without_an_a_end_have_no_series(spark):
    """Made-up busy links: one is listed without its A end, one isn't listed in the newest version."""
    start = dt.datetime(2026, 3, 31)
    samples = spark.createDataFrame([(start.date(), d, start, 50.0, 60.0) for d in (1, 2, 3)],
                                    "file_date date, devif long, ts timestamp_ntz, input_mbps double, output_mbps double")
    inventory = spark.createDataFrame([("network_headers_v10.csv", 1, "a"), ("network_headers_v10.csv", 2, None), ("network_headers_v9.csv", 3, "a")],
                                      "file_name string, devif long, extremo_a string")
    assert [r.devif for r in links.clean_series(samples, inventory).collect()] == [1]
