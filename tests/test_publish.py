"""End-to-end runs write what downstream jobs read; reruns replace, checks stop bad inputs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from netkpi import cli
from netkpi.plans import publish


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_kpis_then_access_extract(spark, tables):
    out = tempfile.mkdtemp(prefix="pub-")
    paths = publish.publish_vendor_kpis(spark, tables, out)
    first = spark.read.parquet(paths["nokia_hourly"]).count()
    publish.publish_vendor_kpis(spark, tables, out)
    assert spark.read.parquet(paths["nokia_hourly"]).count() == first
    publish.publish_access_extract(spark, paths, out, "2026-03-31")
    ext = spark.read.option("header", True).option("sep", ";").csv(os.path.join(out, "access_2026-03-31"))
    assert ext.where(F.col("total").cast("int") <= 9).count() == 0 and ext.count() > 0
    with pytest.raises(publish.IncompleteInput):
        publish.publish_access_extract(spark, paths, out, "2027-01-01")


def test_link_report_and_delta_tables(spark, tables):
    out = tempfile.mkdtemp(prefix="pub-")
    publish.publish_link_report(spark, tables, out, "2026-03-31")
    assert spark.read.parquet(os.path.join(out, "link_report")).where("total = 0").count() > 0
    publish.publish_interface_changes(spark, tables, out, "2026-04-05")
    assert spark.read.parquet(os.path.join(out, "interface_delta")).select("delta_date").distinct().count() == 1
    publish.export_link_samples(spark, tables, "2026-03-31", path=os.path.join(out, "samples"))
    assert spark.read.parquet(os.path.join(out, "samples")).count() > 0


def test_hour_extract_writes_complete_tables(spark, tables):
    out = tempfile.mkdtemp(prefix="pub-")
    written = publish.publish_hour_extract(spark, tables, out, "2026-03-31 10:00:00")
    got = spark.read.option("header", True).option("sep", ";").csv(os.path.join(out, "nokia_extract"))
    assert sorted(r.source_table for r in got.select("source_table").distinct().collect()) == written


def test_cli_runs_a_job(spark, tables):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "r")
    cli.main(["link_report_date", "--tables", tables, "--out", out, "--param", "day=2026-03-31"])
    assert spark.read.parquet(out).count() == 1


def test_counter_files_land_once(spark):
    import gzip

    root = tempfile.mkdtemp(prefix="pm-")
    out = tempfile.mkdtemp(prefix="land-")
    # Made-up counter files for the test.
    header = "Result Time,Granularity Period,Object Name,Reliability,1275069201\n"
    names = ["HOST1_pmresult_1275069101_15_202604051000_202604051015.csv.gz",
             "HOST1_pmresult_1275069101_15_202604051015_202604051030.csv.gz"]
    for i, n in enumerate(names):
        with open(os.path.join(root, n), "wb") as f:
            f.write(gzip.compress((header + f"2026-04-05 10:{15 * i:02d},15,Cell Name=a,Reliable,{i}\n").encode()))
    listing = spark.createDataFrame([(n,) for n in names], "path string")
    dictionary = spark.createDataFrame([(1275069101, 1275069201, "L.Thrp.bits.DL")],
                                       "table_id long, counter_id long, counter string")
    ledger, table = os.path.join(out, "ledger"), os.path.join(out, "counters")
    args = (spark, root, listing, dictionary, ledger, table, "2026-04-06 00:00:00")
    assert publish.land_counter_files(*args) == 2
    assert publish.land_counter_files(*args) == 0
    assert spark.read.parquet(table).count() == 2
    # A run that stopped before it wrote the ledger: its rows are there, its entries are not.
    args = (*args[:4], os.path.join(out, "new_ledger"), *args[5:])
    assert publish.land_counter_files(*args) == 0
    assert spark.read.parquet(table).count() == 2


def test_one_day_of_kpis_equals_that_day_of_all(spark, tables):
    every = publish.publish_vendor_kpis(spark, tables, tempfile.mkdtemp(prefix="pub-"))
    one = publish.publish_vendor_kpis(spark, tables, tempfile.mkdtemp(prefix="pub-"), "2026-03-31")
    for name, path in one.items():
        expected, found = spark.read.parquet(every[name]).where("date = '2026-03-31'"), spark.read.parquet(path)
        assert found.count() == expected.count() > 0 and found.exceptAll(expected).isEmpty()
