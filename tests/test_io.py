"""Readers and writers: round trips through fresh folders, screening of damaged files."""

import datetime as dt
import gzip
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkpi.operators import cleaning
from netkpi.sources import io as nio


def _dir():
    return tempfile.mkdtemp(prefix="netkpi-io-")


def test_delimited_round_trip(spark):
    d = _dir()
    df = spark.createDataFrame([("a", 1.5), ("NULL", None), ("c", -2.0)], "name string, v double")
    nio.write_delimited(df, os.path.join(d, "out"), sep=";", compression="gzip")
    back = nio.read_delimited(spark, os.path.join(d, "out"), df.schema, sep=";")
    assert sorted(back.collect(), key=str) == sorted([("a", 1.5), (None, None), ("c", -2.0)], key=str)
    missing = nio.read_delimited(spark, os.path.join(d, "nope"), df.schema, missing_ok=True)
    assert missing.count() == 0


def test_partition_overwrite_replaces_only_written_days(spark):
    d = os.path.join(_dir(), "kpis")
    a = spark.createDataFrame([(dt.date(2026, 3, 30), 1.0), (dt.date(2026, 3, 31), 2.0)], "date date, v double")
    nio.write_parquet(a, d, ["date"])
    b = spark.createDataFrame([(dt.date(2026, 3, 31), 5.0)], "date date, v double")
    nio.write_parquet(b, d, ["date"])
    got = {r.date: r.v for r in spark.read.parquet(d).collect()}
    assert got == {dt.date(2026, 3, 30): 1.0, dt.date(2026, 3, 31): 5.0}


def _gz(path, text, truncate=False):
    data = gzip.compress(text.encode())
    with open(path, "wb") as f:
        f.write(data[: len(data) // 2] if truncate else data)


def test_counter_files_by_family_and_truncated_file_dropped(spark):
    d = _dir()
    # Made-up counter files for the test: two families with different counters, one truncated copy.
    h1 = "Result Time,Granularity Period,Object Name,Reliability,1526728261\n"
    h2 = "Result Time,Granularity Period,Object Name,Reliability,1526727379,1526727380\n"
    _gz(os.path.join(d, "HOST1_pmresult_1_15_202603310000_202603310015.csv.gz"),
        h1 + "2026-03-31 00:00,15,Cell Name=a,Reliable,900\n")
    _gz(os.path.join(d, "HOST1_pmresult_2_15_202603310000_202603310015.csv.gz"),
        h2 + "2026-03-31 00:00,15,Cell Name=a,Reliable,4,NIL\n")
    _gz(os.path.join(d, "HOST2_pmresult_1_15_202603310000_202603310015.csv.gz"),
        h1 + "".join(f"2026-03-31 00:00,15,Cell Name=b{i},Reliable,{i}\n" for i in range(2000)), truncate=True)
    _gz(os.path.join(d, "HOST3_pmresult_1_15_202603310000_202603310015.csv.gz"),
        "Result Time,Granularity Period,Object Name,Reliability\n2026-03-31 00:00,15,Cell Name=c,Reliable\n")
    _gz(os.path.join(d, "HOST4_pmresult_1_15_202603310000_202603310015.csv.gz"), "")
    files = spark.createDataFrame([(os.path.join(d, n), int(n.split("_")[2])) for n in sorted(os.listdir(d))],
                                  "path string, family long")
    rows = {(r.object_name, r.counter_id): r.value for r in nio.read_counter_files(spark, files).collect()}
    assert rows == {("Cell Name=a", 1526728261): "900", ("Cell Name=a", 1526727379): "4",
                    ("Cell Name=a", 1526727380): "NIL"}


def test_window_ranges_cover_the_window_once():
    found = nio.window_ranges("t", "2026-04-01 00:00:00", "2026-04-01 01:00:00", 2)
    assert found == ["t >= TIMESTAMP '2026-04-01 00:00:00' AND t < TIMESTAMP '2026-04-01 00:30:00'",
                     "t >= TIMESTAMP '2026-04-01 00:30:00' AND t < TIMESTAMP '2026-04-01 01:00:00'"]


def test_zipped_csv_skips_preamble(spark):
    d = _dir()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        # A made-up probe export for the test.
        z.writestr("r.csv", "x\nx\nx\nx\nx\nDate,Time,eNodeB Name,Extra\n2026-03-31,00:15 DST,10_000_ENB,1\n")
    with open(os.path.join(d, "BSTWAMP_R00_20260331.zip"), "wb") as f:
        f.write(buf.getvalue())
    out = nio.read_zipped_csv(spark, d, ["Date", "Time", "eNodeB Name", "Sender Index"]).collect()
    assert [tuple(r) for r in out] == [("BSTWAMP_R00_20260331.zip", "2026-03-31", "00:15 DST", "10_000_ENB", None)]


def test_element_list_reader_keeps_file_order(spark):
    d = _dir()
    with open(os.path.join(d, "list.txt"), "w") as f:
        f.write("Equipo;Puerta;Descripcion;Pestana;Tipo;Actualizado\nA;1;x;T;f;d\n")
    rows = nio.read_element_list(spark, os.path.join(d, "list.txt")).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [0, 1] and rows[1].line.startswith("A;1")


def test_new_files_land_once(spark):
    src, base = _dir(), _dir()
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write("k,v\nx,1\n")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])
    sink, ckpt = os.path.join(base, "s"), os.path.join(base, "c")
    nio.ingest_new_files(spark, src, schema, sink, ckpt, options={"header": "true"})
    with open(os.path.join(src, "b.csv"), "w") as f:
        f.write("k,v\ny,2\n")
    nio.ingest_new_files(spark, src, schema, sink, ckpt, options={"header": "true"})
    nio.ingest_new_files(spark, src, schema, sink, ckpt, options={"header": "true"})
    assert sorted((r.k, r.file_name) for r in spark.read.parquet(sink).collect()) == [("x", "a.csv"), ("y", "b.csv")]


def test_report_extract_is_one_ordered_file(spark):
    d = os.path.join(_dir(), "x")
    df = spark.createDataFrame([(3, "c"), (12, "a"), (11, "b")], "total int, site string")
    nio.write_report_extract(df, d, ["total", "site"], where="total > 9")
    parts = [p for p in os.listdir(d) if p.endswith(".csv")]
    assert len(parts) == 1
    assert open(os.path.join(d, parts[0])).read().splitlines() == ["total;site", "11;b", "12;a"]


def test_cleaning_operators(spark):
    df = spark.createDataFrame([("nan", 1, -2.0, None), (None, 2, 3.0, 4.0), ("x", 1, None, None)],
                               "alias string, ifadmin int, a double, b double")
    assert cleaning.drop_sentinels(df, ["alias"]).count() == 2
    assert cleaning.require_not_null(df, ["a", "b"], how="all").count() == 2
    assert cleaning.up_interfaces(df).count() == 2
    assert [r.a for r in cleaning.sanitize_negatives(df, ["a"], 0.0).orderBy("ifadmin", "alias").collect()] \
        == [0.0, None, 3.0]
    w = cleaning.with_processing_window(spark.range(1), F.lit("2026-04-01 05:10:00").cast("timestamp_ntz"), 6).first()
    assert (w.day_key, w.hour_key, w.day_closed) == ("20260331", "23", True)
    expected = spark.createDataFrame([("R00",), ("R01",)], "region string")
    seen = spark.createDataFrame([("R00",), ("R00",)], "region string")
    bad = {r.region: r.n for r in cleaning.check_inputs(seen, ["region"], expected, 1, 1).collect()}
    assert bad == {"R00": 2, "R01": 0}


def test_files_far_older_than_the_newest_are_landed(spark):
    src, sink, ckpt = _dir(), os.path.join(_dir(), "out"), _dir()
    for name, days_old in (("new", 0), ("old", 30), ("older", 400)):
        path = os.path.join(src, f"{name}.csv")
        with open(path, "w") as f:
            f.write(f"k\n{name}\n")
        when = dt.datetime.now().timestamp() - days_old * 86_400
        os.utime(path, (when, when))
    nio.ingest_new_files(spark, src, T.StructType().add("k", "string"), sink, ckpt, options={"header": "true"})
    assert {r.k for r in spark.read.parquet(sink).collect()} == {"new", "old", "older"}
