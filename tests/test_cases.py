"""Hand-computed cases for the edge rules, on small rows built here (odd rows included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from netkpi.functions import expressions as X
from netkpi.operators.rollup import LINK_LEVELS, hierarchy_totals
from netkpi.operators.timeseries import active_series, impute_mean, replace_high_outliers, upsample_ffill
from netkpi.plans import access, huawei, links, nokia
from netkpi.streaming import sessions

T0 = dt.datetime(2026, 3, 31, 0, 0)


def one(df):
    return [tuple(r) for r in df.collect()]


def test_impute_mean_fills_with_series_mean(spark):
    df = spark.createDataFrame([(1, 0, 10.0), (1, 1, None), (1, 2, 20.0), (2, 0, None)], "k long, t int, v double")
    out = dict(((r.k, r.t), r.v) for r in impute_mean(df, ["k"], ["v"]).collect())
    assert out == {(1, 0): 10.0, (1, 1): 15.0, (1, 2): 20.0, (2, 0): None}


@pytest.mark.parametrize("truncate,expected", [(False, 28.2), (True, 28.0)])
def test_high_outlier_becomes_mean(spark, truncate, expected):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([10.0, 10.0, 10.0, 10.0, 101.0])],
                               "k long, t int, v double")
    out = {r.t: r.v for r in replace_high_outliers(df, ["k"], ["v"], truncate=truncate).collect()}
    assert out[4] == pytest.approx(expected) and out[0] == 10.0


def test_mean_exactly_five_is_inactive(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (1, 4.0, 5.0), (2, 6.0, None)], "k long, a double, b double")
    assert sorted(r.k for r in active_series(df, ["k"], "a", "b").collect()) == [2]


def _inv(spark, rows):
    return spark.createDataFrame(
        [(d, "Co", "T0", "I1", "I2", "LA", "ea", "pa", "desc", "LB", eb, None, cap) for d, eb, cap in rows],
        "devif long, empresa string, instancia_0 string, instancia_1 string, instancia_2 string, "
        "localidad_a string, extremo_a string, pta_a string, descripcion string, localidad_b string, "
        "extremo_b string, pta_b string, capacidad double")


def test_peak_of_sums_not_sum_of_peaks(spark):
    series = spark.createDataFrame(
        [(1, T0, "IN", 10.0), (1, T0 + dt.timedelta(minutes=5), "IN", 50.0),
         (2, T0, "IN", 40.0), (2, T0 + dt.timedelta(minutes=5), "IN", 5.0)],
        "devif long, slot_start timestamp_ntz, direccion string, mbps double")
    inv = _inv(spark, [(1, "unknow", 1.0), (2, "eb", 2.0), (3, "eb", 7.0)])
    out = {r.total: (r.bw_mbps, r.capacidad) for r in hierarchy_totals(series, inv).collect()}
    assert out[7] == (55.0, 3.0)
    assert out[107] == (40.0, 2.0)
    assert len(out) == len({c for c, _ in LINK_LEVELS})


def test_inventory_link_without_samples_is_one_null_detail_row(spark):
    series = spark.createDataFrame([(1, T0, "IN", 10.0), (1, T0, "OUT", 3.0)],
                                   "devif long, slot_start timestamp_ntz, direccion string, mbps double")
    inv = _inv(spark, [(1, "eb", 1.0), (9, "eb", 4.0), (None, "eb", 2.0)])
    d = links.detail_peaks(series, inv)
    rows = sorted(((r.devif or 0), r.direccion or "", r.bw_mbps) for r in d.collect())
    assert rows == [(0, "", None), (1, "IN", 10.0), (1, "OUT", 3.0), (9, "", None)]


def _detail(spark):
    p1, p2 = T0, T0 + dt.timedelta(hours=1)
    rows = [("s", "c1", "4G", p1, 1.0, 1.0, 3.0, 0.0), ("s", "c1", "4G", p2, 1.0, 1.0, 1.0, 0.0),
            ("s", "c2", "4G", p1, 1.0, 1.0, 2.0, 0.0), ("s", "c2", "4G", p2, 1.0, 1.0, 6.0, 0.0)]
    return spark.createDataFrame(rows, "site string, cell string, tech string, period_start_time timestamp_ntz, "
                                       "vol double, thrput double, ccusers double, user_thrput double")


def test_access_user_rules(spark):
    d = _detail(spark)
    lvl2 = {r.period_start_time: r.ccusers for r in access.site_period_rollup(d).where("total = 2").collect()}
    assert sorted(lvl2.values()) == [3.0, 6.0]
    assert access.site_daily(d, "2026-03-31").where("total = 11").first().ccusers == 7.0
    assert access.network_daily(d, "2026-03-31", "sum").where("total = 14").first().ccusers == 12.0
    assert access.network_daily(d, "2026-03-31", "max").where("total = 14").first().ccusers == 7.0


def test_upsample_repeats_and_stops_at_last_hour(spark):
    df = spark.createDataFrame([("c", T0, 4.0), ("c", T0 + dt.timedelta(hours=1), 8.0), ("d", T0, None)],
                               "cell string, period_start_time timestamp_ntz, vol double")
    out = upsample_ffill(df, ["cell"], "period_start_time", ["vol"]).where("cell = 'c'").orderBy("period_start_time")
    assert [r.vol for r in out.collect()] == [4.0, 4.0, 4.0, 4.0, 8.0]


def test_cell_capture_and_classification(spark):
    # Object names below are made up for the test.
    df = spark.createDataFrame([("X/Cell:Cell Name=13_045_4G_A-1, eNodeB ID=77",), ("Label=l1va2_3",),
                                ("gNodeB Function Name=13_045_5G",), ("Board=zzz",)], "object_name string")
    out = {r.object_name: (r.cell, r.enodeid, r.site, r.tech) for r in huawei.with_cell(df).collect()}
    assert out["X/Cell:Cell Name=13_045_4G_A-1, eNodeB ID=77"] == ("13_045_4g_a-1", 77, "13_045", "4G")
    assert out["gNodeB Function Name=13_045_5G"] == ("13_045_5g", None, "13_045", "5G")
    assert out["Board=zzz"] == ("", None, None, None)
    cells = spark.createDataFrame([("l1va2_3",)], "cell string")
    site, tech = X.classify_cell(F.col("cell"))
    assert one(cells.select(site, tech)) == [("l1va2", "4G")]


def test_dn_last_class_wins_and_technology(spark):
    df = spark.createDataFrame([("ROOT-0/MRBTS-1/NRBTS-2/NRCEL-3-x",), ("ROOT-0/RNC-1/WBTS/WCEL-4/WCEL-5",)], "dn string")
    m = df.select(X.dn_map(F.col("dn")).alias("m")).select(F.col("m")["NRCEL"], F.col("m")["WCEL"],
                                                            X.technology(F.col("m")))
    assert one(m) == [("3", None, "5G"), (None, "5", "3G")]


def test_site_codes(spark):
    df = spark.createDataFrame([("13I_045",), ("13_045_1234",), ("AB12_345-1",), ("lab",)], "n string")
    out = one(df.select(X.site_code(F.col("n")), X.site_code(F.col("n"), True)))
    assert out == [("13I_045", "13i_045"), ("13_234", "13_234"), ("AB12_345", "AB12_345"), ("unknow", "unknow")]


def test_link_key(spark):
    df = spark.createDataFrame([("PE-01.Core", "Gi 0/0/1")], "d string, p string")
    assert one(df.select(X.link_key(F.col("d"), F.col("p")))) == [("pe01coregi0&1&0&1&1",)]


def test_number_parsing(spark):
    df = spark.createDataFrame([("NIL", "12.7", "40000"), (" 7 ", "-0.5", "12")], "a string, b string, c string")
    out = one(df.select(X.to_number("a"), X.to_number("b", "int"), X.to_number("c", "smallint")))
    assert out == [(None, 12, None), (7.0, 0, 12)]


def test_ambiguous_local_time_takes_dst_offset(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 4, 6, 23, 30),)], "t timestamp_ntz")
    got = df.select(F.date_format(X.localize(F.col("t")), "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert got == "2024-04-07 02:30:00"


def test_huawei_lte_kpis(spark):
    v = spark.createDataFrame(
        [("f", "Cell Name=13_045_4G_A-1, eNodeB ID=77", T0, "L.Thrp.bits.DL", 900_000_000.0),
         ("f", "Cell Name=13_045_4G_A-1, eNodeB ID=77", T0, "L.Traffic.User.Max", 4.0),
         ("f", "Cell Name=13_045_4G_B-1, eNodeB ID=77", T0, "L.Thrp.bits.DL", 900_000_000.0)],
        "file_name string, object_name string, period timestamp_ntz, counter string, value double")
    out = {r.cell: (r.vol, r.thrput, r.ccusers, r.user_thrput) for r in huawei.kpis_15min(v).collect()}
    assert out["13_045_4g_a-1"] == (900.0, 1.0, 4.0, 0.25)
    assert out["13_045_4g_b-1"] == (900.0, 1.0, 0.0, None)


def test_nokia_volume_when_counters_missing(spark):
    from netkpi.sources.tables import NOKIA_COUNTERS
    cols = ", ".join(f"{c} double" for c in NOKIA_COUNTERS)
    merged = spark.createDataFrame([(1, T0) + (None,) * len(NOKIA_COUNTERS), (2, T0) + (None,) * len(NOKIA_COUNTERS)],
                                   f"co_gid long, period_start_time timestamp_ntz, {cols}")
    cells = spark.createDataFrame([(1, "s", "c4", "4G"), (2, "s", "c3", "3G")],
                                  "co_gid long, site string, co_name string, tech string")
    out = {r.tech: r.vol for r in nokia.cell_kpis(merged, cells).collect()}
    assert out == {"4G": 0.0, "3G": None}


def test_numeric_versions(spark):
    inv = spark.createDataFrame([("network_headers_v9.csv", 1), ("network_headers_v10.csv", 2),
                                 ("network_headers_v11.csv.bak", 3)], "file_name string, devif long")
    assert [r.devif for r in links.latest_inventory(inv).collect()] == [2]


def test_snapshot_delta_ignores_case_and_punctuation(spark):
    def snap(rows):
        return spark.createDataFrame(rows, "devif long, ifalias string") \
            .withColumn("check", X.comparison_key(F.col("ifalias")))
    cur = snap([(1, "link-a1"), (2, "link-b2"), (3, None)])
    prev = snap([(1, "Link_A 1"), (2, "link-c2"), (3, None)])
    out = sorted((r.devif, r.status) for r in links.snapshot_delta(cur, prev, ["devif", "check"]).collect())
    assert out == [(2, "DELETE"), (2, "NEW")]
    assert links.snapshot_delta(cur, cur, ["devif", "check"]).count() == 0


def _messages(spark, rows):
    from netkpi.sources.tables import SCHEMAS
    return spark.createDataFrame(rows, SCHEMAS["session_feed"])


def _msg(offset, cells, erab, imsi="001", cell="10_A"):
    # A made-up session record for the test.
    return (1, 0, offset, dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc), 1_775_000_000_000, 1_775_000_100_000,
            imsi, cell, 1.0, 0.0, 0.0, cells, erab)


def test_duration_cap_rejects_whole_message(spark):
    b = [(1, 2, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0)]
    rows = [_msg(1, [("a", -90.0, 10), ("b", -91.0, 50_000_001)], b), _msg(2, [("a", -90.0, 50_000_000)], b),
            _msg(3, [], b), _msg(4, [("a", -90.0, 1)], b, imsi="x1"), _msg(5, [("a", -90.0, 1)], b, cell="A1")]
    c = {r.kafka_offset: r.reason for r in sessions.classify(_messages(spark, rows)).collect()}
    assert c == {1: "duration_cap", 2: None, 3: "missing_field", 4: "bad_imsi", 5: "bad_cell"}


def test_first_bearer_goes_to_first_cell(spark):
    b = [(1, 2, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0), (9, 9, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0)]
    rows = sessions.session_rows(_messages(spark, [_msg(1, [("a", -90.0, 10), ("b", -91.0, 20)], b)]))
    out = {r.nrcells_nrcelllabel: (r.nrerab_nruplinkvolumebytes, r.nrerab_overallaveragedownlinkthroughput)
           for r in rows.collect()}
    assert out == {"a": (1, 8.0), "b": (0, 0.0)}
    r = rows.first()
    assert r.date_starttime == "2026-03-31 23:33:20+0000" and r.id == "a-001-1775000000000"


def test_time_matrix_round_trip(spark):
    from netkpi.operators.timeseries import from_time_matrix, to_time_matrix
    long = spark.createDataFrame([(1, "IN", T0, 5.0), (1, "IN", T0 + dt.timedelta(minutes=5), 7.0),
                                  (2, "OUT", T0, None), (1, "IN", T0, 9.0)],
                                 "devif long, direccion string, slot_start timestamp_ntz, mbps double")
    m = to_time_matrix(long, ["devif", "direccion"], "slot_start", "mbps")
    back = from_time_matrix(m, ["devif", "direccion"]).where("mbps IS NOT NULL")
    assert sorted((r.devif, r.slot_start, r.mbps) for r in back.collect()) == [(1, T0, 9.0),
                                                                              (1, T0 + dt.timedelta(minutes=5), 7.0)]


def test_join_families_merges_before_joining(spark):
    from netkpi.operators.timeseries import join_families
    a = spark.createDataFrame([("c", 1, 5.0), ("c", 1, 7.0), ("d", 1, 1.0)], "cell string, p int, x double")
    b = spark.createDataFrame([("c", 1, 2.0), ("c", 1, 3.0)], "cell string, p int, y double")
    out = sorted(map(tuple, join_families([a, b], ["cell", "p"]).collect()))
    assert out == [("c", 1, 7.0, 3.0), ("d", 1, 1.0, None)]


def test_decode_json_feed(spark):
    from netkpi.sources.tables import SCHEMAS
    # A made-up message for the test.
    raw = spark.createDataFrame([(3, '{"imsi": "001", "nr_cells": [{"nr_cell_label": "a", "duration_ms": 5}]}')],
                                "broker_id int, value string")
    schema = SCHEMAS["session_feed"]
    body = type(schema)([f for f in schema.fields if f.name not in ("broker_id",)])
    r = sessions.decode_feed(raw, body).first()
    assert r.broker_id == 3 and r.imsi == "001" and r.nr_cells[0].nr_cell_label == "a"


def test_service_follows_the_snapshot_in_force(spark):
    stamp = dt.datetime
    samples = [(dt.date(2026, 3, d), devif, stamp(2026, 3, d, 1, minute), rate, None)
               for d in (1, 3, 5) for devif, minute, rate in ((1, 0, 10.0), (1, 2, 30.0), (2, 1, 5.0), (2, 5, 32.0), (9, 0, 1.0))]
    snapshots = [(dt.date(2026, 3, 2), 1, "b", "#ISP north"), (dt.date(2026, 3, 2), 1, "a", None), (dt.date(2026, 3, 2), 1, "a", "#tv"),
                 (dt.date(2026, 3, 2), 2, "a", "#TV south"), (dt.date(2026, 3, 4), 2, "a", "x cache")]
    found = links.service_traffic(
        spark.createDataFrame(samples, "file_date date, devif long, ts timestamp_ntz, input_mbps double, output_mbps double"),
        spark.createDataFrame(snapshots, "snapshot_date date, devif long, operador string, ifalias string"))
    assert {(r.day.day, r.operador, r.service, r.direccion, r.interfaces, r.bw_mbps) for r in found.collect()} == {
        (1, "unknow", "unknow", "IN", 3, 36.0), (3, "a", "tv", "IN", 2, 35.0), (3, "unknow", "unknow", "IN", 1, 1.0),
        (5, "a", "cache", "IN", 1, 32.0), (5, "unknow", "unknow", "IN", 2, 31.0)}


def test_site_quality_takes_the_earliest_busiest_hour(spark):
    hour = [dt.datetime(2026, 3, 1, h) for h in range(4)]
    detail = [("S", "a", "4G", hour[1], 2.0, 0.0, 3.0, 4.0), ("S", "b", "4G", hour[1], 3.0, 0.0, 1.0, 8.0),
              ("S", "a", "4G", hour[2], 5.0, 0.0, 9.0, 9.0), ("s", "c", "4G", hour[3], 0.0, 0.0, 0.0, 0.0), ("T", "d", "4G", hour[0], 1.0, 0.0, 1.0, 1.0)]
    probes = [(hour[0], "s_enb", 1, 10, 90, 100), (hour[0], "s_enb", 1, 10, 90, 100), (hour[1], "S_ENB", 2, 20, 100, 100), (hour[1], "X_ENB", 2, 20, 1, 1)]
    found = access.site_quality(
        spark.createDataFrame(detail, "site string, cell string, tech string, period_start_time timestamp_ntz, vol double, thrput double, ccusers double, user_thrput double"),
        spark.createDataFrame(probes, "datetime timestamp_ntz, enodeb string, twamp_id int, rtt_means int, rx_packets int, tx_packets int"))
    rows = {r.site: r[2:] for r in found.collect()}
    assert rows["S"][:5] == (10.0, hour[1], 4.0, 6.0, 15.0) and rows["S"][5] == pytest.approx(0.05)
    assert rows["s"][:5] == (0.0, hour[3], 0.0, 0.0, 15.0) and rows["T"] == (1.0, hour[0], 1.0, 1.0, None, None)
