"""Properties checked against brute-force pandas versions on generated series."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from netkpi.operators.rollup import hierarchy_totals
from netkpi.operators.timeseries import impute_mean, replace_high_outliers
from netkpi.plans.huawei import merge_counters

T0 = dt.datetime(2026, 3, 31)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
# Whole-number rates keep the quartile arithmetic exact, so fence ties compare equal on both sides.
values = st.one_of(st.none(), st.integers(0, 10_000).map(float))
series = st.lists(st.tuples(st.integers(1, 3), values), min_size=1, max_size=25)


def _brute_clean(rows):
    df = pd.DataFrame(rows, columns=["k", "v"]).astype({"v": "float64"})
    df["v"] = df.groupby("k")["v"].transform(lambda s: s.fillna(s.mean()))

    def outliers(s):
        q1, q3 = s.quantile(0.25), s.quantile(0.75)
        return s.mask(s > q3 + 1.5 * (q3 - q1), s.mean())

    df["v"] = df.groupby("k")["v"].transform(outliers)
    return sorted((int(k), None if pd.isna(v) else round(float(v), 6)) for k, v in zip(df.k, df.v))


@SETTINGS
@given(series)
def test_imputation_and_outliers_match_pandas(spark, rows):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "k long, t int, v double")
    out = replace_high_outliers(impute_mean(df, ["k"], ["v"]), ["k"], ["v"])
    got = sorted((r.k, None if r.v is None else round(r.v, 6)) for r in out.collect())
    assert got == _brute_clean(rows)


@SETTINGS
@given(series, st.integers(1, 4))
def test_result_ignores_row_order_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "k long, t int, v double")
    a = sorted(map(tuple, replace_high_outliers(df, ["k"], ["v"]).collect()))
    b = sorted(map(tuple, replace_high_outliers(df.repartition(parts).orderBy("v"), ["k"], ["v"]).collect()))
    assert a == b


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 3), st.floats(0, 100, allow_nan=False)),
                min_size=1, max_size=30))
def test_subtotal_peak_between_member_peak_and_sum_of_peaks(spark, rows):
    s = spark.createDataFrame([(d, T0 + dt.timedelta(minutes=5 * t), "IN", v) for d, t, v in rows],
                              "devif long, slot_start timestamp_ntz, direccion string, mbps double")
    s = s.groupBy("devif", "slot_start", "direccion").max("mbps").withColumnRenamed("max(mbps)", "mbps")
    inv = spark.createDataFrame([(d, "Co", "T0", "I1", "I2", "LA", "ea", "LB", "eb", 1.0) for d in range(1, 5)],
                                "devif long, empresa string, instancia_0 string, instancia_1 string, "
                                "instancia_2 string, localidad_a string, extremo_a string, localidad_b string, "
                                "extremo_b string, capacidad double")
    peaks = [r[1] for r in s.groupBy("devif").max("mbps").collect()]
    total = hierarchy_totals(s, inv).where("total = 7").first().bw_mbps
    assert max(peaks) - 1e-9 <= total <= sum(peaks) + 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["x", "y"]), values), min_size=1, max_size=20))
def test_counter_merge_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "cell string, counter string, value double")
    once = merge_counters(df, ["cell"])
    twice = merge_counters(once, ["cell"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40)), min_size=1, max_size=40),
       st.integers(0, 400), st.sampled_from([0.1, 0.25, 0.5, 0.75, 0.9]))
def test_exact_percentiles_equal_spark_percentile(spark, small_rows, big_n, p):
    import random

    from pyspark.sql import functions as F

    from netkpi.operators.quantiles import exact_percentiles
    rnd = random.Random(big_n)
    # Group 9 is large for accuracy 10, so its value is read from a sketch bracket.
    rows = [(k, float(v)) for k, v in small_rows] + [(9, float(rnd.randint(0, 60))) for _ in range(big_n)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: (r.p0, r.p1) for r in exact_percentiles(df, ["k"], "v", [p, 1 - p], accuracy=10).collect()}
    want = {r.k: tuple(r.a) for r in df.groupBy("k").agg(
        F.percentile("v", F.array(F.lit(p), F.lit(1 - p))).alias("a")).collect()}
    assert got == want
