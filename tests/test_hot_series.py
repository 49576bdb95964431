"""A hot link (150,000 samples in one day) goes through the real cleaning and matches a pandas brute force."""

import datetime as dt

import numpy as np
import pandas as pd

from netkpi.plans import links


def _brute(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in ("input_mbps", "output_mbps"):
        df[c] = df.groupby("devif")[c].transform(lambda s: s.fillna(s.mean()))
    act = df.assign(m=df[["input_mbps", "output_mbps"]].max(axis=1)).groupby("devif")["m"].mean()
    df = df[df.devif.isin(act[act > 5].index)].copy()
    for c in ("input_mbps", "output_mbps"):
        def fix(s):
            q1, q3 = s.quantile(0.25), s.quantile(0.75)
            return s.mask(s > q3 + 1.5 * (q3 - q1), s.mean())
        df[c] = df.groupby("devif")[c].transform(fix)
    df["slot_start"] = df.ts.dt.floor("5min")
    return df.groupby(["devif", "slot_start"], as_index=False)[["input_mbps", "output_mbps"]].max()


def test_hot_link_day_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    day = dt.datetime(2026, 3, 31)
    parts = []
    for devif, n in [(1, 150_000), (2, 288), (3, 288), (4, 50)]:
        ts = day + pd.to_timedelta(np.sort(rng.integers(0, 86_400, n)), unit="s")
        vin = rng.gamma(2.0, 40.0, n).round(3)
        vout = rng.gamma(2.0, 30.0, n).round(3)
        vin[rng.random(n) < 0.01] *= 40          # spikes
        vin[rng.random(n) < 0.02] = np.nan       # missing
        if devif == 4:
            vin, vout = vin / 100, vout / 100    # an inactive link
        parts.append(pd.DataFrame({"devif": devif, "ts": ts, "input_mbps": vin, "output_mbps": vout}))
    pdf = pd.concat(parts, ignore_index=True)
    samples = spark.createDataFrame(pdf.assign(file_date=day.date()).astype({"devif": "int64"})) \
        .selectExpr("file_date", "devif", "cast(ts as timestamp_ntz) ts", "input_mbps", "output_mbps") \
        .replace(float("nan"), None)
    inventory = spark.createDataFrame([("network_headers_v1.csv", d, "a") for d in (1, 2, 3, 4)],
                                      "file_name string, devif long, extremo_a string")
    got = links.clean_series(samples, inventory).toPandas().sort_values(["devif", "slot_start"])
    want = _brute(pdf).sort_values(["devif", "slot_start"])
    assert list(got.devif.unique()) == [1, 2, 3]
    assert len(got) == len(want)
    for c in ("input_mbps", "output_mbps"):
        np.testing.assert_allclose(got[c].to_numpy(), want[c].to_numpy(), rtol=1e-9)
