"""Command line: run one job over a tables folder and write its result.

    python -m netkpi.cli link_daily_report --tables /data/tables --out /data/out/report \\
        --param day=2026-03-31 [--master local[8]] [--format parquet|csv]
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = ["netkpi.plans.links", "netkpi.plans.huawei", "netkpi.plans.nokia", "netkpi.plans.access",
               "netkpi.plans.files", "netkpi.plans.probes", "netkpi.plans.schedule", "netkpi.plans.outages", "netkpi.plans.changes", "netkpi.streaming.sessions"]


def find_job(name: str):
    for m in JOB_MODULES:
        mod = importlib.import_module(m)
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="netkpi")
    ap.add_argument("job")
    ap.add_argument("--tables", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    ap.add_argument("--master", default="local[*]")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = ap.parse_args(argv)

    from netkpi.session import build_session

    spark = build_session(args.master)
    params = dict(p.split("=", 1) for p in args.param)
    df = find_job(args.job)(spark, args.tables, **params)
    w = df.write.mode("overwrite")
    if args.format == "csv":
        w.option("header", True).option("sep", ";").csv(args.out)
    else:
        w.parquet(args.out)


if __name__ == "__main__":
    main()
