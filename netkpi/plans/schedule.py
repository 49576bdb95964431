"""Scheduled runs: which finished days each cell KPI feed publishes, and which days' reports can run.

Every feed runs hourly but works on the hour that lies its delay back, so late
counters are in.  Only the run that reaches a day's last hour publishes, and it
writes that day alone.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkpi.functions.expressions import day_range
from netkpi.operators.cleaning import with_processing_window
from netkpi.plans import huawei, nokia
from netkpi.session import run_folder
from netkpi.sources.io import table_or_empty, write_parquet

RUN_DAY = "2026-04-01"

# Hours that each feed's counters may take to arrive.
DELAY_HOURS = {"huawei_15min": 12, "huawei_hourly": 7, "nokia_hourly": 6}
KPI_JOBS: dict[str, Callable[[SparkSession, str, str | None], DataFrame]] = {
    "huawei_15min": huawei.huawei_15min_kpis, "huawei_hourly": huawei.huawei_hourly_kpis, "nokia_hourly": nokia.nokia_hourly_kpis}

KPI_TABLE = ("site string, cell string, tech string, enodeid bigint, period_start_time timestamp_ntz, "
             "vol double, thrput double, ccusers double, user_thrput double, run_time timestamp_ntz, date date")


def due_feeds(spark: SparkSession, run_time: str) -> list[tuple[str, str]]:
    """(feed, day) of the days that the run at ``run_time`` finishes."""
    run = spark.range(1).select(F.lit(run_time).cast("timestamp_ntz").alias("run_time"))
    due = []
    for feed, delay in DELAY_HOURS.items():
        window = with_processing_window(run, F.col("run_time"), delay).first()
        if window.day_closed:
            due.append((feed, dt.datetime.strptime(window.day_key, "%Y%m%d").date().isoformat()))
    return due


def publish_due_feeds(spark: SparkSession, tables: str, out: str, run_time: str) -> list[tuple[str, str]]:
    """One scheduled run: write the finished day of every feed that is due and return (feed, day).

    Each feed has its own table under ``out``, partitioned by date.  A repeated
    run replaces its day; all other days stay as they are.
    """
    due = due_feeds(spark, run_time)
    for feed, day in due:
        kpis = KPI_JOBS[feed](spark, tables, day).where(day_range(F.col("period_start_time"), day))
        stamped = kpis.withColumns({"run_time": F.lit(run_time).cast("timestamp_ntz"), "date": F.to_date("period_start_time")})
        write_parquet(stamped, os.path.join(out, feed), ["date"])
    return due


def published_kpis(spark: SparkSession, out: str) -> DataFrame:
    """The KPI rows of all feeds under ``out``; a feed that hasn't published yet has none."""
    feeds = [table_or_empty(spark, os.path.join(out, feed), KPI_TABLE).withColumn("feed", F.lit(feed)) for feed in DELAY_HOURS]
    return reduce(DataFrame.unionByName, feeds)


def cell_kpi_scheduled_run(spark: SparkSession, tables: str, run_day: str = RUN_DAY) -> DataFrame:
    """What one day of hourly runs publishes: each feed's latest finished day of cell KPIs."""
    out = run_folder(spark, "scheduled-kpis")
    for hour in range(24):
        publish_due_feeds(spark, tables, out, f"{run_day} {hour:02d}:00:00")
    return published_kpis(spark, out).select("feed", "run_time", "site", "cell", "tech", "enodeid", "period_start_time",
                                             "vol", "thrput", "ccusers", "user_thrput")


def readiness(spark: SparkSession, kpi_tables: dict[str, str]) -> DataFrame:
    """How much of each day the feeds' KPI tables hold, and which access reports can run.

    A report is ready once both vendors have any period of the day.  A table
    that isn't written yet counts as one without rows.
    """
    periods = reduce(DataFrame.union, [
        table_or_empty(spark, kpi_tables[feed], KPI_TABLE).select(F.lit(feed).alias("feed"), "period_start_time").distinct() for feed in DELAY_HOURS])

    def held(feed: str):
        return F.count(F.when(F.col("feed") == feed, 1)).cast("int")

    days = periods.groupBy(F.to_date("period_start_time").alias("day")).agg(
        held("nokia_hourly").alias("nokia_hours"), held("huawei_hourly").alias("huawei_hours"), held("huawei_15min").alias("huawei_quarters"))
    return days.withColumns({"hourly_ready": (F.col("nokia_hours") > 0) & (F.col("huawei_hours") > 0),
                             "quarter_hour_ready": (F.col("nokia_hours") > 0) & (F.col("huawei_quarters") > 0)})


def access_report_readiness(spark: SparkSession, tables: str) -> DataFrame:
    """Write all KPI tables and list the days whose access reports can run."""
    out = run_folder(spark, "kpi-tables")
    paths = {feed: os.path.join(out, feed) for feed in KPI_JOBS}
    for feed, job in KPI_JOBS.items():
        write_parquet(job(spark, tables, None).withColumn("date", F.to_date("period_start_time")), paths[feed], ["date"])
    return readiness(spark, paths)
