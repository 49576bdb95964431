"""Outages of mobile cells: unbroken stretches of hours without traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netkpi.plans import huawei, nokia

CELL = ["vendor", "site", "cell", "tech"]


def silent_periods(kpis: DataFrame) -> DataFrame:
    """Every longest run of silent hours of each cell in ``kpis`` (vendor, site, cell, tech, period_start_time, vol).

    A cell is silent in an hour without a row of positive volume.  It is watched
    from its first active hour to the last hour that its vendor reported.  Only active
    hours are looked at: each gap between two of them, or after the last, is an
    outage, so no grid of hours is built.
    """
    rows = kpis.where(F.col("site").isNotNull() & F.col("cell").isNotNull())
    # Hours since 1970 on the wall clock, the same in every session time zone.
    hour = F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("period_start_time")) / 3600)
    hours = rows.withColumn("hour", hour)
    active = hours.where(F.col("vol") > 0).select(*CELL, "hour").distinct()
    watched = hours.groupBy("vendor").agg(F.max("hour").alias("end"))
    after = F.lead("hour").over(Window.partitionBy(*CELL).orderBy("hour"))
    gaps = active.withColumn("next", after).join(F.broadcast(watched), "vendor")  # one row a vendor
    gaps = gaps.select(*CELL, (F.col("hour") + 1).alias("first"), (F.coalesce("next", F.col("end") + 1) - 1).alias("last"), F.col("next").isNull().alias("ongoing"))

    def clock(column: str):
        return F.timestamp_add("HOUR", F.col(column).cast("int"), F.lit("1970-01-01").cast("timestamp_ntz"))

    return gaps.where(F.col("first") <= F.col("last")).select(
        *CELL, clock("first").alias("first_hour"), clock("last").alias("last_hour"), (F.col("last") - F.col("first") + 1).cast("int").alias("hours"), "ongoing")


def cell_silent_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Outages of both vendors' cells over all stored hours."""
    vendors = {"nokia": nokia.nokia_hourly_kpis, "huawei": huawei.huawei_hourly_kpis}
    a, b = [job(spark, tables).select(F.lit(vendor).alias("vendor"), "site", "cell", F.upper("tech").alias("tech"), "period_start_time", "vol") for vendor, job in vendors.items()]
    return silent_periods(a.unionByName(b))
