"""Vendor A's 15-minute KPIs kept current while counter files land, with a feed of every change.

A KPI follows from the largest counter values of its cell and period, and a
maximum can take in new files without the old ones.  So each run keeps only the
maxima of the files it landed.  A run reads the stored maxima of the days that
its files touch, and no counter file is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netkpi.plans.files import base_name
from netkpi.plans.huawei import CELL_KEYS, KPI_COUNTERS, KPIS, cell_maxima, counter_values, kpis_of_maxima
from netkpi.sources.tables import read_table
from netkpi.streaming.parts import merge_parts, read_parts, write_part

FEED = "counters"


def landing_times(listing: DataFrame) -> DataFrame:
    """(file_name, run_time): the first full hour at or after the file was first seen."""
    seen = listing.groupBy(base_name(F.col("path")).alias("file_name")).agg(F.min("modified_at").alias("seen"))
    hours = F.ceil(F.unix_micros("seen") / F.lit(3_600_000_000))
    return seen.select("file_name", F.timestamp_seconds(hours * 3600).alias("run_time"))


def kpi_changes(maxima: DataFrame) -> DataFrame:
    """Every KPI row that a run added or altered, from the counter maxima of each run's own files.

    The window holds one row per run that brought files for a cell's period, a handful at most.
    """
    runs = Window.partitionBy(*CELL_KEYS).orderBy("run_time")
    upto = maxima.withColumns({c: F.max(c).over(runs) for c in KPI_COUNTERS})
    kpis = F.struct(*KPIS)
    rows = kpis_of_maxima(upto).withColumn("before", F.lag(kpis).over(runs))
    change = F.when(F.col("before").isNull(), "new").when(~F.col("before").eqNullSafe(kpis), "corrected")
    return rows.withColumn("change", change).where(F.col("change").isNotNull()).select("run_time", *CELL_KEYS, "change", *KPIS)


def land_maxima(spark: SparkSession, values: DataFrame, store: str, run_time: str, run: int) -> DataFrame:
    """Take one run's new counter ``values`` into ``store`` and return the KPI rows they changed.

    ``run`` numbers the runs upwards.  A repeated run replaces its own maxima and returns the same rows.
    """
    at = F.lit(run_time).cast("timestamp")
    new = cell_maxima(values).withColumns({"run_time": at, "start_date": F.to_date("period_start_time")}).persist()
    try:
        touched = [str(r.start_date) for r in new.select("start_date").distinct().collect()]
        merge_parts(spark, store, FEED, run, touched)
        write_part(new, store, FEED, run)
    finally:
        new.unpersist()
    held = read_parts(spark, store, touched)
    return kpi_changes(new if held is None else held).where(F.col("run_time") == at)


def current_kpis(spark: SparkSession, store: str) -> DataFrame | None:
    """The KPI table after the last run; None before the first."""
    held = read_parts(spark, store)
    if held is None:
        return None
    merged = held.groupBy(*CELL_KEYS).agg(*[F.max(c).alias(c) for c in KPI_COUNTERS])
    return kpis_of_maxima(merged).select(*CELL_KEYS, *KPIS)


def cell_kpi_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """All changes that the hourly runs over the listed counter files make, worked out in one pass."""
    values = counter_values(read_table(spark, tables, "huawei_counters"), read_table(spark, tables, "counter_dictionary"), 15)
    landed = values.join(landing_times(read_table(spark, tables, "file_listing")), "file_name")
    return kpi_changes(cell_maxima(landed, also=("run_time",)))
