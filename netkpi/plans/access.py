"""Daily mobile access report: both vendors' cell KPIs rolled up at 8 levels.

Level 0 is the cell-period detail, zero-filled; 1 and 2 roll up per site and
technology, and per site, within each period; 10 is per cell over the day;
11 and 12 are per site (and technology) from busy-period peaks; 13 and 14 are
network totals per technology and overall.  The hourly report sums users
over the day at levels 13 and 14, the 15-minute report takes the peak.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from netkpi.functions.expressions import day_range
from netkpi.operators.timeseries import union_all, upsample_ffill
from netkpi.plans import huawei, nokia, probes
from netkpi.session import materialize

REPORT_DAY = "2026-03-31"
KPIS = ["vol", "thrput", "ccusers", "user_thrput"]


def detail_rows(frames: list[DataFrame], day: str | None) -> DataFrame:
    """Level 0: the vendors' cell-period KPIs of one day (None: of all), zero-filled, upper-case technology."""
    u = union_all([f.select("site", "cell", "tech", "period_start_time", *KPIS) for f in frames])
    if day is not None:
        u = u.where(day_range(F.col("period_start_time"), day))
    u = u.withColumn("tech", F.upper("tech")).fillna(0.0, subset=KPIS)
    return u.where(F.col("site").isNotNull() & F.col("cell").isNotNull()) \
        .select("site", "cell", "tech", "period_start_time", "vol", "thrput", "ccusers", "user_thrput")


def site_period_rollup(detail: DataFrame) -> DataFrame:
    """Levels 1 (site, technology, period) and 2 (site, period) in one grouping-sets pass."""
    g = detail.groupingSets([["site", "tech", "period_start_time"], ["site", "period_start_time"]],
                            "site", "tech", "period_start_time")
    out = g.agg(F.sum("vol").alias("vol"), F.sum("thrput").alias("thrput"),
                F.avg("user_thrput").alias("user_thrput"), F.max("ccusers").alias("ccusers"),
                F.grouping_id().alias("__g"))
    return out.select(F.when(F.col("__g") == 0, 1).otherwise(2).alias("total"), "site", "tech",
                      "period_start_time", "vol", "thrput", "user_thrput", "ccusers")


def _period_text(day: str):
    return F.date_format(F.lit(day).cast("date"), "yyyy-MM-dd")


def cell_daily(detail: DataFrame, day: str) -> DataFrame:
    """Level 10: one row per cell over the day."""
    return detail.groupBy("cell").agg(
        F.max("site").alias("site"), F.max("tech").alias("tech"), F.sum("vol").alias("vol"),
        F.max("thrput").alias("thrput"), F.avg("user_thrput").alias("user_thrput"),
        F.max("ccusers").alias("ccusers")) \
        .select(F.lit(10).alias("total"), "cell", "site", "tech", _period_text(day).alias("period"),
                "vol", "thrput", "user_thrput", "ccusers")


def site_daily(detail: DataFrame, day: str) -> DataFrame:
    """Levels 11 (site) and 12 (site, technology): per-period sums, then the day's peaks."""
    per = detail.groupingSets([["site", "period_start_time"], ["site", "tech", "period_start_time"]],
                              "site", "tech", "period_start_time").agg(
        F.sum("vol").alias("vol"), F.sum("thrput").alias("thrput"), F.avg("user_thrput").alias("user_thrput"),
        F.sum("ccusers").alias("ccusers"), F.grouping_id().alias("__g"))
    day_ = per.groupBy("__g", "site", "tech").agg(
        F.sum("vol").alias("vol"), F.max("thrput").alias("thrput"), F.avg("user_thrput").alias("user_thrput"),
        F.max("ccusers").alias("ccusers"))
    return day_.select(F.when(F.col("__g") == 0, 12).otherwise(11).alias("total"), "site", "tech",
                       _period_text(day).alias("period"), "vol", "thrput", "user_thrput", "ccusers")


def network_daily(detail: DataFrame, day: str, users: str = "sum") -> DataFrame:
    """Levels 13 (technology) and 14 (all): per-period sums, then the day's totals.

    ``users='sum'`` adds users over the day (hourly report) and leaves the
    per-user throughput NULL; ``users='max'`` takes the busy-period peak and the
    mean of per-period mean per-user throughput (15-minute report).
    """
    per = detail.groupingSets([["tech", "period_start_time"], ["period_start_time"]],
                              "tech", "period_start_time").agg(
        F.sum("vol").alias("vol"), F.sum("thrput").alias("thrput"), F.sum("ccusers").alias("ccusers"),
        F.avg("user_thrput").alias("user_thrput"), F.grouping_id().alias("__g"))
    agg_users = F.sum("ccusers") if users == "sum" else F.max("ccusers")
    agg_ut = F.lit(None).cast("double") if users == "sum" else F.avg("user_thrput")
    d = per.groupBy("__g", "tech").agg(F.sum("vol").alias("vol"), F.max("thrput").alias("thrput"),
                                       agg_ut.alias("user_thrput"), agg_users.alias("ccusers"))
    return d.select(F.when(F.col("__g") == 0, 13).otherwise(14).alias("total"), "tech",
                    _period_text(day).alias("period"), "vol", "thrput", "user_thrput", "ccusers")


EXTRACT_COLUMNS = ["site", "cell", "tech", "period_start_time", "vol", "ccusers", "thrput", "user_thrput", "total"]


def daily_extract(detail: DataFrame, day: str, users: str = "sum") -> DataFrame:
    """Levels 10 to 14 stacked with the period as text."""
    parts = [cell_daily(detail, day), site_daily(detail, day), network_daily(detail, day, users)]
    u = union_all([p.withColumnRenamed("period", "period_start_time") for p in parts])
    return u.select(*EXTRACT_COLUMNS)


def full_report(detail: DataFrame, day: str, users: str = "sum") -> DataFrame:
    """All 8 levels stacked, periods as text, ordered by level, site, cell and period."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    detail = materialize(detail)
    lvl0 = detail.withColumn("total", F.lit(0))
    lvl12 = site_period_rollup(detail)
    hourly = union_all([lvl0, lvl12]).withColumn("period_start_time", F.date_format("period_start_time", fmt))
    rep = union_all([hourly.select(*EXTRACT_COLUMNS), daily_extract(detail, day, users)])
    return rep.orderBy("total", F.asc_nulls_last("site"), F.asc_nulls_last("cell"),
                       F.asc_nulls_last("tech"), "period_start_time")


# --- queries -----------------------------------------------------------------------------

def _hourly_detail(spark: SparkSession, tables: str, day: str) -> DataFrame:
    return detail_rows([nokia.nokia_hourly_kpis(spark, tables), huawei.huawei_hourly_kpis(spark, tables, day)], day)


def access_detail_rows(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Level 0 of the hourly access report."""
    return _hourly_detail(spark, tables, day)


def access_site_period_rollup(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Levels 1 and 2 of the hourly access report."""
    return site_period_rollup(_hourly_detail(spark, tables, day))


def access_cell_daily(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Level 10 of the hourly access report."""
    return cell_daily(_hourly_detail(spark, tables, day), day)


def access_site_daily(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Levels 11 and 12 of the hourly access report."""
    return site_daily(_hourly_detail(spark, tables, day), day)


def access_network_daily(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Levels 13 and 14 of the hourly access report (users summed over the day)."""
    return network_daily(_hourly_detail(spark, tables, day), day, "sum")


def access_daily_extract(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """The readable extract: levels 10 to 14 with the period as text."""
    return daily_extract(_hourly_detail(spark, tables, day), day)


def access_report_hourly(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """The hourly access report at all 8 levels."""
    return full_report(_hourly_detail(spark, tables, day), day, "sum")


def grid_15min(hourly_kpis: DataFrame) -> DataFrame:
    """Hourly cell KPIs on a 15-minute grid, forward-filled within each cell."""
    return upsample_ffill(hourly_kpis, ["tech", "site", "cell", "enodeid"], "period_start_time", KPIS,
                          "15 minutes")


def access_15min_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Vendor B hourly KPIs upsampled to 15 minutes for the 15-minute report."""
    g = grid_15min(nokia.nokia_hourly_kpis(spark, tables))
    return g.select("tech", "site", "cell", "enodeid", "period_start_time", "vol", "thrput", "ccusers",
                    "user_thrput")


def access_report_15min(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """The 15-minute access report: upsampled vendor B with vendor A 15-minute KPIs, 8 levels."""
    hourly = nokia.nokia_hourly_kpis(spark, tables, day)  # later days must not fill this one's last hour
    detail = detail_rows([grid_15min(hourly),
                          huawei.huawei_15min_kpis(spark, tables, day)], day)
    return full_report(detail, day, "max")


def write_extract(report: DataFrame, path: str) -> None:
    """Ordered ';'-separated extract of the levels above 9."""
    report.where(F.col("total") > 9).orderBy("total", F.asc_nulls_last("site"), F.asc_nulls_last("cell")) \
        .coalesce(1).write.mode("overwrite").option("header", True).option("sep", ";").csv(path)


def site_quality(detail: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per day and site: traffic, the busiest hour's users and throughput, and the latency and loss of the site's probes.

    The busiest hour is the earliest one with the largest traffic.  A site's
    probes carry its name and ``_ENB`` in any case; without any, their columns are
    NULL.  Repeated measurements count once.
    """
    hours = detail.groupBy("site", "period_start_time").agg(
        F.sum("vol").alias("vol"), F.sum("ccusers").alias("users"), F.avg("user_thrput").alias("thrput"))
    busiest = F.min(F.struct((-F.col("vol")).alias("low"), "period_start_time", "users", "thrput"))
    days = hours.groupBy(F.to_date("period_start_time").alias("day"), "site").agg(F.sum("vol").alias("vol"), busiest.alias("busy"))
    sent = F.sum("tx_packets")
    probed = measurements.distinct().groupBy(F.to_date("datetime").alias("day"), F.lower("enodeb").alias("probe")).agg(
        F.avg("rtt_means").alias("rtt_mean_ms"), F.when(sent > 0, 1 - F.sum("rx_packets") / sent).alias("loss_ratio"))
    named = days.withColumn("probe", F.lower(F.concat("site", F.lit("_ENB"))))
    return named.join(probed, ["day", "probe"], "left").select(
        "day", "site", "vol", F.col("busy.period_start_time").alias("busy_hour"), F.col("busy.users").alias("busy_ccusers"),
        F.col("busy.thrput").alias("busy_user_thrput"), "rtt_mean_ms", "loss_ratio")


def site_quality_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily service quality of every mobile site over all stored hours."""
    detail = detail_rows([nokia.nokia_hourly_kpis(spark, tables), huawei.huawei_hourly_kpis(spark, tables)], None)
    return site_quality(detail, probes.twamp_measurements(spark, tables))


def missing_kpi_days(spark: SparkSession, kpi_tables: dict[str, str], day: str) -> list[str]:
    """Vendors whose date-partitioned KPI table has no rows for ``day`` yet.

    The report for a day waits until this list is empty.
    """
    missing = []
    for vendor, path in kpi_tables.items():
        try:
            there = not spark.read.parquet(path).where(F.col("date") == F.lit(day).cast("date")).isEmpty()
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            there = False  # the table's first day isn't written yet
        if not there:
            missing.append(vendor)
    return missing
