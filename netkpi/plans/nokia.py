"""Vendor B: managed-object topology, counter merge, hourly extract and cell KPIs.

Counters come from several tables and two databases; a cell's row for one
hour can be split across tables and repeated across databases, so the merge
takes the largest value per counter, cell and hour.  The cell topology is
derived from the managed objects' distinguished names and names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netkpi.functions.expressions import UNKNOWN, day_range, dn_entries, dn_map, ratio, row_sum, site_code, technology
from netkpi.sources.tables import NOKIA_COUNTERS, read_table

TOPOLOGY_DAY = "2026-03-31"
EXTRACT_HOUR = "2026-03-31 10:00:00"
CELL_CLASSES = ["NRCEL", "LNCEL", "WCEL"]
TOPOLOGY_TABLE = "co_gid bigint, site string, co_name string, tech string, version bigint"
QCI_VOLUMES = [f"ip_tput_vol_dl_qci_{i}" for i in range(1, 10)]


# --- managed objects -------------------------------------------------------------

def _objects(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "managed_objects")


def dn_classes(spark: SparkSession, tables: str) -> DataFrame:
    """One row per object, database and DN class with its id; a repeated class keeps its last id."""
    mo = _objects(spark, tables).where(F.col("co_dn").isNotNull())
    e = mo.select("co_gid", "source_db", F.explode(dn_entries(F.col("co_dn"))).alias("e"))
    return e.groupBy("co_gid", "source_db", F.col("e.cls").alias("class")) \
        .agg(F.max_by("e.value", "e.pos").alias("value"))


def with_topology(mo: DataFrame) -> DataFrame:
    """Class map, technology and both site-code variants of each object."""
    return mo.withColumn("classes", dn_map(F.col("co_dn"))).withColumns({
        "tech": technology(F.col("classes")),
        "site_hourly": site_code(F.col("co_name"), False),
        "site_daily": site_code(F.col("co_name"), True)})


def object_technology(spark: SparkSession, tables: str) -> DataFrame:
    """Radio technology of each object from the classes in its DN."""
    mo = with_topology(_objects(spark, tables).where(F.col("co_dn").isNotNull()).dropDuplicates())
    return mo.where(F.col("tech").isNotNull()).select("co_gid", "source_db", "tech")


def site_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Site code of each object name, in the hourly and the daily variant."""
    mo = _objects(spark, tables).where(F.col("co_name").isNotNull()).dropDuplicates()
    return mo.select("co_gid", "source_db", "co_name",
                     site_code(F.col("co_name"), False).alias("site_hourly"),
                     site_code(F.col("co_name"), True).alias("site_daily"))


def cell_topology_of(mo: DataFrame) -> DataFrame:
    """Radio cells with site, name and technology, one row per ``co_gid``.

    Lab sites (``730...``) and unrecognised sites are dropped; an object seen
    in both databases keeps the row of the smaller database name.
    """
    t = with_topology(mo.where(F.col("co_dn").isNotNull() & F.col("co_name").isNotNull()))
    is_cell = F.exists(F.map_keys("classes"), lambda k: k.isin(*CELL_CLASSES))
    t = t.where(is_cell & F.col("tech").isNotNull() & (F.col("site_hourly") != UNKNOWN)
                & ~F.col("site_hourly").startswith("730"))
    best = t.groupBy("co_gid").agg(F.min_by(F.struct(
        F.col("site_hourly").alias("site"), "co_name", "tech"), "source_db").alias("b"))
    return best.select("co_gid", "b.site", "b.co_name", "b.tech")


def cell_topology(spark: SparkSession, tables: str) -> DataFrame:
    """Vendor B cell topology for joining counters."""
    return cell_topology_of(_objects(spark, tables))


def object_topology(spark: SparkSession, tables: str, day: str = TOPOLOGY_DAY) -> DataFrame:
    """Daily object topology: every object with a technology and a site, one column per DN class.

    The snapshot is stored under the next day's date.  The class columns are
    the classes present in the data (a small, bounded set of names).
    """
    mo = with_topology(_objects(spark, tables).where(F.col("co_dn").isNotNull() & F.col("co_name").isNotNull()))
    mo = mo.where(F.col("tech").isNotNull() & (F.col("site_daily") != UNKNOWN))
    classes = sorted(r[0] for r in mo.select(F.explode(F.map_keys("classes"))).distinct().collect())
    cols = [F.col("classes").getItem(c).alias(c) for c in classes]
    return mo.select("co_gid", "source_db", "co_dn", "co_name", F.col("site_daily").alias("site"), "tech",
                     *cols, F.date_add(F.lit(day).cast("date"), 1).alias("snapshot_date"))


def topology_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Objects the daily topology rejects: no technology, or no recognisable site."""
    mo = with_topology(_objects(spark, tables).where(F.col("co_dn").isNotNull() & F.col("co_name").isNotNull()))
    reason = F.when(F.col("tech").isNull(), "no_technology").when(F.col("site_daily") == UNKNOWN, "no_site")
    counts = mo.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").count()
    reasons = mo.sparkSession.createDataFrame([("no_technology",), ("no_site",)], "reason string")
    return F.broadcast(reasons).join(counts, "reason", "left") \
        .select("reason", F.coalesce("count", F.lit(0)).cast("long").alias("n_objects"))


# --- counters ------------------------------------------------------------------------

def merge_cell_counters(counters: DataFrame) -> DataFrame:
    """One row per cell and hour with the largest value of every counter."""
    c = counters.withColumn("co_gid", F.coalesce("lncel_id", "wcel_id", "nrcel_gid")) \
        .where(F.col("co_gid").isNotNull())
    return c.groupBy("co_gid", "period_start_time").agg(*[F.max(x).alias(x) for x in NOKIA_COUNTERS])


def nokia_counters_merged(spark: SparkSession, tables: str) -> DataFrame:
    """Counter rows of all tables and both databases merged per cell and hour."""
    return merge_cell_counters(read_table(spark, tables, "nokia_counters"))


def closed_hours(counters: DataFrame) -> DataFrame:
    """(source_table, hour H) where the table has a row in ``[H + 1h, H + 2h)``.

    Exact without pairing rows: per table and clock hour the earliest and
    latest times are kept; ``[H + 1h, H + 2h)`` meets the clock hour after
    H's (at or after ``H + 1h``) and the one after that (before ``H + 2h``).
    """
    t = counters.select("source_table", "period_start_time").distinct()
    b = t.groupBy("source_table", F.date_trunc("hour", "period_start_time").alias("__b")) \
        .agg(F.min("period_start_time").alias("__lo"), F.max("period_start_time").alias("__hi"))
    h = t.withColumn("__b", F.date_trunc("hour", "period_start_time"))
    one, two = F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 2 HOURS")
    b1 = b.select("source_table", (F.col("__b") - one).alias("__b"), F.col("__hi").alias("__hi1"))
    b2 = b.select("source_table", (F.col("__b") - two).alias("__b"), F.col("__lo").alias("__lo2"))
    j = h.join(b1, ["source_table", "__b"], "left").join(b2, ["source_table", "__b"], "left")
    ok = (F.col("__hi1") >= F.col("period_start_time") + one) | (F.col("__lo2") < F.col("period_start_time") + two)
    return j.where(ok).select("source_table", "period_start_time")


def closed_counter_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Complete hours of each counter table: the following hour already has data."""
    return closed_hours(read_table(spark, tables, "nokia_counters", ["source_table", "period_start_time"]))


def hour_extract(counters: DataFrame, hour: str) -> DataFrame:
    """Rows of hour ``H`` of every table whose next hour already has a row."""
    h = F.lit(hour).cast("timestamp_ntz")
    one, two = F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 2 HOURS")
    ts = F.col("period_start_time")
    ready = counters.where((ts >= h + one) & (ts < h + two)).select("source_table").distinct()
    rows = counters.where((ts >= h) & (ts < h + one))
    return rows.join(ready, "source_table", "left_semi")


def nokia_hour_extract(spark: SparkSession, tables: str, hour: str = EXTRACT_HOUR) -> DataFrame:
    """Hourly extract of each counter table, taken only once the next hour has data."""
    c = read_table(spark, tables, "nokia_counters")
    return hour_extract(c, hour).select("source_db", "source_table", "period_start_time", "lncel_id",
                                        "wcel_id", "nrcel_gid", *NOKIA_COUNTERS)


def write_hour_extract(extract: DataFrame, folder: str, hour: str) -> None:
    """One gzip ';'-separated CSV with header per table and hour; other hours in ``folder`` stay."""
    stamp = hour[:13].replace("-", "").replace(" ", "")
    extract.withColumn("hour", F.lit(stamp)).repartition("source_table").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("source_table", "hour").option("header", True).option("sep", ";").option("compression", "gzip").csv(folder)


def hour_stamp(time) -> Column:
    """A time's hour as the number ``yyyyMMddHH``, which also names the topology written for it."""
    return F.date_format(time, "yyyyMMddHH").cast("long")


def topology_in_force(hours: DataFrame, versions: DataFrame) -> DataFrame:
    """(hour, version): for each hour the newest version that isn't later; hours before the first have none.

    Both sides list distinct hours, so the window runs over the calendar and not over data.
    """
    marks = hours.select("hour", F.lit(None).cast("long").alias("version")).unionByName(versions.select(F.col("version").alias("hour"), "version"))
    upto = F.max("version").over(Window.orderBy("hour").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = marks.select("hour", F.col("version").isNull().alias("asked"), upto.alias("version"))
    return found.where(F.col("asked") & F.col("version").isNotNull()).select("hour", "version")


def kpis_with_stored_topology(spark: SparkSession, tables: str, topology: str, day: str | None = None) -> DataFrame:
    """Hourly KPIs in which each counter hour takes the cells' sites and names from the topology in force then.

    ``topology`` is the table with one ``version`` an hour that the topology job writes.
    """
    counters = read_table(spark, tables, "nokia_counters")
    if day:
        counters = counters.where(day_range(F.col("period_start_time"), day))
    merged = merge_cell_counters(counters).withColumn("hour", hour_stamp(F.col("period_start_time")))
    cells = spark.read.schema(TOPOLOGY_TABLE).parquet(topology)
    known = topology_in_force(counters.select(hour_stamp(F.col("period_start_time")).alias("hour")).distinct(), cells.select("version").distinct())
    return cell_kpis(merged.join(known, "hour"), cells, ["co_gid", "version"])


def cell_kpis(merged: DataFrame, cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hourly 4G and 3G KPIs per cell from merged counters and the cell topology.

    4G: volume is the sum of the QCI volumes / 1e6 (0 when all are NULL),
    users ``rrc_connected_ue_max`` (NULL as 0).  3G: volume
    ``(received_hs_macd_bits + 8 (pri + sec)) / 1e3`` (NULL if any term is),
    users ``max_hsdpa_users_in_cell``, per-user throughput from the HSDPA
    counters.  Throughput is volume over 3,600 s.  Both sides have ``keys``,
    the cell id if not given.
    """
    j = merged.join(cells, keys or ["co_gid"]).withColumn("tech", F.upper("tech")).where(F.col("tech").isin("4G", "3G"))
    lte = F.col("tech") == "4G"
    vol_4g = row_sum(QCI_VOLUMES) / 1_000_000
    vol_3g = (F.col("received_hs_macd_bits")
              + 8 * (F.col("mc_hsdpa_orig_data_pri") + F.col("mc_hsdpa_orig_data_sec"))) / 1_000
    vol = F.when(lte, vol_4g).otherwise(vol_3g)
    users = F.when(lte, F.coalesce("rrc_connected_ue_max", F.lit(0.0))).otherwise(F.col("max_hsdpa_users_in_cell"))
    k = j.select("site", F.col("co_name").alias("cell"), "tech", F.col("co_gid").alias("enodeid"),
                 "period_start_time", vol.alias("vol"), users.alias("ccusers"),
                 "hsdpa_orig_data", "hsdpa_buff_with_data_per_tti")
    k = k.withColumn("thrput", F.col("vol") / 3600)
    ut_3g = ratio(F.col("hsdpa_orig_data") * 8 * 500, F.col("hsdpa_buff_with_data_per_tti")) / 1000
    ut = F.when(lte, ratio(F.col("thrput"), F.col("ccusers"))).otherwise(ut_3g)
    return k.select("site", "cell", "tech", "enodeid", "period_start_time", "vol", "thrput", "ccusers",
                    ut.alias("user_thrput"))


def nokia_hourly_kpis(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """Vendor B hourly per-cell KPIs for 4G and 3G, of all days or one."""
    counters = read_table(spark, tables, "nokia_counters")
    if day:
        counters = counters.where(day_range(F.col("period_start_time"), day))
    return cell_kpis(merge_cell_counters(counters), cell_topology(spark, tables))
