"""Link bandwidth jobs: clean interface samples, peak-bandwidth reports, inventory.

Samples arrive as one file per day (``file_date``) with rates in bit/s.  The
daily report cleans each link's day (known and active links, mean imputation,
high-outlier replacement, 5-minute maxima), then rolls the series up the
inventory hierarchy at 18 levels.  Every job takes the folder holding the
input tables plus its run parameters; defaults are the sample week's dates.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netkpi.functions.expressions import (
    day_range,
    DELTA_ALIAS, EXPORT_ALIAS, MISSING, SUB_INTERFACE, UNKNOWN, clean_rate, comparison_key,
    iso_year, link_key, localize, matches_any, parse_time, short_hostname, week_start)
from netkpi.operators.quantiles import exact_percentiles
from netkpi.operators.rollup import LINK_LEVELS, hierarchy_totals, order_report, report_date
from netkpi.operators.timeseries import (
    active_series, downsample, impute_mean, replace_high_outliers, stack_directions, to_time_matrix)
from netkpi.session import materialize, run_folder
from netkpi.sources.io import table_or_empty, write_parquet
from netkpi.sources.tables import read_table

REPORT_DAY = "2026-03-31"
SNAPSHOT_DAY = "2026-04-05"
WEEK_AS_OF = "2026-04-06"
RATES = ["input_mbps", "output_mbps"]
DAY_SERIES = "devif bigint, slot_start timestamp_ntz, input_mbps double, output_mbps double, file_date date"
INVENTORY_FILE = r"^network_headers_v(\d+)\.csv$"


# --- inventory ------------------------------------------------------------------

def inventory_versions(inventory: DataFrame) -> DataFrame:
    """Inventory rows whose file name carries a numeric version, with that version."""
    v = F.regexp_extract("file_name", INVENTORY_FILE, 1)
    return inventory.where(F.col("file_name").rlike(INVENTORY_FILE)) \
        .withColumn("__version", v.cast("decimal(38,0)"))


def latest_inventory(inventory: DataFrame) -> DataFrame:
    """Rows of the newest inventory file, versions compared as numbers (v10 > v9)."""
    versioned = inventory_versions(inventory)
    newest = versioned.select(F.max("__version")).scalar()
    return versioned.where(F.col("__version") == newest).drop("__version")


def clean_inventory(inventory: DataFrame, missing_a: str = MISSING) -> DataFrame:
    """Report labels of inventory rows that name their A end.

    Text is trimmed; ends and port A are lower-cased, port A loses its quotes;
    a missing B locality or end becomes ``'unknow'``, a missing A locality
    ``missing_a``; other missing labels become ``'nan'``, which forms its own
    group in the report.
    """
    def label(c: str, missing: str = MISSING):
        return F.coalesce(F.trim(F.col(c)), F.lit(missing)).alias(c)

    return inventory.where(F.col("extremo_a").isNotNull()).select(
        "devif",
        label("empresa"), label("instancia_0"), label("instancia_1"), label("instancia_2"),
        label("localidad_a", missing_a),
        F.lower(F.trim("extremo_a")).alias("extremo_a"),
        F.trim(F.regexp_replace(F.lower("pta_a"), "'", "")).alias("pta_a"),
        label("descripcion"),
        label("localidad_b", UNKNOWN),
        F.coalesce(F.lower(F.trim("extremo_b")), F.lit(UNKNOWN)).alias("extremo_b"),
        F.trim("pta_b").alias("pta_b"),
        F.col("capacidad").cast("double").alias("capacidad"))


def report_inventory(spark: SparkSession, tables: str, missing_a: str = MISSING) -> DataFrame:
    return clean_inventory(latest_inventory(read_table(spark, tables, "link_inventory")), missing_a)


# --- samples and cleaning ---------------------------------------------------------

def day_samples(traffic: DataFrame, days: list[str] | None, negatives: str = "null") -> DataFrame:
    """Rows of the given daily files (None: of all) with a strictly parsed time and rates in Mbit/s."""
    if days is not None:
        traffic = traffic.where(F.col("file_date").isin(*[F.lit(d).cast("date") for d in days]))
    return (traffic
            .select("file_date", "devif", parse_time("time").alias("ts"),
                    clean_rate("input", negatives).alias("input_mbps"),
                    clean_rate("output", negatives).alias("output_mbps"))
            .where(F.col("ts").isNotNull()))


def known_links(samples: DataFrame, links: DataFrame) -> DataFrame:
    """Samples of the listed links (semi-join, rows unchanged)."""
    return samples.join(links.select("devif"), "devif", "left_semi")


def clean_series(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """The daily report's cleaning, per link and day, in its required order.

    Links that the latest inventory lists with an A end; NULLs imputed with the link's mean; active links only (mean
    of the larger direction strictly above 5 Mbit/s); high outliers replaced by
    the mean; maximum per 5-minute bucket.  Keys: file_date, devif, slot_start.
    """
    keys = ["file_date", "devif"]
    listed = latest_inventory(inventory).where(F.col("extremo_a").isNotNull())
    s = materialize(known_links(samples, listed))  # the statistics read these few columns, not the source again
    s = impute_mean(s, keys, RATES)
    s = active_series(s, keys, *RATES)
    s = replace_high_outliers(s, keys, RATES)
    return downsample(s, keys, "ts", RATES)


def clean_series_v3(traffic: DataFrame, inventory: DataFrame, days: list[str]) -> DataFrame:
    """The variant job's cleaning: interface filters, active links, truncated means, raw times.

    Negative rates stay; NaN is NULL; no imputation and no resampling; one row
    per link and distinct time with the maxima.
    """
    keys = ["file_date", "devif"]
    up = traffic.where((F.col("ifadmin") == 1)
                       & ~F.col("devname").eqNullSafe(MISSING) & ~F.col("ifalias").eqNullSafe(MISSING)
                       & ~F.col("ifname").eqNullSafe(MISSING))
    s = materialize(known_links(day_samples(up, days, negatives="keep"), latest_inventory(inventory)))
    s = active_series(s, keys, *RATES)
    s = replace_high_outliers(s, keys, RATES, truncate=True)
    return s.groupBy(*keys, "ts").agg(*[F.max(c).alias(c) for c in RATES])


def long_series(series: DataFrame, slot: str = "slot_start") -> DataFrame:
    """(devif, slot, direccion IN/OUT, mbps) from a wide cleaned series."""
    return stack_directions(series.select("devif", slot, *RATES), ["devif", slot])


# --- queries: cleaning steps -----------------------------------------------------

def link_active_set(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Per link: mean over its rows of the larger direction, and whether it exceeds 5 Mbit/s."""
    s = day_samples(read_table(spark, tables, "link_traffic"), [day])
    m = s.groupBy("devif").agg(F.avg(F.greatest(*RATES)).alias("mean_max_mbps"))
    return m.withColumn("active", F.coalesce(F.col("mean_max_mbps") > 5, F.lit(False)))


def link_mean_imputed(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Missing rates filled with the link's daily mean per direction; one row per sample."""
    s = day_samples(read_table(spark, tables, "link_traffic"), [day])
    return impute_mean(s, ["devif"], RATES).select("devif", "ts", *RATES)


def link_outlier_replaced(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """High outliers of each link's day replaced by its mean; one row per sample."""
    s = day_samples(read_table(spark, tables, "link_traffic"), [day])
    return replace_high_outliers(s, ["devif"], RATES).select("devif", "ts", *RATES)


def link_downsampled_5min(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Raw rates reduced to each 5-minute bucket's maximum."""
    s = day_samples(read_table(spark, tables, "link_traffic"), [day])
    return downsample(s, ["devif"], "ts", RATES)


def link_clean_5min(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Cleaned 5-minute series per link for one day, as the daily report sums it."""
    s = day_samples(read_table(spark, tables, "link_traffic"), [day])
    return clean_series(s, read_table(spark, tables, "link_inventory")) \
        .select("devif", "slot_start", *RATES)


def link_clean_raw_v3(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """The variant report's cleaned series at raw timestamps."""
    return clean_series_v3(read_table(spark, tables, "link_traffic"),
                           read_table(spark, tables, "link_inventory"), [day]) \
        .select("devif", "ts", *RATES)


def inventory_latest_version(spark: SparkSession, tables: str) -> DataFrame:
    """The newest inventory file name and its numeric version."""
    v = inventory_versions(read_table(spark, tables, "link_inventory", ["file_name"]))
    top = v.groupBy().agg(F.max_by("file_name", "__version").alias("file_name"),
                          F.max("__version").alias("v"))
    return top.where(F.col("v").isNotNull()) \
        .select("file_name", F.col("v").try_cast("int").alias("version"))


def keyed_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Latest cleaned inventory with a device-and-port link key per row."""
    inv = clean_inventory(latest_inventory(read_table(spark, tables, "link_inventory")), missing_a=UNKNOWN)
    return inv.select("empresa", "instancia_0", "instancia_1", "instancia_2", "localidad_a",
                      "extremo_a", "pta_a", "descripcion", "localidad_b", "extremo_b", "pta_b",
                      "capacidad", link_key(F.col("extremo_a"), F.col("pta_a")).alias("link_key"))


# --- queries: the daily report -----------------------------------------------------

def _daily(spark: SparkSession, tables: str, day: str, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The day's cleaned series, stored once for the report's several consumers, and the inventory."""
    return _series_of(spark, tables, store, [day]), report_inventory(spark, tables)


def detail_peaks(series_long: DataFrame, inventory: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Level 0: each inventory row and direction with its own peak.

    A row whose link has a series gives IN and OUT rows; any other row gives
    one row with NULL direction and peak.  ``extra_keys`` are columns of both
    sides that a peak is taken within, such as the day.
    """
    extra_keys = extra_keys or []
    peaks = series_long.groupBy("devif", *extra_keys, "direccion").agg(F.max("mbps").alias("bw_mbps"))
    return inventory.join(peaks, ["devif", *extra_keys], "left")


def link_detail_peaks(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Level 0 of the daily link report."""
    series, inv = _daily(spark, tables, day)
    d = detail_peaks(long_series(series), inv)
    return d.select("devif", "empresa", "instancia_0", "instancia_1", "instancia_2", "localidad_a",
                    "extremo_a", "direccion", "capacidad", "bw_mbps")


def link_subtotals(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """The 17 subtotal levels of the daily link report; a missing A locality forms the group ``'unknow'``."""
    series, _ = _daily(spark, tables, day)
    return hierarchy_totals(long_series(series), report_inventory(spark, tables, missing_a=UNKNOWN))


def _one_level(spark: SparkSession, tables: str, day: str, code: int, cols: list[str]) -> DataFrame:
    series, inv = _daily(spark, tables, day)
    levels = [lv for lv in LINK_LEVELS if lv[0] == code]
    return hierarchy_totals(long_series(series), inv, levels).select(*cols, "direccion", "capacidad", "bw_mbps")


def link_peak_by_company(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Level 6: peak of the summed series per company, top tier and direction."""
    return _one_level(spark, tables, day, 6, ["empresa", "instancia_0"])


def link_peak_network(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Level 7: network-wide peak per top tier and direction."""
    return _one_level(spark, tables, day, 7, ["instancia_0"])


def link_peak_by_ends(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Level 101: peak per pair of end devices within tiers, known B ends only."""
    return _one_level(spark, tables, day, 101, ["instancia_0", "instancia_1", "instancia_2",
                                                "extremo_a", "extremo_b"])


def link_report_date(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Date stamped on the report: most frequent date among the distinct buckets."""
    series, _ = _daily(spark, tables, day)
    return report_date(series)


REPORT_COLUMNS = ["total", "empresa", "instancia_0", "instancia_1", "instancia_2", "localidad_a",
                  "extremo_a", "pta_a", "descripcion", "fecha", "localidad_b", "extremo_b",
                  "direccion", "capacidad", "bw_mbps"]


def assemble_report(series: DataFrame, inv: DataFrame, slot: str, detail_keys: list[str] | None = None,
                    fecha=None, detail_inv: DataFrame | None = None) -> DataFrame:
    """Level 0 detail plus the 17 subtotal levels, stamped with the report date, ordered.

    With ``detail_keys``, ``detail_inv`` is the inventory with one row per link and value of those keys.
    """
    long = stack_directions(series.select("devif", slot, *(detail_keys or []), *RATES),
                            ["devif", slot, *(detail_keys or [])])
    detail = detail_peaks(long, inv if detail_inv is None else detail_inv, detail_keys).withColumn("total", F.lit(0))
    if detail_keys:
        detail = detail.withColumnRenamed(detail_keys[0], "__day")
        long = long_series(merged_week(series, slot), slot)
    totals = hierarchy_totals(long, inv, slot=slot)
    if fecha is None:
        fecha = report_date(series, slot).select("fecha").scalar()
    rep = detail.unionByName(totals, allowMissingColumns=True)
    if detail_keys:
        fecha = F.coalesce(F.col("__day"), fecha)
    rep = rep.withColumn("fecha", fecha)
    return order_report(rep.select(*REPORT_COLUMNS))


def link_daily_report(spark: SparkSession, tables: str, day: str = REPORT_DAY, store: str | None = None) -> DataFrame:
    """Daily peak-bandwidth report: every inventory row (level 0) and 17 subtotal levels.

    With a ``store`` that holds the day (see ``store_days``) the samples are not cleaned again.
    """
    series, inv = _daily(spark, tables, day, store)
    return assemble_report(series, inv, "slot_start")


def link_daily_report_v3(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Variant daily report over raw timestamps with the variant cleaning."""
    series = materialize(clean_series_v3(read_table(spark, tables, "link_traffic"),
                                         read_table(spark, tables, "link_inventory"), [day]))
    return assemble_report(series, report_inventory(spark, tables), "ts")


def link_time_matrix(spark: SparkSession, tables: str, day: str = REPORT_DAY, store: str | None = None) -> DataFrame:
    """Inventory link by 5-minute timestamp matrix, one row per link and direction.

    The columns are the day's 288 buckets plus any other bucket that late or
    early samples add; a link without a series keeps one row with NULL direction.
    """
    series, inv = _daily(spark, tables, day, store)
    long = long_series(series)
    start = dt.datetime.fromisoformat(day)
    grid = [(start + dt.timedelta(minutes=5 * i)).strftime("%Y-%m-%d %H:%M:%S") for i in range(288)]
    others = [r[0] for r in long.where(~day_range(F.col("slot_start"), day))
              .select(F.date_format("slot_start", "yyyy-MM-dd HH:mm:ss")).distinct().collect()]
    slots = sorted({*others, *grid})
    matrix = to_time_matrix(long, ["devif", "direccion"], "slot_start", "mbps", slots)
    return inv.join(matrix, "devif", "left")


# --- weekly --------------------------------------------------------------------------

TRAFFIC_FILE = r"^links/traffic/(\d{8})\.parquet$"


def last_full_week(as_of: str) -> tuple[str, str]:
    """Monday and Sunday of the last full ISO week before ``as_of``."""
    d = dt.date.fromisoformat(as_of)
    monday = d - dt.timedelta(days=d.weekday() + 7)
    return monday.isoformat(), (monday + dt.timedelta(days=6)).isoformat()


def link_week_files(spark: SparkSession, tables: str, as_of: str = WEEK_AS_OF) -> DataFrame:
    """Daily traffic files of the last full ISO week before ``as_of``."""
    monday, _ = last_full_week(as_of)
    files = read_table(spark, tables, "file_listing", ["path"]).where(F.col("path").rlike(TRAFFIC_FILE))
    d = F.try_to_date(F.regexp_extract("path", TRAFFIC_FILE, 1), "yyyyMMdd")
    files = files.select("path", d.alias("file_date")).where(F.col("file_date").isNotNull())
    return files.where(week_start(F.col("file_date")) == F.lit(monday).cast("date")).select(
        "path", "file_date", iso_year(F.col("file_date")).alias("iso_year"),
        F.weekofyear("file_date").alias("iso_week"))


def week_days(iso_year_: int, iso_week: int) -> list[str]:
    monday = dt.date.fromisocalendar(iso_year_, iso_week, 1)
    return [(monday + dt.timedelta(days=i)).isoformat() for i in range(7)]


def store_days(spark: SparkSession, tables: str, store: str, days: list[str]) -> None:
    """Clean the samples of ``days`` and keep each day's series in its own partition of the table ``store``.

    The daily run adds its day; repeating one replaces that day only.
    """
    samples = day_samples(read_table(spark, tables, "link_traffic"), days)
    write_parquet(clean_series(samples, read_table(spark, tables, "link_inventory")), store, ["file_date"])


def stored_days(spark: SparkSession, store: str, days: list[str]) -> DataFrame:
    """The cleaned series of ``days`` from the table ``store``; days it lacks have no rows."""
    return table_or_empty(spark, store, DAY_SERIES).where(F.col("file_date").isin(*[F.lit(d).cast("date") for d in days]))


def _series_of(spark: SparkSession, tables: str, store: str | None, days: list[str]) -> DataFrame:
    """The cleaned series of ``days``, from ``store`` or, without one, from days stored for this call."""
    if store is None:
        store = run_folder(spark, "link-days")
        store_days(spark, tables, store, days)
    return stored_days(spark, store, days)


def merged_week(series: DataFrame, slot: str = "slot_start") -> DataFrame:
    """One row per link and bucket; a bucket seen on two days (late samples) counts once, at its maximum."""
    return series.groupBy("devif", slot).agg(*[F.max(c).alias(c) for c in RATES])


def link_weekly_peak_by_company(spark: SparkSession, tables: str, iso_year: int = 2026,
                                iso_week: int = 14, store: str | None = None) -> DataFrame:
    """Weekly level 6: peak over the week's buckets, capacity counted once."""
    week = merged_week(_series_of(spark, tables, store, week_days(iso_year, iso_week)))
    levels = [lv for lv in LINK_LEVELS if lv[0] == 6]
    return hierarchy_totals(long_series(week), report_inventory(spark, tables), levels) \
        .select("empresa", "instancia_0", "direccion", "capacidad", "bw_mbps")


def link_weekly_report(spark: SparkSession, tables: str, iso_year: int = 2026, iso_week: int = 14,
                       store: str | None = None) -> DataFrame:
    """Weekly report: all 18 levels over one ISO week, one detail row per link, direction and day.

    With the daily runs' ``store`` (see ``store_days``) no raw samples are read.

    A link without a series on a day has one row for that day, with NULL direction and peak.
    """
    series, inv = _series_of(spark, tables, store, week_days(iso_year, iso_week)), report_inventory(spark, tables)
    monday = dt.date.fromisocalendar(iso_year, iso_week, 1).isoformat()
    days = F.array(*[F.lit(d).cast("date") for d in week_days(iso_year, iso_week)])
    return assemble_report(series, inv, "slot_start", detail_keys=["file_date"], fecha=F.lit(monday).cast("date"),
                           detail_inv=inv.withColumn("file_date", F.explode(days)))


def link_week_utilisation(spark: SparkSession, tables: str, iso_year: int = 2026, iso_week: int = 14,
                          store: str | None = None) -> DataFrame:
    """Per link and direction, the week's 95th percentile and peak against the installed capacity."""
    week = long_series(merged_week(_series_of(spark, tables, store, week_days(iso_year, iso_week)))).where(F.col("mbps").isNotNull())
    keys = ["devif", "direccion"]
    peaks = week.groupBy(*keys).agg(F.max("mbps").alias("peak_mbps"))
    high = exact_percentiles(week, keys, "mbps", [0.95]).select(*keys, F.col("p0").alias("p95_mbps"))
    installed = latest_inventory(read_table(spark, tables, "link_inventory")).where(F.col("extremo_a").isNotNull()) \
        .groupBy("devif").agg(F.max("capacidad").alias("capacidad"))
    use = F.when(F.col("capacidad") > 0, F.col("p95_mbps") / (1_000 * F.col("capacidad")))
    return peaks.join(high, keys).join(installed, "devif", "left") \
        .select(*keys, "capacidad", "p95_mbps", "peak_mbps", use.alias("utilisation"))


# --- audit ---------------------------------------------------------------------------

def link_inventory_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Interfaces that inventory, interface snapshot and traffic don't all know, with the traffic at stake.

    The three sources are reduced to one row per interface each and meet in one
    aggregation, which finds gaps in every direction at once.
    """
    listed = latest_inventory(read_table(spark, tables, "link_inventory")).where(F.col("extremo_a").isNotNull())
    snapshots = read_table(spark, tables, "interface_snapshot", ["snapshot_date", "devif"])
    current = snapshots.where(F.col("snapshot_date") == snapshots.select(F.max("snapshot_date")).scalar())
    traffic = read_table(spark, tables, "link_traffic", ["devif", "input", "output"])
    rate = F.greatest(*[F.when(~F.isnan(c) & (F.col(c) >= 0), F.col(c)) for c in ("input", "output")])
    sources = [("in_inventory", listed, F.lit(None).cast("double")), ("in_snapshot", current, F.lit(None).cast("double")), ("has_traffic", traffic, rate)]
    rows = reduce(DataFrame.union, [df.select("devif", F.lit(name).alias("source"), value.alias("rate")) for name, df, value in sources])
    known = {name: F.coalesce(F.max(F.col("source") == name), F.lit(False)).alias(name) for name, _, _ in sources}
    found = rows.where(F.col("devif").isNotNull()).groupBy("devif").agg(*known.values(), (F.max("rate") / 1_000_000).alias("peak_mbps"))
    return found.where(~(F.col("in_inventory") & F.col("in_snapshot") & F.col("has_traffic")))


# --- services --------------------------------------------------------------------------

NAMED_SERVICE = r"^#(ssip|isp|acceso|ntwk|mpls|tv|iptv)"


def service_of(alias: Column) -> Column:
    """Service class that an interface alias names; ``'other'`` for any other or no alias."""
    text = F.lower(alias)
    return F.when(text.rlike(NAMED_SERVICE), F.regexp_extract(text, NAMED_SERVICE, 1)) \
        .when(text.startswith("bbolt_"), "bbolt").when(text.contains("cache"), "cache").otherwise("other")


def interface_labels(snapshots: DataFrame) -> DataFrame:
    """(snapshot_date, devif, operador, service): one row per interface and snapshot.

    Of repeated rows the smallest operator counts, then the smallest alias, missing ones last.
    """
    order = F.struct(F.col("operador").isNull().alias("a"), "operador", F.col("ifalias").isNull().alias("b"), "ifalias")
    first = snapshots.groupBy("snapshot_date", "devif").agg(F.min(order).alias("row"))
    return first.select("snapshot_date", "devif", "row.operador", service_of(F.col("row.ifalias")).alias("service"))


def service_traffic(samples: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Daily peak of the summed rates per operator and service, by the snapshot in force on each day.

    An interface that the snapshot doesn't list, and any on a day before the first
    snapshot, has the operator and service ``'unknow'``.
    """
    series = downsample(replace_high_outliers(samples, ["file_date", "devif"], RATES), ["devif"], "ts", RATES)
    series = long_series(series).where(F.col("mbps").isNotNull()).withColumn("day", F.to_date("slot_start"))
    # An interface's first bucket of a day counts it, so the sums below need no distinct count.
    first = F.row_number().over(Window.partitionBy("devif", "day", "direccion").orderBy("slot_start")) == 1
    dates = snapshots.select(F.collect_set("snapshot_date")).scalar()  # one date a snapshot
    marked = series.withColumn("counted", first.cast("long")).withColumn("dates", dates)
    marked = marked.withColumn("snapshot_date", F.array_max(F.filter("dates", lambda d: d <= F.col("day")))).drop("dates")
    labels = interface_labels(snapshots).withColumn("listed", F.lit(True))
    rows = marked.join(labels, ["snapshot_date", "devif"], "left")
    group = ["day", "operador", "service", "direccion"]
    rows = rows.withColumns({c: F.when(F.col("listed"), F.col(c)).otherwise(UNKNOWN) for c in ("operador", "service")})
    slots = rows.groupBy(*group, "slot_start").agg(F.sum("counted").alias("counted"), F.sum("mbps").alias("mbps"))
    return slots.groupBy(*group).agg(F.sum("counted").alias("interfaces"), F.max("mbps").alias("bw_mbps"))


def service_traffic_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily peak bandwidth per operator and service over all stored samples."""
    samples = materialize(day_samples(read_table(spark, tables, "link_traffic"), None))
    return service_traffic(samples, read_table(spark, tables, "interface_snapshot", ["snapshot_date", "devif", "operador", "ifalias"]))


# --- samples export --------------------------------------------------------------------

def link_sample_export(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """One day's samples of service interfaces as zoned, whole-bit/s rows with a record id."""
    t = read_table(spark, tables, "link_traffic",
                   ["devif", "time", "input", "output", "ifadmin", "ifoper", "ifalias", "file_date"])
    t = t.where((F.col("file_date") == F.lit(day).cast("date")) & (F.col("ifadmin") == 1)
                & (F.col("ifoper") == 1) & F.col("ifalias").isNotNull()
                & matches_any(F.col("ifalias"), EXPORT_ALIAS))
    ts = parse_time("time")

    def whole(c: str):
        v = F.col(c)
        return F.when(v < 0, F.lit(0.0)).otherwise(v).try_cast("long")

    out = t.select(F.col("devif").try_cast("int").alias("devif"), ts.alias("local"),
                   localize(ts).alias("datetime"), whole("input").alias("input"),
                   whole("output").alias("output"), F.col("input").alias("__i"), F.col("output").alias("__o"))
    out = out.where(F.col("local").isNotNull() & F.col("devif").isNotNull()
                    & F.col("__i").isNotNull() & ~F.isnan("__i") & F.col("__o").isNotNull() & ~F.isnan("__o")
                    & F.col("input").isNotNull() & F.col("output").isNotNull())
    rid = F.concat_ws("-", F.col("devif").cast("string"), F.date_format("local", "yyyyMMddHHmmss"))
    return out.select("devif", "datetime", "input", "output", rid.alias("id"))


# --- interface snapshots ------------------------------------------------------------------

def service_interfaces(snap: DataFrame) -> DataFrame:
    """Up, physical service interfaces (long alias matching the rules, no sub-interface)."""
    return snap.where((F.col("ifadmin") == 1) & (F.col("ifoper") == 1) & F.col("ifalias").isNotNull()
                      & (F.length("ifalias") > 20) & matches_any(F.col("ifalias"), DELTA_ALIAS)
                      & ~F.col("ifname").rlike(SUB_INTERFACE)) \
        .withColumn("devname", short_hostname(F.col("devname")))


def physical_interfaces(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Up, physical service interfaces of one snapshot, with short device names."""
    snap = read_table(spark, tables, "interface_snapshot").where(
        F.col("snapshot_date") == F.lit(day).cast("date"))
    return service_interfaces(snap).select("devif", "operador", "devname", "ifname", "ifalias")


def previous_snapshot(snapshots: DataFrame, as_of: str) -> DataFrame:
    """The latest snapshot date strictly before ``as_of``; no row if none."""
    return snapshots.where(F.col("snapshot_date") < F.lit(as_of).cast("date")) \
        .groupBy().agg(F.max("snapshot_date").alias("previous_date")) \
        .where(F.col("previous_date").isNotNull())


def previous_snapshot_date(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    return previous_snapshot(read_table(spark, tables, "interface_snapshot", ["snapshot_date"]), day)


def snapshot_delta(current: DataFrame, previous: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs exactly once across both snapshots, tagged NEW or DELETE.

    NULL keys compare equal.  Counting is an aggregation (partial on the map
    side), so a heavily repeated key does not gather in one task.
    """
    both = current.withColumn("status", F.lit("NEW")).unionByName(
        previous.withColumn("status", F.lit("DELETE")))
    nk = [f"__k{i}" for i in range(len(keys))]
    keyed = both.select("*", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000null")).alias(n)
                               for k, n in zip(keys, nk)])
    once = keyed.groupBy(*nk).count().where("count = 1").drop("count")
    return keyed.join(once, nk, "left_semi").drop(*nk)


def interface_alias_delta(spark: SparkSession, tables: str, current: str = SNAPSHOT_DAY,
                          previous: str = "2026-04-02") -> DataFrame:
    """Raw alias delta between two snapshots, ignoring case and punctuation edits."""
    snap = read_table(spark, tables, "interface_snapshot",
                      ["snapshot_date", "devif", "devname", "ifname", "ifalias"])
    snap = snap.withColumn("check", comparison_key(F.col("ifalias")))
    cur = snap.where(F.col("snapshot_date") == F.lit(current).cast("date"))
    prev = snap.where(F.col("snapshot_date") == F.lit(previous).cast("date"))
    return snapshot_delta(cur, prev, ["devif", "check"]) \
        .select("devif", "devname", "ifname", "ifalias", "status", "check")


def interface_changes(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """New and removed service interfaces between a day's snapshot and the previous one."""
    snap = read_table(spark, tables, "interface_snapshot")
    # One date, fetched first so both dates reach the scans as literal filters.
    prev = previous_snapshot(snap.select("snapshot_date"), day).first()
    prev_date = F.lit(prev[0] if prev else None).cast("date")
    dates = [F.lit(day).cast("date")] + ([prev_date] if prev else [])
    traffic = read_table(spark, tables, "link_traffic", ["devif", "ifspeed", "file_date"]) \
        .where(F.col("file_date").isin(*dates))
    cap = traffic.groupBy("devif", "file_date").agg((F.max("ifspeed") / 1_000_000).alias("capacidad_gbps"))

    def side(date_col):
        s = service_interfaces(snap.where(F.col("snapshot_date") == date_col))
        s = s.join(cap, (s.devif == cap.devif) & (s.snapshot_date == cap.file_date), "left") \
            .select(s["*"], "capacidad_gbps")
        return s.select("devif", "operador", "devname", "ifname", "ifalias", "capacidad_gbps",
                        F.col("snapshot_date").alias("date_f"),
                        comparison_key(F.col("ifalias")).alias("check"))

    delta = snapshot_delta(side(F.lit(day).cast("date")), side(prev_date), ["devif", "check"])
    return delta.select("devif", "operador", "devname", "ifname", "ifalias", "capacidad_gbps", "date_f",
                        "status", "check")
