"""Vendor A radio counters: typed counter values, cell catalogue, merge and KPIs.

Counter files (``HOST<n>_pmresult_<family>_<minutes>_<start>_<end>.csv.gz``)
arrive in long form, one row per file, object and counter.  A cell's counters
for one period are spread over several files and repeated across them; the
merge keeps the maximum per cell, period and counter, which makes the result
independent of file order and idempotent.  The KPI jobs fold the merge and the
counter pivot into one aggregation keyed by cell and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkpi.functions.expressions import (
    classify_cell, day_range, extract_cell, extract_enodeid, parse_time, ratio, to_number)
from netkpi.operators.timeseries import mask_above_quantile
from netkpi.session import materialize
from netkpi.sources.tables import read_table

REPORT_DAY = "2026-03-31"

# Counters that feed the KPIs.
LTE_VOLUME, LTE_USERS = "L.Thrp.bits.DL", "L.Traffic.User.Max"
NR_VOLUME, NR_USERS = "N.ThpVol.DL", "N.User.RRCConn.Max"


def counter_file_pattern(minutes: int) -> str:
    return rf"^HOST\d+_pmresult_(\d+)_{minutes}_\d{{12}}_\d{{12}}\.csv\.gz$"


def counter_values(counters: DataFrame, dictionary: DataFrame, minutes: int = 15) -> DataFrame:
    """Rows of counter files of one sampling and a known family, named and typed.

    The counter name comes from the dictionary (rows with an id); the period
    is the result time parsed exactly as ``yyyy-MM-dd HH:mm``; the value text
    parses as a decimal number, anything else giving NULL.
    """
    pat = counter_file_pattern(minutes)
    families = dictionary.select(F.col("table_id").alias("__family")).distinct()
    names = dictionary.where(F.col("counter_id").isNotNull()).select("counter_id", "counter").distinct()
    rows = counters.where(F.col("file_name").rlike(pat)) \
        .withColumn("__family", F.regexp_extract("file_name", pat, 1).cast("long"))
    rows = rows.join(families, "__family", "left_semi").join(names, "counter_id")
    return rows.select("file_name", "object_name", parse_time("result_time", "yyyy-MM-dd HH:mm").alias("period"),
                       "counter", to_number("value").alias("value")).where(F.col("period").isNotNull())


def with_cell(df: DataFrame, hourly: bool = False) -> DataFrame:
    """Cell, eNodeB id, site and technology derived from the object name."""
    cell = extract_cell(F.col("object_name"), hourly)
    df = df.withColumn("cell", cell)
    site, tech = classify_cell(F.col("cell"), hourly)
    return df.withColumns({"enodeid": extract_enodeid(F.col("object_name")), "site": site, "tech": tech})


def merge_counters(values: DataFrame, keys: list[str]) -> DataFrame:
    """Maximum per key and counter over all files and repeated rows."""
    return values.groupBy(*keys, "counter").agg(F.max("value").alias("value"))


def _tables(spark: SparkSession, tables: str, day: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Counter rows, of one day if given, and the dictionary; the day's filter reaches the scan."""
    counters = read_table(spark, tables, "huawei_counters")
    if day:
        counters = counters.where(F.col("result_time").startswith(day))
    return counters, read_table(spark, tables, "counter_dictionary")


def huawei_counter_values(spark: SparkSession, tables: str, minutes: int = 15) -> DataFrame:
    """Typed, named counter values of one sampling."""
    return counter_values(*_tables(spark, tables), minutes)


def huawei_cell_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Cell, eNodeB id, site and technology of each distinct object name."""
    objs = read_table(spark, tables, "huawei_counters", ["object_name"]).distinct()
    return with_cell(objs).select("object_name", "cell", "enodeid", "site", "tech")


def object_catalogue(per_object: DataFrame, hourly: bool = False) -> DataFrame:
    """Classified objects among the distinct object names of ``per_object``.

    The name patterns run once per distinct object, not once per counter
    row; objects without a usable cell are left out.  Site and technology are
    aggregate results over the distinct names: a filter on a plain projection
    of the grouping key would be pushed down to every counter row and re-run
    the patterns there.
    """
    objs = per_object.select("object_name").distinct()
    named = objs.select("object_name", extract_cell(F.col("object_name"), hourly).alias("cell"),
                        extract_enodeid(F.col("object_name")).alias("enodeid"))
    site, tech = classify_cell(F.col("cell"), hourly)
    cat = named.groupBy("object_name", "cell", "enodeid").agg(F.max(site).alias("site"), F.max(tech).alias("tech"))
    return cat.where(F.col("site").isNotNull()).select("object_name", "cell", "enodeid", "site", "tech")


def merge_by_cell(values: DataFrame, keys: list[str], hourly: bool = False,
                  techs: list[str] | None = None) -> DataFrame:
    """Maximum per cell key, period and counter, over all files and repeated rows.

    Rows are first reduced per object, period and counter (partial
    aggregation before the shuffle), then joined to the object catalogue and
    reduced again per cell, since two object names can name the same cell.
    """
    return merge_counters(classified_rows(values, hourly, techs), keys)


def classified_rows(values: DataFrame, hourly: bool = False, techs: list[str] | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Counter maxima per object, period, counter and ``also``, with the object's cell attributes."""
    per_obj = values.groupBy("object_name", "period", "counter", *also).agg(F.max("value").alias("value"))
    per_obj = materialize(per_obj)  # both sides of the join read it, and the counters are read once
    cat = object_catalogue(per_obj, hourly)
    if techs:
        cat = cat.where(F.col("tech").isin(*techs))
    return per_obj.join(cat, "object_name")


def huawei_counter_merge(spark: SparkSession, tables: str, minutes: int = 15) -> DataFrame:
    """One maximum per cell, period and counter, within and across files."""
    v = counter_values(*_tables(spark, tables), minutes)
    return merge_by_cell(v, ["site", "cell", "tech", "period"]) \
        .select("site", "cell", "tech", "period", "counter", "value")


def _kpi_base(values: DataFrame, keys: list[str], counters: dict[str, str]) -> DataFrame:
    """Merge and pivot in one aggregation: the maximum of each needed counter per key.

    ``counters`` maps an output column to a counter name (names contain dots).
    """
    return values.groupBy(*keys).agg(
        *[F.max(F.when(F.col("counter") == c, F.col("value"))).alias(a) for a, c in counters.items()])


def kpis_15min(values: DataFrame) -> DataFrame:
    """4G and 5G KPIs per cell and 15-minute period.

    4G: volume ``L.Thrp.bits.DL / 1e6`` Mbit, users ``L.Traffic.User.Max``;
    5G: volume ``N.ThpVol.DL / 1e3``, users ``N.User.RRCConn.Max``; missing
    users count as 0; throughput is volume over 900 s.
    """
    return kpis_of_maxima(cell_maxima(values)).select(*CELL_KEYS, *KPIS)


CELL_KEYS = ["site", "cell", "tech", "period_start_time"]
KPI_COUNTERS = {"lte_vol": LTE_VOLUME, "lte_users": LTE_USERS, "nr_vol": NR_VOLUME, "nr_users": NR_USERS}
KPIS = ["vol", "thrput", "ccusers", "user_thrput"]


def cell_maxima(values: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The largest value of each KPI counter per 4G or 5G cell, 15-minute period and ``also``."""
    cells = classified_rows(values, techs=["4G", "5G"], also=also)
    return _kpi_base(cells, ["site", "cell", "tech", "period", *also], KPI_COUNTERS).withColumnRenamed("period", "period_start_time")


def kpis_of_maxima(maxima: DataFrame) -> DataFrame:
    """``maxima`` with the four KPIs in place of the counters."""
    lte = F.col("tech") == "4G"
    vol = F.when(lte, F.col("lte_vol") / 1_000_000).otherwise(F.col("nr_vol") / 1_000)
    users = F.coalesce(F.when(lte, F.col("lte_users")).otherwise(F.col("nr_users")), F.lit(0.0))
    k = maxima.withColumns({"vol": vol, "ccusers": users}).withColumn("thrput", F.col("vol") / 900)
    return k.withColumn("user_thrput", ratio(F.col("thrput"), F.col("ccusers"))).drop(*KPI_COUNTERS)


def huawei_15min_kpis(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """Vendor A 15-minute per-cell KPIs for 4G and 5G, of all days or one."""
    return kpis_15min(counter_values(*_tables(spark, tables, day), 15))


def kpis_hourly(values: DataFrame) -> DataFrame:
    """Hourly LTE KPIs per cell, eNodeB id and hour; any technology; NULL users stay NULL."""
    cells = classified_rows(values, hourly=True)
    k = _kpi_base(cells, ["site", "cell", "tech", "enodeid", "period"],
                  {"lte_vol": LTE_VOLUME, "lte_users": LTE_USERS})
    k = k.select("site", "cell", "tech", "enodeid", F.col("period").alias("period_start_time"),
                 (F.col("lte_vol") / 1_000_000).alias("vol"), F.col("lte_users").alias("ccusers"))
    k = k.withColumn("thrput", F.col("vol") / 3600)
    return k.select("site", "cell", "tech", "enodeid", "period_start_time", "vol", "thrput", "ccusers",
                    ratio(F.col("thrput"), F.col("ccusers")).alias("user_thrput"))


def huawei_hourly_kpis(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """Vendor A hourly per-cell KPIs keyed by eNodeB id, from 60-minute files, of all days or one."""
    return kpis_hourly(counter_values(*_tables(spark, tables, day), 60))


def huawei_hourly_kpis_masked(spark: SparkSession, tables: str, day: str = REPORT_DAY) -> DataFrame:
    """Hourly KPIs of one day with each cell's throughput above its p90 masked."""
    k = huawei_hourly_kpis(spark, tables, day).where(day_range(F.col("period_start_time"), day))
    return mask_above_quantile(k, ["site", "cell", "tech", "enodeid"], "thrput", 0.9)


def huawei_unclassified_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Objects per sampling that yield no usable cell, and the rows they carry."""
    rows = read_table(spark, tables, "huawei_counters", ["granularity_period", "object_name"])
    per_obj = rows.groupBy("granularity_period", "object_name").agg(F.count("*").alias("n"))
    flagged = with_cell(per_obj).withColumn("__bad", F.col("site").isNull())
    return flagged.groupBy("granularity_period").agg(
        F.count(F.when(F.col("__bad"), 1)).alias("n_objects"),
        F.coalesce(F.sum(F.when(F.col("__bad"), F.col("n"))), F.lit(0)).cast("long").alias("n_rows"))


def counter_sample_preview(spark: SparkSession, tables: str, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` rows drawn uniformly without replacement, reproducible for a seed.

    A top-``n`` by a seeded random key keeps only ``n`` rows per task.
    """
    rows = read_table(spark, tables, "huawei_counters")
    return rows.orderBy(F.rand(seed)).limit(n)
