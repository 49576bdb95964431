"""End-to-end runs: compute a job and publish its tables the way downstream jobs read them.

Each ``publish_*`` function runs one scheduled job: checks its inputs, builds
the result with the job functions and writes it.  Date-partitioned tables use
dynamic partition overwrite, so rerunning a day replaces only that day.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkpi.plans import access, files, huawei, links, nokia, probes
from netkpi.sources import io as nio
from netkpi.sources.tables import read_table


class IncompleteInput(RuntimeError):
    """An input a job needs is missing, duplicated or empty."""


def write_kpi_table(kpis: DataFrame, path: str, ts: str = "period_start_time") -> None:
    """A KPI table partitioned by ``date``; a rerun replaces the dates it writes."""
    nio.write_parquet(kpis.withColumn("date", F.to_date(ts)), path, ["date"])


def publish_vendor_kpis(spark: SparkSession, tables: str, out: str, day: str | None = None) -> dict[str, str]:
    """Both vendors' cell KPI tables (vendor A 15-minute and hourly, vendor B hourly).

    A scheduled run names its ``day`` and reads and replaces only that; without it, all stored days are rebuilt.
    """
    paths = {"huawei_15min": os.path.join(out, "huawei_15min"), "huawei_hourly": os.path.join(out, "huawei_hourly"),
             "nokia_hourly": os.path.join(out, "nokia_hourly")}
    write_kpi_table(huawei.huawei_15min_kpis(spark, tables, day), paths["huawei_15min"])
    write_kpi_table(huawei.huawei_hourly_kpis(spark, tables, day), paths["huawei_hourly"])
    write_kpi_table(nokia.nokia_hourly_kpis(spark, tables, day), paths["nokia_hourly"])
    return paths


def publish_access_extract(spark: SparkSession, kpi_tables: dict[str, str], out: str, day: str) -> None:
    """The daily access extract, once both vendors' hourly KPI tables hold the day."""
    wanted = {k: v for k, v in kpi_tables.items() if k in ("huawei_hourly", "nokia_hourly")}
    missing = access.missing_kpi_days(spark, wanted, day)
    if missing:
        raise IncompleteInput(f"KPI tables without {day}: {missing}")
    frames = [spark.read.parquet(p).where(F.col("date") == F.lit(day).cast("date")) for p in wanted.values()]
    detail = access.detail_rows(frames, day)
    nio.write_report_extract(access.daily_extract(detail, day), os.path.join(out, f"access_{day}"),
                             ["total", "site", "cell", "tech"])


def publish_link_report(spark: SparkSession, tables: str, out: str, day: str) -> None:
    """The daily link report (Parquet and ordered extract), its link-by-time matrix and the day's cleaned series."""
    store = os.path.join(out, "link_days")
    links.store_days(spark, tables, store, [day])
    report = links.link_daily_report(spark, tables, day, store)
    nio.write_parquet(report.withColumn("report_day", F.lit(day).cast("date")),
                      os.path.join(out, "link_report"), ["report_day"])
    nio.write_report_extract(report, os.path.join(out, f"link_report_{day}"), links.REPORT_COLUMNS[:7])
    nio.write_parquet(links.link_time_matrix(spark, tables, day, store).withColumn("report_day", F.lit(day).cast("date")),
                      os.path.join(out, "link_matrix"), ["report_day"])


def publish_link_week(spark: SparkSession, tables: str, out: str, iso_year: int, iso_week: int) -> None:
    """The weekly link report from the series that seven daily runs stored; fails if one of them is missing."""
    store, days = os.path.join(out, "link_days"), links.week_days(iso_year, iso_week)
    held = {str(r.file_date) for r in links.stored_days(spark, store, days).select("file_date").distinct().collect()}
    if set(days) - held:
        raise IncompleteInput(f"no stored link series for {sorted(set(days) - held)}")
    report = links.link_weekly_report(spark, tables, iso_year, iso_week, store)
    nio.write_report_extract(report, os.path.join(out, f"link_week_{iso_year}_{iso_week:02d}"), links.REPORT_COLUMNS[:7])


def publish_cell_topology(spark: SparkSession, tables: str, out: str, hour: str) -> str:
    """Vendor B's cell topology as the version of ``hour``, for that hour's counters; returns the table's path.

    A repeated run replaces its own version.
    """
    path = os.path.join(out, "cell_topology")
    version = nokia.hour_stamp(F.lit(hour).cast("timestamp_ntz"))
    nio.write_parquet(nokia.cell_topology(spark, tables).withColumn("version", version), path, ["version"])
    return path


def publish_keyed_inventory(spark: SparkSession, tables: str, out: str) -> None:
    """The keyed latest inventory, read by the link report jobs."""
    nio.write_parquet(links.keyed_inventory(spark, tables), os.path.join(out, "keyed_inventory"))


def publish_interface_changes(spark: SparkSession, tables: str, out: str, day: str) -> None:
    """The interface delta of a snapshot day, in a table partition named for the day."""
    delta = links.interface_changes(spark, tables, day).withColumn("delta_date", F.lit(day).cast("date"))
    nio.write_parquet(delta, os.path.join(out, "interface_delta"), ["delta_date"])


def export_link_samples(spark: SparkSession, tables: str, day: str, path: str | None = None,
                        jdbc_url: str | None = None, table: str = "link_samples") -> None:
    """Append the day's service-interface samples, sorted by time within each write task.

    To a database in batches of about 10,000 rows, or to a Parquet table.
    """
    rows = links.link_sample_export(spark, tables, day).sortWithinPartitions("datetime")
    if jdbc_url:
        nio.write_jdbc(rows, jdbc_url, table, batch_size=10_000)
    else:
        rows.write.mode("append").parquet(path)


def publish_twamp(spark: SparkSession, tables: str, path: str, day: str) -> None:
    """Check that every region delivered exactly one archive for ``day``, then append its probes."""
    bad = files.twamp_daily_file_check(spark, tables, day, day)
    problems = bad.limit(20).collect()
    if problems:
        raise IncompleteInput(f"probe archives for {day}: {[tuple(r) for r in problems]}")
    stamp = day.replace("-", "")
    raw = read_table(spark, tables, "twamp_raw").where(F.col("file_name").contains(f"_{stamp}"))
    probes.clean_probes(raw).write.mode("append").parquet(path)


def publish_hour_extract(spark: SparkSession, tables: str, out: str, hour: str) -> list[str]:
    """One gzip ';' CSV per counter table for ``hour``; tables whose hour is not complete are skipped.

    Returns the tables written.  A table whose hour is complete but whose
    extract is empty is an error.
    """
    counters = read_table(spark, tables, "nokia_counters")
    extract = nokia.hour_extract(counters, hour)
    per_table = {r.source_table: r.n for r in extract.groupBy("source_table").agg(F.count("*").alias("n")).collect()}
    h = F.lit(hour).cast("timestamp_ntz")
    ready = {r.source_table for r in counters.where(
        (F.col("period_start_time") >= h + F.expr("INTERVAL 1 HOUR"))
        & (F.col("period_start_time") < h + F.expr("INTERVAL 2 HOURS"))).select("source_table").distinct().collect()}
    empty = sorted(ready - set(per_table))
    nokia.write_hour_extract(extract, os.path.join(out, "nokia_extract"), hour)
    if empty:
        raise IncompleteInput(f"complete hour {hour} has no rows in {empty}; the other tables are written")
    return sorted(per_table)


def publish_elements(spark: SparkSession, tables: str, out: str, day: str) -> None:
    """The day's element list as a ';' CSV with header (fails on a short list)."""
    files.write_elements(files.element_list_extract(spark, tables), os.path.join(out, f"elements_{day}"))


def land_counter_files(spark: SparkSession, root: str, listing: DataFrame, dictionary: DataFrame,
                       ledger_path: str, counters_path: str, as_of: str, minutes: int = 15) -> int:
    """Land the new counter files of one sampling into the long counter table, once each.

    ``listing`` has ``path`` relative to ``root``.  Files with an unexpired
    entry in the ledger table at ``ledger_path`` are skipped; truncated files
    and files without counters are left out whole.  Each run writes its own
    ``landing`` partition and then records its files in the ledger.  If a run
    stopped between the two, the next one first records what that run landed.
    Returns the number of files landed.
    """
    entries = "file_name string, ingested_at timestamp, landing string"
    counters = nio.table_or_empty(spark, counters_path, f"{nio.COUNTER_ROWS}, landing string")
    ledger = nio.table_or_empty(spark, ledger_path, entries)
    open_landings = counters.select("landing").distinct().join(ledger.select("landing").distinct(), "landing", "left_anti")
    unrecorded = [r.landing for r in open_landings.collect()]
    if unrecorded:
        stopped = counters.where(F.col("landing").isin(unrecorded)).select("file_name", "landing").distinct()
        files.record_ingested(spark, stopped, ledger_path, as_of)
        ledger = nio.table_or_empty(spark, ledger_path, entries)

    cat = files.parse_counter_files(listing.select("path"))
    todo = files.files_to_ingest(cat, ledger, dictionary, minutes, as_of, files.LEDGER_TTL_DAYS.get(minutes, 3))
    landing = uuid.uuid4().hex
    rows = nio.read_counter_files(spark, todo.select(F.concat(F.lit(root.rstrip("/") + "/"), F.col("path")).alias("path")))
    nio.write_parquet(rows.withColumn("landing", F.lit(landing)), counters_path, ["landing"])
    written = nio.table_or_empty(spark, counters_path, f"{nio.COUNTER_ROWS}, landing string").where(F.col("landing") == landing)
    landed = written.select("file_name", "landing").distinct()
    files.record_ingested(spark, landed, ledger_path, as_of)
    return landed.count()
