"""Latency probes: typed TWAMP round-trip measurements from raw probe rows.

Probe archives hold text columns; dates and times may carry a ``' DST'``
suffix and a report banner row.  Every measure must parse and fit its
integer type, otherwise the row is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkpi.functions.expressions import parse_time, to_number
from netkpi.sources.tables import read_table

VALUE_COLUMNS = ["date", "time", "enodeb_name", "sender_index", "max_rtt_delay_ms", "min_rtt_delay_ms",
                 "rtt_means_ms", "rx_packets", "tx_packets"]

# Target types of the measures: (source column, output column, type).
MEASURES = [
    ("sender_index", "twamp_id", "tinyint"),
    ("max_rtt_delay_ms", "max_rtt_delay", "int"),
    ("min_rtt_delay_ms", "min_rtt_delay", "int"),
    ("rtt_means_ms", "rtt_means", "int"),
    ("rx_packets", "rx_packets", "smallint"),
    ("tx_packets", "tx_packets", "smallint"),
]


def clean_probes(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows with every value present, an ISO date, a valid ``HH:mm`` time and in-range measures.

    Columns in ``keep`` are passed on; they hold no NULLs.
    """
    r = raw.dropna(how="any", subset=VALUE_COLUMNS)
    date = F.regexp_replace("date", " DST", "")
    time = F.regexp_replace("time", " DST", "")
    r = r.where(date.rlike(r"^\d{4}-\d{2}-\d{2}"))
    t = parse_time(time, "HH:mm")
    stamp = parse_time(F.concat(F.substring(date, 1, 10), F.lit(" "), time), "yyyy-MM-dd HH:mm")
    out = r.select(F.when(t.isNotNull(), stamp).alias("datetime"),
                   F.col("enodeb_name").alias("enodeb"),
                   *[to_number(src, typ).alias(dst) for src, dst, typ in MEASURES], *(keep or []))
    return out.dropna(how="any")


def twamp_measurements(spark: SparkSession, tables: str) -> DataFrame:
    """Typed round-trip delay and packet measurements per eNodeB and sender."""
    return clean_probes(read_table(spark, tables, "twamp_raw"))


def twamp_latency_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily round-trip times and packet loss per eNodeB and sender; repeated measurements count once."""
    rows = twamp_measurements(spark, tables).distinct()
    received, sent = F.sum("rx_packets"), F.sum("tx_packets")
    return rows.groupBy(F.to_date("datetime").alias("day"), "enodeb", "twamp_id").agg(
        F.count("*").alias("n_samples"), F.avg("rtt_means").alias("rtt_mean_ms"), F.min("min_rtt_delay").alias("rtt_min_ms"),
        F.max("max_rtt_delay").alias("rtt_max_ms"), F.when(sent > 0, 1 - received / sent).alias("loss_ratio"))
