"""Declared schemas of the input tables and the Parquet table reader.

Every input has a fixed ``StructType``; nothing is inferred at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Vendor B counter columns, in table order.
NOKIA_COUNTERS = (
    [f"ip_tput_vol_dl_qci_{i}" for i in range(1, 10)]
    + [f"ip_tput_time_dl_qci_{i}" for i in range(1, 10)]
    + ["rrc_connected_ue_max", "rrc_connected_ue_avg", "received_hs_macd_bits",
       "mc_hsdpa_orig_data_pri", "mc_hsdpa_orig_data_sec", "hsdpa_orig_data",
       "hsdpa_buff_with_data_per_tti", "max_hsdpa_users_in_cell", "rrc_conn_ue_max",
       "nr_mac_vol_dl", "nr_rrc_conn_ue_max"]
)

NR_CELL = T.StructType([
    T.StructField("nr_cell_label", S), T.StructField("median_average_rsrp", D),
    T.StructField("duration_ms", L)])

NR_ERAB_FIELDS = [
    ("nr_uplink_volume_bytes", L), ("nr_downlink_volume_bytes", L),
    ("nr_average_uplink_throughput", D), ("nr_average_downlink_throughput", D),
    ("lte_average_uplink_throughput", D), ("lte_average_downlink_throughput", D),
    ("overall_average_uplink_throughput", D), ("overall_average_downlink_throughput", D)]
NR_ERAB = T.StructType([T.StructField(n, t) for n, t in NR_ERAB_FIELDS])

SCHEMAS: dict[str, T.StructType] = {
    "link_traffic": _schema(
        ("devif", L), ("time", S), ("input", D), ("output", D), ("ifspeed", L),
        ("ifadmin", I), ("ifoper", I), ("iftype", I), ("devname", S), ("ifname", S),
        ("ifalias", S), ("file_date", T.DateType())),
    "link_inventory": _schema(
        ("file_name", S), ("empresa", S), ("instancia_0", S), ("instancia_1", S),
        ("instancia_2", S), ("localidad_a", S), ("localidad_b", S), ("extremo_a", S),
        ("extremo_b", S), ("pta_a", S), ("pta_b", S), ("descripcion", S), ("capacidad", D),
        ("devif", L)),
    "interface_snapshot": _schema(
        ("snapshot_date", T.DateType()), ("devif", L), ("operador", S), ("devname", S),
        ("ifname", S), ("ifalias", S), ("ifadmin", I), ("ifoper", I)),
    "element_list": _schema(("line_no", L), ("line", S)),
    "counter_dictionary": _schema(("table_id", L), ("counter_id", L), ("counter", S)),
    "huawei_counters": _schema(
        ("file_name", S), ("result_time", S), ("granularity_period", I), ("object_name", S),
        ("reliability", S), ("counter_id", L), ("value", S)),
    "nokia_counters": _schema(
        ("source_db", S), ("source_table", S), ("period_start_time", T.TimestampNTZType()),
        ("lncel_id", L), ("wcel_id", L), ("nrcel_gid", L), *[(c, D) for c in NOKIA_COUNTERS]),
    "managed_objects": _schema(("co_gid", L), ("co_dn", S), ("co_name", S), ("source_db", S)),
    "twamp_raw": _schema(
        ("file_name", S), ("date", S), ("time", S), ("enodeb_name", S), ("sender_index", S),
        ("max_rtt_delay_ms", S), ("min_rtt_delay_ms", S), ("rtt_means_ms", S),
        ("rx_packets", S), ("tx_packets", S)),
    "session_feed": _schema(
        ("broker_id", I), ("kafka_partition", I), ("kafka_offset", L),
        ("kafka_timestamp", T.TimestampType()), ("segment_start_time", L),
        ("segment_end_time", L), ("imsi", S), ("lte_start_cell_name", S),
        ("minutes_of_use", D), ("longitude", D), ("latitude", D),
        ("nr_cells", T.ArrayType(NR_CELL)), ("nr_erab", T.ArrayType(NR_ERAB))),
    "file_listing": _schema(("path", S), ("size_bytes", L), ("modified_at", T.TimestampType())),
    "ingest_ledger": _schema(("file_name", S), ("ingested_at", T.TimestampType())),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one input table with its declared schema, optionally projected.

    The projection and any later filters reach the Parquet scan
    (``ReadSchema`` / ``PushedFilters``), so unused columns are never read.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
