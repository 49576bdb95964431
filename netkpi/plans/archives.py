"""Daily load of probe archives into the measurement table, each region and day once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkpi.plans.files import base_name, probe_files
from netkpi.plans.probes import VALUE_COLUMNS, clean_probes
from netkpi.sources.io import read_zipped_csv, table_or_empty, write_parquet

LEDGER = "file_name string, region string, file_date date"
MEASUREMENTS = ("datetime timestamp_ntz, enodeb string, twamp_id tinyint, max_rtt_delay int, min_rtt_delay int, rtt_means int, "
                "rx_packets smallint, tx_packets smallint, region string, file_date date")


def load_archives(spark: SparkSession, listing: DataFrame, folder: str, table: str, ledger: str, preamble: int = 5) -> DataFrame:
    """Load the listed archives that lie in ``folder`` into ``table``; returns the regions and days that failed.

    A region and day with several archives fails as a whole, since nothing
    says which one is right: (region, file_date, n_archives).  Loaded
    archives enter the table at ``ledger`` and aren't opened again.  Rows are
    written to a partition of their region and day, so a run that stopped before
    it reached the ledger is repeated without doubling a row.  Archives that are
    listed but not delivered are loaded by a later run.
    """
    listed = probe_files(listing).where(F.col("file_date").isNotNull()).withColumn("file_name", base_name(F.col("path")))
    per_day = listed.groupBy("region", "file_date").agg(F.count("*").alias("n_archives"), F.min("file_name").alias("file_name"))
    done = table_or_empty(spark, ledger, LEDGER)
    delivered = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder).select("path", base_name(F.col("path")).alias("file_name"))
    todo = per_day.where("n_archives = 1").join(done, ["region", "file_date"], "left_anti").join(delivered, "file_name")
    todo = todo.select("file_name", "region", "file_date", "path").persist()
    try:
        paths = [r.path for r in todo.select("path").collect()]  # names only, one a region and day
        if paths:
            raw = read_zipped_csv(spark, paths, VALUE_COLUMNS, skip_rows=preamble)
            present = raw.select("file_name", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in VALUE_COLUMNS])
            rows = clean_probes(present.join(todo.drop("path"), "file_name"), keep=["region", "file_date"])
            write_parquet(rows, table, ["file_date", "region"])
            todo.select("file_name", "region", "file_date").write.mode("append").parquet(ledger)
    finally:
        todo.unpersist()
    return per_day.where("n_archives > 1").select("region", "file_date", "n_archives")


def loaded_measurements(spark: SparkSession, table: str) -> DataFrame:
    """The measurement table with each row's region and archive date."""
    rows = table_or_empty(spark, table, MEASUREMENTS)
    return rows.select("region", "file_date", "datetime", "enodeb", "twamp_id", "max_rtt_delay", "min_rtt_delay", "rtt_means", "rx_packets", "tx_packets")
