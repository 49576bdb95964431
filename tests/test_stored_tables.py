"""Jobs read folders as well as files, follow replaced inputs, and never remove what earlier runs stored."""

import os

from pyspark.sql import functions as F

from netkpi.plans import access, links, nokia
from netkpi.streaming import sessions


def _rows(df):
    return sorted(map(str, df.collect()))


def test_session_feed_as_folder_equals_file(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/session_feed.parquet").repartition(3).write.parquet(f"{tmp_path}/session_feed.parquet")
    for job in (sessions.session_feed_append, sessions.session_feed_ingest, sessions.session_rejects, sessions.session_reject_counts):
        found = job(spark, str(tmp_path))
        assert found.count() > 0
        assert _rows(found) == _rows(job(spark, source))


def test_new_checkpoint_keeps_stored_sessions(spark, data_root, tmp_path):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.001", "session_feed.parquet"))
    sink, rejects, total = f"{tmp_path}/sink", f"{tmp_path}/rejects", 0
    for part in (0, 1):
        feed.where(F.col("kafka_offset") % 2 == part).write.parquet(f"{tmp_path}/in{part}")
        stream = sessions.read_feed(spark, f"{tmp_path}/in{part}")
        sessions.run_ingest(stream, sink, f"{tmp_path}/checkpoint{part}", rejects, idempotent=False)
        stored = spark.read.parquet(sink).count() + spark.read.parquet(rejects).count()
        assert stored > total
        total = stored
    sessions.run_ingest(sessions.read_feed(spark, f"{tmp_path}/in*"), f"{tmp_path}/once", f"{tmp_path}/checkpoint2", f"{tmp_path}/once-rejects", idempotent=False)
    assert total == spark.read.parquet(f"{tmp_path}/once").count() + spark.read.parquet(f"{tmp_path}/once-rejects").count()


def test_hour_extracts_stay_side_by_side(spark, data_root, tmp_path):
    for hour in ("2026-03-31 10:00:00", "2026-03-31 11:00:00"):
        extract = nokia.nokia_hour_extract(spark, os.path.join(data_root, "sf0.01"), hour)
        nokia.write_hour_extract(extract, str(tmp_path), hour)
    files = [(d, f) for d, _, names in os.walk(tmp_path) for f in names if f.endswith(".gz")]
    hours = {d.rpartition("hour=")[2] for d, _ in files}
    assert hours == {"2026033110", "2026033111"}
    assert len(files) == len({d for d, _ in files})


def _traffic(spark, folder, rows):
    schema = "devif long, time string, input double, output double, ifspeed long, ifadmin int, ifoper int, iftype int, devname string, ifname string, ifalias string, file_date string"
    full = [(devif, time, rate, rate, None, 1, 1, 6, "d", "i", "a", "2026-04-01") for devif, time, rate in rows]
    df = spark.createDataFrame(full, schema).withColumn("file_date", F.col("file_date").cast("date"))
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/link_traffic.parquet")


def test_replaced_traffic_changes_the_means(spark, tmp_path):
    for mean in (10.0, 200.0):
        _traffic(spark, tmp_path, [(1, "2026-04-01 00:00:00", mean * 1e6), (1, "2026-04-01 00:05:00", None)])
        found = links.link_mean_imputed(spark, str(tmp_path), "2026-04-01").collect()
        assert {r.input_mbps for r in found} == {mean}


def test_missing_kpi_table_means_wait(spark, tmp_path):
    spark.range(1).select(F.lit("2026-04-01").cast("date").alias("date")).write.parquet(f"{tmp_path}/a")
    tables = {"a": f"{tmp_path}/a", "b": f"{tmp_path}/none"}
    assert access.missing_kpi_days(spark, tables, "2026-04-01") == ["b"]
    assert access.missing_kpi_days(spark, tables, "2026-04-02") == ["a", "b"]
