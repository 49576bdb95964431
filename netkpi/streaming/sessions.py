"""Streaming ingest of nested 5G session records.

Messages from 14 broker endpoints are validated, flattened to one row per NR
cell and written to a sink.  The transforms are plain column expressions, so
they run unchanged on batch and streaming frames.  Offsets live in the
stream's checkpoint; the idempotent sink anti-joins each micro-batch against
what it already holds (pruned by the start date carried in the id), so a
restart or a replayed batch adds no rows.

Rejected messages go to a reject table with the first rule they break.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from netkpi.functions.expressions import utc_text, utc_wall_clock
from netkpi.session import run_folder
from netkpi.sources.io import KEEP_LATE_FILES, table_or_empty
from netkpi.sources.tables import NR_ERAB_FIELDS, SCHEMAS, read_table, table_path
from netkpi.streaming.parts import merge_parts, read_parts, write_part

MAX_DURATION_MS = 50_000_000
OUTCOMES = ["accepted", "missing_field", "bad_cell", "bad_imsi", "duration_cap"]
ARRIVAL = ["kafka_timestamp", "broker_id", "kafka_partition", "kafka_offset"]

SESSION_COLUMNS = (
    ["imsi", "ltestartcellname", "minutesofuse", "nrcells_nrcelllabel", "nrcells_medianaveragersrp",
     "nrcells_durationms"]
    + ["nrerab_" + n.replace("_", "") for n, _ in NR_ERAB_FIELDS]
    + ["date_starttime", "id", "broker_id"])


# --- sources ----------------------------------------------------------------------

def read_feed(spark: SparkSession, source: str | list[str], fmt: str = "parquet", topic: str | None = None,
              decode=None, max_records: int | None = None,
              max_files: int | None = None) -> DataFrame:
    """The session feed as a stream, from the earliest offset.

    ``fmt='kafka'``: ``source`` lists one bootstrap address per broker
    endpoint; each becomes a Kafka stream tagged with its ``broker_id`` and
    ``decode`` (a ``Column`` function of the message bytes, e.g. a
    ``from_protobuf`` or ``from_json`` call) turns the value into the record.
    ``max_records`` limits a micro-batch.  ``fmt='parquet'``: ``source`` is a
    path (or pattern) of already decoded records, with ``max_files`` files in a
    micro-batch.
    """
    if fmt == "kafka":
        streams = []
        for broker_id, servers in enumerate(source):
            r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                 .option("subscribe", topic).option("startingOffsets", "earliest"))
            if max_records:
                r = r.option("maxOffsetsPerTrigger", max_records)
            k = r.load()
            streams.append(k.select(F.lit(broker_id).alias("broker_id"),
                                    F.col("partition").alias("kafka_partition"),
                                    F.col("offset").alias("kafka_offset"),
                                    F.col("timestamp").alias("kafka_timestamp"),
                                    decode(F.col("value")).alias("m")).select(*ARRIVAL, "m.*"))
        out = streams[0]
        for s in streams[1:]:
            out = out.unionByName(s)
        return out
    r = spark.readStream.schema(SCHEMAS["session_feed"]).options(**KEEP_LATE_FILES)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def decode_feed(raw: DataFrame, schema, fmt: str = "json", message_name: str | None = None,
                descriptor_file: str | None = None) -> DataFrame:
    """Decode message bytes (``value``) into session records with the caller's schema.

    ``fmt='protobuf'`` uses Spark's ``from_protobuf`` (its package must be on
    the classpath); ``fmt='json'`` uses ``from_json``.  Other columns are kept.
    """
    if fmt == "protobuf":
        from pyspark.sql.protobuf.functions import from_protobuf

        rec = from_protobuf(F.col("value"), message_name, descFilePath=descriptor_file)
    else:
        rec = F.from_json(F.col("value").cast("string"), schema)
    return raw.withColumn("__m", rec).select(*[c for c in raw.columns if c != "value"], "__m.*")


# --- validation and flattening ---------------------------------------------------------

def reject_reason(df: DataFrame) -> Column:
    """First rule a message breaks, NULL when it is valid."""
    missing = (F.col("segment_start_time").isNull() | F.col("segment_end_time").isNull()
               | F.col("imsi").isNull() | F.col("lte_start_cell_name").isNull()
               | F.col("nr_cells").isNull() | (F.size("nr_cells") <= 0))
    bad_cell = ~F.lower("lte_start_cell_name").rlike(r"^\d{2}")
    bad_imsi = ~F.col("imsi").rlike(r"^\d")
    too_long = F.coalesce(F.exists("nr_cells", lambda c: c["duration_ms"] > MAX_DURATION_MS), F.lit(False))
    return (F.when(missing, "missing_field").when(bad_cell, "bad_cell").when(bad_imsi, "bad_imsi")
            .when(too_long, "duration_cap"))


def classify(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", reject_reason(df))


def session_rows(valid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per NR cell of each valid message; the first bearer goes to the first cell only."""
    e = valid.select(*(keep or []), "imsi", "lte_start_cell_name", "minutes_of_use", "segment_start_time",
                     "broker_id", "nr_erab", F.posexplode("nr_cells").alias("pos", "c"))
    first = F.get(F.col("nr_erab"), 0)

    def bearer(name: str, typ: str) -> Column:
        zero = F.lit(0).cast(typ)
        return F.when(F.col("pos") == 0, F.coalesce(first[name], zero)).otherwise(zero)

    rid = F.concat_ws("-", F.coalesce(F.col("c.nr_cell_label"), F.lit("")), F.col("imsi"),
                      F.col("segment_start_time").cast("string"))
    return e.select(
        *(keep or []), *([F.col("pos").alias("__pos")] if keep else []),
        "imsi", F.col("lte_start_cell_name").alias("ltestartcellname"),
        F.col("minutes_of_use").alias("minutesofuse"),
        F.col("c.nr_cell_label").alias("nrcells_nrcelllabel"),
        F.col("c.median_average_rsrp").alias("nrcells_medianaveragersrp"),
        F.col("c.duration_ms").alias("nrcells_durationms"),
        *[bearer(n, "bigint" if t.typeName() == "long" else "double").alias("nrerab_" + n.replace("_", ""))
          for n, t in NR_ERAB_FIELDS],
        utc_text(F.col("segment_start_time")).alias("date_starttime"),
        rid.alias("id"), F.col("broker_id").cast("string").alias("broker_id"),
        F.to_date(utc_wall_clock(F.col("segment_start_time"))).alias("start_date"))


def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per id: the one from the earliest-arriving message.

    Ties within one message (two cells with the same label) go to the earlier
    cell, as a first-write-wins insert in cell order would.  An aggregation
    rather than a window, so an id delivered many times is reduced on the map
    side.
    """
    cols = SESSION_COLUMNS + ["start_date"]
    order = F.struct("__arrival", "__pos")
    best = rows.groupBy("id").agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("r"))
    return best.select("r.*")


# --- sinks ------------------------------------------------------------------------------

def _feed_id(spark: SparkSession, checkpoint: str) -> str:
    """An id that lives and dies with the stream's checkpoint, whose epochs count from 0."""
    path = os.path.join(checkpoint, "sink-id")
    try:
        return spark.read.text(path).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    new = uuid.uuid4().hex
    spark.range(1).select(F.lit(new).alias("value")).write.text(path)
    return new


def ingest_batch(batch: DataFrame, epoch: int, sink: str, rejects: str | None, idempotent: bool,
                 feed: str = "0") -> dict[str, int]:
    """Write one micro-batch: rows to the sink, rejected messages to the reject table.

    Returns the number of messages by outcome, counted while they are written.

    The batch feeds two writes, so it is persisted for the call.  Only the
    start-date partitions that the batch touches are listed (a handful of days,
    even with late messages): the idempotent sink reads them back, leaving out
    this epoch's own earlier attempt, and days with many small folders are merged.
    """
    spark = batch.sparkSession
    batch, feed = batch.persist(), f"f{feed}"
    try:
        if batch.isEmpty():
            return dict.fromkeys(OUTCOMES, 0)
        outcome = F.coalesce("reason", F.lit("accepted"))
        counts = Observation()
        c = classify(batch).observe(counts, *[F.count(F.when(outcome == o, 1)).alias(o) for o in OUTCOMES])
        if rejects:
            merge_parts(spark, rejects, feed, epoch)
            write_part(c.where(F.col("reason").isNotNull())
                       .select("broker_id", "kafka_partition", "kafka_offset", "reason"), rejects, feed, epoch)
        valid = c.where(F.col("reason").isNull()).withColumn("__arrival", F.struct(*ARRIVAL))
        rows = session_rows(valid, keep=["__arrival"])
        days = [str(r[0]) for r in rows.select("start_date").distinct().collect()]
        merge_parts(spark, sink, feed, epoch, days)
        if idempotent:
            rows = first_arrivals(rows)
            held = read_parts(spark, sink, days)
            if held is not None:
                held = held.where((F.col("feed") != feed) | (F.col("epoch") != epoch))
                rows = rows.join(held.select("start_date", "id"), ["start_date", "id"], "left_anti")
        write_part(rows.select(*SESSION_COLUMNS, "start_date"), sink, feed, epoch)
        return counts.get
    finally:
        batch.unpersist()


def run_ingest(stream: DataFrame, sink: str, checkpoint: str, rejects: str | None = None,
               idempotent: bool = True, available_now: bool = True,
               report: Callable[[int, dict[str, int]], None] = lambda epoch, counts: None):
    """Start the ingest; with ``available_now`` it drains the source and stops.

    ``report`` gets each batch's number and its messages by outcome; a batch that is run again is reported again.
    """
    feed = _feed_id(stream.sparkSession, checkpoint)
    w = stream.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda b, epoch: report(epoch, ingest_batch(b, epoch, sink, rejects, idempotent, feed)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 minutes")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The sink's rows, each once, also while a stream writes and merges."""
    held = read_parts(spark, sink)
    if held is None:
        return spark.createDataFrame([], session_schema(spark))
    return held.select(*SESSION_COLUMNS)


def session_schema(spark: SparkSession):
    empty = spark.createDataFrame([], SCHEMAS["session_feed"])
    return session_rows(empty).select(*SESSION_COLUMNS).schema


def outcome_counts(stream: DataFrame) -> DataFrame:
    """Messages and flattened rows per outcome (a streaming aggregation)."""
    c = classify(stream)
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    n_rows = F.when(F.col("reason").isNull(), F.size("nr_cells")).otherwise(0)
    return c.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("n_messages"),
                                                    F.sum(n_rows).cast("long").alias("n_rows"))


# --- jobs on the tables folder ----------------------------------------------------------

def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_feed(spark, table_path(tables, "session_feed") + "*")


def _run(spark: SparkSession, tables: str, name: str, idempotent: bool) -> tuple[str, str]:
    base = run_folder(spark, name)
    sink, rejects = os.path.join(base, "sessions"), os.path.join(base, "rejects")
    run_ingest(_feed(spark, tables), sink, os.path.join(base, "checkpoint"), rejects, idempotent)
    return sink, rejects


def session_feed_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Validated, flattened sessions in an idempotent sink: the first write of each id wins."""
    sink, _ = _run(spark, tables, "session-ingest", idempotent=True)
    return read_sink(spark, sink)


def session_feed_append(spark: SparkSession, tables: str) -> DataFrame:
    """Validated, flattened sessions appended with no de-duplication."""
    sink, _ = _run(spark, tables, "session-append", idempotent=False)
    return read_sink(spark, sink)


def session_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """The reject table: every invalid message with the first rule it breaks."""
    _, rejects = _run(spark, tables, "session-rejects", idempotent=True)
    held = read_parts(spark, rejects)
    if held is None:
        return spark.createDataFrame([], "broker_id int, kafka_partition int, kafka_offset bigint, reason string")
    return held.select("broker_id", "kafka_partition", "kafka_offset", "reason")


def session_reject_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Processed-message counts by outcome, all five outcomes present."""
    base = run_folder(spark, "session-counts")
    sink = os.path.join(base, "counts")

    def overwrite(b: DataFrame, _epoch: int) -> None:
        b.write.mode("overwrite").parquet(sink)

    q = (outcome_counts(_feed(spark, tables)).writeStream.outputMode("complete")
         .option("checkpointLocation", os.path.join(base, "checkpoint"))
         .foreachBatch(overwrite).trigger(availableNow=True).start())
    q.awaitTermination()
    held = table_or_empty(spark, sink, "outcome string, n_messages bigint, n_rows bigint")
    names = F.broadcast(spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string"))
    return names.join(held, "outcome", "left").select(
        "outcome", F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def cell_usage(sessions: DataFrame) -> DataFrame:
    """Daily sessions, subscribers, traffic, connected time and signal per radio cell.

    Subscribers are counted exactly in two steps, first per cell and
    subscriber, so a busy cell's rows are reduced before they meet.
    """
    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    keys = [F.to_date(F.substring("date_starttime", 1, 10)).alias("day"), F.col("nrcells_nrcelllabel").alias("nr_cell_label")]
    rsrp = "nrcells_medianaveragersrp"
    each = sessions.groupBy(*keys, "imsi").agg(
        F.count("*").alias("sessions"), total("nrerab_nruplinkvolumebytes").alias("up"), total("nrerab_nrdownlinkvolumebytes").alias("down"),
        total("nrcells_durationms").alias("duration"), F.sum(rsrp).alias("rsrp"), F.count(rsrp).alias("measured"))
    measured = F.sum("measured")
    return each.groupBy("day", "nr_cell_label").agg(
        F.sum("sessions").alias("sessions"), F.count("imsi").alias("subscribers"), total("up").alias("uplink_bytes"), total("down").alias("downlink_bytes"),
        total("duration").alias("duration_ms"), F.when(measured > 0, F.sum("rsrp") / measured).alias("mean_rsrp"))


def session_cell_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily usage per radio cell from the sessions that the idempotent ingest keeps."""
    return cell_usage(session_feed_ingest(spark, tables))


def cell_moves(feed: DataFrame) -> DataFrame:
    """Per day, how often sessions moved from one cell to another, with subscribers and immediate returns.

    A session's path is its start cell and then its NR cells in order; a
    message that is delivered again counts once, as it first arrived.  Moves are
    first summed per subscriber, so a busy pair of cells is reduced before it meets.
    """
    valid = classify(feed).where(F.col("reason").isNull())
    path = F.concat(F.array("lte_start_cell_name"), F.transform("nr_cells", lambda c: c["nr_cell_label"]))
    sessions = valid.groupBy("imsi", "segment_start_time").agg(F.min_by(path, F.struct(*ARRIVAL)).alias("path"))
    steps = F.transform(F.sequence(F.lit(0), F.size("path") - 2), lambda i: F.struct(
        F.get("path", i).alias("from_cell"), F.get("path", i + 1).alias("to_cell"), F.get("path", i + 2).alias("next")))
    moves = sessions.select("imsi", F.to_date(utc_wall_clock(F.col("segment_start_time"))).alias("day"), F.explode(steps).alias("m")) \
        .select("imsi", "day", "m.*").where(F.col("from_cell") != F.col("to_cell"))
    back = F.count(F.when(F.col("next") == F.col("from_cell"), 1))
    each = moves.groupBy("day", "from_cell", "to_cell", "imsi").agg(F.count("*").alias("moves"), back.alias("returns"))
    return each.groupBy("day", "from_cell", "to_cell").agg(
        F.sum("moves").alias("moves"), F.count("*").alias("subscribers"), F.sum("returns").alias("returns"))


def session_cell_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Daily moves of 5G sessions between radio cells."""
    return cell_moves(read_table(spark, tables, "session_feed"))
