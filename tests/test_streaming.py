"""The session stream: batch equals stream, and a restart or replay adds no rows."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from netkpi.sources.tables import SCHEMAS
from netkpi.streaming import sessions


def _feed_folder(spark, data_root):
    src = os.path.join(data_root, "odd", "session_feed.parquet")
    folder = tempfile.mkdtemp(prefix="feed-")
    shutil.copy(src, os.path.join(folder, "part-0.parquet"))
    return folder


def test_stream_equals_batch_and_replay_is_safe(spark, data_root):
    feed = _feed_folder(spark, data_root)
    base = tempfile.mkdtemp(prefix="sink-")
    sink, rejects, ckpt = (os.path.join(base, n) for n in ("s", "r", "c"))
    stream = sessions.read_feed(spark, feed)
    sessions.run_ingest(stream, sink, ckpt, rejects, idempotent=True)
    first = sorted(map(tuple, sessions.read_sink(spark, sink).collect()), key=str)

    batch = spark.read.schema(SCHEMAS["session_feed"]).parquet(feed)
    valid = sessions.classify(batch).where("reason IS NULL")
    ids = {r.id for r in sessions.session_rows(valid).select("id").distinct().collect()}
    assert {r[15] for r in first} == ids and len(first) == len(ids)

    # Restart on the same checkpoint: nothing new to read, nothing written.
    sessions.run_ingest(sessions.read_feed(spark, feed), sink, ckpt, rejects, idempotent=True)
    # Replay from scratch with a new checkpoint into the same sink: the anti-join drops everything.
    sessions.run_ingest(sessions.read_feed(spark, feed), sink, ckpt + "2", None, idempotent=True)
    again = sorted(map(tuple, sessions.read_sink(spark, sink).collect()), key=str)
    assert again == first
    assert spark.read.parquet(rejects).count() == sessions.classify(batch).where("reason IS NOT NULL").count()


def test_append_sink_keeps_redeliveries(spark, data_root):
    feed = _feed_folder(spark, data_root)
    base = tempfile.mkdtemp(prefix="sink-")
    sink = os.path.join(base, "s")
    sessions.run_ingest(sessions.read_feed(spark, feed), sink, os.path.join(base, "c"), None, idempotent=False)
    batch = spark.read.schema(SCHEMAS["session_feed"]).parquet(feed)
    expected = sessions.classify(batch).where("reason IS NULL").select(F.sum(F.size("nr_cells"))).first()[0]
    assert sessions.read_sink(spark, sink).count() == expected


def test_replayed_epoch_replaces_its_own_output(spark, data_root):
    batch = spark.read.schema(SCHEMAS["session_feed"]).parquet(os.path.join(data_root, "odd", "session_feed.parquet"))
    for idempotent in (True, False):
        base = tempfile.mkdtemp(prefix="epoch-")
        sink, rejects = os.path.join(base, "s"), os.path.join(base, "r")
        sessions.ingest_batch(batch, 0, sink, rejects, idempotent)
        n_rows, n_rej = sessions.read_sink(spark, sink).count(), spark.read.parquet(rejects).count()
        # foreachBatch may run an epoch again after a failure; the second run must not add rows.
        sessions.ingest_batch(batch, 0, sink, rejects, idempotent)
        assert sessions.read_sink(spark, sink).count() == n_rows
        assert spark.read.parquet(rejects).count() == n_rej


def test_ingest_reports_outcomes_while_it_writes(spark, data_root, tmp_path):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.001", "session_feed.parquet"))
    wanted = {r[0]: r[1] for r in sessions.classify(feed).groupBy(F.coalesce("reason", F.lit("accepted"))).count().collect()}
    for rejects in (str(tmp_path / "rejects"), None):
        counts = sessions.ingest_batch(feed, 0, str(tmp_path / f"sink-{rejects is None}"), rejects, True)
        assert {k: n for k, n in counts.items() if n} == wanted
    assert sum(sessions.ingest_batch(feed.limit(0), 1, str(tmp_path / "none"), None, True).values()) == 0
