"""A store fed by many small batches: each row once at any time, in few files, whatever is repeated or stopped."""

import os

from pyspark.sql import functions as F

from netkpi.streaming import parts


def held(spark, path):
    return sorted((str(r.start_date), r.n) for r in parts.read_parts(spark, path).select("start_date", "n").collect())


def test_many_batches_leave_few_files_and_every_row_once(spark, tmp_path):
    path, expected = str(tmp_path / "store"), []
    assert parts.read_parts(spark, path) is None
    for epoch in range(30):
        days = ["2026-04-01", "2026-04-02"] if epoch % 3 else ["2026-04-01"]  # the second day gets late rows
        rows = spark.createDataFrame([(d, epoch) for d in days], "start_date string, n int").withColumn("start_date", F.to_date("start_date"))
        parts.merge_parts(spark, path, "f", epoch, days)
        if epoch % 7 == 5:  # a batch that stopped after its merge and write is run again
            parts.write_part(rows, path, "f", epoch)
            parts.merge_parts(spark, path, "f", epoch, days)
        parts.write_part(rows, path, "f", epoch)
        expected += [(d, epoch) for d in days]
        if epoch % 5 == 4:
            assert held(spark, path) == sorted(expected)
    live = parts.live_parts(parts.read_parts(spark, path).inputFiles())
    assert all(len(found) <= parts.MOST_PARTS for found in live.values())
    assert parts.read_parts(spark, path, ["2026-04-02"]).count() == sum(d == "2026-04-02" for d, _ in expected)


def test_streams_keep_their_own_parts_and_a_stopped_merge_has_no_effect(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = spark.createDataFrame([("2026-04-01", 1)], "start_date string, n int")
    for feed in "ab":
        parts.write_part(rows, path, feed, 0)
    leftover = os.path.join(path, ".spark-staging-1", "start_date=2026-04-01", "feed=a", "epoch=0", "upto=9")
    os.makedirs(leftover)
    rows.drop("start_date").write.mode("append").parquet(leftover)
    assert held(spark, path) == [("2026-04-01", 1)] * 2


def test_wider_folders_hide_what_they_cover():
    def file(epoch, upto, feed="f"):
        return f"file:/t/start_date=2026-04-01/feed={feed}/epoch={epoch}/upto={upto}/part%200.parquet"

    live = parts.live_parts([file(0, 0), file(1, 1), file(0, 1), file(2, 2), file(0, 1), file(3, 3, "g"), file(0, 2)])
    assert {key: [p[:2] for p in found] for key, found in live.items()} == {("2026-04-01", "f"): [(0, 2)], ("2026-04-01", "g"): [(3, 3)]}


def test_old_large_parts_are_left_alone():
    sizes = [64, 20, 1, 1, 1, 1, 1, 1]
    made, at = [], 0
    for size in sizes:
        made.append(parts.Part(at, at + size - 1, ""))
        at += size
    assert parts.to_merge(made) == made[2:]


def test_a_large_day_is_merged_by_several_tasks_into_few_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "MOST_PARTS", 4)
    path, advisory = str(tmp_path / "store"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "64k")  # so that these rows count as many
    try:
        for epoch in range(6):
            rows = spark.range(40_000 * epoch, 40_000 * (epoch + 1)).selectExpr("date'2026-04-01' start_date", "sha2(string(id), 256) n")
            parts.merge_parts(spark, path, "f", epoch)
            parts.write_part(rows, path, "f", epoch)
    finally:
        spark.conf.set(advisory, before)
    files = [file.rsplit("/", 1)[0] for file in parts.read_parts(spark, path).inputFiles()]
    assert parts.read_parts(spark, path).select("n").distinct().count() == 240_000
    assert len(files) <= 4 and max(files.count(folder) for folder in files) == 2


def test_a_few_late_rows_do_not_rewrite_a_large_day(spark, tmp_path):
    path = str(tmp_path / "store")
    for epoch in [0, *range(10, 80, 10)]:  # seven late batches, far apart
        rows = spark.range(1 if epoch else 50_000).selectExpr("date'2026-04-01' start_date", f"sha2(string(id + {epoch}), 256) n")
        parts.write_part(rows, path, "f", epoch)
    parts.merge_parts(spark, path, "f", 80)
    parts.write_part(rows, path, "f", 80)
    for epoch in range(90, 140, 10):
        parts.write_part(rows, path, "f", epoch)
    parts.merge_parts(spark, path, "f", 140)
    [live] = parts.live_parts(parts.read_parts(spark, path).inputFiles()).values()
    assert [part[:2] for part in live] == [(0, 0), (10, 130)]
