"""Tables that a stream appends to in small batches, and that stay readable in few files.

Each batch writes a folder named for the stream (``feed``) and the batches it
covers, ``epoch`` to ``upto``.  When a day has gathered many files, the newest
folders are merged into one that covers them all.  Readers leave out every
folder that a wider one covers.  A merged folder appears in one rename, so at
any moment each row is read once, and a merge that stops half-way has no
effect.  Covered folders stay, because a reader may still be at work on them.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_PARTS = 8
MERGED_FILES = 2


class Part(NamedTuple):
    """One folder with the rows of the batches ``epoch`` to ``upto``."""

    epoch: int
    upto: int
    folder: str

    @property
    def most_files(self) -> int:
        """The files that a day's folder has at most, however large it is."""
        return MERGED_FILES if self.upto > self.epoch else 1


def live_parts(files: list[str]) -> dict[tuple[str | None, str], list[Part]]:
    """The folders that count, in order, for each day (None in a table without days) and feed."""
    found: dict[tuple[str | None, str], list[Part]] = {}
    for folder in {unquote(file).rsplit("/", 1)[0] for file in files}:
        values = dict(part.split("=", 1) for part in folder.split("/") if "=" in part)
        found.setdefault((values.get("start_date"), values["feed"]), []).append(Part(int(values["epoch"]), int(values["upto"]), folder))
    for key, parts in found.items():
        live: list[Part] = []
        for part in sorted(parts, key=lambda p: (p.epoch, -p.upto)):
            if not live or part.upto > live[-1].upto:
                live.append(part)
        found[key] = live
    return found


def _files(spark: SparkSession, path: str, days: list[str] | None) -> list[str]:
    """The data files of the table, or of the given days alone."""
    if days is not None and not days:
        return []
    place = path if days is None else f"{path}/start_date={{{','.join(days)}}}"
    try:
        # Only names are wanted: with a schema given, no file is opened.
        return spark.read.schema("feed string").option("basePath", path).parquet(place).inputFiles()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # nothing is written yet


def _read(spark: SparkSession, path: str, parts: list[Part]) -> DataFrame:
    return spark.read.option("basePath", path).parquet(*[part.folder for part in parts])


def read_parts(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame | None:
    """The table's rows, of all or some days, each once; None if there are none."""
    parts = [part for live in live_parts(_files(spark, path, days)).values() for part in live]
    return _read(spark, path, parts) if parts else None


def write_part(rows: DataFrame, path: str, feed: str, epoch: int) -> None:
    """Write one micro-batch so that a replay of the same epoch replaces it.

    foreachBatch runs a batch at least once; overwriting the batch's own
    folders makes its output exactly-once.  A stream with a new checkpoint has
    a new feed id, so it never replaces rows of an earlier one.
    """
    _write(rows.withColumns({"feed": F.lit(feed), "epoch": F.lit(epoch).cast("long"), "upto": F.lit(epoch).cast("long")}), path)


def _write(rows: DataFrame, path: str, files: int = 1) -> None:
    days = [c for c in rows.columns if c == "start_date"]
    if days:  # each share of a day is one task's, so a day gets at most ``files`` files at any size
        share = [F.pmod(F.xxhash64(*rows.columns), F.lit(files))] if files > 1 else []
        rows = rows.repartition(*days, *share)
    else:
        rows = rows.hint("rebalance")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*days, "feed", "epoch", "upto").parquet(path)


def to_merge(parts: list[Part], sizes: dict[int, int] | None = None) -> list[Part]:
    """The newest of ``parts`` up to one that is far larger than they are together, so old rows are seldom rewritten.

    ``sizes`` has the bytes of each part by its ``epoch``; without it, the batches covered count.
    """
    size = [sizes[part.epoch] if sizes else part.upto - part.epoch + 1 for part in parts]
    at, total = len(parts) - 1, size[-1]
    while at and (len(parts) - at < MOST_PARTS // 2 or size[at - 1] < 2 * total):
        at -= 1
        total += size[at]
    return parts[at:]


def _sizes(spark: SparkSession, path: str, parts: list[Part]) -> dict[int, int]:
    """Bytes of each part by its ``epoch``, from the file listing alone."""
    files = spark.read.format("binaryFile").option("basePath", path).load([part.folder for part in parts])
    sizes = dict.fromkeys((part.epoch for part in parts), 0)
    for file in files.select("epoch", "length").collect():
        sizes[file.epoch] += file.length
    return sizes


def merge_parts(spark: SparkSession, path: str, feed: str, before: int, days: list[str] | None = None) -> None:
    """Merge the folders of ``feed`` where a day may have ``MOST_PARTS`` files, batches from ``before`` on left alone."""
    merged = []
    for (_, owner), live in live_parts(_files(spark, path, days)).items():
        done = [part for part in live if part.upto < before]
        if owner == feed and sum(part.most_files for part in done) >= MOST_PARTS:
            chosen = to_merge(done, _sizes(spark, path, done))
            span = {"epoch": F.lit(chosen[0].epoch).cast("long"), "upto": F.lit(chosen[-1].upto).cast("long")}
            merged.append(_read(spark, path, chosen).withColumns(span))
    if merged:
        _write(reduce(DataFrame.unionByName, merged), path, MERGED_FILES)
