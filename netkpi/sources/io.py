"""Readers and writers for the formats the jobs receive and publish.

Python runs on executors only where a file must be opened whole (gzip
screening, zip archives); everything else is Spark's own readers and writers.
"""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# --- readers ------------------------------------------------------------------------


def read_parquet(spark: SparkSession, paths: list[str] | str, columns: list[str] | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Scan Parquet files with an optional declared schema and projection."""
    r = spark.read.schema(schema) if schema is not None else spark.read
    df = r.parquet(*([paths] if isinstance(paths, str) else paths))
    return df.select(*columns) if columns else df


def table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if it isn't written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_delimited(spark: SparkSession, path: str | list[str], schema: T.StructType, sep: str = ";",
                   missing_ok: bool = False) -> DataFrame:
    """Plain or gzip CSV with a header, bound to a declared schema.

    Values pandas reads as missing (``NA``, ``N/A``, ``NULL``, empty) become
    NULL.  With ``missing_ok`` a path that does not exist gives an empty frame
    of the schema instead of an error.
    """
    try:
        return (spark.read.schema(schema).option("header", True).option("sep", sep)
                .option("nullValue", "").option("enforceSchema", False).option("mode", "PERMISSIVE")
                .csv(path).replace(["NA", "N/A", "NULL"], None, subset=[f.name for f in schema.fields
                                                                        if isinstance(f.dataType, T.StringType)]))
    except Exception as e:
        if missing_ok and "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], schema)
        raise


COUNTER_ROWS = ("file_name string, result_time string, granularity_period int, object_name string, "
                "reliability string, counter_id bigint, value string")
COUNTER_IDS = ["Result Time", "Granularity Period", "Object Name", "Reliability"]
COUNTER_COLUMN = re.compile(r"(\d+)")


def _counter_table(data: bytes, sep: str) -> pa.Table | None:
    """One gzip CSV as text columns, or None if it is truncated, corrupt, empty or lacks an id or counter column."""
    try:
        text = gzip.decompress(data).decode("utf-8", errors="replace").encode()
    except (OSError, EOFError, zlib.error):
        return None
    names = next(csv.reader([text.split(b"\n", 1)[0].decode().strip()], delimiter=sep), [])
    if not set(COUNTER_IDS) <= set(names) or len(set(names)) < len(names):
        return None
    if not any(COUNTER_COLUMN.search(n) for n in names):
        return None
    return arrow_csv.read_csv(
        io.BytesIO(text), parse_options=arrow_csv.ParseOptions(delimiter=sep, invalid_row_handler=lambda row: "skip"),
        convert_options=arrow_csv.ConvertOptions(column_types={n: pa.string() for n in names}, null_values=[""],
                                                 strings_can_be_null=True))


def read_counter_files(spark: SparkSession, files: DataFrame, sep: str = ",") -> DataFrame:
    """Long counter rows of every intact gzip file in ``files`` (``path``), whatever its family's header.

    Counters are the columns whose name holds a number, which is the counter's
    id; each gives one row per line.  Files that are truncated, corrupt or
    without counters are left out whole, where Spark's CSV reader would keep
    the rows before the damage; a line with a wrong number of fields is left
    out alone.  Each file is read once, on an executor.  The path list is file
    metadata, which the reader needs on the driver anyway.
    """
    paths = [r.path for r in files.select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], COUNTER_ROWS)
    raw = spark.read.format("binaryFile").load(paths)
    raw = raw.select(F.col("_metadata.file_name").alias("file_name"), "content")

    def unpivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                table = _counter_table(content.as_py(), sep)
                if table is None:
                    continue
                for part in table.to_batches():
                    times, minutes, objects, reliability = (part[c] for c in COUNTER_IDS)
                    whole = pc.match_substring_regex(minutes, r"^\d{1,9}$")
                    minutes = pc.if_else(whole, minutes, None).cast(pa.int32())
                    for counter in part.schema.names:
                        number = COUNTER_COLUMN.search(counter)
                        if number and counter not in COUNTER_IDS:
                            yield pa.RecordBatch.from_arrays(
                                [pa.repeat(name.as_py(), len(part)), times, minutes, objects, reliability,
                                 pa.repeat(pa.scalar(int(number[1]), pa.int64()), len(part)), part[counter]],
                                names=["file_name", "result_time", "granularity_period", "object_name",
                                       "reliability", "counter_id", "value"])

    return raw.mapInArrow(unpivot, COUNTER_ROWS)


def read_zipped_csv(spark: SparkSession, paths: list[str] | str, columns: list[str], skip_rows: int = 5,
                    sep: str = ",") -> DataFrame:
    """CSV files inside zip archives, unpacked on executors; every value as text.

    The first ``skip_rows`` lines of each member are a preamble; the next line
    is the header.  Only ``columns`` are kept (missing ones are NULL), plus the
    archive's file name.
    """
    raw = spark.read.format("binaryFile").load(paths).select("path", "content")
    names = ["file_name"] + [c.lower() for c in columns]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            d = b.to_pydict()
            out = {n: [] for n in names}
            for path, content in zip(d["path"], d["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for member in z.namelist():
                        text = z.read(member).decode("utf-8", errors="replace").splitlines()[skip_rows:]
                        reader = csv.reader(text, delimiter=sep)
                        header = next(reader, None) or []
                        pos = {h: i for i, h in enumerate(header)}
                        for row in reader:
                            out["file_name"].append(path.rsplit("/", 1)[-1])
                            for c in columns:
                                i = pos.get(c)
                                out[c.lower()].append(row[i] if i is not None and i < len(row) else None)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([(n, pa.string()) for n in names]))

    return raw.mapInArrow(unpack, ", ".join(f"`{n}` string" for n in names))


def read_element_list(spark: SparkSession, path: str) -> DataFrame:
    """A ';' text list as (line_no, line), line 0 being the header."""
    whole = spark.read.text(path, wholetext=True).select(F.regexp_replace("value", r"\r?\n\z", "").alias("value"))
    return whole.select(F.posexplode(F.split("value", r"\r?\n")).alias("line_no", "line")) \
        .select(F.col("line_no").cast("long").alias("line_no"), "line")


def read_jdbc_snapshot(spark: SparkSession, urls: list[str], table: str, properties: dict | None = None,
                       source_names: list[str] | None = None, predicates: list[str] | None = None) -> DataFrame:
    """The same table from several databases, appended, tagged with ``source_db``.

    ``predicates`` are conditions that split the table; each is read by a task of its own.
    """
    frames = []
    for i, url in enumerate(urls):
        df = spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
        frames.append(df.withColumn("source_db", F.lit((source_names or urls)[i])))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_jdbc_window(spark: SparkSession, urls: list[str], table: str, ts_column: str, start: str, end: str,
                     properties: dict | None = None, source_names: list[str] | None = None,
                     parts: int = 8) -> DataFrame:
    """One half-open time window ``[start, end)`` of a table from several databases.

    The window is cut into ``parts`` ranges of equal length, each read by a task of its own.
    """
    return read_jdbc_snapshot(spark, urls, table, properties, source_names, window_ranges(ts_column, start, end, parts))


def window_ranges(ts_column: str, start: str, end: str, parts: int) -> list[str]:
    """SQL conditions that cut ``[start, end)`` into half-open ranges without gaps or overlaps."""
    first, last = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    cuts = [(first + (last - first) * i / parts).isoformat(" ") for i in range(parts + 1)]
    return [f"{ts_column} >= TIMESTAMP '{a}' AND {ts_column} < TIMESTAMP '{b}'" for a, b in zip(cuts, cuts[1:])]


# Spark's file streams pass over files that are older than the newest one by more than this; its default is a week.
KEEP_LATE_FILES = {"maxFileAge": "36500d"}


def ingest_new_files(spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
                     fmt: str = "csv", options: dict | None = None):
    """Land each new file of a folder once: a file stream drained with ``availableNow``.

    The stream's checkpoint is the ledger of files already taken, so a
    restart lands nothing twice, and a file that arrives late with an old
    time is landed like any other, however old.
    """
    r = spark.readStream.schema(schema).format(fmt).options(**KEEP_LATE_FILES)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    q = (r.load(source).withColumn("file_name", F.col("_metadata.file_name")).writeStream
         .format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    q.awaitTermination()
    return q


# --- writers -------------------------------------------------------------------------


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Partitioned Parquet; a rerun replaces only the partitions it writes."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ";", compression: str | None = None) -> None:
    """Delimited text with a header, plain or compressed."""
    w = df.write.mode("overwrite").option("header", True).option("sep", sep)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def write_report_extract(df: DataFrame, path: str, order_by: list[str], where: str | None = None,
                         sep: str = ";") -> None:
    """A readable extract: optional filter, global order, one ';' file with a header."""
    out = df.where(where) if where else df
    out.orderBy(*order_by).coalesce(1).write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Append to a database table in batches of ``batch_size`` rows (any row count)."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties or {})
