"""Near-duplicate vectors by cross-polytope hashing.

A random rotation (three rounds of random signs and a fast Hadamard
transform) carries a vector to the nearest corner of a cross-polytope: its
largest coordinate with its sign.  Near vectors often share that corner.  A
bucket joins the corners of several rotations, and several tables of such
buckets are filled.  Each vector is filed in its own bucket and also looks
into those where one corner is replaced by its second nearest.  Vectors that
meet are verified by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkpi.llm.components import connected_components
from netkpi.llm.stored import stored
from netkpi.llm.vectors import is_whole, matrix, padded

TABLES = 16
CORNERS = 3
SEED = 20


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; rows are a power of two long."""
    rows, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return x


def nearest_corners(x: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and the second nearest corner of each row after one rotation."""
    for flip in signs:
        x = hadamard(x * flip)
    size = np.abs(x)
    row, first = np.arange(len(x)), size.argmax(1)
    corner = 2 * first + (x[row, first] > 0)
    size[row, first] = -1
    second = size.argmax(1)
    return corner, 2 * second + (x[row, second] > 0)


def bucket_keys(vectors: np.ndarray, tables: int, corners: int) -> np.ndarray:
    """Keys of shape (row, table, 1 + corners): the own bucket, then those with one corner replaced."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(1, keepdims=True)
    random = np.random.default_rng(SEED)
    keys = np.zeros((len(x), tables, 1 + corners), np.int64)
    for table in range(tables):
        found = [nearest_corners(x, random.choice([-1.0, 1.0], (3, width))) for _ in range(corners)]
        for probe in range(1 + corners):
            key = np.full(len(x), table)
            for i, (nearest, second) in enumerate(found):
                key = key * 2 * width + (second if probe == i + 1 else nearest)
            keys[:, table, probe] = key
    return keys


def filed(vectors: DataFrame, width: int, tables: int, corners: int, probes: int) -> DataFrame:
    """(label, key, node): each vector under the first ``probes`` keys of each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                keys = bucket_keys(matrix(part.column("embedding"), width).astype(np.float64), tables, corners)[:, :, :probes].reshape(part.num_rows, -1)
                again = pa.array(np.repeat(np.arange(part.num_rows), keys.shape[1]))
                yield pa.RecordBatch.from_arrays([part.column("label").take(again), pa.array(keys.ravel()), part.column("node").take(again)], names=["label", "key", "node"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("label", "node", "embedding").mapInArrow(run, f"label {label}, key long, node long")


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors in double precision."""

    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)

    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, tables: int = TABLES, corners: int = CORNERS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    Rows with the same label link if their cosine is at least ``threshold``.
    Equal vectors are found by grouping and stand for one node, so a large
    group of copies costs one row.  ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest vec_id that links reach, and the row
    that has it is kept.  Vectors that are null or zero or hold a null or
    non-finite component, and rows without label, link with nothing.  A null
    vec_id is kept and is never the smallest.  Shorter vectors count as
    ending in zeros; other columns are ignored.
    """
    usable = is_whole(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows, width = padded(vectors.select(F.col("vec_id").cast("long"), "label", F.when(usable, F.col("embedding")).alias("embedding")), "embedding")
    rows = rows.withColumn("digest", F.xxhash64("embedding"))
    copies = rows.where(F.col("embedding").isNotNull()).groupBy("label", "digest", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    nodes = stored(copies.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    own = filed(nodes, width, tables, corners, 1).withColumnRenamed("node", "a")
    sought = filed(nodes, width, tables, corners, 1 + corners).withColumnRenamed("node", "b")
    met = own.join(sought, ["label", "key"]).where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    side = {n: nodes.select(F.col("node").alias(n), F.col("embedding").alias(f"vector_{n}"), F.col("copies").alias(f"copies_{n}")) for n in "ab"}
    near = met.join(side["a"], "a").join(side["b"], "b").where(cosine(F.col("vector_a"), F.col("vector_b")) >= threshold)
    links = stored(near.select("a", "b", "copies_a", "copies_b"), "vector-links")

    counts = links.select(F.col("a").alias("node"), F.col("copies_b").alias("n")).union(links.select("b", "copies_a")).groupBy("node").agg(F.sum("n").alias("others"))
    members = connected_components(links.select("a", "b"))
    grouped = nodes.join(counts, "node", "left").join(members, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    found = grouped.join(smallest, "component").select("label", "digest", "embedding", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = F.when(F.col("embedding").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(found, ["label", "digest", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), alone.alias("component_id"), F.col("vec_id").eqNullSafe(alone).alias("kept")
    )
