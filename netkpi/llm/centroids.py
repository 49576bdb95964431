"""Exact centroid clustering that measures few distances.

Each vector remembers its centroid and a lower bound on its distance to all
others.  When centroids move, the bound must shrink, in the simplest case by
the longest move.  Here it shrinks by less: a cluster's vectors lie in a sphere
around its old centroid, and geometry in the plane of that centre and a moved
centroid tells how much nearer the move can have come to any point of the
sphere.  A vector whose own centroid is still nearer than its bound keeps it.
All other vectors are compared with every centroid, in integers.

Vectors are stored once, in buckets by row number.  Each round writes only
the vectors' states, in the same buckets, so no round shuffles anything but the
sums of each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkpi.llm.memory import returning_memory
from netkpi.llm.vectors import matrix
from netkpi.session import run_folder

LARGEST = 1 << 27  # up to here squared distances fit in 64 bits
BUCKET_ROWS = 1 << 20
MOST_BUCKETS = 100_000
SLACK = 1e-9  # covers the rounding of square roots

STATE = "row long, cluster int, distance long, others double, total array<long>, size long, radius double, compared long"


@dataclass
class Clusters:
    """The centroids, the sphere around each that holds its vectors, and how many vectors the last round compared with all."""

    centres: np.ndarray
    radii: np.ndarray
    compared: int = 0


def approach(spheres: Clusters, moved: np.ndarray) -> np.ndarray:
    """For each cluster, the most by which any other centroid's move can shorten its distance to a point of the sphere.

    Seen from the middle of a move of length p, with a sphere of radius r whose
    centre is at distance D and angle t to the move, no point comes nearer by more
    than p * cos(t - asin(r / D)): the points that gain g lie inside a hyperbola, and
    so between its asymptotes, which open at an angle with cosine g / p.
    """
    old, new = spheres.centres.astype(float), moved.astype(float)
    step = new - old
    length = np.linalg.norm(step, axis=1)
    away = old[:, None] - (old + new)[None] / 2
    distance = np.linalg.norm(away, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        turn = np.arccos(np.clip((away * step[None]).sum(2) / (distance * length), -1, 1))
        spread = np.arcsin(np.clip(spheres.radii[:, None] / distance, 0, 1))
        gain = length * np.cos(np.clip(turn - spread, 0, np.pi / 2))
    gain = np.where(distance > spheres.radii[:, None], gain, length)
    gain = np.where(length > 0, gain, 0.0)
    np.fill_diagonal(gain, 0)
    return gain.max(1) * (1 + SLACK)


def squares(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector to its centre in ``centres``."""
    apart = vectors - centres
    return np.einsum("ij,ij->i", apart, apart)


def assigned(vectors: DataFrame, width: int, centres: np.ndarray, loosened: np.ndarray | None) -> DataFrame:
    """The new state of all ``vectors``, and for each task and cluster one row without number that sums it up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sizes = np.zeros(centres.shape, np.int64), np.zeros(len(centres), np.int64)
        farthest, compared = np.zeros(len(centres), np.int64), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("vector"), width)
            if loosened is None:
                cluster, others, open_rows = np.zeros(len(x), np.int64), np.zeros(len(x)), np.arange(len(x))
            else:
                cluster = batch.column("cluster").to_numpy().astype(np.int64)
                others = batch.column("others").to_numpy() - loosened[cluster]
                open_rows = None
            distance = squares(x, centres[cluster])
            if open_rows is None:
                open_rows = np.flatnonzero(np.sqrt(distance) * (1 + SLACK) >= others)
            if len(open_rows):
                every = np.stack([squares(x[open_rows], centre) for centre in centres], axis=1)
                nearest = every.argmin(1)  # the first of equal ones
                cluster[open_rows], distance[open_rows] = nearest, every.min(1)
                every[np.arange(len(every)), nearest] = np.iinfo(np.int64).max
                others = others.copy()
                others[open_rows] = np.sqrt(every.min(1)) * (1 - SLACK)
                compared += len(open_rows)
            for j in np.unique(cluster):
                mine = cluster == j
                totals[j] += x[mine].sum(0)
                sizes[j] += np.count_nonzero(mine)
                farthest[j] = max(farthest[j], distance[mine].max())
            yield state(batch.column("row"), cluster, distance, others)
        used = np.flatnonzero(sizes)
        yield state(pa.nulls(len(used), pa.int64()), used, None, None, totals[used], sizes[used], np.sqrt(farthest[used]) * (1 + SLACK), compared)

    return vectors.mapInArrow(returning_memory(run), STATE)


def state(row: pa.Array, cluster: np.ndarray, distance, others, total=None, size=None, radius=None, compared: int = 0) -> pa.RecordBatch:
    n = len(row)
    columns = [
        row, pa.array(cluster, pa.int32()),
        pa.nulls(n, pa.int64()) if distance is None else pa.array(distance, pa.int64()),
        pa.nulls(n, pa.float64()) if others is None else pa.array(others, pa.float64()),
        pa.nulls(n, pa.list_(pa.int64())) if total is None else pa.array(total.tolist(), pa.list_(pa.int64())),
        pa.nulls(n, pa.int64()) if size is None else pa.array(size, pa.int64()),
        pa.nulls(n, pa.float64()) if radius is None else pa.array(radius, pa.float64()),
        pa.array([compared if i == 0 and size is not None else None for i in range(n)], pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["row", "cluster", "distance", "others", "total", "size", "radius", "compared"])


def bucketed(rows: DataFrame, name: str, buckets: int) -> DataFrame:
    """Write ``rows`` to a new shared folder in buckets by ``row`` and read them from there."""
    folder = run_folder(rows.sparkSession, name)
    table = folder.rsplit("/", 1)[-1].replace("-", "_")
    rows.write.format("parquet").option("path", folder).bucketBy(buckets, "row").saveAsTable(table)
    return rows.sparkSession.table(table)


def summed_up(states: DataFrame, before: np.ndarray) -> tuple[np.ndarray, Clusters]:
    """The means of all clusters, rounded down, and the spheres around the centroids ``before`` that hold their vectors."""
    parts = states.where("row is null")
    sums = parts.select("cluster", F.posexplode("total").alias("at", "x")).groupBy("cluster", "at").agg(F.sum("x").alias("x")).collect()
    means, radii, compared = before.copy(), np.zeros(len(before)), 0
    sizes = {}
    for r in parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.max("radius").alias("radius"), F.sum("compared").alias("compared")).collect():
        sizes[r.cluster], radii[r.cluster] = r["size"], r.radius
        compared += r.compared or 0
    for r in sums:
        means[r.cluster, r["at"]] = r.x // sizes[r.cluster]
    return means, Clusters(before, radii, compared)


def cluster(vectors: DataFrame, starts: list[list[int]], rounds: int = 10) -> tuple[DataFrame, list[Clusters]]:
    """Assign every row of ``vectors`` (vec_id, vector of integers) to the nearest of ``len(starts)`` moving centroids.

    Each round assigns all vectors, ties going to the first centroid, and then moves each
    centroid to its vectors' mean, rounded down; a centroid without vectors stays.  A
    last assignment follows.  Returns (vec_id, cluster, distance), with the squared
    distance, and the centroids of each assignment.

    Rows whose vector is null, has another length than the starts, or holds a null
    or a component beyond 2**27 are left out.  Repeated rows and null ids stay; without
    starts the result is empty.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    width = len(starts[0]) if starts else 0
    fits = (F.size("vector") == width) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    rows = vectors.where(fits if starts else F.lit(False)).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    if not starts:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    buckets = min(MOST_BUCKETS, max(spark.sparkContext.defaultParallelism, vectors.count() // BUCKET_ROWS + 1))
    kept = bucketed(rows.withColumn("row", F.monotonically_increasing_id()).repartition(buckets, "row"), "vectors", buckets)

    centres, history, loosened, states = np.array(starts, np.int64), [], None, None
    for number in range(rounds + 1):
        known = kept if states is None else kept.join(states.select("row", "cluster", "others").hint("shuffle_hash"), "row")
        states = bucketed(assigned(known, width, centres, loosened), "clusters", buckets)
        means, spheres = summed_up(states, centres)
        history.append(spheres)
        if number < rounds:
            loosened, centres = approach(spheres, means), means
    return kept.select("row", "vec_id").join(states.select("row", "cluster", "distance").hint("shuffle_hash"), "row").drop("row"), history
