"""Exact per-group percentiles that stay bounded when one group is huge.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, and a window over the rows sorts the whole group in one task.  Here a
mergeable sketch first brackets each wanted position with two values that
surely enclose it.  Values inside a bracket are counted one by one, the
stretches between brackets as a whole, with their smallest and largest value.
Both counts are pre-aggregated, so equal values never gather in one task,
and a group comes down to about ``8 / accuracy`` of its distinct values.
Running totals over those rows give the exact values.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def exact_percentiles(df: DataFrame, keys: list[str], column: str, probs: list[float],
                      accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group: ``p0, p1, ...`` = exact linear percentiles ``probs`` of ``column``, and ``mean``.

    NULLs are ignored; a group without values gets no row.  ``p<i>`` equals
    Spark's ``percentile(column, probs[i])`` for every group.
    """
    margin = 4.0 / accuracy
    brackets = [(max(0.0, p - margin), min(1.0, p + margin)) for p in probs]
    places = sorted({edge for bracket in brackets for edge in bracket})
    vals = df.where(F.col(column).isNotNull()).select(*keys, F.col(column).alias("__v"))
    stats = vals.groupBy(*keys).agg(F.count("__v").alias("__n"), F.avg("__v").alias("mean"),
                                    F.percentile_approx("__v", places, accuracy).alias("__sk"))

    v = F.col("__v")
    edges = [(F.col("__sk")[places.index(low)], F.col("__sk")[places.index(high)]) for low, high in brackets]
    inside = reduce(Column.__or__, [v.between(low, high) for low, high in edges])
    stretch = reduce(add, [(v >= low).cast("int") + (v > high).cast("int") for low, high in edges])
    counted = vals.join(stats, keys).groupBy(*keys, "__n", "mean", stretch.alias("__s"), F.when(inside, v).alias("__x")) \
        .agg(F.count("*").alias("__count"), F.min("__v").alias("__low"), F.max("__v").alias("__high"))
    upto = F.sum("__count").over(Window.partitionBy(*keys).orderBy("__s", "__low"))
    ranked = counted.withColumn("__end", upto).withColumn("__start", F.col("__end") - F.col("__count"))

    def value_at(rank: Column) -> Column:
        here = (F.col("__start") <= rank) & (rank < F.col("__end"))
        known = F.when((F.col("__low") == F.col("__high")) | (rank == F.col("__start")), F.col("__low")) \
            .when(rank == F.col("__end") - 1, F.col("__high")) \
            .otherwise(F.raise_error(F.lit("a percentile lies outside its bracket")).cast("double"))
        return F.max(F.when(here, known))

    picked = []
    for i, p in enumerate(probs):
        position = F.lit(p) * (F.col("__n") - 1)
        lower = F.floor(position).cast("long")
        picked += [value_at(lower).alias(f"__l{i}"), value_at(F.least(lower + 1, F.col("__n") - 1)).alias(f"__h{i}")]
    found = ranked.groupBy(*keys, "__n", "mean").agg(*picked)

    def interpolated(i: int, p: float) -> Column:
        # The same arithmetic as Spark's percentile: (higher - pos) * low + (pos - lower) * high.
        position, low, high = F.lit(p) * (F.col("__n") - 1), F.col(f"__l{i}"), F.col(f"__h{i}")
        lower = F.floor(position)
        return F.when((position == lower) | (low == high), low) \
            .otherwise((lower + 1 - position) * low + (position - lower) * high)

    return found.select(*keys, "mean", *[interpolated(i, p).alias(f"p{i}") for i, p in enumerate(probs)])
