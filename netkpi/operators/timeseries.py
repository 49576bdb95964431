"""Per-series statistics, resampling and reshaping.

Per-series statistics (means, activity, quartiles) are aggregations, so a
hot series (one interface polled far more often than the rest) is reduced on
the map side instead of landing whole in one task; exact quantiles use the
bounded method of ``netkpi.operators.quantiles``.  The statistics table has
one row per series and is joined back; Spark broadcasts it if its size
allows, otherwise AQE splits the skewed partitions of the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netkpi.operators.quantiles import exact_percentiles


def impute_mean(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Fill NULLs with the series' mean; an all-NULL series stays NULL."""
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"__mean_{c}") for c in columns])
    out = df.join(means, keys, "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"__mean_{c}")) for c in columns}) \
        .drop(*[f"__mean_{c}" for c in columns])


def active_series(df: DataFrame, keys: list[str], a: str, b: str, threshold: float = 5.0) -> DataFrame:
    """Keep series whose mean of ``max(a, b)`` over its rows is strictly above ``threshold``."""
    active = df.groupBy(*keys).agg(F.avg(F.greatest(F.col(a), F.col(b))).alias("__m")) \
        .where(F.col("__m") > threshold).select(*keys)
    return df.join(active, keys, "left_semi")


def _long(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    return df.select(*keys, F.explode(F.array(*[F.struct(F.lit(c).alias("__c"), F.col(c).cast("double").alias("__x"))
                                                 for c in columns])).alias("__e")).select(*keys, "__e.*")


def replace_high_outliers(df: DataFrame, keys: list[str], columns: list[str], factor: float = 1.5,
                          truncate: bool = False) -> DataFrame:
    """Values strictly above ``Q3 + factor * IQR`` become the series mean.

    Quartiles interpolate linearly (as pandas does) and the mean includes the
    outliers.  There is no lower fence.  ``truncate`` cuts the mean toward
    zero to a whole number.  All columns share one pass: they are stacked
    and the column name joins the series key.
    """
    q = exact_percentiles(_long(df, keys, columns), [*keys, "__c"], "__x", [0.25, 0.75])
    stats = q.groupBy(*keys).agg(*[
        F.max(F.when(F.col("__c") == c, F.col(name))).alias(f"__{name}_{c}")
        for c in columns for name in ("p0", "p1", "mean")])
    out = df.join(stats, keys, "left")
    repl = {}
    for c in columns:
        q1, q3, mean = F.col(f"__p0_{c}"), F.col(f"__p1_{c}"), F.col(f"__mean_{c}")
        if truncate:
            mean = mean.cast("long").cast("double")
        repl[c] = F.when(F.col(c) > q3 + F.lit(factor) * (q3 - q1), mean).otherwise(F.col(c))
    return out.withColumns(repl).drop(*[f"__{n}_{c}" for c in columns for n in ("p0", "p1", "mean")])


def mask_above_quantile(df: DataFrame, keys: list[str], column: str, q: float = 0.9) -> DataFrame:
    """Values strictly above the series' ``q`` quantile (linear) become NULL."""
    stats = exact_percentiles(df, keys, column, [q]).select(*keys, F.col("p0").alias("__q"))
    out = df.join(stats, keys, "left")
    return out.withColumn(column, F.when(F.col(column) > F.col("__q"), F.lit(None))
                          .otherwise(F.col(column))).drop("__q")


def downsample(df: DataFrame, keys: list[str], ts: str, columns: list[str], every: str = "5 minutes",
               slot: str = "slot_start") -> DataFrame:
    """Maximum per left-closed bucket labelled by its start; empty buckets give no row."""
    return (df.groupBy(*keys, F.window(ts, every).start.alias(slot))
            .agg(*[F.max(c).alias(c) for c in columns]))


def upsample_ffill(df: DataFrame, keys: list[str], ts: str, columns: list[str],
                   every: str = "15 minutes") -> DataFrame:
    """Regular grid from each series' first to last time, forward-filled within the series.

    Each slot takes the maximum of the rows starting exactly at it; a NULL then
    takes the latest earlier non-NULL value of the same column and series.
    The grid of one series is bounded by its time span, not by the data size.
    """
    merged = df.groupBy(*keys, ts).agg(*[F.max(c).alias(c) for c in columns])
    span = merged.groupBy(*keys).agg(F.min(ts).alias("__lo"), F.max(ts).alias("__hi"))
    grid = span.select(*keys, F.explode(F.sequence("__lo", "__hi", F.expr(f"INTERVAL {every}"))).alias(ts))
    filled = grid.join(merged, on=[*keys, ts], how="left")
    w = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(*keys, ts, *[F.last(c, ignorenulls=True).over(w).alias(c) for c in columns])


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """First row per key under an explicit order (no reliance on file order)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def stack_directions(df: DataFrame, ids: list[str], columns: dict[str, str] | None = None,
                     name: str = "direccion", value: str = "mbps") -> DataFrame:
    """Input and output columns become rows tagged ``IN`` and ``OUT``."""
    columns = columns or {"input_mbps": "IN", "output_mbps": "OUT"}
    renamed = df.select(*ids, *[F.col(c).alias(tag) for c, tag in columns.items()])
    return renamed.unpivot(ids, list(columns.values()), name, value)


def to_time_matrix(df: DataFrame, keys: list[str], ts: str, value: str,
                   slots: list | None = None) -> DataFrame:
    """One column per timestamp; ``max`` resolves collisions."""
    g = df.withColumn("__slot", F.date_format(ts, "yyyy-MM-dd HH:mm:ss")).groupBy(*keys)
    p = g.pivot("__slot", slots) if slots is not None else g.pivot("__slot")
    return p.agg(F.max(value))


def from_time_matrix(df: DataFrame, keys: list[str], ts: str = "slot_start",
                     value: str = "mbps") -> DataFrame:
    """Unpivot the columns whose names parse as timestamps back to long form."""
    slot_cols = [c for c in df.columns if c not in keys and _is_timestamp_name(c)]
    long = df.unpivot(keys, slot_cols, "__slot", value)
    return long.select(*keys, F.to_timestamp_ntz(F.col("__slot")).alias(ts), value)


def _is_timestamp_name(name: str) -> bool:
    import datetime as _dt
    try:
        _dt.datetime.strptime(name, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by name with absent columns NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def join_families(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Counter families joined on their common key, the first family driving (left joins).

    Each family is merged to one row per key first (maximum per column), so a
    key repeated across files never multiplies rows.
    """
    merged = [f.groupBy(*keys).agg(*[F.max(c).alias(c) for c in f.columns if c not in keys]) for f in frames]
    return reduce(lambda a, b: a.join(b, keys, "left"), merged)
