"""Row filters, renames, defaults and input checks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, columns: list[str], renames: dict[str, str] | None = None,
            coalesce_into: tuple[str, list[str]] | None = None) -> DataFrame:
    """Keep whitelisted columns (missing ones as NULL strings) and rename them.

    ``coalesce_into=(name, sources)`` builds one column from the first
    non-NULL of several (e.g. one cell id out of per-technology ids).
    """
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns]
    if coalesce_into:
        name, sources = coalesce_into
        cols.append(F.coalesce(*[F.col(s) for s in sources if s in df.columns]).alias(name))
    out = df.select(*cols)
    return out.withColumnsRenamed(renames) if renames else out


def require_not_null(df: DataFrame, columns: list[str], how: str = "any") -> DataFrame:
    """Drop rows with a NULL in the required columns (``how='all'``: all of them NULL)."""
    return df.dropna(how=how, subset=columns)


def drop_sentinels(df: DataFrame, columns: list[str], token: str = "nan") -> DataFrame:
    """Drop rows whose column equals the text token; NULL is not the token and passes."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~F.col(c).eqNullSafe(token)
    return df.where(cond)


def up_interfaces(df: DataFrame, require_oper: bool = False) -> DataFrame:
    """Administratively up interfaces (and operationally up when asked)."""
    cond = F.col("ifadmin") == 1
    if require_oper:
        cond = cond & (F.col("ifoper") == 1)
    return df.where(cond)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """NULLs become the given defaults (before any averaging, so idle rows count)."""
    return df.fillna(defaults)


def sanitize_negatives(df: DataFrame, columns: list[str], to: float | None = None) -> DataFrame:
    """Negative values become ``to`` (NULL by default, 0 for exports)."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(to)).otherwise(F.col(c)) for c in columns})


def with_processing_window(df: DataFrame, run_ts: Column, delay_hours: int) -> DataFrame:
    """Processing window of a run: the run time less a delay, its hour bounds and keys.

    Adds ``window_start`` (hour start), ``window_end`` (next hour start),
    ``day_key`` (``yyyyMMdd``), ``hour_key`` (``HH``) and ``day_closed`` (the
    hour is 23, so the day is complete).
    """
    shifted = run_ts - F.expr(f"INTERVAL {delay_hours} HOURS")
    start = F.date_trunc("hour", shifted)
    return df.withColumns({
        "window_start": start, "window_end": start + F.expr("INTERVAL 1 HOUR"),
        "day_key": F.date_format(start, "yyyyMMdd"), "hour_key": F.date_format(start, "HH"),
        "day_closed": F.hour(start) == 23})


def check_inputs(counts_of: DataFrame, keys: list[str], expected: DataFrame, min_rows: int = 1,
                 max_rows: int | None = None) -> DataFrame:
    """Violations: expected keys whose row count is outside ``[min_rows, max_rows]``.

    ``expected`` lists the keys that must be present; the result has the keys
    and ``n`` (0 when absent).  An empty result means the inputs are complete.
    """
    counts = counts_of.groupBy(*keys).count()
    joined = expected.join(counts, keys, "left").withColumn("n", F.coalesce("count", F.lit(0))).drop("count")
    bad = F.col("n") < min_rows
    if max_rows is not None:
        bad = bad | (F.col("n") > max_rows)
    return joined.where(bad)


def reject_counts(df: DataFrame, reason: Column, reasons: list[str]) -> DataFrame:
    """Rows per reject reason, every listed reason present (0 allowed)."""
    counts = df.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").count()
    names = df.sparkSession.createDataFrame([(r,) for r in reasons], "reason string")
    return F.broadcast(names).join(counts, "reason", "left") \
        .select("reason", F.coalesce("count", F.lit(0)).cast("long").alias("n"))


def preview(df: DataFrame, n: int = 10, seed: int | None = None) -> DataFrame:
    """First ``n`` rows, or ``n`` rows drawn at random with a seed (top-n per task)."""
    return df.orderBy(F.rand(seed)).limit(n) if seed is not None else df.limit(n)
