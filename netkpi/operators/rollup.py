"""Multi-level peak-bandwidth rollup of link series over the inventory hierarchy.

A subtotal's bandwidth is the peak over time of the *summed* series of its
links, never the sum of their peaks, and its capacity is summed once per
inventory row and direction.  The groups of each inventory row are numbered
first.  The series are then dealt out by time slot, so every sum of a slot is
made within one task, and only each task's peaks are shuffled: the data moved
grows with the series, not with the series times the levels.  Repeated level
definitions share their groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkpi.functions.expressions import UNKNOWN
from netkpi.session import materialize

E, I1, I2, LA, EA, LB, EB = "empresa", "instancia_1", "instancia_2", "localidad_a", "extremo_a", \
    "localidad_b", "extremo_b"

# Subtotal levels of the link report (code, grouping keys); every level also
# groups by direction and instancia_0.  Levels 4/9 and 101/103/106 repeat.
LINK_LEVELS: list[tuple[int, list[str]]] = [
    (1, [E, I1, I2, LA, EA]),
    (2, [E, I1, I2]),
    (3, [E, I1]),
    (4, [I1, I2]),
    (5, [E, I1, I2, LA]),
    (6, [E]),
    (7, []),
    (8, [I1]),
    (9, [I1, I2]),
    (101, [I1, I2, EA, EB]),
    (102, [I1, I2, EA, LB]),
    (103, [I1, I2, EA, EB]),
    (104, [E, I1, I2, EA, LB]),
    (105, [E, I1, I2, LB]),
    (106, [I1, I2, EA, EB]),
    (107, [I1, I2, EB]),
    (108, [E, I1, I2, EB]),
]

LABELS = [E, I1, I2, LA, EA, LB, EB]


def _members(inventory: DataFrame, levels: list[list[str]]) -> DataFrame:
    """The groups that each inventory row belongs to: one row per inventory row (``row``) and level.

    A group is named by its level and its first inventory row, so series can be summed by
    a number instead of by up to eight texts.
    """
    rows = materialize(inventory.select("devif", "instancia_0", *LABELS, "capacidad")
                       .withColumn("row", F.monotonically_increasing_id()))
    labels = []
    for at, keys in enumerate(levels):
        group = F.struct(F.lit(at).alias("level"), "instancia_0", *[
            (F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in LABELS])
        known = [F.col(c) != UNKNOWN for c in (LB, EB) if c in keys]
        labels.append(F.when(reduce(Column.__and__, known), group) if known else group)
    each = rows.select("row", "devif", "capacidad", F.explode(F.array(*labels)).alias("labels")).where(F.col("labels").isNotNull())
    first = each.groupBy("labels").agg((F.min("row") * len(levels) + F.min("labels.level")).alias("group"))
    return materialize(each.join(first, "labels"))


def hierarchy_totals(series: DataFrame, inventory: DataFrame, levels: list[tuple[int, list[str]]] | None = None,
                     slot: str = "slot_start") -> DataFrame:
    """Peak of summed rates and summed capacity per level, group and direction.

    ``series``: (devif, slot, direccion, mbps), one row per link, slot and
    direction.  ``inventory``: cleaned inventory rows (devif, labels,
    capacidad); a devif listed twice counts twice.  Inventory rows without a
    series join no group.  Levels keyed on a B-side label leave out
    ``'unknow'`` there.  A missing rate or capacity counts as 0.  Returns ``total``, the label columns (NULL where not
    grouped), ``direccion``, ``capacidad`` and ``bw_mbps``.
    """
    codes: dict[tuple[str, ...], list[int]] = {}
    for code, keys in levels or LINK_LEVELS:
        codes.setdefault(tuple(keys), []).append(code)
    members = _members(inventory, [list(keys) for keys in codes])

    groups = members.groupBy("row", "devif").agg(F.collect_list("group").alias("groups"))
    # All rates of a slot meet in one task before they are repeated for each level, so the sums need no further shuffle.
    tasks = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rates = series.where(F.col(slot).isNotNull()).select("devif", slot, "direccion", "mbps").join(groups, "devif") \
        .select(slot, "direccion", "mbps", "groups").repartition(tasks, slot, "direccion")
    sums = rates.select(slot, "direccion", "mbps", F.explode("groups").alias("group")) \
        .groupBy(slot, "direccion", "group").agg(F.coalesce(F.sum("mbps"), F.lit(0.0)).alias("mbps"))
    peaks = sums.groupBy("group", "direccion").agg(F.max("mbps").alias("bw_mbps"))

    with_series = series.select("devif", "direccion").distinct()
    capacities = members.join(with_series, "devif").groupBy("group", "labels", "direccion") \
        .agg(F.coalesce(F.sum("capacidad"), F.lit(0.0)).alias("capacidad"))
    totals = F.array(*[F.array(*[F.lit(code) for code in same]) for same in codes.values()])
    return capacities.join(peaks, ["group", "direccion"], "left").select(
        F.explode(F.get(totals, F.col("labels.level"))).alias("total"),
        *[F.col(f"labels.{c}").alias(c) for c in [E, "instancia_0", I1, I2, LA, EA, LB, EB]],
        "direccion", "capacidad", "bw_mbps")


def report_date(slots: DataFrame, slot: str = "slot_start") -> DataFrame:
    """Most frequent date among the distinct timestamps; ties go to the earliest."""
    per_day = slots.select(slot).distinct().groupBy(F.to_date(slot).alias("fecha")).count()
    return per_day.orderBy(F.desc("count"), F.asc("fecha")).limit(1).select("fecha")


REPORT_ORDER = [E, "instancia_0", I1, I2, LA, EA, "total"]


def order_report(df: DataFrame) -> DataFrame:
    """Ascending by company, tiers, A side and level; NULLs last so subtotals follow detail."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in REPORT_ORDER])
