"""Column expressions: parsing, patterns, keys, ratios and formatting.

Patterns that must equal the source system's rules are stated once here, in
their natural order.  Python's ``re.match`` anchors at the start and Spark's
``rlike`` does not, so the anchors are written out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# --- numbers -----------------------------------------------------------------

DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def to_number(c: Column | str, dtype: str = "double") -> Column:
    """Lenient numeric parse: decimal text to ``dtype``; anything else is NULL.

    Text such as ``NIL``, ``NaN`` or ``''`` gives NULL.  A value outside the
    range of a narrow integer type also gives NULL (the caller rejects it);
    decimals are truncated toward zero.
    """
    c = F.col(c) if isinstance(c, str) else c
    num = F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))
    return num if dtype == "double" else num.try_cast(dtype)


def nan_to_null(c: Column | str) -> Column:
    """NaN is not missing in Spark (it wins ``max`` and passes ``> 5``); make it NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def clean_rate(c: Column | str, negatives: str = "null") -> Column:
    """Interface rate in bit/s to Mbit/s; NaN becomes NULL.

    ``negatives='null'`` turns negative rates (``-1`` sentinels) into NULL,
    ``'keep'`` leaves them as they are.
    """
    c = nan_to_null(c)
    if negatives == "null":
        c = F.when(c >= 0, c)
    return to_mbps(c)


def to_mbps(c: Column) -> Column:
    return c / F.lit(1_000_000.0)


def row_sum(cols: list[str]) -> Column:
    """Sum across columns skipping NULLs; all NULL gives 0."""
    return sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0))


def row_max(*cols: Column) -> Column:
    """Maximum across columns skipping NULLs; all NULL gives NULL."""
    return F.greatest(*cols)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` when ``den > 0``, otherwise NULL."""
    return F.when(den > 0, num / den)


# --- time --------------------------------------------------------------------

def parse_time(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Strict wall-clock parse to ``timestamp_ntz``; text not in ``fmt`` is NULL.

    The text is read as UTC, so no hour is moved or refused by the session zone's clock changes.
    """
    c = F.col(c) if isinstance(c, str) else c
    return utc_wall_clock(F.unix_millis(F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(fmt + "X"))))


def day_range(ts: Column, day: str) -> Column:
    """Half-open ``[day, day + 1)`` test on a timestamp, so it pushes down."""
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    return (ts >= start) & (ts < start + F.expr("INTERVAL 1 DAY"))


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_instant(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text read as UTC, as an instant, whatever the session time zone."""
    return F.lit(text.strip().replace(" ", "T") + "Z").cast("timestamp")


def shift_instant(ts: Column, seconds: int) -> Column:
    """An instant moved by an exact number of seconds (no calendar or DST rules)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * 1_000_000))


def utc_wall_clock_to_instant(ntz: Column) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as the instant it names, independent of the session zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ntz))


def localize(ts_ntz: Column, zone: str = "America/Santiago") -> Column:
    """Wall clock in ``zone`` to an instant; a repeated hour takes the DST offset."""
    return utc_wall_clock_to_instant(F.convert_timezone(F.lit(zone), F.lit("UTC"), ts_ntz))


def utc_wall_clock(epoch_ms: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz`` (exact, no session zone)."""
    secs = (epoch_ms.cast("decimal(20,3)") / 1000).cast("decimal(18,6)")
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def utc_text(epoch_ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss+0000`` in UTC."""
    return F.date_format(utc_wall_clock(epoch_ms), "yyyy-MM-dd HH:mm:ss'+0000'")


def iso_year(d: Column) -> Column:
    """ISO-8601 week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(d, 3 - F.weekday(d)))


def week_start(d: Column) -> Column:
    """Monday of the ISO week holding ``d``."""
    return F.date_sub(d, F.weekday(d))


# --- link inventory and interfaces ---------------------------------------------

UNKNOWN = "unknow"  # label the link report gives a missing B side (sic)
MISSING = "nan"  # label the link report gives other missing text

# Service-interface alias rules on the lower-cased alias: the sample export's
# list, then the interface-delta list.
EXPORT_ALIAS = r"^(bbolt_|#(ssip|isp|acceso|ntwk|mpls|tv|iptv)|.*(cache|pe\d|ink_[a-z]+_\d))"
DELTA_ALIAS = r"^(#(ssip|isp|acceso|ntwk|mpls|tv|iptv)|.*(bbolt_|cache|pe\d|ink_[a-z]+_\d))"
SUB_INTERFACE = r"\.\d+$"


def matches_any(c: Column, pattern: str) -> Column:
    """Lower-cased text matches an anchored alternation of alias rules."""
    return F.lower(c).rlike(pattern)


def short_hostname(c: Column) -> Column:
    """Text before the first ``.``."""
    return F.substring_index(c, ".", 1)


def comparison_key(c: Column) -> Column:
    """Alias with every non-alphanumeric removed, lower-cased (ASCII kept)."""
    return F.lower(F.regexp_replace(c, r"[^A-Za-z0-9]", ""))


def link_key(device: Column, port: Column) -> Column:
    """Device-and-port key: ``pe01coregi0&1&0&1&1`` for ``PE-01.Core`` / ``Gi 0/0/1``.

    Alphanumeric device followed by the port without spaces or quotes, lower
    case, then each remaining run of other characters replaced by ``&1&``.
    """
    dev = F.regexp_replace(device, r"[^A-Za-z0-9]", "")
    prt = F.regexp_replace(port, r"[\s']", "")
    return F.regexp_replace(F.lower(F.concat(dev, prt)), r"[^a-z0-9]+", "&1&")


# --- vendor A object names ---------------------------------------------------

# Cell captures on the lower-cased object name: LTE (group 2 is the eNodeB id),
# 3G label, NR function name.  They match from the start of the name; the
# explicit ``^`` also stops the engine from retrying the leading ``.*`` at
# every offset of names that do not match.
CELL_LTE = r"^.*cell name=([0-9a-z_-]+_[345]g_[0-9a-z_-]+).*enodeb +id=(\d+)"
CELL_3G = r"^.*label=([0-9a-z_-]+_3g_[0-9a-z_-]+)"
CELL_NR = r"^.*gnode.*function +name=([0-9a-z_-]+)"

# Cell classification rules, first match wins: (pattern, site parts, technology).
# "p3" means the upper-cased third part (kept as written by the hourly job).
CELL_RULES = [
    (r"^\d+[isp]?_\d{3}_[a-z0-9]+_[a-z0-9]+-\d+", 2, "p3"),
    (r"^l\d+va\d+_\d+", 1, "4G"),
    (r"^m[a-zA-Z0-9]+_\d+_[a-zA-Z0-9]+_[a-zA-Z0-9]+-\d+", 2, "p3"),
    (r"^(toy|sae)_huawei[a-z0-9]+_[a-z0-9]+-\d+", 2, "4G"),
    (r"^\d\d_\d{3}_5g", 2, "5G"),
]


def extract_cell(object_name: Column, hourly: bool = False) -> Column:
    """Cell name from a counter object name, '' when nothing is captured.

    The 15-minute job concatenates the LTE, 3G and NR captures; the hourly job
    only knows the LTE capture.
    """
    o = F.lower(object_name)
    lte = _guarded(o, ["cell name=", "enodeb"], CELL_LTE, 1)
    if hourly:
        return lte
    return F.concat(lte, _guarded(o, ["label="], CELL_3G, 1), _guarded(o, ["gnode", "function"], CELL_NR, 1))


def _guarded(o: Column, needles: list[str], pattern: str, group: int) -> Column:
    """``regexp_extract`` run only on text holding every literal the pattern needs."""
    cond = None
    for n in needles:
        cond = o.contains(n) if cond is None else cond & o.contains(n)
    return F.when(cond, F.regexp_extract(o, pattern, group)).otherwise(F.lit(""))


def extract_enodeid(object_name: Column) -> Column:
    """eNodeB id from the LTE capture; NULL without it."""
    e = _guarded(F.lower(object_name), ["cell name=", "enodeb"], CELL_LTE, 2)
    return F.when(e != "", e.try_cast("long"))


def classify_cell(cell: Column, hourly: bool = False) -> tuple[Column, Column]:
    """(site, technology) of a cell by the first matching rule; NULLs if none."""
    parts = F.split(cell, "_")
    p1, p2, p3 = parts.getItem(0), F.get(parts, 1), F.get(parts, 2)
    rules = CELL_RULES[:4] if hourly else CELL_RULES
    site = tech = None
    for pattern, n_parts, tech_rule in rules:
        s = p1 if n_parts == 1 else F.concat_ws("_", p1, p2)
        if tech_rule == "p3":
            t = p3 if hourly else F.upper(p3)
        else:
            t = F.lit(tech_rule)
        cond = cell.rlike(pattern)
        site = F.when(cond, s) if site is None else site.when(cond, s)
        tech = F.when(cond, t) if tech is None else tech.when(cond, t)
    return site, tech


# --- vendor B managed objects --------------------------------------------------

def dn_entries(co_dn: Column) -> Column:
    """DN ``root/CLASS-id/...`` as an array of (cls, value, pos) structs.

    The root segment is skipped, so are segments without ``-``.  ``value`` is
    the text between the first and second ``-``.  Later duplicates of a class
    are kept; use ``dn_map`` for the last-wins map.
    """
    segs = F.split(co_dn, "/")
    tail = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    with_dash = F.filter(tail, lambda s: s.contains("-"))
    return F.transform(
        with_dash,
        lambda s, i: F.struct(
            F.substring_index(s, "-", 1).alias("cls"),
            F.get(F.split(s, "-"), 1).alias("value"),
            i.alias("pos")))


def dn_map(co_dn: Column) -> Column:
    """Class -> id map of a DN; when a class repeats, its last occurrence wins."""
    e = dn_entries(co_dn)
    last = F.filter(e, lambda x: ~F.exists(e, lambda y: (y["cls"] == x["cls"]) & (y["pos"] > x["pos"])))
    return F.map_from_arrays(F.transform(last, lambda x: x["cls"]),
                             F.transform(last, lambda x: x["value"]))


def technology(classes: Column) -> Column:
    """Radio technology from a DN's class map: BSC 2G, RNC 3G, NRBTS 5G, MRBTS 4G."""
    def has(k: str) -> Column:
        return F.map_contains_key(classes, k)

    return (F.when(has("BSC"), F.lit("2G")).when(has("RNC"), F.lit("3G"))
            .when(has("NRBTS"), F.lit("5G")).when(has("MRBTS"), F.lit("4G")))


# Site rules on an object name: digits, optional letter, last three digits;
# or letters, optional digits, one letter or '_', three digits.
SITE_DIGITS = r"^(\d+)([ispISP])?.*(\d{3})"
SITE_LETTERS = r"^([A-Z]+)(\d+)?[A-Z_](\d{3})"


def site_code(name: Column, lower_suffix: bool = False) -> Column:
    """Site code ``g1 + g2 + '_' + g3`` from an object name, ``'unknow'`` if no rule fits.

    The daily topology lower-cases ``g2``; the hourly one keeps it as written.
    """
    def build(pattern: str, lower: bool) -> Column:
        g2 = F.regexp_extract(name, pattern, 2)
        return F.concat(F.regexp_extract(name, pattern, 1), F.lower(g2) if lower else g2,
                        F.lit("_"), F.regexp_extract(name, pattern, 3))

    return (F.when(name.rlike(SITE_DIGITS), build(SITE_DIGITS, lower_suffix))
            .when(name.rlike(SITE_LETTERS), build(SITE_LETTERS, False))
            .otherwise(F.lit(UNKNOWN)))
