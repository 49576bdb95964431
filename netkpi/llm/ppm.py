"""Language-model scores of documents by prediction by partial matching over bytes.

The model holds every byte context of up to ``ORDER`` bytes that occurs in the
training texts, with the counts of the bytes that followed.  A byte is predicted
from the longest known context.  If it never followed there, the model escapes
to the context one byte shorter, with a probability estimated from the number of
different bytes seen (method C), and leaves out all bytes that the longer
context already offered (symbol exclusion).

The counts are fixed before any text is scored, so each run of ``ORDER`` + 1 bytes
has one log probability.  Tasks look up the frequent runs in memory; the others
are joined with the whole table, which stays distributed.

Every text ends with the byte 0xFF, which UTF-8 never contains, and starts in a
context of such bytes, so the model gives a probability to whole texts.

A word-frequency score with one added to each count stands beside it as the
base that the model has to beat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkpi.llm.stored import stored
from netkpi.llm.words import text_blocks, word_hashes, word_spans

ORDER = 5
END = 0xFF
# A run of bytes is looked up in every task if it makes up one of so many training bytes, so that table has that many rows at most.
RUN_SHARE = 1 << 22
# A word is looked up in every task if it makes up one of so many training tokens, so that table has that many rows at most.
WORD_SHARE = 1 << 20

# Keys that a task gathers before it sends their counts.
MERGED_KEYS = 6_000_000

WORD, GRAM = 0, 1

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def closed_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one stream, ``ORDER`` end bytes before each and one after; places of the bytes to predict, and each text's first."""
    lengths = np.diff(offsets)
    text = np.repeat(np.arange(len(lengths)), lengths)
    stream = np.full(len(data) + len(lengths) * (ORDER + 1), END, np.uint8)
    stream[np.arange(len(data)) + (text + 1) * ORDER + text] = data
    scored = np.ones(len(stream), bool)
    heads = offsets[:-1] + np.arange(len(lengths)) * (ORDER + 1)
    for i in range(ORDER):
        scored[heads + i] = False
    return stream, np.flatnonzero(scored), offsets[:-1] + np.arange(len(lengths))


def byte_runs(stream: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The byte at each place and the ``ORDER`` bytes before it as one number, the byte itself lowest."""
    runs = np.zeros(len(places), np.int64)
    for back in range(ORDER, -1, -1):
        runs = runs << 8 | stream[places - back]
    return runs


class Totals:
    """Counts of keys that a task has seen; they go out when they fill their memory."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.waiting += len(self.parts[-1][0])

    def taken(self, kind: int) -> pa.RecordBatch:
        keys = np.concatenate([k for k, _ in self.parts] or [np.zeros(0, np.int64)])
        n = np.concatenate([c for _, c in self.parts] or [np.zeros(0, np.int64)])
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        self.parts, self.waiting = [], 0
        n = np.add.reduceat(n, first) if len(first) else n
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(first), kind)), pa.array(keys[first]), pa.array(n)], names=["kind", "key", "n"])


def count_training(documents: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word (by hash) and each run of ``ORDER`` + 1 bytes occurs in all of ``documents``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {WORD: Totals(), GRAM: Totals()}
        for batch in batches:
            for _, data, offsets in text_blocks(batch, "text"):
                lower = _LOWER[data]
                starts, ends, _ = word_spans(lower, offsets)
                totals[WORD].add(word_hashes(lower, starts, ends).view(np.int64))
                stream, places, _ = closed_texts(data, offsets)
                totals[GRAM].add(byte_runs(stream, places))
                for kind, total in totals.items():
                    if total.waiting >= MERGED_KEYS:
                        yield total.taken(kind)
        for kind, total in totals.items():
            yield total.taken(kind)

    return documents.select("text").mapInArrow(run, "kind long, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def last_bytes(key: Column, size: int) -> Column:
    return key.bitwiseAND((1 << 8 * size) - 1)


def seen_chances(grams: DataFrame) -> DataFrame:
    """``grams`` (key, n) with ``log_p``, the log10 probability of each run's last byte after the others."""
    contexts = grams.groupBy(F.shiftright("key", 8).alias("context")).agg((F.sum("n") + F.count("*")).alias("whole"))
    found = grams.withColumn("context", F.shiftright("key", 8)).join(contexts, "context")
    return found.select("key", "n", F.log10(F.col("n") / F.col("whole")).alias("log_p"))


def escaped_chances(grams: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, log_p) of every run in ``wanted`` (key), also of runs that ``grams`` (key, n) does not hold.

    For each context, ``total`` counts what followed it, ``different`` the
    different bytes among that, and ``covered`` how often those bytes followed the
    context one byte shorter, where they are left out.
    """
    levels = [grams]
    for order in range(ORDER - 1, -1, -1):  # the counts of shorter runs are sums of those of longer ones
        shorter = levels[0].groupBy(last_bytes(F.col("key"), order + 1).alias("key")).agg(F.sum("n").alias("n"))
        levels.insert(0, stored(shorter, "shorter-runs"))
    nothing = F.lit(0).cast("long")
    now = wanted.select("key", F.lit(0.0).alias("log_p"), F.lit(False).alias("found"), nothing.alias("gone"), nothing.alias("gone_different"))
    for order in range(ORDER, -1, -1):
        runs = levels[order]
        if order:
            parents = levels[order - 1].select(F.col("key").alias("parent"), F.col("n").alias("parent_n"))
            counted = runs.join(parents, last_bytes(F.col("key"), order) == F.col("parent"))
        else:
            counted = runs.withColumn("parent_n", nothing)
        contexts = counted.groupBy(F.shiftright("key", 8).alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("different"), F.sum("parent_n").alias("covered"))
        contexts = stored(contexts, "contexts")
        joined = now.join(contexts, F.shiftright(last_bytes(now["key"], order + 1), 8) == F.col("context"), "left")
        joined = joined.join(runs.select(F.col("key").alias("run"), "n"), last_bytes(now["key"], order + 1) == F.col("run"), "left")
        fresh = F.col("different") - F.col("gone_different")
        whole = F.col("total") - F.col("gone") + fresh
        step = F.when(F.col("found") | F.col("total").isNull() | (fresh == 0), 0.0).otherwise(F.log10(F.coalesce("n", fresh) / whole))
        now = joined.select(
            "key",
            (F.col("log_p") + step).alias("log_p"),
            (F.col("found") | F.col("n").isNotNull()).alias("found"),
            F.coalesce("covered", nothing).alias("gone"),
            F.coalesce("different", nothing).alias("gone_different"),
        )
    never = F.log10(F.lit(256) - F.col("gone_different"))  # what is left is shared by the bytes that no text holds
    return now.select("key", F.when(F.col("found"), F.col("log_p")).otherwise(F.col("log_p") - never).alias("log_p"))


def look_up(data: np.ndarray, offsets: np.ndarray, runs: np.ndarray, logs: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Each text's summed ``logs`` of known ``runs``, and its other runs with how often it has them."""
    stream, places, first = closed_texts(data, offsets)
    wanted = byte_runs(stream, places)
    at = np.searchsorted(runs, wanted)
    other = np.flatnonzero(runs[at] != wanted)
    sums = np.add.reduceat(np.where(runs[at] == wanted, logs[at], 0), first)
    text = np.searchsorted(first, other, "right") - 1
    order = np.lexsort((wanted[other], text))
    text, keys = text[order], wanted[other][order]
    starts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(keys, prepend=-1) != 0))
    edges = pa.array(np.searchsorted(text[starts], np.arange(len(first) + 1)).astype(np.int32))
    times = np.diff(starts, append=len(keys))
    return pa.array(sums), pa.ListArray.from_arrays(edges, pa.array(keys[starts])), pa.ListArray.from_arrays(edges, pa.array(times))


def score(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every text of ``documents`` under a model of all texts of ``training``.

    Returns the columns of ``documents`` except ``text``, and with them
    ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in the
    training texts), ``train_tokens``, ``base_score`` and ``score`` (log10
    probabilities by word frequencies and by the model).  A null text is an empty
    one.  With no training text the model spreads its chances evenly.  Other
    columns, repeated rows and null ids are returned as they are.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    counts = stored(count_training(training), "training-counts")
    grams, words = counts.where(f"kind = {GRAM}").select("key", "n"), counts.where(f"kind = {WORD}").select("key", "n")
    chances = stored(seen_chances(grams), "chances")
    in_all = F.col("n") * RUN_SHARE >= (grams.agg(F.sum("n")).first()[0] or 0)
    common = chances.where(in_all).select("key", "log_p").orderBy("key").toPandas()
    runs = np.append(common["key"].to_numpy(np.int64), np.iinfo(np.int64).max)
    run_logs = np.append(common["log_p"].to_numpy(np.float64), 0)
    ends = grams.where(F.col("key").bitwiseAND(0xFF) == END).agg(F.sum("n")).first()[0] or 0
    tokens, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, different = tokens + ends, different + (ends > 0)
    is_frequent = F.col("n") * WORD_SHARE >= tokens
    frequent = words.where(is_frequent).orderBy("key").toPandas()
    keys = np.append(frequent["key"].to_numpy(np.int64), np.iinfo(np.int64).max)
    logs = np.append(np.log10(frequent["n"].to_numpy(np.float64) + 1), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                lower = _LOWER[data]
                starts, finishes, first = word_spans(lower, offsets)
                hashes = word_hashes(lower, starts, finishes).view(np.int64)
                at = np.searchsorted(keys, hashes)
                known = keys[at] == hashes
                sums = np.concatenate([[0], np.cumsum(np.where(known, logs[at], 0))])
                found = np.concatenate([[0], np.cumsum(known)])
                rare = np.flatnonzero(~known)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first).astype(np.int32)), pa.array(hashes[rare]))
                out = {name: rows.column(name) for name in rows.schema.names if name != "text"}
                out |= {"_words": pa.array(np.diff(first)), "_known": pa.array(np.diff(found[first])), "_logs": pa.array(np.diff(sums[first])), "_rare": lists}
                out |= dict(zip(["_score", "_runs", "_times"], look_up(data, offsets, runs, run_logs)))
                yield pa.RecordBatch.from_pydict(out)

    names = [name for name in documents.drop(*added).columns if name != "text"]
    rows = documents.select("text", *(documents[f"`{name}`"].alias(f"c{i}") for i, name in enumerate(names)))  # no name of theirs meets one below
    kept = rows.drop("text")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "_words long, _known long, _logs double, _rare array<long>, _score double, _runs array<long>, _times array<long>"])
    scored = stored(rows.mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("_row", F.explode("_rare").alias("key")).join(words.where(~is_frequent), "key")
    rare = rare.groupBy("_row").agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_more_logs"))
    others = scored.select("_row", F.explode(F.arrays_zip("_runs", "_times")).alias("run")).select("_row", F.col("run._runs").alias("key"), F.col("run._times").alias("times"))
    unseen = stored(others.select("key").distinct().join(chances, "key", "left_anti"), "unseen-runs")
    all_chances = chances.where(~in_all).select("key", "log_p").union(stored(escaped_chances(grams, unseen), "escaped-chances"))
    others = others.join(all_chances, "key").groupBy("_row").agg(F.sum(F.col("times") * F.col("log_p")).alias("_more_score"))
    n_tokens = F.col("_words") + 1
    base = F.col("_logs") + F.coalesce("_more_logs", F.lit(0.0)) + float(np.log10(ends + 1)) - n_tokens * float(np.log10(tokens + different + 1))
    return scored.join(rare, "_row", "left").join(others, "_row", "left").select(
        *(F.col(f"c{i}").alias(name) for i, name in enumerate(names)),
        n_tokens.alias("n_tokens"),
        (F.col("_known") + F.coalesce("_more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("_score") + F.coalesce("_more_score", F.lit(0.0))).alias("score"),
    )
