"""Collocations: phrases that occur more often than their parts would suggest.

Phrases are counted level by level, one word more each time.  A phrase can only
be frequent if the phrases without its last and without its first word are, so
each level starts from a trie of the frequent phrases of the level before: all
text positions walk through it at once, and only where both parts are accepted
is the longer phrase counted.  Each block of text sums its own counts before
the shuffle adds them up.

The trie that every task gets holds at most ``MOST_WORDS`` phrases.  A level
with more frequent phrases than that has no trie; every phrase of the next level
is then counted, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netkpi.llm.memory import returning_memory
from netkpi.llm.phrase_trie import MOST_WORDS, PhraseTrie
from netkpi.llm.stored import stored
from netkpi.llm.words import mix, text_blocks, word_hashes, word_spans

NO_LANGUAGE = "und"
RANK_PARTS = 256

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# Sentence marks and line ends separate pieces, spaces and tabs words within them.
_ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), [*b" \t"])


def texts_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges as strings."""
    edges = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(edges[-1]) + np.repeat(starts - edges[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[at])))


def language_hashes(languages: pa.Array) -> np.ndarray:
    """A 64-bit hash of each entry, unlike that of an equal word."""
    names = languages.cast(pa.large_string())
    offsets = np.frombuffer(names.buffers()[1], np.int64)[names.offset : names.offset + len(names) + 1]
    return mix(word_hashes(np.frombuffer(names.buffers()[2] or b"\0", np.uint8), offsets[:-1], offsets[1:]))


class FrequentPhrases:
    """The trie of one level's frequent phrases, with the numbers of their words."""

    def __init__(self, found: pa.Table):
        rows = found.combine_chunks().to_batches()[0]
        hashes, length = [], 1
        for part, data, offsets in text_blocks(rows, "phrase"):
            starts, ends, first = word_spans(data, offsets)
            length = int(first[1])
            words = word_hashes(data, starts, ends).reshape(-1, length)
            hashes.append(mix(words ^ language_hashes(part.column("lang"))[:, None]))
        table = np.concatenate(hashes)
        self.words, numbers = np.unique(table, return_inverse=True)
        self.trie = PhraseTrie(numbers.reshape(table.shape))

    def starts(self, distinct: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Where a phrase of the trie starts in a text of ``distinct[number]`` words."""
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        return self.trie.starts(np.where(self.words[at] == distinct, at, -1)[number])


def count_phrases(documents: DataFrame, length: int, parts: FrequentPhrases | None) -> DataFrame:
    """(lang, phrase, n) of all phrases of ``length`` words; with ``parts`` only those whose parts are frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                data = _LOWER[data]
                starts, ends, first = word_spans(data, offsets, _ENDS_WORD)
                if len(starts) < length:
                    continue
                text = np.repeat(np.arange(len(rows)), np.diff(first))
                words = mix(word_hashes(data, starts, ends) ^ language_hashes(rows.column("lang"))[text])
                distinct, number = np.unique(words, return_inverse=True)
                piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int64)[starts] + text  # rises at every piece's and text's start
                last = len(starts) - length + 1
                possible = (piece[:last] == piece[length - 1 :]) & (text[:last] == text[length - 1 :])
                if parts is not None:
                    accepted = parts.starts(distinct, number)
                    possible &= accepted[:last] & accepted[1 : last + 1]
                at = np.flatnonzero(possible)
                key = number[at]
                for k in range(1, length):
                    key = np.unique(key, return_inverse=True)[1] * len(distinct) + number[at + k]
                _, example, counts = np.unique(key, return_index=True, return_counts=True)
                at = at[example]
                phrase = texts_of(data, starts[at], ends[at])
                for k in range(1, length):
                    phrase = pc.binary_join_element_wise(phrase, texts_of(data, starts[at + k], ends[at + k]), " ")
                yield pa.RecordBatch.from_arrays([rows.column("lang").take(pa.array(text[at])), phrase, pa.array(counts)], names=["lang", "phrase", "n"])

    return documents.mapInArrow(returning_memory(run), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, longest: int, least: int, most_in_trie: int = MOST_WORDS) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n, words) of all phrases that occur ``least`` times, and (lang, total) with the number of words."""
    words = stored(count_phrases(documents, 1, None), "words")
    levels = [words.where(F.col("n") >= least)]
    for length in range(2, longest + 1):
        size = levels[-1].count()
        if not size:
            break
        parts = FrequentPhrases(levels[-1].select("lang", "phrase").toArrow()) if size <= most_in_trie else None
        levels.append(stored(count_phrases(documents, length, parts).where(F.col("n") >= least), f"phrases-of-{length}"))
    counts = levels[0].withColumn("words", F.lit(1))
    for length, level in enumerate(levels[1:], 2):
        counts = counts.union(level.withColumn("words", F.lit(length)))
    return counts, words.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, covered: float = 0.5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language of ``documents`` (text, lang).

    Returns (lang, rank, phrase, a, l, r, n, score).  A phrase occurs ``a``
    times, at least ``least``.  It is cut in two where a * a / (l * r) is
    smallest, with l and r the counts of the two parts, and that value in
    millionths is its score.  A phrase inside a longer one that has at least the share
    ``covered`` of its occurrences is left out.  n counts the language's words.

    Upper-case A to Z count as lower-case.  Phrases never cross a sentence mark or
    a line end.  A null language reads ``und``, a null text is empty, repeated
    rows all count, and other columns are ignored.
    """
    rows = documents.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    counts, totals = frequent_phrases(rows, longest, least)
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "a", "words", cut).select(
        "lang", "phrase", "a", "words", "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("words")), " ").alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Products pass 64 bits, so they are decimals of 38 digits; "div" rounds down without a fraction in between.
    score = F.expr("(1000000 * cast(a as decimal(16,0)) * cast(a as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(lowest)

    inner = F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"
    )).alias("phrase")
    longer = phrases.where("words > 2").select("lang", inner, F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < round(100 * covered) * F.col("a"), F.lit(True)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    found = alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # Each part of a language is ranked by itself first, so no task sorts all phrases of a large one.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
