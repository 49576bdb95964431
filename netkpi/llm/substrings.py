"""Removal of long passages that already stand in an earlier document.

Every block of ``width`` consecutive words is hashed and joined to the smallest
doc_id that has it.  Words in a block that an earlier document has are cut, so
the ends of a passage are exact to the word.  Blocks are equal if their 64-bit
hashes are; the words themselves are not compared.

Only blocks that can occur twice are indexed.  Every block has an anchor, the
smallest hash among its runs of ``ANCHOR_WORDS`` words; equal blocks have equal
anchors, and neighbouring blocks mostly share one.  A first scan counts the
documents of each anchor and sets a bit for anchors of two or more in a filter
of fixed size.  The second scan sends out the blocks whose anchor's bit is set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkpi.llm.memory import returning_memory
from netkpi.llm.stored import stored, unused_name
from netkpi.llm.words import mix, text_blocks, window_hashes, word_hashes, word_spans

ANCHOR_WORDS = 10
FILTER_BITS = 27


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def blocks_of(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the batch: rows, and each block's row, first word in its text, hash and anchor."""
    for rows, data, offsets in text_blocks(batch, "text"):
        starts, ends, first = word_spans(data, offsets)
        if len(starts) < width:
            continue
        words = word_hashes(data, starts, ends)
        row = np.repeat(np.arange(len(rows)), np.diff(first))
        inside = np.flatnonzero(row[: len(row) - width + 1] == row[width - 1 :])
        row = row[inside]
        anchors = sliding_minimum(window_hashes(words, ANCHOR_WORDS), width - ANCHOR_WORDS + 1)[inside]
        yield rows, row, inside - first[row], window_hashes(words, width)[inside], mix(anchors)


def repeated_anchors(documents: DataFrame, width: int) -> np.ndarray:
    """A bit filter over the anchors that occur in more than one document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, row, _, _, anchors in blocks_of(batch, width):
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64)), rows.column("doc_id").take(pa.array(row[new]))], names=["anchor", "doc_id"])

    anchors = documents.mapInArrow(returning_memory(run), "anchor long, doc_id long").groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return bit_filter(anchors.where("low < high").select("anchor"))


def bit_filter(values: DataFrame) -> np.ndarray:
    """A filter of fixed size with the bits of all ``values`` (one long column) set; see ``in_filter``."""
    value = F.col(values.columns[0])
    slot = value.bitwiseAND((1 << FILTER_BITS) - 1)
    bits = values.select(F.shiftright(slot, 6).alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")).alias("bit"))
    found = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()  # the filter's size at most
    words = np.zeros(1 << FILTER_BITS - 6, np.int64)
    words[found["at"].to_numpy()] = found["bits"].to_numpy()
    return words.view(np.uint64)


def in_filter(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True for every value that was put into the filter, and for few others."""
    slot = values & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def candidate_blocks(documents: DataFrame, width: int, anchors: np.ndarray) -> DataFrame:
    """(block, doc_id, version, start) of the blocks whose anchor is in the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, row, start, hashes, anchor in blocks_of(batch, width):
                keep = np.flatnonzero(in_filter(anchors, anchor))
                at = pa.array(row[keep])
                columns = [pa.array(hashes[keep].view(np.int64)), rows.column("doc_id").take(at), rows.column("version").take(at), pa.array(start[keep].astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "doc_id", "version", "start"])

    return documents.mapInArrow(returning_memory(run), "block long, doc_id long, version long, start int")


def repeated_blocks(blocks: DataFrame) -> DataFrame:
    """The rows of ``blocks`` whose block also stands in a document with a smaller doc_id."""
    firsts = blocks.groupBy("block").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("block", "low")
    return blocks.join(firsts, "block").where("doc_id > low")


def cut_words(text: bytes, starts: np.ndarray, ends: np.ndarray, found: np.ndarray, width: int) -> tuple[bytes, int]:
    """``text`` without the factors that begin at the words ``found``, and the number of words cut."""
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + width, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    parts, kept_to = [], 0
    for first, after in edges.reshape(-1, 2).tolist():
        last = after == len(starts)
        parts.append(text[kept_to : (ends[first - 1] if first else 0) if last else starts[first]])
        kept_to = len(text) if last else starts[after]
    return b"".join([*parts, text[kept_to:]]), int(gone.sum())


def remove_repeats(documents: DataFrame, width: int = 50) -> DataFrame:
    """``documents`` with shortened ``text``, and with ``n_words`` and ``n_removed`` of each row.

    A word goes if it lies in a block of ``width`` consecutive words that also
    stands in a document with a smaller doc_id.  All blocks are judged on the
    input.  The white space between kept words stays as it is.  A null text
    stays null and has no words; rows with a null doc_id neither lose words nor
    take them from others; rows that repeat a doc_id don't take from each other.
    All other columns are returned unchanged (``n_words`` and ``n_removed`` are replaced).
    """
    keyed = documents.drop("n_words", "n_removed")
    version, changes, factors, found_id, found_version = (unused_name(keyed.columns, name) for name in ("_version", "_changes", "_starts", "_found_id", "_found_version"))
    keyed = keyed.withColumn(version, F.crc32("text"))
    texts = keyed.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text", F.col(version).alias("version"))
    blocks = stored(candidate_blocks(texts, width, repeated_anchors(texts.select("doc_id", "text"), width)), "blocks")
    found = stored(repeated_blocks(blocks).groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts")), "factors")
    changing = bit_filter(found.select("doc_id").distinct())

    @F.pandas_udf("boolean")
    def may_change(doc_id: pd.Series) -> pd.Series:
        return pd.Series(in_filter(changing, doc_id.to_numpy(np.int64).view(np.uint64)))

    # Only texts that may lose words are moved to where their factors are.
    split = keyed.withColumn(changes, may_change(F.coalesce(F.col("doc_id").cast("long"), F.lit(0))))
    here = (F.col("doc_id") == F.col(found_id)) & (F.col(version) == F.col(found_version))
    moved = split.where(F.col(changes)).join(found.toDF(found_id, found_version, factors), here, "left").drop(found_id, found_version)
    joined = split.where(~F.col(changes)).withColumn(factors, F.lit(None).cast("array<int>")).unionByName(moved).drop(version, changes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                starts, ends, first = word_spans(data, offsets)
                texts, removed = rows.column("text"), np.zeros(len(rows), np.int64)
                changed = np.flatnonzero(rows.column(factors).is_valid().to_numpy(zero_copy_only=False))
                if len(changed):
                    new = texts.to_pylist()
                    for i in changed.tolist():
                        a, b, at = first[i], first[i + 1], offsets[i]
                        text, removed[i] = cut_words(data[at : offsets[i + 1]].tobytes(), starts[a:b] - at, ends[a:b] - at, rows.column(factors)[i].values.to_numpy(), width)
                        new[i] = text.decode()
                    texts = pa.array(new, texts.type)
                columns = {**{name: rows.column(name) for name in rows.schema.names if name != factors}, "text": texts}
                yield pa.RecordBatch.from_pydict({**columns, "n_words": pa.array(np.diff(first)), "n_removed": pa.array(removed)})

    schema = T.StructType([f for f in joined.schema if f.name != factors]).add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(returning_memory(run), schema)
