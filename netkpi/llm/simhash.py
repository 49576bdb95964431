"""Near-duplicate documents by SimHash fingerprints, matched through Golay-code keys.

Two 64-bit fingerprints within three differing bits agree on at least one of
their four 16-bit segments.  At most one segment can hold two errors or more,
so going round the segments there is always one that agrees exactly while the
next has one error at most.  The exact segment, together with a code that
survives one error in the next, is a 28-bit search key.

The error-tolerant code is the nearest codeword of the binary Golay code, whose
spheres of radius three fill the space of 23-bit words.  A fingerprint is filed
under its segment's own codeword and looked up under those of all words within
one bit of it, about five, so a pair with one error always meets.  Pairs that
meet are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from netkpi.llm.components import connected_components
from netkpi.llm.memory import returning_memory
from netkpi.llm.stored import stored

SEED = 42
SEGMENTS = 4
MOST_BITS = 3
VOTE_ROWS = 1 << 16

# Generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
    stops = (ends[shingle_words - 1 :] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)], ">u8")
    votes = sum(np.unpackbits(hashes[i : i + VOTE_ROWS].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashes), VOTE_ROWS))
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes())


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint long) of every text; a null text has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            prints = np.array([fingerprint(text.as_py() or b"", shingle_words) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(returning_memory(run), "doc_id long, fingerprint long")


@lru_cache(maxsize=1)
def golay_codewords() -> np.ndarray:
    """For every 16-bit word the number (0 to 4095) of the Golay codeword nearest to it."""

    def remainder(words: np.ndarray) -> np.ndarray:
        for bit in range(22, 10, -1):
            words = np.where(words >> bit & 1, words ^ (GOLAY_POLYNOMIAL << (bit - 11)), words)
        return words

    errors = np.array([sum(1 << b for b in bits) for size in range(4) for bits in combinations(range(23), size)])
    error_of = np.zeros(1 << 11, np.int64)
    error_of[remainder(errors)] = errors
    words = np.arange(1 << 16)
    return (words ^ error_of[remainder(words)]) >> 11


def search_keys(prints: np.ndarray, tolerant: bool) -> Iterator[np.ndarray]:
    """Keys of all ``prints``, one array for each segment and, if ``tolerant``, for each single error in the next."""
    codeword = golay_codewords()
    segments = [(prints >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(SEGMENTS)]
    for i in range(SEGMENTS):
        exact, near = segments[i], segments[(i + 1) % SEGMENTS]
        for error in [0, *(1 << b for b in range(16))] if tolerant else [0]:
            yield i << 28 | exact << 12 | codeword[near ^ error]


def keyed(prints: DataFrame, tolerant: bool) -> DataFrame:
    """(key, fingerprint): each fingerprint under each of its distinct keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(column), VOTE_ROWS // 4):
                part = column[at : at + VOTE_ROWS // 4]
                keys = np.sort(np.stack(list(search_keys(part.view(np.uint64), tolerant)), axis=1), axis=1)
                new = np.ones(keys.shape, bool)
                new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                rows, columns = np.nonzero(new)
                yield pa.RecordBatch.from_arrays([pa.array(keys[rows, columns]), pa.array(part[rows])], names=["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(returning_memory(run), "key long, fingerprint long")


def near_pairs(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(a, b): all pairs of distinct fingerprints with at most ``most_bits`` (up to 3) differing bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find pairs with up to {MOST_BITS} differing bits")
    filed = keyed(prints, tolerant=False).select("key", F.col("fingerprint").alias("a"))
    sought = keyed(prints, tolerant=True).select("key", F.col("fingerprint").alias("b"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return filed.join(sought, (filed.key == sought.key) & (F.col("a") < F.col("b")) & (differing <= most_bits)).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of at most ``most_bits``
    differing bits reach, the row's own included.  Texts of fewer words than a
    shingle are hashed whole; null texts and texts without words have fingerprint 0
    and link like any other.  A null doc_id is kept and is never the smallest;
    repeated doc_ids stay separate rows.  Other columns are ignored.
    """
    rows = stored(fingerprints(documents, shingle_words), "fingerprints")
    firsts = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    members = connected_components(near_pairs(firsts, most_bits)).withColumnRenamed("node", "fingerprint")
    grouped = firsts.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    found = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
