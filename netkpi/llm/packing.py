"""Packing of tokenised documents into training sequences, in document order.

The documents of a partition form one stream of token ids.  The stream is cut
into windows of at most ``width`` tokens.  A cut may stand at the end of a
document, at the end of a sentence, or, in sentences longer than
``longest_gap`` tokens, at regular places inside.  Dynamic programming chooses
the cuts with the smallest sum of padding and truncation penalties: for cut j
it needs the smallest ``cost[i] + position[i]`` over the last ``width``
positions, which a monotone queue holds ready.  Windows whose length is one
of ``unpadded`` take no padding; these few transitions are tried one by one.

The stream is solved in blocks of ``BLOCK_TOKENS``; the last windows of a
block are decided again with the next one, so memory stays bounded and block
edges cost nothing.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from netkpi.llm import byte_bpe
from netkpi.llm.memory import returning_memory
from netkpi.llm.words import text_blocks

END_ID = 1
BLOCK_TOKENS = 1 << 17
UNDECIDED_WINDOWS = 8

SENTENCE_CUT = 2
INNER_CUT = 12

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, width: int, unpadded: tuple[int, ...]) -> list[int]:
    """Indexes of the cheapest cuts through ``positions``, first and last included.

    Neighbouring positions are at most ``width`` apart.  A window from i to j
    costs its padding up to ``width`` (none for a length in ``unpadded``)
    plus ``penalties[j]``.
    """
    exact: dict[int, list[int]] = {}
    for length in unpadded:
        at = np.searchsorted(positions, positions - length)
        for j in np.flatnonzero(positions[at] == positions - length).tolist():
            exact.setdefault(j, []).append(int(at[j]))
    place, penalty = positions.tolist(), penalties.tolist()
    cost, back = [0] * len(place), [0] * len(place)
    queue: deque[tuple[int, int]] = deque([(place[0], 0)])  # (cost + position, index), rising
    for j in range(1, len(place)):
        at = place[j]
        while place[queue[0][1]] < at - width:
            queue.popleft()
        best, source = queue[0]
        best += width - at
        if j in exact:
            for i in exact[j]:
                if cost[i] < best:
                    best, source = cost[i], i
        best += penalty[j]
        cost[j], back[j] = best, source
        key = best + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(place) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def cut_places(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray, longest_gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, with the penalty of each."""
    penalties = np.full(len(ids) + 1, -1, np.int64)
    penalties[1:][ends_sentence[ids]] = SENTENCE_CUT
    penalties[document_ends] = 0
    penalties[[0, len(ids)]] = 0
    places = np.flatnonzero(penalties >= 0)
    gaps = np.diff(places)
    wide = np.flatnonzero(gaps > longest_gap)
    inner = [np.arange(a + longest_gap, b, longest_gap) for a, b in zip(places[wide].tolist(), places[wide + 1].tolist())]
    if inner:
        extra = np.concatenate(inner)
        penalties[extra] = INNER_CUT
        places = np.flatnonzero(penalties >= 0)
    return places, penalties[places]


class Packer:
    """Packs one partition's documents, a block of tokens at a time."""

    def __init__(self, width: int, ends_sentence: np.ndarray, first_sequence: int, longest_gap: int, with_ids: bool):
        self.width, self.ends_sentence, self.longest_gap, self.with_ids = width, ends_sentence, longest_gap, with_ids
        self.unpadded = tuple(1 << k for k in range(6, width.bit_length()) if 1 << k <= width)
        self.sequence = first_sequence
        self.waiting: list[bytes] = []
        self.tokens = 0
        self.documents: list[tuple[int | None, int, int, int]] = []  # id, tokens, tokens packed before, tokens waiting

    def add(self, doc_id: int | None, ids: bytes) -> None:
        count = len(ids) // 4
        self.waiting.append(ids)
        self.documents.append((doc_id, count, 0, count))
        self.tokens += count

    def pack(self, last: bool) -> pa.RecordBatch | None:
        """The pieces of all windows decided so far; with ``last`` of all that is left."""
        if not self.tokens:
            return None
        stream = b"".join(self.waiting)
        ids = np.frombuffer(stream, "<u4")
        ends = np.cumsum([d[3] for d in self.documents])
        places, penalties = cut_places(ids, ends, self.ends_sentence, self.longest_gap)
        cuts = places[choose_cuts(places, penalties, self.width, self.unpadded)]
        if not last:
            cuts = cuts[: max(2, len(cuts) - UNDECIDED_WINDOWS)]
        upto = int(cuts[-1])

        edges = np.union1d(cuts, ends[ends < upto])
        starts, stops = edges[:-1], edges[1:]
        document = np.searchsorted(ends, starts, "right")
        window = np.searchsorted(cuts, starts, "right") - 1
        before = ends - np.array([d[3] for d in self.documents])
        packed = np.array([d[2] for d in self.documents])
        columns = [
            pa.array([self.documents[d][0] for d in document.tolist()], pa.int64()),
            pa.array(starts - before[document] + packed[document], pa.int64()),
            pa.array(stops - starts, pa.int64()),
            pa.array([zlib.crc32(stream[4 * a : 4 * b]) for a, b in zip(starts.tolist(), stops.tolist())], pa.int64()),
            pa.array([self.documents[d][1] for d in document.tolist()], pa.int64()),
            pa.array(self.sequence + window, pa.int64()),
            pa.array(starts - cuts[window], pa.int64()),
        ]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        if self.with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids[:upto].astype(np.int32))))
            names.append("ids")
        self.sequence += len(cuts) - 1

        rest = int(np.searchsorted(ends, upto, "right"))
        self.documents = [(i, n, n - min(left, int(end) - upto), min(left, int(end) - upto)) for (i, n, _, left), end in zip(self.documents[rest:], ends[rest:])]
        self.waiting = [stream[4 * upto :]]
        self.tokens = len(ids) - upto
        return pa.RecordBatch.from_arrays(columns, names=names)


def pack(documents: DataFrame, width: int = 2048, vocabulary: str | None = None, longest_gap: int = 64, with_ids: bool = False) -> DataFrame:
    """Pack every text of ``documents`` (doc_id, text) into sequences of at most ``width`` tokens.

    Each text is encoded and followed by id 1.  One row comes back per piece,
    that is, per stretch of one document in one sequence: where it starts in
    its document, its length, the CRC-32 of its ids, the document's length,
    the sequence, the place there, and the ids themselves if ``with_ids``.
    A null or empty text has only the closing id.  Repeated and null doc_ids are
    kept as separate documents; other columns are ignored.

    ``vocabulary`` is the rank file of a byte-level BPE vocabulary that every
    executor can open.  The input's partitions are packed as they are, without a
    shuffle; each leaves at most one sequence that is not full.
    """
    path = byte_bpe.vocabulary_path() if vocabulary is None else vocabulary
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.load(path)
        packer = Packer(width, encoder.ends_sentence(), TaskContext.get().partitionId() << 40, longest_gap, with_ids)
        for batch in batches:
            for rows, _, _ in text_blocks(batch, "text"):
                texts = [text or "" for text in rows.column("text").to_pylist()]
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                    packer.add(doc_id, ids + end)
                    if packer.tokens >= BLOCK_TOKENS:
                        yield packer.pack(last=False)
        while packer.tokens:
            yield packer.pack(last=True)

    schema = PIECE_SCHEMA if with_ids else PIECE_SCHEMA.removesuffix(", ids array<int>")
    return documents.select("doc_id", "text").mapInArrow(returning_memory(run), schema)
