"""SentencePiece encoding with the ids that the vocabulary's own kind of model gives.

No piece goes across the start of a word, so words are solved on their own, many
at a time, and remembered.

The scores of a merging (BPE) vocabulary are ranks: in each word the neighbours
that form the best-ranked piece are joined, until no two form a piece.

With a unigram vocabulary a text is cut into pieces so that their scores have the
largest sum, as a scan over chunks in max-plus algebra.  A run without spaces may be very
long.  It is split into chunks; a chunk's transfer matrix holds, for each number
of its first characters that a piece from before already covers and each number
of characters that its own last piece covers behind it, the best score between
the two.  The matrices combine associatively (sums along a path, the
largest over all paths), which gives the best state at every chunk border.  Then
each chunk traces its own pieces back, independently of the others.

Characters without a piece are spelled in byte pieces, so decoding restores
every text exactly (but for U+2581, which stands for a space).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as files

from netkpi.llm.memory import returning_memory
from netkpi.llm.words import mix, text_blocks

SPACE = "▁"
CHUNK = 64
# A longer run is merged in parts of about so many characters.
MERGED_PART = 1 << 16
CACHED_WORDS = 400_000
LANES = 1 << 15

_IMPOSSIBLE = -(1 << 60)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A unigram vocabulary with integer or fractional scores and its word cache."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        names = {i: model.id_to_piece(i) for i in ids}
        if any(SPACE in name.lstrip(SPACE) for name in names.values()):
            raise ValueError("pieces of this vocabulary go across the start of a word")
        self.longest = max(len(names[i]) for i in ids)
        self.powers = _BASE ** np.arange(CHUNK + 2 * self.longest + 1, dtype=np.uint64)
        sizes, keys = np.array([len(names[i]) for i in ids]), np.zeros(len(ids), np.uint64)
        for size in np.unique(sizes):
            group = np.flatnonzero(sizes == size)
            chars = codes("".join(names[ids[place]] for place in group)).reshape(-1, size)
            keys[group] = self.hashes(chars)[:, 0, size - 1]
        order = np.argsort(keys)
        self.keys, self.ids = np.append(keys[order], np.uint64(2**64 - 1)), np.append(np.array(ids)[order], -1)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.keys >> np.uint64(44)] = True
        self.scores = np.array([model.get_score(int(i)) if i >= 0 else 0 for i in self.ids])
        self.unknown_score = self.scores.min() - 10
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "<u4")
        self.surface = [b""] * model.get_piece_size()
        for i in ids:
            self.surface[i] = names[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids.tolist()):
            self.surface[i] = bytes([b])
        self.words: dict[str, bytes] = {}

    def hashes(self, chars: np.ndarray) -> np.ndarray:
        """For each row and start, hashes of the substrings of 1, 2, ... characters (up to the longest piece)."""
        rows, width = chars.shape
        reach = min(getattr(self, "longest", width), width)
        out = np.zeros((rows, width, reach), np.uint64)
        total = np.zeros((rows, width), np.uint64)
        for size in range(reach):
            total[:, : width - size] += (chars[:, size:].astype(np.uint64) + np.uint64(1)) * self.powers[size]
            out[:, :, size] = mix(total + np.uint64(size))
        return out

    def forward(self, chars: np.ndarray, entry: np.ndarray, inside: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best score of reaching every position of each row from ``entry``, with the last piece's length and id.

        Pieces start before ``inside`` and may end behind it.  Of equal scores the longest last piece wins.
        """
        rows, width = chars.shape
        found = self.hashes(chars)
        at = np.full(found.shape, len(self.keys) - 1)
        likely = self.filter[found >> np.uint64(44)]
        at[likely] = np.searchsorted(self.keys, found[likely])
        known = self.keys[at] == found
        best = np.full((rows, width + 1), float(_IMPOSSIBLE))
        best[np.arange(rows), entry] = 0
        length, piece = np.zeros((rows, width + 1), np.int16), np.full((rows, width + 1), -1, np.int32)
        for start in range(inside):
            for size in range(1, min(found.shape[2], width - start) + 1):
                here = known[:, start, size - 1]
                score = np.where(here, self.scores[at[:, start, size - 1]], self.unknown_score if size == 1 else _IMPOSSIBLE)
                new = best[:, start] + score
                better = new > best[:, start + size]
                if better.any():
                    best[better, start + size] = new[better]
                    length[better, start + size] = size
                    piece[better, start + size] = np.where(here, self.ids[at[:, start, size - 1]], -1)[better]
        return best, length, piece

    def trace(self, chars: np.ndarray, length: np.ndarray, piece: np.ndarray, start: int, end: int) -> list[bytes]:
        """Ids of the pieces between two positions of one row, last first."""
        out = []
        while end > start:
            size, i = int(length[end]), int(piece[end])
            out.append(np.uint32(i).tobytes() if i >= 0 else self.byte_ids[list(chr(chars[end - 1]).encode())].tobytes())
            end -= size
        return out

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Little-endian 32-bit ids of each word with its leading space."""
        out, by_length = {}, {}
        for word in words:
            by_length.setdefault(len(word) + 1, []).append(word)
        for size, group in by_length.items():
            if size > 2 * CHUNK:
                out |= {word: self.encode_long(codes(" " + word)) for word in group}
                continue
            for at in range(0, len(group), LANES // size + 1):
                part = group[at : at + LANES // size + 1]
                chars = codes("".join(" " + word for word in part)).reshape(len(part), size)
                _, length, piece = self.forward(chars, np.zeros(len(part), np.int64), size)
                out.update(zip(part, self.trace_all(chars, length, piece)))
        return out

    def trace_all(self, chars: np.ndarray, length: np.ndarray, piece: np.ndarray) -> list[bytes]:
        """Ids of the pieces of every row from its first to its last character."""
        rows, size = chars.shape
        path, row, end = np.full((rows, size), -2, "<i4"), np.arange(rows), np.full(rows, size)
        for place in range(size - 1, -1, -1):  # from the right, so that the ids stand in order
            path[row, place] = piece[row, end]
            end = end - length[row, end].astype(np.int64)
            row, end = row[end > 0], end[end > 0]
            if not len(row):
                break
        used = path != -2
        edges = (4 * np.concatenate([[0], np.cumsum(used.sum(1))])).tolist()
        packed = path[used].tobytes()
        out = [packed[a:b] for a, b in zip(edges, edges[1:])]
        for i in np.flatnonzero((path == -1).any(1)).tolist():  # with characters to spell in bytes
            out[i] = b"".join(reversed(self.trace(chars[i], length[i], piece[i], 0, size)))
        return out

    def encode_long(self, chars: np.ndarray) -> bytes:
        """Ids of one long run of characters, by chunks."""
        states = self.longest
        chunks = (len(chars) - states) // CHUNK  # the rest is longer than any piece
        rows = np.lib.stride_tricks.sliding_window_view(chars, CHUNK + states - 1)[::CHUNK][:chunks]
        rest = chars[chunks * CHUNK :]
        last = np.full((1, states, states), float(_IMPOSSIBLE))
        last[0, :, 0] = self.forward(np.tile(rest, (states, 1)), np.arange(states), len(rest))[0][:, len(rest)]
        step = max(1, LANES // (states * CHUNK))
        borders = best_borders(np.concatenate([*(self.transfer(rows[at : at + step], states) for at in range(0, chunks, step)), last]))
        out = []
        for at in range(0, chunks, step * states):
            part = rows[at : at + step * states]
            entry, leave = borders[at : at + len(part)], borders[at + 1 :]
            _, length, piece = self.forward(part, entry, CHUNK)
            for i in range(len(part)):
                out += reversed(self.trace(part[i], length[i], piece[i], int(entry[i]), CHUNK + int(leave[i])))
        _, length, piece = self.forward(rest[None, :], borders[chunks : chunks + 1], len(rest))
        return b"".join([*out, *reversed(self.trace(rest, length[0], piece[0], int(borders[chunks]), len(rest)))])

    def transfer(self, rows: np.ndarray, states: int) -> np.ndarray:
        """Matrices (chunk, characters covered at its start, characters covered behind it) of best scores."""
        entry = np.tile(np.arange(states), len(rows))
        best, _, _ = self.forward(np.repeat(rows, states, axis=0), entry, CHUNK)
        return best[:, CHUNK : CHUNK + states].reshape(len(rows), states, states)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; an empty text has none."""
        split = [words_of(text.replace(SPACE, " ")) if text else [] for text in texts]
        new = self.encode_words(list({word for words in split for word in words}.difference(self.words)))
        if len(self.words) + len(new) <= CACHED_WORDS:
            self.words.update({word: ids for word, ids in new.items() if len(word) <= CHUNK})
        known = self.words
        return [b"".join([known.get(word) or new[word] for word in words]) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


class MergedPieces(Pieces):
    """A vocabulary whose pieces are joined in the order of their ranks."""

    def __init__(self, path: str):
        super().__init__(path)
        spec = read_model(path)
        spec.normalizer_spec.CopyFrom(files.NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False))
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        names = [codes(piece.piece).astype(np.uint64) for piece in spec.pieces if piece.type in (piece.NORMAL, piece.USER_DEFINED)]
        self.neighbours = np.unique(np.concatenate([name[:-1] << np.uint64(32) | name[1:] for name in names]))

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        short = [word for word in words if len(word) <= MERGED_PART]
        merged = self.merger.encode([" " + word for word in short], num_threads=1)
        ids = np.fromiter(chain.from_iterable(merged), "<u4").tobytes()
        edges = [0, *accumulate(4 * len(found) for found in merged)]
        out = {word: ids[a:b] for word, a, b in zip(short, edges, edges[1:])}
        for word in words:
            if len(word) > MERGED_PART:
                out[word] = b"".join(np.array(self.merger.encode(part), "<u4").tobytes() for part in self.parts(" " + word))
        return out

    def parts(self, run: str) -> Iterator[str]:
        """``run`` cut only between characters that are neighbours in no piece, so that no merge goes across a cut."""
        chars = codes(run).astype(np.uint64)
        cuts = np.flatnonzero(~np.isin(chars[:-1] << np.uint64(32) | chars[1:], self.neighbours)) + 1
        start = 0
        while start < len(run):
            at = np.searchsorted(cuts, start + MERGED_PART)
            end = int(cuts[at]) if at < len(cuts) else len(run)
            yield run[start:end]
            start = end


def read_model(path: str) -> files.ModelProto:
    with open(path, "rb") as file:
        return files.ModelProto.FromString(file.read())


def words_of(text: str) -> list[str]:
    """The words of ' ' + text without their first space; more spaces belong to the word after them."""
    if "  " in text or text.startswith(" "):
        return [word[1:] for word in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


def codes(text: str) -> np.ndarray:
    """Code points of a text, spaces as the vocabulary writes them."""
    return np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), np.uint32)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of transfer matrices: the best score over all states between."""
    out = a[:, :, 0, None] + b[:, 0, None, :]
    for middle in range(1, a.shape[2]):
        np.maximum(out, a[:, :, middle, None] + b[:, middle, None, :], out=out)
    return out


def best_borders(matrices: np.ndarray) -> np.ndarray:
    """The states at all borders of the best path that starts and ends in state 0.

    Neighbouring matrices are multiplied in pairs until one is left; on the way
    back each pair's border gets the state that its product went through.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        now = levels[-1]
        paired = max_plus(now[0 : len(now) - 1 : 2], now[1::2])
        levels.append(np.concatenate([paired, now[len(now) - 1 :]]) if len(now) % 2 else paired)
    borders = np.zeros(2, np.int64)
    for now in reversed(levels[:-1]):
        pairs = len(now) // 2
        start, end = borders[:pairs], borders[1 : pairs + 1]
        row = np.arange(pairs)
        middle = (now[0 : 2 * pairs : 2][row, start] + now[1 : 2 * pairs : 2][row, :, end]).argmax(1)
        wider = np.zeros(len(now) + 1, np.int64)
        wider[: 2 * pairs : 2], wider[1 : 2 * pairs : 2], wider[2 * pairs :] = start, middle, borders[pairs:]
        borders = wider
    return borders


@lru_cache(maxsize=2)
def load(path: str) -> Pieces:
    """One vocabulary for all tasks that a Python worker runs."""
    merges = read_model(path).trainer_spec.model_type == files.TrainerSpec.BPE
    return MergedPieces(path) if merges else Pieces(path)


def encode(documents: DataFrame, model: str) -> DataFrame:
    """``documents`` with ``ids``, the piece ids of each text; a null text has null, an empty one no ids.

    ``model`` is a SentencePiece file that every executor can open.  Texts are
    taken as they are, with a space put in front.  All other columns are
    returned unchanged.
    """
    rows = documents.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in batches:
            for part, _, _ in text_blocks(batch, "text"):
                texts = part.column("text")
                packed = pieces.encode([text or "" for text in texts.to_pylist()])
                edges = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
                gone = texts.is_null().to_numpy(zero_copy_only=False)
                ids = pa.ListArray.from_arrays(pa.array(edges, pa.int32(), mask=np.append(gone, False)), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, "ids"])

    return rows.mapInArrow(returning_memory(run), T.StructType([*rows.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that each row's ``ids`` spell; null for null."""
    rows = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in batches:
            texts = [pieces.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return rows.mapInArrow(returning_memory(run), T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())]))
