"""Byte-level BPE encoding of whole texts with a cache of already encoded words."""

from __future__ import annotations

import base64
import os
from collections import ChainMap
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern that belongs to the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
CACHED_WORDS = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary as token bytes and ids, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes texts to the bytes of its little-endian 32-bit token ids.

    The split pattern never joins a single space and the word after it with
    what stands before, so a text without double spaces is the concatenation
    of its space-led words.  Other texts are encoded in one call.
    """

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.tokens = {i: token for token, i in ranks.items()}
        self.leads = np.array([token.startswith(b" ") for _, token in sorted(self.tokens.items())] + [False])
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; words that the cache lacks are encoded in one call."""
        split = [text.split(" ") if "  " not in text and END_OF_TEXT not in text else None for text in texts]
        unseen = {word for words in split if words for word in words[1:]}.difference(self.words)
        known = self.words
        if unseen:
            new = self._encode_words(list(unseen))
            if len(known) + len(new) <= CACHED_WORDS:
                known.update(new)
            else:  # frequent words come early, so the full cache stays as it is
                known = ChainMap(known, new)
        encode, find = self.encoding.encode, known.__getitem__
        return [
            pack_ids(encode(text, allowed_special="all")) if words is None else pack_ids(encode(words[0])) + b"".join(map(find, words[1:]))
            for text, words in zip(texts, split)
        ]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of ' ' + word for each word: one token of each begins with the space."""
        ids = np.array(self.encoding.encode_ordinary(" " + " ".join(words)), "<u4")
        edges = [*(4 * np.flatnonzero(self.leads[ids])).tolist(), 4 * len(ids)]
        packed = ids.tobytes()
        return {word: packed[a:b] for word, a, b in zip(words, edges, edges[1:])}

    def ends_sentence(self) -> np.ndarray:
        """For each id, whether its token closes a sentence or a line."""
        flags = np.zeros(len(self.tokens) + 1, bool)
        for i, token in self.tokens.items():
            flags[i] = token.rstrip(b" \"')]").endswith((b".", b"!", b"?", b"\n"))
        return flags


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """One encoder for all tasks that a Python worker runs."""
    return ByteBpe(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
