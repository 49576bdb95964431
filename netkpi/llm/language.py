"""Language identification of documents as mixtures of languages.

A model holds, for each language, the frequencies of letter trigrams (bytes of
lower-cased text, everything else read as a gap).  A document's words are
draws from a mixture of languages: expectation-maximisation estimates the
proportions from the words' likelihoods.  A language is added to a document's
set only if the likelihood gains more than a penalty that grows with the
logarithm of the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkpi.llm.memory import returning_memory
from netkpi.llm.stored import unused_name
from netkpi.llm.words import text_blocks

UNKNOWN = "und"
SLOTS = 1 << 17
SMOOTHING = 0.5
ROUNDS = 10
PENALTY = 3.0
BLOCK_BYTES = 1 << 18

# ASCII letters in lower case, bytes of other characters as they are, the rest as a gap (0).
_LETTERS = np.array([b | 32 if 65 <= b <= 90 or 97 <= b <= 122 else b if b > 127 else 0 for b in range(256)], np.uint8)


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the trigrams that end in each byte of a word or right after it, the first of each word, and each word's text."""
    letters = np.concatenate([[0, 0], _LETTERS[data], [0]]).astype(np.uint32)  # one more gap at either side
    solid = letters > 0
    cuts = offsets[1:-1] + 2
    begins = solid[1:] & ~solid[:-1]
    begins[cuts[cuts < len(begins) + 1] - 1] |= solid[cuts[cuts < len(begins) + 1]]
    codes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(0x9E3779B1) >> np.uint32(15)
    used = solid[2:] | solid[1:-1]
    at = np.flatnonzero(used)
    starts = np.flatnonzero(begins[1:])
    return codes[at], np.searchsorted(at, starts), np.searchsorted(offsets, starts, "right") - 1


@dataclass
class LanguageModel:
    """Log frequencies of trigram slots, one column per language."""

    languages: list[str]
    weights: np.ndarray

    def word_likelihoods(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each word in each language, and each word's text."""
        codes, first, text = trigrams(data, offsets)
        if not len(first):
            return np.zeros((0, len(self.languages))), text
        return np.add.reduceat(self.weights[codes], first, axis=0).astype(np.float64), text


def fit(labelled: DataFrame, rows_per_language: int = 5000) -> LanguageModel:
    """Count trigrams of ``labelled`` (text, lang); rows with a null in either are left out.

    The fit uses about ``rows_per_language`` whole texts of each language at most,
    chosen by a hash of the text, so a rare language is learned from all that it
    has.  Copies of a text are used together, and each language keeps at least one text.
    """
    rows = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min(place).alias("low")).where(F.col("n") > rows_per_language).collect()  # one row a common language
    if sizes:
        ends = {row.lang: max(row.low + 1, (1 << 20) * rows_per_language // row.n) for row in sizes}
        limits = F.create_map(*(F.lit(x) for pair in ends.items() for x in pair))
        rows = rows.where(place < F.coalesce(F.try_element_at(limits, "lang"), F.lit(1 << 20)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text", BLOCK_BYTES):
                codes, first, text = trigrams(data, offsets)
                word = np.repeat(text, np.diff(np.append(first, len(codes))))
                names = np.array(part.column("lang").to_pylist(), object)
                for name in set(names.tolist()):
                    here = np.bincount(codes[(names == name)[word]], minlength=SLOTS)
                    counts[name] = counts.get(name, 0) + here
        for name, slots in counts.items():
            at = np.flatnonzero(slots)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(slots[at])], names=["lang", "slot", "n"])

    # At most SLOTS rows for each language reach the session.
    found = rows.mapInArrow(returning_memory(run), "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((SLOTS, len(languages)))
    table[found["slot"], np.searchsorted(languages, found["lang"])] = found["n"]
    return LanguageModel(languages, np.log((table + SMOOTHING) / (table.sum(0) + SMOOTHING * SLOTS)).astype(np.float32))


def mixture(likelihood: np.ndarray, word_text: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the ``allowed`` languages in each text, and the log likelihood that they reach.

    ``word_text`` is sorted and holds every text from 0 on; ``allowed`` is a
    table of texts and languages.
    """
    first = np.flatnonzero(np.diff(word_text, prepend=-1))
    words = np.diff(np.append(first, len(word_text)))[:, None]
    top = likelihood.max(1, keepdims=True)
    relative = np.exp(likelihood - top) + 1e-300
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        joint = shares[word_text] * relative
        joint /= joint.sum(1, keepdims=True)
        shares = np.add.reduceat(joint, first, axis=0) / words
    reached = np.log((shares[word_text] * relative).sum(1)) + top[:, 0]
    return shares, np.add.reduceat(reached, first)


def choose_languages(likelihood: np.ndarray, word_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the shares of its chosen languages, and those of all languages before the choice."""
    first = np.flatnonzero(np.diff(word_text, prepend=-1))
    words = np.diff(np.append(first, len(word_text)))
    every, best_mixed = mixture(likelihood, word_text, np.ones((len(first), likelihood.shape[1])))
    single = np.add.reduceat(likelihood, first, axis=0)
    chosen = np.zeros_like(every)
    chosen[np.arange(len(first)), single.argmax(1)] = 1
    score = single.max(1)
    order = np.argsort(-every, axis=1, kind="stable")
    for size in range(2, likelihood.shape[1] + 1):
        penalty = PENALTY * (size - 1) * np.log(words + 1)
        open_texts = np.flatnonzero(best_mixed - penalty > score)  # no smaller set can gain more than all languages do
        if not len(open_texts):
            break
        allowed = np.zeros_like(every)
        np.put_along_axis(allowed, order[:, :size], 1, axis=1)
        number = np.full(len(first), -1)
        number[open_texts] = np.arange(len(open_texts))
        mine = np.flatnonzero(number[word_text] >= 0)
        shares, reached = mixture(likelihood[mine], number[word_text[mine]], allowed[open_texts])
        better = reached - penalty[open_texts] > score[open_texts]
        chosen[open_texts[better]] = shares[better]
        score[open_texts[better]] = (reached - penalty[open_texts])[better]
    return chosen, every


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``languages``.

    ``lang_pred`` is the language with the largest share in a text, ``und`` for
    a null text, a text without a letter, and any text if the model knows no
    language.  ``score`` is the share of the text's words that the mixture of all
    languages gives it, 0 for ``und``.  ``languages`` lists the chosen set with its
    shares, largest first.  All other columns are returned unchanged, and no
    column but ``text`` is used; repeated rows and null ids are rows like others.
    """
    lettered = unused_name(documents.columns, "letter")
    names = np.array([*model.languages, UNKNOWN], object)
    flagged = documents.drop("lang_pred", "score", "languages").withColumn(lettered, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text", BLOCK_BYTES):
                best, score, sets = np.full(len(rows), len(names) - 1), np.zeros(len(rows)), [[] for _ in range(len(rows))]
                likelihood, text = model.word_likelihoods(data, offsets)
                present, number = np.unique(text, return_inverse=True)
                if len(present) and model.languages:
                    chosen, every = choose_languages(likelihood, number)
                    letters = rows.column(lettered).to_numpy(zero_copy_only=False)[present]
                    top = chosen.argmax(1)
                    best[present[letters]] = top[letters]
                    score[present[letters]] = every[np.arange(len(top)), top][letters]
                    for i, shares in zip(present[letters].tolist(), chosen[letters]):
                        order = np.argsort(-shares, kind="stable")[: np.count_nonzero(shares > 0)]
                        sets[i] = [{"lang": names[k], "share": float(shares[k])} for k in order.tolist()]
                columns = {name: rows.column(name) for name in rows.schema.names if name != lettered}
                kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
                yield pa.RecordBatch.from_pydict({**columns, "lang_pred": pa.array(names[best]), "score": pa.array(np.clip(score, 0, 1)), "languages": pa.array(sets, kind)})

    added = T.StructType.fromDDL("lang_pred string, score double, languages array<struct<lang:string,share:double>>")
    schema = T.StructType([f for f in flagged.schema if f.name != lettered] + added.fields)
    return flagged.mapInArrow(returning_memory(run), schema)
