"""Licence notices in documents, found by a trained paragraph classifier.

A paragraph's features are its pairs of neighbouring words.  A logistic
regression over the pairs of known notices, trained on those notices against
ordinary paragraphs of the corpus, gives each licence family a probability.  A
paragraph that reads like a licence is compared with the notices of all families, and each family
of which it matches one is reported; if it matches none, it is reported as ``unknown``.
The limit above which a paragraph reads like a licence is calibrated on
ordinary paragraphs that the fit has not seen.

Scoring uses DataFrame functions only: pairs outside the known notices weigh
nothing, so each paragraph is first cut down to the few pairs that count.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "unknown"
SAMPLE_PARAGRAPHS = 4000
ORDINARY_PASSING = 0.001
SAME_NOTICE = 0.75
# Words of licences: a paragraph with one of them is no example of ordinary text, also if it matches no known notice.
LICENCE_WORDS = r"(?i)licen[cs]|copyright|copyleft|warrant(y|ies)|redistribut|permission (is|to)|permitted|all rights reserved|public domain"

# The three notices that the GNU licences recommend, with the name of the licence left open.
GNU_NOTICES = [
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    "This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.",
    "You should have received a copy of the {name} along with this {work}. If not, see https://www.gnu.org/licenses/.",
]


def gnu_notices(name: str, work: str, version: str) -> list[str]:
    return [notice.format(name=name, work=work, version=version) for notice in GNU_NOTICES]


# Public licence notices by family, in the wording that their licences recommend or that is common.
NOTICES = {
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL",
        *gnu_notices("GNU Affero General Public License", "program", "3"),
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL",
        *gnu_notices("GNU General Public License", "program", "3"),
    ],
    "isc": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL",
        *gnu_notices("GNU Lesser General Public License", "library", "2.1"),
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "SPDX-License-Identifier: CC0",
        "SPDX-License-Identifier: Unlicense",
    ],
}


def pairs_of(notice: str) -> list[str]:
    words = re.findall("[a-z0-9]+", notice.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


FAMILIES = sorted(NOTICES)
PAIRS_OF_FAMILY = {family: {pair for notice in notices for pair in pairs_of(notice)} for family, notices in NOTICES.items()}
PAIRS = sorted(set().union(*PAIRS_OF_FAMILY.values()))


def naming_pairs(family: str, notice: str) -> list[str]:
    """The word pairs of a family's notice that no other family uses, such as those of its name."""
    others = set().union(*(pairs for other, pairs in PAIRS_OF_FAMILY.items() if other != family))
    return [pair for pair in pairs_of(notice) if pair not in others]


def least_pairs(pairs: list[str]) -> int:
    """How many of ``pairs`` a paragraph must have to match."""
    return math.ceil(SAME_NOTICE * len(pairs))


FEWEST_PAIRS = min(least_pairs(pairs_of(notice)) for notices in NOTICES.values() for notice in notices)


def texts(values: list[str]) -> Column:
    """A constant array of ``values``, made from one literal; plans with thousands of literals take long to optimise."""
    return F.split(F.lit("\n".join(values)), "\n")


def known_pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring ``words`` that occur in a known notice."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(pairs, lambda p: p.isNotNull() & p.isin(PAIRS)))


def worked_out(column: Column) -> Column:
    """``column`` as the output of an explode, so that a later filter or projection reads it instead of repeating its work."""
    return F.explode(F.array(column))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def blocks(documents: DataFrame) -> DataFrame:
    """(doc_id, start, lines) of all stretches of lines with letters or digits; lines count from 0."""
    split = documents.select("doc_id", worked_out(F.split("text", "\n")).alias("all"))
    marked = split.select("*", worked_out(F.transform("all", lambda line: line.rlike("[A-Za-z0-9]"))).alias("solid"))
    at = F.sequence(F.lit(0), F.size("all") - 1)

    def edges(step: int) -> Column:
        return F.filter(at, lambda i: F.get("solid", i) & ~F.coalesce(F.get("solid", i + step), F.lit(False)))

    spans = F.zip_with(edges(-1), edges(1), lambda a, b: F.struct(a.alias("start"), F.slice("all", a + 1, b - a + 1).alias("lines")))
    return marked.where(F.col("all").isNotNull()).select("doc_id", F.explode(spans).alias("block")).select("doc_id", "block.*")


def paragraphs(documents: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text, pairs) of all paragraphs that share a word pair with a known notice.

    A paragraph is a line, and its number that of the line, from 0.  Neighbouring
    lines that match a notice only together are one paragraph with the number of the first.
    """
    found = blocks(documents).select("*", worked_out(words_of(F.array_join("lines", "\n"))).alias("words"))
    found = found.select("doc_id", "start", "lines", worked_out(known_pairs(F.col("words"))).alias("all_pairs")).where(F.size("all_pairs") > 0)
    pairs = worked_out(F.transform("lines", lambda line: known_pairs(words_of(line))))
    found = found.select("*", pairs.alias("line_pairs"))

    def unit(number: Column, text: Column, pairs: Column) -> Column:
        return F.struct(number.alias("paragraph"), text.alias("text"), pairs.alias("pairs"))

    numbers = F.sequence(F.col("start"), F.col("start") + F.size("lines") - 1)
    alone = F.transform(numbers, lambda i: unit(i, F.get("lines", i - F.col("start")), F.get("line_pairs", i - F.col("start"))))
    found = found.select("doc_id", "all_pairs", worked_out(alone).alias("alone"))
    may_wrap = (F.size("alone") > 1) & matches_notice(F.col("all_pairs"))
    rest = F.when(may_wrap, F.filter("alone", lambda x: ~matches_notice(x["pairs"]))).otherwise(F.array())
    found = found.select("doc_id", "alone", worked_out(rest).alias("rest"))
    text = F.array_join(F.transform("rest", lambda x: x["text"]), "\n")
    joined = unit(F.get("rest", F.lit(0))["paragraph"], text, known_pairs(words_of(text)))
    found = found.select("doc_id", "alone", worked_out(joined).alias("joined"))
    wrapped = F.concat(F.filter("alone", lambda x: matches_notice(x["pairs"])), F.array("joined"))
    units = F.when(matches_notice(F.col("joined.pairs")), wrapped).otherwise(F.col("alone"))
    return found.select("doc_id", F.explode(units).alias("unit")).select("doc_id", "unit.*").where(F.size("pairs") > 0)


def notice_table() -> Column:
    """A constant array of all notices: family, word pairs, and the pairs that name the family; as SQL, since it has hundreds of parts."""

    def split(pairs: list[str]) -> str:
        return f"split('{','.join(pairs)}', ',')"

    rows = [(family, pairs_of(notice), naming_pairs(family, notice)) for family in FAMILIES for notice in NOTICES[family]]
    structs = [
        f"struct('{family}' AS family, {split(pairs)} AS pairs, {least_pairs(pairs)} AS least, {split(naming)} AS naming, {least_pairs(naming)} AS least_naming)"
        for family, pairs, naming in rows
    ]
    return F.expr(f"array({', '.join(structs)})")


def matching_notices(pairs: Column) -> Column:
    """The notices that a paragraph with these ``pairs`` matches.

    It has enough of a notice's pairs, and also of those that tell its
    family from others: licences share whole sentences.
    """

    def same(notice: Column) -> Column:
        found, named = (F.size(F.array_intersect(pairs, notice[part])) for part in ("pairs", "naming"))
        return (found >= notice["least"]) & (named >= notice["least_naming"])

    return F.filter(notice_table(), same)


def matches_notice(pairs: Column) -> Column:
    """Whether ``pairs`` match any known notice."""
    return F.when(F.size(pairs) >= FEWEST_PAIRS, F.size(matching_notices(pairs)) > 0).otherwise(False)


class LicenceModel:
    """Weights of the word pairs for ordinary text (class 0) and each family, and the calibrated limit."""

    def __init__(self, coefficients: list[list[float]], intercepts: list[float], limit: float = 0.5):
        self.coefficients, self.intercepts, self.limit = coefficients, intercepts, limit

    def with_margins(self, found: DataFrame) -> DataFrame:
        """``found`` with ``margins``, the summed weights of its known ``pairs`` for ordinary text and for each family."""
        places = F.transform("pairs", lambda pair: F.array_position(texts(PAIRS), pair).cast("int"))

        def margin(weights: list[float], start: float) -> Column:
            by_place = texts([repr(w) for w in weights]).cast("array<double>")
            return F.aggregate("places", F.lit(start), lambda total, place: total + F.element_at(by_place, place))

        placed = found.select("*", worked_out(places).alias("places"))
        return placed.select("*", worked_out(F.array(*map(margin, self.coefficients, self.intercepts))).alias("margins")).drop("places")


def fit(documents: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS) -> LicenceModel:
    """Train on the known notices and on a sample of ordinary paragraphs of ``documents``.

    About ``sample_paragraphs`` paragraphs, chosen by a hash of their text, are
    used: three quarters for the fit, the rest to calibrate the limit.  Paragraphs
    that speak of licences are in neither part, so that an unlisted licence stays unknown however often it occurs.  Only
    paragraphs that share a word pair with a notice can teach anything, so only those are sampled.
    """
    ordinary = ~matches_notice(F.col("pairs")) & ~F.col("text").rlike(LICENCE_WORDS)
    sampled = documents.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(1 << 16)) < sampled_share(documents, sample_paragraphs)))
    found = paragraphs(sampled).where(ordinary).select(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)).alias("fold"), "pairs").limit(sample_paragraphs).collect()
    index = {pair: i for i, pair in enumerate(PAIRS)}
    spark = documents.sparkSession

    def vector(pairs: list[str]) -> Vectors:
        return Vectors.sparse(len(PAIRS), {index[p]: 1.0 for p in pairs})

    teaching = [row.pairs for row in found if row.fold]
    rows = [(0.0, 1.0, vector(pairs)) for pairs in [[], *teaching]]
    weight = len(rows) / len(FAMILIES)
    for label, family in enumerate(FAMILIES, 1):
        rows += [(float(label), weight / len(NOTICES[family]), vector(pairs_of(notice))) for notice in NOTICES[family]]
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("weight", T.DoubleType()), T.StructField("features", VectorUDT())])
    regression = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.001, standardization=False, maxIter=60)
    fitted = regression.fit(spark.createDataFrame(rows, schema).coalesce(1))
    model = LicenceModel([[float(x) for x in row] for row in fitted.coefficientMatrix.toArray()], [float(x) for x in fitted.interceptVector])

    chances = sorted(1 - ordinary_chance(model, row.pairs) for row in found if not row.fold)
    if chances:
        model.limit = max(0.5, chances[min(len(chances) - 1, math.ceil(len(chances) * (1 - ORDINARY_PASSING)) - 1)])
    return model


def ordinary_chance(model: LicenceModel, pairs: list[str]) -> float:
    have = set(pairs)
    margins = [b + sum(w for pair, w in zip(PAIRS, row) if pair in have) for row, b in zip(model.coefficients, model.intercepts)]
    powers = [math.exp(m - max(margins)) for m in margins]
    return powers[0] / sum(powers)


def sampled_share(documents: DataFrame, wanted: int) -> int:
    """How many of 65,536 hash values to keep for about ``wanted`` documents."""
    return math.ceil((1 << 16) * min(1.0, wanted / max(1, documents.count())))


def scan(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """(doc_id, paragraph, licence, probability, coverage, text): every paragraph of ``documents`` that reads like a licence notice.

    ``licence`` is a family of which the paragraph matches a notice; a paragraph
    with notices of several families gives a row for each.  It is ``unknown``, with
    coverage 0, if no notice matches.  ``probability`` is that of the family against
    ordinary text, or for ``unknown`` that of any licence.  Null and empty texts have no
    notice; rows with a null or repeated doc_id are scanned like others; other columns
    are ignored.
    """
    margins = model.with_margins(paragraphs(documents))
    powers = F.transform("margins", lambda m: F.exp(m - F.array_max("margins")))
    chances = margins.select("*", worked_out(powers).alias("p"))
    total = F.aggregate("p", F.lit(0.0), lambda a, b: a + b)
    scored = chances.withColumn("any", 1 - F.col("p")[0] / total).where(F.col("any") >= model.limit)

    found = scored.select("*", worked_out(matching_notices(F.col("pairs"))).alias("matching"))

    def rated(family: Column) -> Column:
        notices = F.filter("matching", lambda n: n["family"] == family)
        covered = F.array_max(F.transform(notices, lambda n: F.size(F.array_intersect("pairs", n["pairs"])) / F.size(n["pairs"])))
        margin = F.element_at("margins", F.array_position(texts(FAMILIES), family).cast("int") + 1)
        chance = 1 / (1 + F.exp(F.get("margins", F.lit(0)) - margin))
        return F.struct(family.alias("licence"), chance.alias("probability"), covered.alias("coverage"))

    families = F.transform(F.array_distinct(F.transform("matching", lambda n: n["family"])), rated)
    unknown = F.array(F.struct(F.lit(UNKNOWN).alias("licence"), F.col("any").alias("probability"), F.lit(0.0).alias("coverage")))
    found = found.select("doc_id", "paragraph", "text", F.explode(F.when(F.size("matching") > 0, families).otherwise(unknown)).alias("notice"))
    return found.select("doc_id", "paragraph", "notice.licence", "notice.probability", "notice.coverage", "text")
