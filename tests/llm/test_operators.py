"""Operators for training data against brute force, round trips and held-out accuracy, on small made-up tables with odd rows."""

import io
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netkpi.llm import components, language, licences, near_vectors, packing, pieces, ppm, simhash, substrings, top_k, warc

SYLLABLES = {"aa": ["the", "an", "er", "on"], "bb": ["das", "sch", "ung", "ü"]}


def text(seed, words, lang="aa"):
    """An invented text, made up for these tests."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = text(1, 300)
    made = [(1, base), (2, base), (3, base.replace("the", "thx", 1)), (4, text(2, 80) + "\n" + base[:600]), (5, None), (6, ""), (7, " \t\n "),
            (8, text(3, 4000)), (None, base), (9, text(4, 60, "bb")), (9, text(4, 60, "bb")), (10, "A  b   c <|endoftext|> d"), (11, "x" * 9000), (12, "1 2 3"), (2**60, text(5, 3))]
    return made


@pytest.fixture(scope="module")
def documents(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    clashing = {name: F.lit(1) for name in ("_row", "_words", "_letter", "letter", "version", "_version", "_changes", "_starts", "c0")}
    return df.withColumns({**clashing, "score": F.lit("x"), "n_words": F.lit("y"), "languages": F.lit(None).cast("string")}).repartition(3)


def test_packing_keeps_every_token_once(documents, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sorted(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for _, t in rows)
    found = packing.pack(documents, width=256, with_ids=True).collect()
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length for r in found)
    joined, pieces_of = [], {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        if r.start == 0:
            joined.append([])
        joined[-1] += r.ids
        pieces_of.setdefault(r.sequence_id, []).append(r)
    assert sorted(map(tuple, joined)) == expected
    for parts in pieces_of.values():
        assert [p.offset for p in parts] == [0, *itertools.accumulate(p.length for p in parts[:-1])]
        assert sum(p.length for p in parts) <= 256


def test_cuts_are_the_cheapest():
    for seed in range(30):
        r = np.random.default_rng(seed)
        places = np.concatenate([[0], np.cumsum(r.integers(1, 9, 25))])
        penalties = r.integers(0, 6, 26)
        price = lambda i, j: (0 if places[j] - places[i] in (4, 8, 16) else 16 - places[j] + places[i]) + penalties[j]
        best = [0]
        for j in range(1, 26):
            best.append(min(best[i] + price(i, j) for i in range(j) if places[j] - places[i] <= 16))
        cuts = packing.choose_cuts(places, penalties, 16, (4, 8, 16))
        assert sum(price(i, j) for i, j in zip(cuts, cuts[1:])) == best[-1]


def test_language_of_unseen_texts(spark):
    made = [(i, text(i, 5 + i % 40, lang), lang) for i in range(200) for lang in SYLLABLES]
    df = spark.createDataFrame(made + [(-1, None, "aa"), (-2, "12 34", "aa"), (-3, text(7, 30), None)], "doc_id long, text string, lang string")
    model = language.fit(df.where("doc_id < 100"))
    found = {(r.doc_id, r.lang): r for r in language.identify(df, model).collect()}
    assert sum(found[i, lang].lang_pred == lang for i, _, lang in made if i >= 100) >= 198
    assert found[-1, "aa"].lang_pred == found[-2, "aa"].lang_pred == "und" and found[-3, None].lang_pred == "aa"
    mixed = spark.createDataFrame([(1, text(1, 90) + " " + text(2, 60, "bb"))], "doc_id long, text string")
    shares = {x.lang: x.share for x in language.identify(mixed, model).first().languages}
    assert abs(shares["aa"] - 0.6) < 0.05
    assert language.identify(df, language.fit(df.limit(0))).where("lang_pred != 'und'").isEmpty()


def test_rare_language_is_learned(spark):
    common = spark.range(9000).select(F.concat(F.lit("the "), F.col("id").cast("string"), F.lit(" on")).alias("text"), F.lit("aa").alias("lang"))
    copies = spark.range(3000).select(F.lit("zwei drei vier").alias("text"), F.lit("cc").alias("lang"))
    rare = spark.createDataFrame([(text(3, 50, "bb"), "bb")], "text string, lang string")
    assert language.fit(common.union(copies).union(rare), rows_per_language=100).languages == ["aa", "bb", "cc"]


def test_languages_keep_columns_of_any_name(documents):
    found = language.identify(documents, language.fit(documents.select("text", F.lit("aa").alias("lang"))))
    assert set(documents.columns) < set(found.columns) and found.where("_letter = 1 and letter = 1").count() == 15


def test_simhash_links_all_close_fingerprints(spark):
    r = random.Random(5)
    prints = {r.getrandbits(64) for _ in range(40)}
    prints |= {p ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 5))) for p in list(prints) for _ in range(6)}
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    found = {tuple(x) for x in simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_simhash_groups(documents):
    found = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(documents).collect()]
    assert len(found) == 15 and {(1, 1), (2, 1), (None, 1), (5, 5), (6, 5), (7, 5), (8, 8)} <= set(found)


def test_components(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 200), (200, 150), (7, 7), (None, 3)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(1, 51)}, 150: 100, 200: 100}


def test_merged_pieces_have_the_ids_of_the_model(documents, rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in pieces.decode(pieces.encode(documents, model), model).collect():
        assert r.decoded == r.text and r.ids == (None if r.text is None else library.encode(r.text))
    giant = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz0123456789ü", k=3 * pieces.MERGED_PART))
    vocabulary = pieces.load(model)
    assert len(list(vocabulary.parts(giant))) > 1
    for made in ("the license of this software ", "  two  spaces\n", giant, "x" * 2 * pieces.MERGED_PART):
        assert np.frombuffer(vocabulary.encode([made])[0], "<u4").tolist() == library.encode(made)


def test_pieces_restore_texts_and_have_the_best_score(documents, tmp_path):
    spec = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
    model = str(tmp_path / "unigram.model")
    (tmp_path / "unigram.model").write_bytes(spec.SerializeToString())
    for r in pieces.decode(pieces.encode(documents, model), model).collect():
        assert r.decoded == r.text
    vocabulary = pieces.load(model)
    score = dict(zip(vocabulary.ids.tolist(), vocabulary.scores.tolist()))
    spelled = {vocabulary.surface[i]: s for i, s in score.items() if i >= 0}
    for size in (3, 20, 130, 700):
        word = text(size, size).replace(" ", "")[:size]
        best = [0.0]
        for end in range(1, size + 2):
            best.append(max(best[end - n] + spelled.get((" " + word)[end - n : end].encode(), -1e18) for n in range(1, min(end, 16) + 1)))
        assert sum(score[i] for i in np.frombuffer(vocabulary.encode([word])[0], "<u4").tolist()) == best[-1]


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(3)
    made = [(i, r.integers(-900, 900, 8).tolist()) for i in range(300)] + [(i, [5] * 8) for i in range(300, 400)] + [(400, None), (401, [None] * 8), (None, [1] * 8), (402, [7, 7])]
    df = spark.createDataFrame(made, "vec_id long, vector array<long>").repartition(3)
    found = {}
    for x in top_k.exact_top_k(df, F.col("vec_id") % 50 == 0, k=10).collect():
        found.setdefault(x.query_id, {})[x.rank] = (x.vec_id, x.score)
    whole = {i: np.array((v + [0] * 8)[:8]) for i, v in made if i is not None and v and None not in v}
    assert set(found) == {i for i in whole if i % 50 == 0}
    for q, ranks in found.items():
        best = sorted(((-int(v @ whole[q]), i) for i, v in whole.items() if i != q))[:10]
        assert [ranks[k] for k in range(1, 11)] == [(i, -s) for s, i in best]
    assert top_k.exact_top_k(df.limit(0), F.lit(True)).isEmpty()


def test_repeated_query_has_each_rank_once(spark):
    made = [(0, [1, 0])] * 13 + [(0, [0, 1])] + [(i, [i, -i]) for i in range(1, 15)] + [(7, [7, -7])]
    found = top_k.exact_top_k(spark.createDataFrame(made, "vec_id long, vector array<long>").repartition(3), F.col("vec_id") == 0, k=10).collect()
    best = sorted((-v[1], i) for i, v in made if i)[:10]  # the smallest vector of id 0 is (0, 1)
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(rank, i, -low) for rank, (low, i) in enumerate(best, 1)]


def test_near_vectors_equal_brute_force(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(40, 32))
    made = [(i, (centres[i % 40] + 0.15 * r.normal(size=32)).tolist(), i % 2) for i in range(200)] + [(i, centres[0].tolist(), 0) for i in range(200, 230)]
    odd = [(300, None, 0), (301, [0.0] * 32, 0), (302, [float("nan")] * 32, 0), (303, centres[0].tolist(), None)]
    found = {x.vec_id: x for x in near_vectors.near_duplicates(spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, label int")).collect()}
    v = np.array([x for _, x, _ in made])
    v /= np.linalg.norm(v, axis=1)[:, None]
    label = np.array([x for _, _, x in made])
    linked = (v @ v.T >= 0.93 - 1e-12) & (label[:, None] == label)
    expected, got = linked.sum(1) - 1, np.array([found[i].n_links for i, _, _ in made])
    assert (got <= expected).all() and got.sum() >= 0.99 * expected.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (300, 301, 302, 303))


def test_model_scores(spark, documents):
    found = ppm.score(documents, documents).collect()
    assert len(found) == 15 and all(r.n_known == r.n_tokens and r.score < 0 and r._words == r._row == r.c0 == 1 for r in found)
    copied = [r.score for r in found if r.doc_id in (1, 2, None)]
    assert max(copied) == min(copied)
    grams = ppm.count_training(documents).where("kind = 1").select("key", "n")
    contexts = grams.select(F.shiftright("key", 8).alias("context")).union(spark.createDataFrame([(0,), (int.from_bytes(b"qqqth"),)], "context long")).distinct()
    wanted = contexts.join(spark.range(256), how="cross").select((F.col("context") * 256 + F.col("id")).alias("key"))
    chances = ppm.escaped_chances(grams, wanted).groupBy(F.shiftright("key", 8)).agg(F.sum(F.pow(F.lit(10.0), "log_p")).alias("p"))
    assert np.allclose(chances.toPandas()["p"], 1, atol=1e-4)
    assert ppm.score(documents, documents.limit(0)).count() == 15


def chance_by_hand(counts, context, byte):
    """The probability of ``byte`` after ``context`` by counts of all contexts, shortened until the byte has followed."""
    chance, offered = 1.0, set()
    for at in range(len(context) + 1):
        seen = {b: n for b, n in counts.get(context[at:], {}).items() if b not in offered}
        whole = sum(seen.values()) + len(seen)
        if byte in seen:
            return chance * seen[byte] / whole
        chance *= len(seen) / whole if seen else 1
        offered |= set(seen)
    return chance / (256 - len(offered))


@pytest.mark.parametrize("share", [ppm.RUN_SHARE, 50])
def test_model_keeps_rare_contexts(spark, monkeypatch, share):
    monkeypatch.setattr(ppm, "RUN_SHARE", share)
    training = ["the cat and the dog " * 15_000, "a quick zebra", "quack", ""]
    scored = ["a quick zebra", "the quick dog quacks", "zebra ü", ""]
    counts = {}
    for t in training:
        data = b"\xff" * 5 + t.encode() + b"\xff"
        for i in range(5, len(data)):
            for size in range(6):
                after = counts.setdefault(data[i - size : i], {})
                after[data[i]] = after.get(data[i], 0) + 1
    found = ppm.score(*(spark.createDataFrame(list(enumerate(x)), "doc_id long, text string") for x in (scored, training))).collect()
    for r in found:
        data = b"\xff" * 5 + scored[r.doc_id].encode() + b"\xff"
        expected = sum(np.log10(chance_by_hand(counts, data[i - 5 : i], data[i])) for i in range(5, len(data)))
        assert abs(r.score - expected) < 1e-6


def test_licences(spark):
    lines = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "the cat sat under the table"]
    df = spark.createDataFrame([(1, "\n".join(["prose under the bridge", lines[0]])), (2, lines[1]), (3, lines[2]), (4, None), (5, "")], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph, r.licence) for r in licences.scan(df, licences.fit(df)).collect()}
    assert found == {(1, 1, "apache"), (2, 0, "mit")}


def test_wrapped_licences(spark):
    mit = licences.NOTICES["mit"][2].split(" ")
    wrapped = "\n".join(" * " + " ".join(mit[i : i + 7]) for i in range(0, len(mit), 7))
    made = [(1, "prose\n\n" + wrapped + "\n *\n * more prose"), (2, "the cat\n" + wrapped + "\nLicensed under the Apache License, Version 2.0.\nthe end")]
    df = spark.createDataFrame(made, "doc_id long, text string")
    found = {(r.doc_id, r.paragraph, r.licence) for r in licences.scan(df, licences.fit(df)).collect()}
    assert found == {(1, 2, "mit"), (2, 0, "mit"), (2, 1 + wrapped.count("\n") + 1, "apache")}


def test_usual_headers_have_their_family(spark):
    gnu = "This {0} is free software{1} you can redistribute it and/or modify\n it under the terms of the GNU {2}General Public License as\n published by the Free Software Foundation{3} either version {4} of the\n License, or (at your option) any later version."
    headers = [
        ("agpl", gnu.format("program", ":", "Affero ", ",", "3")),
        ("lgpl", gnu.format("library", ";", "Lesser ", ";", "2.1")),
        ("gpl", gnu.format("program", ";", "", ";", "2")),
        ("isc", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
        ("epl", "This program and the accompanying materials\nare made available under the terms of the Eclipse Public License v1.0\nwhich accompanies this distribution"),
        ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"),
        ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."),
        ("mit", "// SPDX-License-Identifier: MIT"),
        ("gpl", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
        ("cc-by-nc", "# SPDX-License-Identifier: CC-BY-NC-4.0"),
    ]
    mit = licences.NOTICES["mit"][2]
    both = "\n".join([mit[:70], mit[70:], *headers[2][1].split("\n")])
    df = spark.createDataFrame([(i, h) for i, (_, h) in enumerate(headers)] + [(100, both), (101, "the cat and the dog in the house")], "doc_id long, text string")
    found = {(r.doc_id, r.licence) for r in licences.scan(df, licences.fit(df)).collect()}
    assert found == {(i, family) for i, (family, _) in enumerate(headers)} | {(100, "mit"), (100, "gpl")}


def test_repeated_unlisted_licence_is_unknown(spark):
    unlisted = "This program is licensed under the terms of the Example Public License, version 2.0."  # made up for this test
    made = [(i, f"{unlisted}\n\nthe cat {i} sat under the table and the use of this was in the file") for i in range(200)]
    df = spark.createDataFrame([*made, (200, "Released under the MIT License.")], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph, r.licence) for r in licences.scan(df, licences.fit(df)).collect()}
    assert found == {(i, 0, "unknown") for i in range(200)} | {(200, 0, "mit")}


def test_passages_equal_brute_force(documents, rows):
    words = [(i, re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in rows]
    first = {}
    for i, w in sorted((x for x in words if x[0] is not None), key=lambda x: x[0]):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    expected = []
    for i, w in words:
        gone = {j for k in range(len(w) - 49) if i is not None and first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        expected.append((str(i), len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    found = substrings.remove_repeats(documents).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in found) == sorted(expected)
    assert any(removed for _, _, removed, _ in expected)


def test_archives_round_trip(spark, tmp_path):
    made = [(3, "http://a/ b", "<p>ü</p>"), (1, None, "<p>ü</p>"), (2, "u", None), (4, "u", ""), (None, "u", "<p>ü</p>"), (5, "u", "z" * 3_000_000)]
    archives = warc.write_archives(spark.createDataFrame(made, "page_id long, url string, html string"), str(tmp_path))
    names = [r.archive for r in archives.collect()]
    found = warc.read_archives(spark.createDataFrame([(n,) for n in names], "archive string"), str(tmp_path)).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in found} == {(3, "revisit", 1), (1, "response", None), (2, "response", None), (4, "revisit", 2), (None, "revisit", 1), (5, "response", None)}
    assert {r.payload_digest for r in found if r.page_id in (1, 3)} == {warc.base32_sha1("<p>ü</p>".encode())}
    damaged = (tmp_path / names[0]).read_bytes()[:-20]
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(io.BytesIO(damaged)))
