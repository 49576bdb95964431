"""Page texts, collocations and centroid clusters against hand-made cases and brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from netkpi.llm import centroids, main_text, phrases, queries
from netkpi.llm.phrase_trie import PhraseTrie

LONG = "It was the first of the long winters that they had to stay in the house by the lake and wait for the snow to go."

PAGES = [
    # a marked article: short and odd blocks inside it stay, links and notices around it go
    (f"<html><head><title>T</title><body><nav><a href=x>Home</a></nav><div class='cookie-bar'>{LONG}</div><article><h1>Snow &amp; ice</h1><p>{LONG}<p>So.<p>x | y | z</article><footer>{LONG}</footer>",
     f"Snow & ice {LONG} So. x | y | z"),
    # no marked article: menus by links, short blocks by their neighbours
    (f"<body><div><a href=1>One</a> <a href=2>Two</a></div><div>Log in</div><h2>Winter</h2><div>{LONG}</div><div>Yes.</div><div>{LONG}</div><div>Top</div><div><a href=3>Three</a></div>",
     f"Winter {LONG} Yes. {LONG}"),
    (f"<main><p>{LONG}</p><section id=comments><p>{LONG}</p></section><aside>{LONG}</aside><form>{LONG}</form><script>if (a < b) '</p>'</script></main>", LONG),
    (f"<article><b>{LONG}<br>one\n\t two&nbsp;three</article>", f"{LONG} one two three"),
    (f"<head><title>unclosed<body><article><p>{LONG}", ""),  # the title never ends
    ("<article><p>wo<b>rd</b>s</article>", "words"),
    ("", ""),
    (None, ""),
]


def test_main_text_of_made_pages(spark):
    rows = [(i, html, "old", 7) for i, (html, _) in enumerate(PAGES)] * 2
    pages = spark.createDataFrame(rows, "page_id long, html string, Text string, _row int")
    found = main_text.extract(pages)
    assert found.columns == ["page_id", "_row", "text", "n_chars"]
    got = sorted((r.page_id, r.text, r.n_chars) for r in found.collect())
    assert got == sorted([(i, text, len(text)) for i, (_, text) in enumerate(PAGES)] * 2)
    assert main_text.extract(pages.limit(0)).count() == 0


def brute_collocations(rows, longest, least, covered, top):
    counts, total, found = {}, Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for k in range(1, longest + 1):
                own.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= covered * own[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("longest, in_trie", [(2, 100), (3, 100), (4, 100), (3, 3)])
def test_collocations_equal_brute_force(spark, monkeypatch, longest, in_trie):
    random.seed(longest)
    words = ["The", "the", "of", "es", "Straße", "x-1", "a", "b", "ÄÖ", " "]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " \r"]
    rows = [("".join(random.choice(words) + random.choice(gaps) for _ in range(random.randrange(60))), random.choice(["en", "es", None, "und"])) for _ in range(120)]
    rows += [(None, "en"), ("", "en"), ("   ", None), ("only one language here", "xx"), *rows[:20]]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(3)
    counted = phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *a: counted(*a, most_in_trie=in_trie))
    got = sorted(map(tuple, phrases.collocations(documents, longest=longest, least=4, covered=0.5, top=30).collect()))
    assert got == brute_collocations(rows, longest, 4, 50, 30)


def test_collocations_of_huge_counts_are_exact(spark, monkeypatch):
    a, left, right = 3_000_000_007, 4_000_000_037, 9_000_000_011
    counts = spark.createDataFrame([("en", "p", left, 1), ("en", "q", right, 1), ("en", "p q", a, 2)], "lang string, phrase string, n long, words int")
    totals = spark.createDataFrame([("en", 10**13)], "lang string, total long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *args: (counts, totals))
    row = phrases.collocations(spark.createDataFrame([], "text string, lang string")).first()
    assert row.score == 10**6 * a * a // (left * right)


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_trie_accepts_its_phrases_only():
    random_numbers = np.random.default_rng(5)
    for words, length in ((40, 1), (300, 2), (9, 3)):
        held = np.unique(random_numbers.integers(0, words * 500, (400, length)) // 500, axis=0)
        text = random_numbers.integers(-1, words, 3000)
        wanted = {tuple(p) for p in held.tolist()}
        found = PhraseTrie(held).starts(text)
        assert found.tolist() == [tuple(text[i : i + length].tolist()) in wanted for i in range(len(text))]


def test_moved_centroids_come_no_nearer_than_the_bound_allows():
    """For random points of each sphere, and the bound is below the full move for some."""
    numbers = np.random.default_rng(3)
    tightened = 0
    for width in (2, 3, 8):
        for _ in range(50):
            old = numbers.integers(-100, 100, (4, width))
            new = old + numbers.integers(-30, 30, (4, width))
            radii = numbers.uniform(0, 80, 4)
            bound = centroids.approach(centroids.Clusters(old, radii), new)
            offset = numbers.normal(size=(400, width))
            offset *= numbers.uniform(0.7, 1, (400, 1)) / np.linalg.norm(offset, axis=1, keepdims=True)
            for i in range(4):
                points = old[i] + offset * radii[i]
                for j in set(range(4)) - {i}:
                    gain = np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
                    assert gain.max() <= bound[i] + 1e-9
                tightened += bound[i] < 0.9 * max(np.linalg.norm(new[j] - old[j]) for j in range(4) if j != i)
    assert tightened > 50


def brute_clusters(rows, width, k, rounds):
    vectors = [(i, [int(np.floor(x * 1024)) for x in v]) for i, v in rows if v and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(vectors, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if j in groups else c for j, c in enumerate(centres)]
    found = [(i, *nearest(v)[::-1]) for i, v in vectors]
    total = Counter()
    for _, j, d in found:
        total[j] += d
    return sorted((i, j, d, total[j], sum(total.values()), hashlib.sha256(",".join(map(str, centres[j])).encode()).hexdigest()) for i, j, d in found)


@pytest.mark.parametrize("copies", [0, 60])
def test_vector_clusters_equal_brute_force(spark, tmp_path, copies):
    numbers = np.random.default_rng(copies)
    middles = numbers.normal(size=(6, 64))
    rows = [(i, (middles[i % 6] + numbers.normal(size=64) * 0.6).tolist()) for i in range(200)]
    rows += [(1000 + i % 50, rows[0][1]) for i in range(copies)]
    rows += [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [float("nan")] * 64), (905, [float("inf")] * 64)]
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, row int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(map(tuple, queries.vector_clusters(spark, str(tmp_path)).collect()))
    assert got == brute_clusters(rows, 64, 8, 10)


def test_vector_clusters_of_few_and_no_vectors(spark, tmp_path):
    two = spark.createDataFrame([(1, [0.5] * 64), (2, [0.25] * 64)], "vec_id long, embedding array<float>")
    two.write.parquet(f"{tmp_path}/two/embeddings.parquet")
    two.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert {r.distance for r in queries.vector_clusters(spark, f"{tmp_path}/two").collect()} == {0}
    assert queries.vector_clusters(spark, f"{tmp_path}/none").count() == 0


def test_bounds_save_comparisons(spark):
    """Well-separated groups are compared with all centroids only at first."""
    numbers = np.random.default_rng(1)
    middles = numbers.integers(-5000, 5000, (4, 8))
    rows = [(i, (middles[i % 4] + numbers.integers(-50, 50, 8)).tolist()) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found, history = centroids.cluster(table, [rows[i][1] for i in range(4)], rounds=3)
    assert [h.compared for h in history] == [400, 0, 0, 0]
    assert found.where(F.col("cluster") != F.col("vec_id") % 4).count() == 0
