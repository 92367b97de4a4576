"""Operators that relate rows to each other, against brute force on small rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.llm import archives, mixing, neighbours, partenum
from paysift.llm.components import connected_components


def _components(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_connected_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: c for n, c in _components(edges, {x for e in edges for x in e}).items()}


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdé") for _ in range(5))
    passage = [word() for _ in range(60)]
    texts = {0: None, 1: "", 2: "two words", 3: "Two  WORDS", 4: " \n"}
    for base in range(6):
        words = [word() for _ in range(draw.choice([8, 40, 200]))] + (passage if base % 2 else [])
        for _ in range(8):
            copy = list(words)
            for _ in range(draw.randint(0, max(1, len(words) // 40))):
                copy[draw.randrange(len(copy))] = word()
            texts[len(texts)] = " ".join(copy)

    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = partenum.near_duplicates(docs.repartition(3)).collect()
    assert {r.doc_id: r.component_id for r in found} == _components(links, texts)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert partenum.near_duplicates(docs.limit(0)).count() == 0


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * draw.randint(0, 90)), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(900)] + [(900, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    again = {r.doc_id: r for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert len(first) == 901 and {i: r.copies for i, r in first.items()} == {i: r.copies for i, r in again.items()}
    total = sum(r.size for r in first.values())
    targets = {r.source: (r.target, r.source_size) for r in first.values()}
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * total) < 1e-6 * total
    for source, (target, size) in targets.items():
        taken = sum(r.copies * r.size for r in first.values() if r.source == source)
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= 90
    assert max(r.copies for r in first.values()) <= 2
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_every_document_keeps_its_expected_share(spark):
    trials = 2_500
    rows = [(i, str(trial), size, 26, 7.8) for trial in range(trials) for i, size in enumerate([8, 5, 5, 8])]
    rows = [(4 * int(source) + i, source, size, total, target) for i, source, size, total, target in rows]
    mix = mixing.choose_copies(spark.createDataFrame(rows, "doc_id long, source string, size long, source_size long, target double"))
    shares = {r.place: r.share for r in mix.groupBy((F.col("doc_id") % 4).alias("place")).agg(F.mean("copies").alias("share")).collect()}
    assert all(abs(share - 0.3) < 0.03 for share in shares.values()), shares  # three standard errors


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_neighbours_reach_recall_and_skip_odd_vectors(spark, monkeypatch, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 1_500)] + 0.4 * rng.normal(size=(1_500, 16))
    vectors *= rng.lognormal(0, spread, (1_500, 1))
    vectors[1_000:1_300] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += rows[:100] * 2  # repeated rows count once
    odd = [(2_000, None), (2_001, [0.0] * 16), (2_002, [float("nan")] * 16), (2_003, [None] * 16), (2_004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 1_500, 50):
        scores = vectors @ vectors[query]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert all(abs(s - scores[i]) < 1e-9 for _, i, s in own)
        best = [i for i in np.lexsort((np.arange(1_500), -scores.round(9))) if i != query][:10]
        hits += len({i for _, i, _ in own} & set(best))
    assert hits >= 0.9 * 300 and not any(r.query_id >= 2_000 or r.vec_id >= 2_000 for r in found)


def test_archives_keep_every_page_once(spark, tmp_path):
    big = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://b.example/x", big), (2, "https://a.example:8080/?q=1#f", big), (3, None, None), (4, "http://b.example/x", "small"),
            (5, "http://b.example/x", "small"), (6, "no\nurl", big + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archives(pages, f"{tmp_path}/warc")
    found = archives.merge_index(archives.index_archives(spark, f"{tmp_path}/warc")).collect()
    assert [(r.url_key, r.page_id) for r in found] == sorted((r.url_key, r.page_id) for r in found)
    html = {i: (h or "").encode() for i, _, h in rows}
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in found} == {
        i: (len(h), hashlib.sha1(h).hexdigest()) for i, h in html.items()}
    assert {r.page_id: (r.record_type, r.refers_to) for r in found if r.record_type == "revisit"} == {1: ("revisit", 2)}


def test_archives_keep_rows_without_an_id_or_with_a_repeated_one(spark, tmp_path):
    big = "text " * 300
    rows = [(1, "http://a.example/", "one"), (1, "http://a.example/", "other"), (None, "http://a.example/", big),
            (None, "http://a.example/", "none"), (2, "http://a.example/", big), (1, "http://a.example/", big), (2, "http://b.example/", "")]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/warc")
    found = archives.merge_index(archives.index_archives(spark, f"{tmp_path}/warc")).collect()
    assert sorted((r.page_id or 0, r.url, r.payload_bytes, r.record_type, r.refers_to or 0) for r in found) == sorted(
        (i or 0, url, len(html), "revisit" if i == 1 and html == big else "response", 2 if i == 1 and html == big else 0)
        for i, url, html in rows)


def test_merging_runs_sorts_them():
    draw = random.Random(5)
    for k in range(9):
        runs = [sorted((draw.randint(0, 9), 0, draw.randint(0, 99)) for _ in range(draw.randint(0, 7))) for _ in range(k)]
        assert list(archives.merge_runs(runs)) == sorted(row for run in runs for row in run)
