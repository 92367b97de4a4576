"""Shared conversation beginnings, similar vectors and vector codes against brute force."""

import hashlib
import re

import numpy as np
import pytest

from paysift.llm import codebooks, cosine, prefixes

NAN, INF = float("nan"), float("inf")

# Conversations made up for this test: (conv_id, turn, role, text).
TURNS = [
    (1, 0, "user", "hello there"), (1, 1, "assistant", "hi"), (1, 2, "user", "a b c"),
    (2, 0, "user", "hello there"), (2, 1, "assistant", "hi"),
    (3, None, "user", "hello there"), (3, 5, "assistant", "hi"),  # a null turn comes first
    (4, 0, "user", "hello there"), (4, 1, "assistant", "hi "),
    (5, 0, None, None), (6, 0, "", ""), (7, 0, "user", "x " * 5_000),
    (8, 0, "us", "erhello there"), (None, 0, "user", "hello there"),
    *[(20 + i, t, "user", f"turn {t}") for i in range(30) for t in range(i % 7)],
    *[(60, t, "user", "again") for t in range(300)],
]


def brute_force_nodes(conversations: dict) -> list:
    members, below = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[n] for n in below.get(node, [])) or 1
        saved[node] = sum(saved[n] for n in below.get(node, [])) + (len(members[node]) - 1) * words
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(below.get(node, [])), leaves[node],
         saved[node], hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, m in members.items())


@pytest.mark.parametrize("array_turns", [prefixes.ARRAY_TURNS, 6])
def test_prefix_nodes_equal_brute_force_however_the_paths_are_cut(spark, monkeypatch, array_turns):
    monkeypatch.setattr(prefixes, "ARRAY_TURNS", array_turns)
    monkeypatch.setattr(prefixes, "IDS_PER_ROW", 2)
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in [1, 20, 27, 99]], "conv_id long")  # 20, 27 and 99 have no turns
    expected = {99: []} | {20 + 7 * i: [] for i in range(2)}
    for conv, turn, role, text in sorted(TURNS, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv is not None:
            expected.setdefault(conv, []).append((role or "", text or ""))
    found = prefixes.prefix_nodes(turns.repartition(5), ids)
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[1])) == brute_force_nodes(expected)


def test_prefix_nodes_of_no_conversations(spark):
    assert prefixes.prefix_nodes(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_double_array_finds_every_path_of_a_wide_and_deep_trie():
    rng = np.random.default_rng(1)
    paths = sorted({tuple(rng.integers(0, 1 + 50 // (d + 1), d + 1).tolist()) for d in range(12) for _ in range(200)})
    codes, lengths = np.array([c for p in paths for c in p]), np.array([len(p) for p in paths])
    trie = prefixes.DoubleArray(codes, lengths)
    nodes = {}
    for depth, (rows, places) in enumerate(trie.walk(codes, lengths)):
        for row, place in zip(rows.tolist(), places.tolist(), strict=True):
            assert nodes.setdefault(place, paths[row][:depth]) == paths[row][:depth]
    assert len(nodes) == len({p[:d] for p in paths for d in range(len(p) + 1)})


def vectors_with_odd_rows() -> list:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    near = centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 8)) * 0.35
    rows = [(i, [float(x) for x in v * 10.0 ** rng.integers(-3, 4)]) for i, v in enumerate(near)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]
    return rows + [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [NAN] + [1.0] * 7), (2004, [INF] + [1.0] * 7),
                   (2005, [None] + [1.0] * 7), (2006, [1.0] * 3), (2007, [1e200] * 8), (2008, [2e200] * 8)]


@pytest.mark.parametrize("tile", [cosine.TILE, 30])
def test_all_similar_vectors_are_linked(spark, monkeypatch, tile):
    for name in ("TILE", "PIVOT_ROWS"):
        monkeypatch.setattr(cosine, name, tile)
    monkeypatch.setattr(cosine, "STRIP", 16)
    rows = vectors_with_odd_rows()
    usable = [(i, v) for i, v in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([v for _, v in usable])
    units /= np.abs(units).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    group = np.arange(len(usable))
    while (least := np.where(links, group, len(group)).min(axis=1)).tolist() != group.tolist():
        group = least
    expected = {i: (0, i) for i, _ in rows} | {
        usable[k][0]: (int(links[k].sum()) - 1, usable[group[k]][0]) for k in range(len(usable))}
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, links string")
    found = cosine.similar_vectors(table.repartition(4)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found) and len(found) == len(rows)


def test_int8_error_bound_holds():
    rng = np.random.default_rng(5)
    units = rng.normal(size=(300, 64)) * rng.exponential(size=64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    codes, step, error = cosine.quantised(units)
    rounded = (codes.astype(int) @ codes.T.astype(int)) * step[:, None] * step
    bound = error[:, None] + (1 + error[:, None]) * error
    assert (np.abs(rounded - units @ units.T) <= bound).all()
    assert bound.max() < 0.05


def test_vectors_without_usable_rows(spark):
    table = spark.createDataFrame([(1, None, 0), (2, [0.0], 0)], "vec_id long, embedding array<float>, label int")
    assert [(r.vec_id, r.n_links, r.kept) for r in cosine.similar_vectors(table).orderBy("vec_id").collect()] == [(1, 0, True), (2, 0, True)]
    assert codebooks.compressed_vectors(table.where("vec_id = 1")).collect() == []


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.normal(size=10).round(2)], None if i % 5 == 0 else f"l{i % 3}") for i in range(700)]
    rows += [(1000 + i, rows[3][1], "same") for i in range(40)]
    odd = [(2000, None, "x"), (2001, [NAN] * 10, "x"), (2002, [None] * 10, "x"), (2003, [1.0], "x"), (2004, [1e9] * 10, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string")
    found = sorted(map(tuple, codebooks.compressed_vectors(table.repartition(3)).collect()))

    whole = np.pad(np.floor(np.array([r[1] for r in rows]) * 1024).astype(int), ((0, 0), (0, 2)))  # ten components fill up to twelve
    parts = np.split(whole, 4, axis=1)
    books = [p[:256].copy() for p in parts]
    for step in range(5):
        gaps = [((p[:, None] - b[None])**2).sum(axis=2) for p, b in zip(parts, books, strict=True)]
        codes = [g.argmin(axis=1) for g in gaps]
        for part, book, code in zip(parts, books, codes, strict=True):
            for entry in np.unique(code) if step < 4 else []:
                book[entry] = part[code == entry].sum(axis=0) // (code == entry).sum()
    error = sum(g.min(axis=1) for g in gaps)
    by_label = {label: int(sum(e for e, r in zip(error, rows, strict=True) if r[2] == label)) for label in {r[2] for r in rows}}
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    assert found == [(r[0], "".join(f"{c[i]:02x}" for c in codes), int(error[i]), by_label[r[2]], digest)
                     for i, r in enumerate(rows)]
