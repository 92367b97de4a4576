"""Which beginnings conversations share, as a trie of whole turns.

A conversation is a path of turns, each named by a digest and its word count.
Paths are dealt out in sorted order, so every task holds a range of the trie
and only the nodes at the edges of a range belong to several. A task packs its
range into a double array (BASE leads from a node by a turn's number to a
child's place, CHECK names the parent there), walks it to find every path's
nodes, and sums them up. What tasks share is added together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.joins import join_small
from paysift.session import checkpoint_root

# A turn on a path: 16 bytes of digest and 4 of word count.
TURN_BYTES = 20
WORD = r"[^\x20\x09-\x0D]+"

# Turns that one double array holds at most (a longer path has one to itself), and conversation ids to a row of text.
ARRAY_TURNS = 200_000
IDS_PER_ROW = 50_000

# Paths and ids that a task gathers before it passes them on.
ROW_BYTES = 4 << 20

# Places tried for a node with several children before they go behind all others.
TRIES = 32

NODE = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")


class DoubleArray:
    """A trie over sorted distinct paths of dense turn numbers, given one after the other with their lengths."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        self.check = np.full(2 * len(codes) + int(codes.max(initial=0)) + 2, -1, np.int64)
        self.base = np.zeros(len(self.check), np.int64)
        self.check[0] = 0  # the root
        self._free, self._top = 1, 0  # no free place lies below the one, no taken place above the other
        starts = np.cumsum(lengths) - lengths
        rows, parents = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        for depth in range(int(lengths.max(initial=0))):
            deeper = lengths[rows] > depth
            rows, parents = rows[deeper], parents[deeper]
            turn = codes[starts[rows] + depth]
            new = np.append(True, (turn[1:] != turn[:-1]) | (parents[1:] != parents[:-1]))
            places = self._add(parents[new], turn[new])
            parents = places[np.cumsum(new) - 1]

    def _next_free(self, count: int) -> np.ndarray:
        window = 4 * count + 64
        while True:
            free = self._free + np.flatnonzero(self.check[self._free:self._free + window] < 0)[:count]
            if len(free):
                self._free = int(free[0])
            if len(free) == count:
                return free
            if self._free + window >= len(self.check):
                self._grow(len(self.check) + window)
            window *= 2

    def _grow(self, size: int) -> None:
        more = max(size - len(self.check), len(self.check) // 2)
        self.check = np.append(self.check, np.full(more, -1, np.int64))
        self.base = np.append(self.base, np.zeros(more, np.int64))

    def _add(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Places for the children of one depth, which come grouped by parent."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        places = np.zeros(len(parents), np.int64)
        for at, size in zip(starts[sizes > 1], sizes[sizes > 1], strict=True):
            own = turns[at:at + size]
            base = next((b for b in self._next_free(TRIES) - own.min()
                         if b + own.max() < len(self.check) and (self.check[b + own] < 0).all()), None)
            if base is None:
                base = self._top + 1 - own.min()
                if base + own.max() >= len(self.check):
                    self._grow(int(base + own.max()) + 1)
            places[at:at + size] = base + own
            self.check[base + own] = parents[at]
            self.base[parents[at]] = base
            self._top = max(self._top, int(base + own.max()))
        single = starts[sizes == 1]
        if len(single):
            free = self._next_free(len(single))
            places[single] = free
            self.check[free] = parents[single]
            self.base[parents[single]] = free - turns[single]
            self._top = max(self._top, int(free[-1]))
        return places

    def walk(self, codes: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth, the paths that reach it and the places of their nodes there."""
        starts = np.cumsum(lengths) - lengths
        rows, places = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        yield rows, places
        for depth in range(int(lengths.max(initial=0))):
            deeper = lengths[rows] > depth
            rows = rows[deeper]
            child = self.base[places[deeper]] + codes[starts[rows] + depth]
            assert (self.check[child] == places[deeper]).all()
            places = child
            yield rows, places


def _shared_turns(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common from the start."""
    size = min(len(a), len(b)) // TURN_BYTES * TURN_BYTES
    ours, theirs = (np.frombuffer(x, np.uint8, size).reshape(-1, TURN_BYTES) for x in (a, b))
    same = (ours == theirs).all(axis=1)
    return int(np.argmin(same)) if not same.all() else len(same)


def _edge_nodes(path: bytes, deepest: int) -> list[bytes]:
    """A name for each node of a path, from the root on."""
    digest = hashlib.blake2b(digest_size=16)
    names = [digest.digest()]
    for at in range(0, deepest * TURN_BYTES, TURN_BYTES):
        digest.update(path[at:at + TURN_BYTES])
        names.append(digest.copy().digest())
    return names


def summarise(paths: list[tuple[bytes, int, int, str]], before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """The nodes of one range of paths; each path comes with its smallest id, its conversations and their digest.

    Nodes that the path ``before`` or ``after`` the range passes too are named,
    and their figures are this range's share: a shared node itself counts in the
    first range that has it.
    """
    lengths = np.array([len(p[0]) // TURN_BYTES for p in paths])
    joined = b"".join(p[0] for p in paths)
    turns = pa.FixedSizeBinaryArray.from_buffers(pa.binary(TURN_BYTES), int(lengths.sum()), [None, pa.py_buffer(joined)])
    codes = turns.dictionary_encode().indices.to_numpy().astype(np.int64)
    words = np.frombuffer(joined, ">u4").reshape(-1, TURN_BYTES // 4)[:, -1].astype(np.int64)
    trie = DoubleArray(codes, lengths)

    size = len(trie.check)
    convs, saved, leaves, children = (np.zeros(size, np.int64) for _ in range(4))
    depth, end = np.full(size, -1), np.full(size, -1)
    first = np.full(size, np.iinfo(np.int64).max)
    ids, counts = np.array([p[1] for p in paths]), np.array([p[2] for p in paths])
    starts = np.cumsum(lengths) - lengths
    levels = []
    for d, (rows, places) in enumerate(trie.walk(codes, lengths)):
        np.add.at(convs, places, counts[rows])
        np.minimum.at(first, places, ids[rows])
        depth[places] = d
        if d:
            saved[places] = words[starts[rows] + d - 1]
        levels.append(np.unique(places))
        ended = lengths[rows] == d
        end[places[ended]] = rows[ended]

    seen = -1 if before is None else _shared_turns(before, paths[0][0])
    going_on = -1 if after is None else _shared_turns(paths[-1][0], after)
    names: dict[int, bytes] = {}
    for row, deepest in ((0, seen), (len(paths) - 1, going_on)):
        if deepest >= 0:
            place = 0
            for d, name in enumerate(_edge_nodes(paths[row][0], deepest)):
                place = place if not d else int(trie.base[place] + codes[starts[row] + d - 1])
                names[place] = name
    counted = np.zeros(size, np.int64)  # nodes that an earlier range counts already
    place = 0
    for d in range(seen + 1):
        place = place if not d else int(trie.base[place] + codes[starts[0] + d - 1])
        counted[place] = 1

    nodes = np.concatenate(levels)
    parent = trie.check
    np.add.at(children, parent[nodes[1:]], 1 - counted[nodes[1:]])
    saved *= convs - 1 + counted
    childless = np.ones(size, bool)
    childless[parent[nodes[1:]]] = False
    leaves[nodes] = childless[nodes]
    if going_on == lengths[-1]:  # the next range goes on where the last path ends
        leaves[np.flatnonzero(end == len(paths) - 1)] = 0
    for level in levels[:0:-1]:
        np.add.at(saved, parent[level], saved[level])
        np.add.at(leaves, parent[level], leaves[level])

    above = parent[nodes]
    return pa.RecordBatch.from_arrays([
        pa.array([names.get(n) for n in nodes.tolist()], pa.binary()),
        pa.array([names.get(p) if n else None for n, p in zip(nodes.tolist(), above.tolist(), strict=True)], pa.binary()),
        pa.array(first[nodes]), pa.array(depth[nodes]), pa.array(first[above], mask=nodes == 0),
        pa.array(convs[nodes]), pa.array(children[nodes]), pa.array(leaves[nodes]), pa.array(saved[nodes]),
        pa.array([paths[e][3] if e >= 0 else None for e in end[nodes].tolist()], pa.string())],
        names=[f.split()[0] for f in NODE.split(", ")])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``path`` and ``conv_id`` of each conversation, its turns in order (a null turn first, ties by content)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256), 1, 32)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.struct(F.col("turn").alias("turn"), F.concat(digest, words).alias("key")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    # Collecting skips the null turns of conversations that are listed without any.
    path = F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["key"]), ""))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one path as one row: smallest id, count and the ids as text."""
    schema = pa.schema({"path": pa.binary(), "first": pa.int64(), "n": pa.int64(), "ids": pa.string()})
    path, ids, rows, size = None, [], [], 0
    for batch in batches:
        for next_path, conv in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if ids and (next_path != path or len(ids) == IDS_PER_ROW):
                rows.append({"path": path, "first": ids[0], "n": len(ids), "ids": ",".join(map(str, ids))})
                size += len(path) + len(rows[-1]["ids"])
                ids = []
                if size > ROW_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            path = next_path
            ids.append(conv)
    if ids:
        rows.append({"path": path, "first": ids[0], "n": len(ids), "ids": ",".join(map(str, ids))})
        yield pa.RecordBatch.from_pylist(rows, schema)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; null roles and texts are empty,
    rows without a conv_id are left out and repeated rows are turns of their own.
    ``conversations`` may list further ids, of conversations without turns.
    A node's members are the conversations that begin with its turns. Columns:

    - conv_id, the smallest member, and parent_conv_id, that of the node above (null for the root);
    - depth, the number of turns; n_convs, the members; n_children, the nodes right below;
    - n_leaves, the childless nodes at or below the node;
    - saved_tokens, the words that need not be read again if each shared turn at or below it is read once;
    - ends_sha256, the SHA-256 of the members that end here, as ascending numbers joined by commas.

    A conversation travels as 20 bytes a turn and must fit a task in that form.
    """
    checkpoint_root(turns.sparkSession)
    convs = conversation_paths(turns, conversations).checkpoint()
    listed = (convs.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
              .mapInArrow(_listed, "path binary, first long, n long, ids string").checkpoint())
    ranges = (listed.repartitionByRange("path").sortWithinPartitions("path", "first")
              .withColumn("range", F.spark_partition_id()).checkpoint())

    # The paths next to each range, of which there are as many as partitions.
    order = Window.orderBy("range")
    edges = ranges.groupBy("range").agg(F.min(F.struct("path", "first")).alias("start"), F.max("path").alias("last"))
    edges = edges.select("range", "start.*", F.lag("last").over(order).alias("before"),
                         F.lead("start.path").over(order).alias("after"))
    marked = join_small(ranges, edges, ["range", "path", "first"], "left", null_safe=False)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, size, before, after = [], 0, None, None
        path, first, count, digest = None, 0, 0, hashlib.sha256()
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("path", "first", "n", "ids", "before", "after")), strict=True):
                if path is None:
                    before, after = row[4:]
                if row[0] == path:
                    digest.update(b",")
                elif path is not None:
                    paths.append((path, first, count, digest.hexdigest()))
                    size += len(path) // TURN_BYTES + 1
                    if size > ARRAY_TURNS:
                        yield summarise(paths, before, row[0])
                        paths, size, before = [], 0, path
                if row[0] != path:
                    path, first, count, digest = row[0], row[1], 0, hashlib.sha256()
                count += row[2]
                digest.update(row[3].encode())
        if path is not None:
            paths.append((path, first, count, digest.hexdigest()))
            yield summarise(paths, before, after)

    found = marked.select("path", "first", "n", "ids", "before", "after").mapInArrow(nodes, NODE).checkpoint()
    sums = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    shared = (found.where("node is not null").groupBy("node")
              .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                   *sums.values(), F.max("ends_sha256").alias("ends_sha256")))
    columns = ["parent", "conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    every = (found.where("node is null").select(*columns)
             .unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)))
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    return join_small(every, above, ["parent"], "left", null_safe=False).select(
        "conv_id", "depth", F.coalesce("_above", "parent_conv_id").alias("parent_conv_id"), *sums,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
