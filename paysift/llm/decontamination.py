"""Benchmark items within documents.

Windows as long as an item slide over each document. A window gets a SimHash
fingerprint over its weighted five-word shingles; if two fingerprints differ
in at most ``RADIUS`` bits, then one of their eight blocks differs in at most
two, so an index by blocks finds every item within the radius. What it finds
is checked with the exact weighted similarity of the shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.text import shingle_hashes, text_buffer, without_punctuation, word_hashes
from paysift.session import checkpoint_root
from paysift.sources.tables import read_table

SIMILARITY = 0.8

BLOCKS = 8
BLOCK_DISTANCE = 2
# The largest distance at which some block must be within BLOCK_DISTANCE.
RADIUS = BLOCKS * (BLOCK_DISTANCE + 1) - 1

# Benchmark items held in memory at once; a larger benchmark takes several scans.
ITEMS_AT_ONCE = 20_000

# Windows whose sums are held in memory at once.
BLOCK_WINDOWS = 1_024

_FILTER_BITS = 22
_BITS = np.arange(64, dtype=np.uint64)
_POPCOUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of letters and digits, and where each row's begin."""
    data, offsets = text_buffer(column)
    return word_hashes(without_punctuation(data), offsets)


def _signs(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each shingle's weight, signed by the bits of its hash."""
    bits = (shingles[:, None] >> _BITS) & np.uint64(1)
    return np.where(bits == 1, weights[:, None], -weights[:, None])


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """The signs of 64 sums each, as eight bytes."""
    return np.packbits(sums > 0, axis=1)


class BenchmarkIndex:
    """Shingles, weights and fingerprints of a set of items.

    A shingle weighs less the more distinct texts of the benchmark hold it. One
    that no item holds weighs as much as the known ones around it do on average.
    ``repeated`` gives the shingles that several texts hold and how many do;
    without it the texts given here are the whole benchmark.
    """

    def __init__(self, ids: list[int], texts: list[str | None], repeated: tuple[np.ndarray, np.ndarray] | None = None):
        words, bounds = _plain_words(pa.array(texts, pa.string()))
        rows = [(i, shingle_hashes(words[a:b])) for i, a, b in zip(ids, bounds[:-1], bounds[1:], strict=True) if b > a]
        if repeated is None:
            distinct = {words[a:b].tobytes(): np.unique(shingle_hashes(words[a:b]))
                        for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b > a}
            repeated = np.unique(np.concatenate([*distinct.values(), np.zeros(0, np.uint64)]), return_counts=True)
        self.ids = [i for i, _ in rows]
        self.items = [np.unique(s, return_counts=True) for _, s in rows]
        every = np.concatenate([*[u for u, _ in self.items], np.zeros(0, np.uint64)])
        self.shingles, at, items = np.unique(every, return_inverse=True, return_counts=True)
        self.weights = np.ones(len(self.shingles))
        self.weights[np.searchsorted(self.shingles, repeated[0])] = 1 / repeated[1]
        # The item lengths in which each shingle occurs, one shingle's behind the other's.
        lengths = np.repeat([len(s) for _, s in rows], [len(u) for u, _ in self.items]).astype(np.int64)
        self.lengths, self.ends = lengths[np.argsort(at, kind="stable")], np.cumsum(items)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.shingles >> np.uint64(64 - _FILTER_BITS)] = True
        prints = [_fingerprints(_signs(s, self.weigh(s)).sum(axis=0, keepdims=True)) for _, s in rows]
        self.groups = {}
        sizes = np.array([len(s) for _, s in rows], np.int64)
        for size in np.unique(sizes):
            members = np.flatnonzero(sizes == size)
            fingerprints = np.concatenate([prints[i] for i in members])
            near = _POPCOUNT[np.arange(256, dtype=np.uint8)[None, :, None] ^ fingerprints.T[:, None, :]] <= BLOCK_DISTANCE
            self.groups[int(size)] = members, fingerprints, near

    def known(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of shingles that some item holds."""
        maybe = np.flatnonzero(self.filter[shingles >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.shingles, shingles[maybe]), len(self.shingles) - 1)
        return maybe[self.shingles[at] == shingles[maybe]] if len(self.shingles) else maybe[:0]

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """The weights of shingles, 0 for those that no item holds."""
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.weights[at], 0.0)

    def parts(self, shingles: np.ndarray) -> np.ndarray:
        """What each shingle adds to a window: signs of known ones, signs of others, weight and number of known ones."""
        weights = self.weigh(shingles)
        return np.column_stack([_signs(shingles, weights), _signs(shingles, (weights == 0) * 1.0), weights, weights > 0])

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of a window's shingles and an item's, with their counts.

        What the item does not hold weighs at most as much as its own shingles on average.
        """
        theirs, their_counts = self.items[item]
        ours, our_counts = np.unique(window, return_counts=True)
        both, a, b = np.intersect1d(ours, theirs, assume_unique=True, return_indices=True)
        own = (their_counts * self.weigh(theirs)).sum()
        weights, usual = self.weigh(ours), own / their_counts.sum()
        foreign = np.where(weights > 0, np.minimum(weights, usual), usual)
        foreign[a] = weights[a]
        shared = (np.minimum(our_counts[a], their_counts[b]) * self.weigh(both)).sum()
        total = (our_counts * foreign).sum() + own
        return float(shared / (total - shared))

    def find(self, shingles: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Item, similarity, start and length in shingles of the best window for each item found.

        Only windows as long as an item that shares a shingle with the text,
        and with some such shingle in them, are looked up: others have
        similarity 0.
        """
        known = self.known(shingles)
        at = np.unique(np.searchsorted(self.shingles, shingles[known]))
        for size in {int(n) for i in at for n in self.lengths[self.ends[i - 1] if i else 0:self.ends[i]]}:
            members, fingerprints, near = self.groups[size]
            width = min(size, len(shingles))
            steps = np.zeros(len(shingles) + 1, np.int64)
            np.add.at(steps, np.maximum(known - width + 1, 0), 1)
            np.add.at(steps, known + 1, -1)
            starts = np.flatnonzero(np.cumsum(steps)[:len(shingles) - width + 1])
            best: dict[int, tuple[float, int]] = {}
            for block in np.split(starts, range(BLOCK_WINDOWS, len(starts), BLOCK_WINDOWS)):
                if not len(block):
                    continue
                low, high = block[0], block[-1] + width
                part = shingles[low:high] if high - low <= 8 * BLOCK_WINDOWS else None
                if part is None:  # far apart windows: sum each by itself
                    sums = np.stack([self.parts(shingles[s:s + width]).sum(axis=0) for s in block])
                else:
                    running = np.cumsum(np.vstack([np.zeros(130), self.parts(part)]), axis=0)
                    sums = running[block - low + width] - running[block - low]
                sums = sums[:, :64] + sums[:, 64:128] * (sums[:, 128] / sums[:, 129])[:, None]
                windows = _fingerprints(np.where(np.abs(sums) < 1e-9, 0, sums))
                close = near[0][windows[:, 0]]
                for b in range(1, BLOCKS):
                    close = close | near[b][windows[:, b]]
                w, m = np.nonzero(close)
                within = _POPCOUNT[windows[w] ^ fingerprints[m]].sum(axis=1) <= RADIUS
                for w, m in zip(w[within], m[within], strict=True):
                    start, item = int(block[w]), int(members[m])
                    value = self.similarity(shingles[start:start + width], item)
                    if value >= SIMILARITY - 1e-12 and value > best.get(item, (0.0, 0))[0]:
                        best[item] = value, start
            for item, (value, start) in best.items():
                yield self.ids[item], value, start, width


def _repeated_shingles(items: DataFrame) -> DataFrame:
    """For each ``scan`` its shingles that several distinct texts of all ``items`` hold, and how many do."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = _plain_words(batch["text"])
            for scan, a, b in zip(batch["scan"].to_pylist(), bounds[:-1], bounds[1:], strict=True):
                shingles = np.unique(shingle_hashes(words[a:b])) if b > a else np.zeros(0, np.uint64)
                key = hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([scan] * len(shingles), pa.int64()), pa.array([key] * len(shingles), pa.binary()),
                     pa.array(shingles.view(np.int64))], ["scan", "key", "shingle"])

    held = items.select("scan", "text").mapInArrow(cut, "scan long, key binary, shingle long")
    holders = held.select("key", "shingle").distinct().groupBy("shingle").agg(F.count("*").alias("holders"))
    return held.select("scan", "shingle").distinct().join(holders.where("holders > 1"), "shingle")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                         id_col: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item it contains, with the similarity and place of the best window.

    Items of fewer than five words match only documents that consist of the
    same words. Null and empty texts match nothing. Repeated documents each
    give their rows.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("_id"), F.lower(F.col(text_col)).alias("_text"))
    schema = f"_id {source.schema['_id'].dataType.simpleString()}, item_id long, similarity double, first_word long, words long"
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text"))
    scans = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    items = items.withColumn("scan", F.pmod(F.xxhash64("item_id", "text"), F.lit(scans).cast("long")))
    found = repeated = None
    if scans > 1:
        checkpoint_root(spark)
        repeated = _repeated_shingles(items).checkpoint()
    for scan in range(scans):
        rows, weights = items.where(F.col("scan") == scan).toArrow(), None
        if repeated is not None:
            own = repeated.where(F.col("scan") == scan).toArrow()
            weights = own["shingle"].to_numpy().view(np.uint64), own["holders"].to_numpy()
        index = spark.sparkContext.broadcast(
            BenchmarkIndex(rows["item_id"].to_pylist(), rows["text"].to_pylist(), weights))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, bounds = _plain_words(batch["_text"])
                # One look over the whole batch tells which documents hold any shingle of an item.
                near = np.searchsorted(bounds, index.value.known(shingle_hashes(words)), "right") - 1
                short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < 5))
                out = [(i, *hit) for i in np.union1d(near, short)
                       for hit in index.value.find(shingle_hashes(words[bounds[i]:bounds[i + 1]]))]
                columns = list(zip(*out, strict=True)) or [[]] * 5
                ids = batch["_id"].take(pa.array(columns[0], pa.int64()))
                sizes = [w + min(4, int(bounds[i + 1] - bounds[i]) - 1) for i, w in zip(columns[0], columns[4], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64()),
                     pa.array(columns[3], pa.int64()), pa.array(sizes, pa.int64())],
                    ["_id", "item_id", "similarity", "first_word", "words"])

        part = source.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("_id", id_col)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items that documents contain, word for word or nearly so."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
