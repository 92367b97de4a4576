"""Documents that share most of their five-word shingles, found with PartEnum signatures.

Two sets with a Jaccard similarity of at least 0.8 differ in few elements,
how many depends on their sizes. Sets of a size band are cut into so many
parts, by ranges of the shingle hashes, that one part of any similar pair
differs in one element at most. Each part is cut in three, and a signature
is made of every two thirds: a pair that differs in one element agrees on
the two thirds without it. So every similar pair has a signature in common,
and only documents with a common signature are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.joins import join_small
from paysift.llm.components import connected_components
from paysift.llm.text import mix, shingle_hashes, text_buffer, word_hashes
from paysift.session import checkpoint_root
from paysift.sources.tables import read_table

# Sets of up to this many shingles belong to the first band; each band reaches this much further.
FIRST_BAND = 8
BAND_GROWTH = 1.6

# Signatures that one task compares, members of one signature that it compares, and text that is hashed at once.
BUCKET_SIGNATURES = 1_000_000
BLOCK_MEMBERS = 4_096
CHUNK_BYTES = 2 << 20

# A signature on its way to its bucket.
ENTRY = np.dtype([("key", np.uint32), ("place", np.uint16)])


def similar(shared: int, a: int, b: int) -> bool:
    """Whether sets of ``a`` and ``b`` elements with ``shared`` common ones reach a similarity of 0.8."""
    return 100 * shared >= 80 * (a + b - shared)


def bands(size: int) -> list[tuple[int, int]]:
    """The bands that a set is compared in: a number for each, and in how many elements similar sets of it can differ.

    Sets of one band are compared with each other, and those around its largest
    size with the ones on the other side. Such a pair is no larger than it must be
    to lie across that size, so it differs in fewer elements than pairs of the next band.
    """
    top, out = FIRST_BAND, []
    while 4 * size > 5 * top:
        top = int(top * BAND_GROWTH)
    while True:
        if size <= top:
            out.append((2 * top, 2 * top // 9))
            if 5 * size >= 4 * (top + 1):
                out.append((2 * top + 1, top // 4))
            return out
        out.append((2 * top + 1, top // 4))
        top = int(top * BAND_GROWTH)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """The signatures of a set, given as sorted distinct hashes.

    Two thirds of a part that hold no shingle look alike in all sets. So there
    are more parts than needed, and a set with few such parts leaves their
    empty signatures out: it still agrees with each partner in another part.
    """
    if not len(shingles):
        return shingles
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64))
    out = []
    for band, differ in bands(len(shingles)):
        spare = 1 + differ // 20
        parts = differ // 2 + 1 + spare
        edges = (np.arange(1, 3 * parts) * (2**64 // (3 * parts))).astype(np.uint64)
        at = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        thirds, sizes = np.diff(sums[at]).reshape(-1, 3), np.diff(at).reshape(-1, 3)
        full = sizes.sum(axis=1, keepdims=True) > sizes
        place = np.arange(3 * parts, dtype=np.uint64).reshape(-1, 3) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)
        found = mix(thirds.sum(axis=1, keepdims=True, dtype=np.uint64) - thirds + place)
        out.append(found[full] if (~full).any(axis=1).sum() <= spare else found.ravel())
    return np.concatenate(out)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of at least 512 cells of the hash space, whether the set holds an odd number of shingles there.

    A cell in which two sets disagree holds at least one shingle that only one
    of them has, so disagreeing cells bound the difference from below.
    """
    cells = max(512, 1 << max(len(shingles) - 1, 1).bit_length())
    odd = np.bincount((mix(shingles) & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8))


def folded(profiles: list[bytes], size: int) -> np.ndarray:
    """Profiles of one length brought down to ``size`` bytes by joining cells, a row each."""
    bits = np.frombuffer(b"".join(profiles), np.uint64).reshape(len(profiles), -1)
    while bits.shape[1] * 8 > size:
        bits = bits[:, :bits.shape[1] // 2] ^ bits[:, bits.shape[1] // 2:]
    return bits


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, hashed in chunks of bounded size."""
    data, offsets = text_buffer(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        end = min(end, len(column))
        words, bounds = word_hashes(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(shingle_hashes(words[a:b]))
        at = end


def describe_sets(docs: DataFrame) -> DataFrame:
    """Size, 128-bit fingerprint and parity profile of the shingle set of each row of doc_id and text."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), int(mix(s).sum(dtype=np.uint64).view(np.int64)),
                     int(mix(s ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64).view(np.int64)),
                     parities(s).tobytes()) for s in shingle_sets(batch["text"])]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                ["doc_id", "n_shingles", "print_a", "print_b", "profile"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, print_a long, print_b long, profile binary")


def shared_signatures(docs: DataFrame, buckets: int) -> DataFrame:
    """Candidate pairs ``a``, ``b``, and the members of signatures that more than three documents share.

    Signatures travel packed by bucket, each as four bytes of its hash and two for
    its document's place in a batch; the few that only look alike do no harm.
    Documents are named by batch and place here; each batch's ids travel once,
    and rows of ``size`` -1 give the id ``b`` for the name ``a``.

    Of up to three documents with a common signature all pairs come out, with
    ``size`` 0; of more, each is paired with the first and the next, and rows of
    ``run``, ``size`` and ``a`` name the members so that the rest can be compared
    later. Copies within a task count once.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        names = ["bucket", "entries", "batch"]

        def packed(found: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
            place = np.repeat(np.arange(len(found), dtype=np.uint16), [len(f) for f in found])
            every = np.concatenate(found)
            bucket = (every % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            entries = np.rec.fromarrays([(every >> np.uint64(32)).astype(np.uint32), place], ENTRY)[order]
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            all_ids = np.array(ids, np.int64)
            batch = int((mix(all_ids.view(np.uint64) + np.arange(len(ids), dtype=np.uint64)).sum(dtype=np.uint64)
                         & ~np.uint64(0xFFFF)).view(np.int64))
            rows = [(b, entries[x:y].tobytes()) for b, (x, y) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if y > x]
            rows.append((-1 - (batch >> 16) % buckets, all_ids.tobytes()))
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.binary()),
                                               pa.array([batch] * len(rows))], names)

        found, ids, size = [], [], 0
        for batch in batches:
            for doc, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"]), strict=True):
                fingerprint = int(mix(shingles).sum(dtype=np.uint64))
                if not len(shingles) or fingerprint in seen:
                    continue
                seen.add(fingerprint)
                found.append(signatures(shingles))
                ids.append(doc)
                size += len(found[-1])
                if size > BUCKET_SIGNATURES or len(ids) == 0xFFFF:
                    yield packed(found, ids)
                    found, ids, size = [], [], 0
        if size:
            yield packed(found, ids)

    def compare(bucket: pa.Table) -> pa.Table:
        if bucket["bucket"][0].as_py() < 0:
            ids = [np.frombuffer(e, np.int64) for e in bucket["entries"].to_pylist()]
            batches = zip(bucket["batch"].to_pylist(), ids, strict=True)
            ids, docs = np.concatenate(ids), np.concatenate([batch + np.arange(len(own)) for batch, own in batches])
            return pa.table({"run": pa.nulls(len(ids), pa.int64()), "size": np.full(len(ids), -1), "a": docs, "b": ids})
        keys, owners = [], []
        for entries, batch in zip(bucket["entries"].to_pylist(), bucket["batch"].to_pylist(), strict=True):
            packed = np.frombuffer(entries, ENTRY)
            keys.append(packed["key"])
            owners.append(packed["place"].astype(np.int64) + batch)
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys)
        keys = keys[order]
        same = np.append(keys[1:] == keys[:-1], False)
        shared = same | np.append(False, same[:-1])
        keys, owners = keys[shared], owners[order][shared]
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(keys)))
        first = np.repeat(owners[starts], sizes)
        pairs = np.concatenate([np.stack([first[~new], owners[~new]], 1),
                                np.stack([owners[:-1][~new[1:]], owners[1:][~new[1:]]], 1)]).reshape(-1, 2)
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        # Signatures with the same members count once: their run is known by a hash of all members.
        run = np.add.reduceat(mix(owners.view(np.uint64)), starts) if len(starts) else np.zeros(0, np.uint64)
        _, once = np.unique(run, return_index=True)
        large = np.zeros(len(run), bool)
        large[once] = sizes[once] > 3
        member = np.repeat(large, sizes)
        runs, run_sizes = np.repeat(run.view(np.int64), sizes)[member], np.repeat(sizes, sizes)[member]
        n = len(pairs)
        return pa.table({
            "run": pa.array(np.append(np.zeros(n, np.int64), runs), mask=np.append(np.ones(n, bool), np.zeros(len(runs), bool))),
            "size": np.append(np.zeros(n, np.int64), run_sizes),
            "a": np.append(pairs[:, 0], owners[member]), "b": np.append(pairs[:, 1], owners[member])})

    packed = docs.mapInArrow(pack, "bucket long, entries binary, batch long")
    return packed.groupBy("bucket").applyInArrow(compare, "run long, size long, a long, b long")


def _all_folded(profiles: list[bytes], size: int) -> np.ndarray:
    """Profiles of any length brought down to ``size`` bytes."""
    lengths = np.array([len(p) for p in profiles])
    out = np.zeros((len(profiles), size // 8), np.uint64)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        out[own] = folded([profiles[i] for i in own], size)
    return out


def _may_be_similar(ours: list[bytes], theirs: list[bytes], our_sizes: np.ndarray, their_sizes: np.ndarray) -> np.ndarray:
    """Which rows of one side can reach the similarity with which of the other, judged by profiles."""
    size = min(min(map(len, ours)), min(map(len, theirs)))
    a, b = _all_folded(ours, size), _all_folded(theirs, size)
    differ = np.zeros((len(a), len(b)), np.uint16 if size < 8_000 else np.int64)
    for i in range(a.shape[1]):
        differ += np.bitwise_count(a[:, i, None] ^ b[None, :, i])
    return differ <= (our_sizes[:, None] + their_sizes[None, :]) // 9


def screen_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose profiles show that they cannot reach the similarity."""
    for batch in batches:
        ours, theirs = batch["profile_a"].to_pylist(), batch["profile_b"].to_pylist()
        most = (batch["n_a"].to_numpy() + batch["n_b"].to_numpy()) // 9
        lengths = np.array([min(len(a), len(b)) for a, b in zip(ours, theirs, strict=True)], np.int64)
        keep = np.zeros(len(batch), bool)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            a, b = _all_folded([ours[i] for i in own], length), _all_folded([theirs[i] for i in own], length)
            keep[own] = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) <= most[own]
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def rival_pairs(members: DataFrame) -> DataFrame:
    """Pairs of different components within a run that may be similar.

    ``members`` holds run, size, doc_id, component, n_shingles and profile.
    Large runs are compared block by block.
    """
    blocks = F.ceil(F.col("size") / BLOCK_MEMBERS)
    dealt = (members.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
             .drop("other", "size"))

    def compare(run: pa.Table) -> pa.Table:
        component, ids = run["component"].to_numpy(), run["doc_id"].to_numpy()
        out = [np.zeros((0, 2), np.int64)]
        if (component != component[0]).any():
            sizes, profiles, own = run["n_shingles"].to_numpy(), run["profile"].to_pylist(), run["own"].to_numpy()
            left, right = np.flatnonzero(own == run["low"][0].as_py()), np.flatnonzero(own == run["high"][0].as_py())
            for at in range(0, len(left) if len(right) else 0, 512):
                part = left[at:at + 512]
                near = _may_be_similar([profiles[i] for i in part], [profiles[i] for i in right], sizes[part], sizes[right])
                i, j = np.nonzero(near & (component[part][:, None] != component[right][None, :]))
                out.append(np.stack([ids[part[i]], ids[right[j]]], 1))
        pairs = np.unique(np.sort(np.concatenate(out), axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return dealt.groupBy("run", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose whole shingle sets reach the similarity."""
    ends = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], ["doc_id", "shingles"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["ours"], batch["theirs"], strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                keep.append(similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = join_small(docs, ends, ["doc_id"]).mapInArrow(collect_sets, "doc_id long, shingles binary").checkpoint()
    both = (pairs.join(sets.toDF("a", "ours"), "a").join(sets.toDF("b", "theirs"), "b"))
    return both.mapInArrow(check, "a long, b long").checkpoint()


def _distinct_within(rows: DataFrame, key: str) -> DataFrame:
    """Distinct rows, laid out by ``key`` so that a join on it need not move them again."""
    return rows.repartition(key).distinct()


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Two documents are linked if their sets of five-word shingles have a
    Jaccard similarity of at least 0.8; a component is what links connect,
    named by its smallest id. Texts of fewer than five words have one shingle,
    all their words. Null texts and texts without words have none and stay by
    themselves. Rows with the same id should be the same document; rows without an
    id are described but link nothing.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = describe_sets(docs).checkpoint()
    prints = ["n_shingles", "print_a", "print_b"]
    firsts = sets.where("n_shingles > 0 and doc_id is not null").groupBy(*prints).agg(F.min("doc_id").alias("first"))
    sets = sets.join(firsts, prints, "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"), "profile").checkpoint()
    shingles = sets.where("doc_id = first").agg(F.sum("n_shingles")).first()[0] or 0
    found = shared_signatures(docs.where("doc_id is not null"), 1 + shingles // BUCKET_SIGNATURES).checkpoint()

    copies = sets.where("n_shingles > 0").select("doc_id", "first")
    profiles = sets.where("doc_id = first").select("doc_id", "n_shingles", "profile")
    named = found.where("size = -1").select("a", F.col("b").alias("doc_id")).join(copies, "doc_id").select("a", "first").checkpoint()
    described = named.join(profiles.withColumnRenamed("doc_id", "first"), "first").select("a", "first", "n_shingles", "profile")
    pairs = (_distinct_within(found.where("size = 0").select("a", "b"), "a")
             .join(described.toDF("a", "first_a", "n_a", "profile_a"), "a").join(described.toDF("b", "first_b", "n_b", "profile_b"), "b")
             .where("first_a != first_b and 5 * least(n_a, n_b) >= 4 * greatest(n_a, n_b)")
             .withColumns({"a": F.least("first_a", "first_b"), "b": F.greatest("first_a", "first_b")}))
    likely = pairs.mapInArrow(screen_pairs, "a long, b long").distinct().checkpoint()
    links = verified(likely, docs)
    groups = connected_components(links)

    # Documents that share a signature with many may have a partner that they were not paired with yet.
    members = _distinct_within(found.where("size > 0").select("run", "size", "a"), "a").join(named, "a")
    members = (_distinct_within(members.select("run", "size", F.col("first").alias("doc_id")), "doc_id").join(profiles, "doc_id")
               .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    rivals = rival_pairs(members).checkpoint()
    more = verified(rivals, docs)
    groups = connected_components(links.union(more))
    return (sets.join(groups.toDF("first", "component"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
