"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are fitted by k-means in whole numbers, so that reruns agree to the
last bit. Every entry is the centre of a ball, the parts assigned to it. An entry
more than twice the ball's radius away cannot be nearer to any of them, which
leaves the ball's neighbours. Parts close to the centre have none in reach and
stay without a comparison; the others are compared in rings, each with the
neighbours within twice the ring's distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.joins import join_small
from paysift.session import checkpoint_root, work_dir
from paysift.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4

# Components are kept as whole numbers of this fraction; larger components would not fit the sums.
SCALE = 1024
LARGEST = 2.0**17

# Numbers in one block of vectors, and how many neighbours the rings of a ball reach.
BLOCK_NUMBERS = 1 << 20
RINGS = (1, 8, 32, ENTRIES)


def nearest_entries(parts: np.ndarray, own: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, ties going to the lower number.

    ``own`` is an entry to start from, the better the nearer.
    """
    own, away = own.astype(np.int64), ((parts - book[own])**2).sum(axis=1)
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    kind = np.float64 if 4 * parts.shape[1] * largest**2 < 2**53 else np.int64  # either way without rounding
    entries, lengths = book.astype(kind), (book.astype(kind)**2).sum(axis=1)
    gaps = np.stack([((book - entry)**2).sum(axis=1) for entry in book])
    by_gap = np.argsort(gaps, axis=1, kind="stable")
    order = np.argsort(own, kind="stable")
    for ball in np.split(order, np.flatnonzero(np.diff(own[order])) + 1) if len(order) else []:
        centre = own[ball[0]]
        neighbours = by_gap[centre][gaps[centre][by_gap[centre]] <= 4 * away[ball].max()]
        reached = np.searchsorted(gaps[centre][neighbours], 4 * away[ball], "right")
        for inner, outer in zip(RINGS[:-1], RINGS[1:], strict=True):
            ring = ball[(reached > inner) & (reached <= outer)]
            if len(ring):
                rivals = np.sort(neighbours[:reached[(reached > inner) & (reached <= outer)].max()])
                points = parts[ring].astype(kind)
                distance = lengths[rivals] - 2 * (points @ entries[rivals].T)  # less the point's own length
                best = np.argmin(distance, axis=1)
                own[ring] = rivals[best]
                away[ring] = (distance[np.arange(len(ring)), best] + (points**2).sum(axis=1)).astype(np.int64)
    return own, away


def assigned(numbers: np.ndarray, codes: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New codes of a block of vectors and the squared distances summed over their parts."""
    out, error = np.zeros_like(codes), np.zeros(len(codes), np.int64)
    for p, part in enumerate(np.split(numbers.astype(np.int64), len(books), axis=1)):
        own, away = nearest_entries(part, codes[:, p], books[p])
        out[:, p], error = own, error + away
    return out, error


def sums_by_entry(numbers: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """For each part and entry the sum of its vectors' parts, followed by their number."""
    parts = np.split(numbers, codes.shape[1], axis=1)
    return np.stack([np.stack([np.bincount(codes[:, p], column, entries) for column in part.T]
                              + [np.bincount(codes[:, p], minlength=entries)], axis=1)
                     for p, part in enumerate(parts)]).astype(np.int64)


def _whole_numbers(vectors: pa.Array, width: int, padded: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.pad(np.floor(rows * SCALE).astype(np.int32), ((0, 0), (0, padded - width)))


def compressed_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                       parts: int = PARTS, rounds: int = ROUNDS) -> DataFrame:
    """One row per vector: vec_id, code, error, label_error and codebooks_sha256.

    ``code`` has two hexadecimal digits for each part's entry, ``error`` is the
    squared distance to the coded vector in units of 1/1024, and ``label_error``
    its sum over all vectors with the same label (null being one). The codebooks
    start from the 256 vectors with the smallest ids, or all if fewer, and their
    digest covers all final entries.

    Vectors that are null, empty or hold null, infinite or undefined numbers or
    numbers beyond 131,072 are left out, and so are those whose length differs
    from most others. Lengths that ``parts`` does not divide are filled up with zeros.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    usable = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"), F.col(label_col).alias("label"))
              .where(finite & (F.size("v") > 0)))
    widest = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    label = usable.schema["label"].dataType.simpleString()
    if widest is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    width = widest["width"]
    padded = -(-width // parts) * parts
    usable = usable.where(F.size("v") == width)
    start = usable.orderBy("vec_id", "v").limit(ENTRIES).select("v").toArrow()["v"].combine_chunks()
    books = np.stack(np.split(_whole_numbers(start, width, padded).astype(np.int64), parts, axis=1))
    folder = work_dir(spark, "codebooks")
    block = f"rows array<struct<vec_id: bigint, label: {label}>>, numbers binary, codes binary, sums binary"

    def as_block(rows: pa.Array, numbers: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        sums = sums_by_entry(numbers, codes, books.shape[1])
        rows = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
        return pa.RecordBatch.from_arrays([rows, *[pa.array([x.tobytes()], pa.binary()) for x in (numbers, codes, sums)]],
                                          ["rows", "numbers", "codes", "sums"])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(len(batch)):
                numbers = np.frombuffer(batch["numbers"][i].as_buffer(), np.int32).reshape(-1, padded)
                codes = np.frombuffer(batch["codes"][i].as_buffer(), np.uint8).reshape(-1, parts)
                yield batch["rows"][i].values, numbers, codes

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), max(1, BLOCK_NUMBERS // padded)):
                part = batch.slice(at, max(1, BLOCK_NUMBERS // padded))
                numbers = _whole_numbers(part["v"], width, padded)
                codes, _ = assigned(numbers, np.zeros((len(part), parts), np.uint8), shared.value)
                yield as_block(pa.StructArray.from_arrays([part["vec_id"], part["label"]], ["vec_id", "label"]), numbers, codes)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, numbers, codes in unpacked(batches):
            yield as_block(rows, numbers, assigned(numbers, codes, shared.value)[0])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(books[..., 0].size * (1 + padded // parts), np.int64)
        for batch in batches:
            for one in batch["sums"]:
                sums += np.frombuffer(one.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "total"])

    for step in range(rounds):
        shared = spark.sparkContext.broadcast(books)
        blocks = usable.mapInArrow(first, block) if not step else spark.read.parquet(f"{folder}/{step - 1}").drop("sums").mapInArrow(again, block)
        blocks.write.parquet(f"{folder}/{step}")
        sums = spark.read.parquet(f"{folder}/{step}").select("sums").mapInArrow(total, "place long, total long")
        sums = sums.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toArrow()["total"]  # as many as entries have numbers
        sums = sums.to_numpy().reshape(*books.shape[:2], -1)
        used = sums[..., -1:] > 0
        books = np.where(used, sums[..., :-1] // np.maximum(sums[..., -1:], 1), books)

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, numbers, codes in unpacked(batches):
            codes, error = assigned(numbers, codes, shared.value)
            text = codes.tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [rows.field("vec_id"), rows.field("label"), pa.array([text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]),
                 pa.array(error)], ["vec_id", "label", "code", "error"])

    shared = spark.sparkContext.broadcast(books)
    coded = (spark.read.parquet(f"{folder}/{rounds - 1}").drop("sums")
             .mapInArrow(last, f"vec_id long, label {label}, code string, error long").checkpoint())
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_small(coded, by_label, ["label"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as four-byte codes."""
    return compressed_vectors(read_table(spark, data_dir, "embeddings"))
