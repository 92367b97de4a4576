"""Vectors that point in nearly the same direction, found with int8 products.

Unit vectors are rounded to 8 bits a component, and each keeps the length of
what rounding took away. Those lengths bound how far the product of two rounded
vectors lies from their cosine, so a tile of products settles nearly all pairs;
the rest is computed in double precision. Tiles are built around pivots, and a
vector visits only those pivots at which a similar one can be.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.joins import join_small
from paysift.llm.components import connected_components
from paysift.session import checkpoint_root
from paysift.sources.tables import read_table

LEAST_COSINE = 0.9

# Vectors on a side of a tile and rows of it compared at once; vectors to a pivot, and pivots at most.
TILE = 8_192
STRIP = 1_024
PIVOT_ROWS = 8_192
MOST_PIVOTS = 1_024

# Allowance for the rounding of double-precision sums.
SLACK = 1e-9

# Up to this many components, sums of int8 products are exact in 32-bit floats.
EXACT_WIDTH = 2**24 // 127**2


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column as vectors of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large or small numbers in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, the step between codes and the length of each vector's rounding error."""
    step = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(units - codes * step[:, None], axis=1) + SLACK


class Tile:
    """One side of a tile: the vectors that others are compared with."""

    def __init__(self, units: np.ndarray, least: float):
        self.units, self.least = units, least
        codes, self.step, self.error = quantised(units)
        self.exact = np.float32 if units.shape[1] <= EXACT_WIDTH else np.float64
        self.codes = codes.T.astype(self.exact)

    def links(self, units: np.ndarray) -> np.ndarray:
        """Which of the given vectors reach the least cosine with which of the tile's."""
        codes, step, error = quantised(units)
        cosine = (codes.astype(self.exact) @ self.codes).astype(np.float64) * step[:, None] * self.step
        bound = error[:, None] + (1 + error[:, None]) * self.error
        linked = cosine - bound >= self.least
        row, column = np.nonzero((cosine + bound >= self.least) & ~linked)
        if len(row) * 50 > linked.size:  # so many that one whole product is cheaper
            return units @ self.units.T >= self.least
        for at in range(0, len(row), 1 << 16):
            i, j = row[at:at + (1 << 16)], column[at:at + (1 << 16)]
            linked[i, j] = np.einsum("ij,ij->i", units[i], self.units[j]) >= self.least
        return linked


def _compare(width: int, least: float):
    def compare(tile: pa.Table) -> pa.Table:
        """Per vector with links in the tile: how many, and a vector that it is connected with."""
        guest = tile["guest"].combine_chunks()
        guests, own = tile.filter(guest), tile.filter(pc.invert(guest))
        out = [(np.zeros(0, np.int64),) * 3]
        if len(guests) and len(own):
            ids, copies = own["id"].to_numpy(), own["copies"].to_numpy()
            side, root, counts = Tile(unit_rows(own["v"].combine_chunks(), width), least), np.arange(len(ids)), np.zeros(len(ids))
            for at in range(0, len(guests), STRIP):
                strip = guests.slice(at, STRIP)
                asking, home = strip["id"].to_numpy(), strip["home"].to_numpy()
                links = side.links(unit_rows(strip["v"].combine_chunks(), width))
                # Vectors of one pivot meet twice; the pair counts where the larger id is the guest.
                links &= (home != strip["pivot"].to_numpy())[:, None] | (asking[:, None] > ids)
                rows = np.flatnonzero(links.any(axis=1))
                links = links[rows]
                counts += strip["copies"].to_numpy()[rows].astype(np.float64) @ links
                joined = np.zeros(len(rows), np.int64)
                for i, row in enumerate(links):
                    groups = root[row]
                    joined[i] = groups[0]
                    if (groups != groups[0]).any():
                        root[np.isin(root, groups)] = groups[0]
                out.append((asking[rows], (links @ copies.astype(np.float64)).astype(np.int64), ids[joined]))
            linked = counts > 0
            out.append((ids[linked], counts[linked].astype(np.int64), ids[root[linked]]))
        return pa.table(dict(zip(("id", "links", "other"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return compare


def similar_vectors(vectors: DataFrame, least: float = LEAST_COSINE, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Two vectors are linked if their cosine is at least ``least``; n_links counts
    the others that a vector is linked with, component_id is the smallest id that
    links lead to, and ``kept`` marks the vector with that id. All links are found.
    Vectors that are null, empty, zero or hold null, infinite or undefined numbers
    have none, nor have those whose length differs from most others and those
    without an id. Rows with the same id count as separate vectors.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    every = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    widest = every.where(usable).groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widest is None:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    width, prints = widest["width"], ["print_a", "print_b"]
    usable = usable & (F.size("v") == width)
    every = every.select("vec_id", "v", *[F.when(usable, F.xxhash64(F.lit(i), "v")).alias(p) for i, p in enumerate(prints)])

    # Equal vectors are compared once.
    distinct = (every.where("print_a is not null").groupBy(*prints)
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("v").alias("v")).checkpoint())
    pivots = min(MOST_PIVOTS, max(1, round(widest["count"] / PIVOT_ROWS)))
    chosen = distinct.orderBy(F.xxhash64(F.lit(7), "id"), "id").limit(pivots).select("v").toArrow()
    centres = spark.sparkContext.broadcast(unit_rows(chosen["v"].combine_chunks(), width))
    reach = 2 * math.acos(least) + 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            angle = np.arccos(np.clip(unit_rows(batch["v"], width) @ centres.value.T, -1, 1))
            home = np.argmin(angle, axis=1)
            # A vector similar to this one is at most ``reach`` farther from its own nearest pivot than this one is
            # from its own. Of two pivots, the one with the smaller number is where both meet.
            visits = (angle <= angle[np.arange(len(home)), home][:, None] + reach) & (np.arange(angle.shape[1]) <= home[:, None])
            offsets = np.append(0, np.cumsum(visits.sum(axis=1))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["copies"], batch["v"], pa.array(home.astype(np.int32)),
                 pa.ListArray.from_arrays(offsets, np.nonzero(visits)[1].astype(np.int32))], ["id", "copies", "v", "home", "visits"])

    kind = distinct.schema["v"].dataType.simpleString()
    placed = (distinct.select("id", "copies", "v")
              .mapInArrow(place, f"id long, copies long, v {kind}, home int, visits array<int>").checkpoint())
    own = placed.select("id", "copies", "v", "home", F.col("home").alias("pivot"), F.lit(False).alias("guest"))
    guests = placed.select("id", "copies", "v", "home", F.explode("visits").alias("pivot"), F.lit(True).alias("guest"))
    sides = (own.groupBy("pivot").agg(F.ceil(F.count("*") / TILE).alias("own_tiles"))
             .join(guests.groupBy("pivot").agg(F.ceil(F.count("*") / TILE).alias("guest_tiles")), "pivot"))
    sides = F.broadcast(sides)  # one row for each of at most MOST_PIVOTS pivots

    def dealt(table: DataFrame, side: str, across: str) -> DataFrame:
        return (table.join(sides, "pivot").withColumn(side, F.pmod(F.xxhash64("id"), F.col(f"{side}s")))
                .withColumn(across, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{across}s") - 1)))
                .drop("own_tiles", "guest_tiles"))

    tiles = dealt(own, "own_tile", "guest_tile").unionByName(dealt(guests, "guest_tile", "own_tile"))
    found = (tiles.groupBy("pivot", "own_tile", "guest_tile")
             .applyInArrow(_compare(width, least), "id long, links long, other long").checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    figures = (distinct.select(*prints, "id", "copies").join(links, "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select(*prints, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return join_small(every.select("vec_id", *prints), figures, prints, "left", null_safe=False).select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings, by a cosine of at least 0.9."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
