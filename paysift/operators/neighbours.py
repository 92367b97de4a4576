"""Exact k nearest neighbours without comparing all pairs.

Equal rows are searched once. The distinct ones are cut into cells of about equal
numbers of points, along the columns in which they spread most, so an extreme value
only widens the cell it is in. Every point first finds the nearest in its own cell.
Whatever is nearer lies within that distance, so the point then visits only the
other cells whose box reaches into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of salt buckets used when trimming a very large group of equal vectors.
DUPLICATE_SALT = 64

# Points to a cell, cells at most, and points that the cuts are chosen from for each cell.
CELL_POINTS = 2_000
MOST_CELLS = 16_384
SAMPLE_PER_CELL = 16

# Visitors that meet a cell's points in one task, and those compared at once.
VISITORS = 20_000
STRIP = 256

NEAR = "near array<struct<distance: double, id: bigint>>, reach double"


class Cells:
    """Cuts that divide points into cells of about equal numbers."""

    def __init__(self, sample: np.ndarray, cells: int):
        self.column, self.cut, self.below = [], [], []  # per node: where it is cut and its first child, the second follows
        waiting, most = [(0, np.arange(len(sample)))], max(1, len(sample) // max(1, cells))
        self._add_nodes(1)
        while waiting:
            node, own = waiting.pop()
            cut = self._best_cut(sample[own]) if len(own) > most else None
            if cut:
                self.column[node], self.cut[node], self.below[node] = *cut, len(self.cut)
                self._add_nodes(2)
                upper = sample[own, cut[0]] >= cut[1]
                waiting += [(self.below[node], own[~upper]), (self.below[node] + 1, own[upper])]
        self.column, self.cut, self.below = map(np.array, (self.column, self.cut, self.below))

    def _add_nodes(self, count: int) -> None:
        self.column += [0] * count
        self.cut += [0.0] * count
        self.below += [-1] * count

    @staticmethod
    def _best_cut(points: np.ndarray) -> tuple[int, float] | None:
        """The column in which most points spread widest, and a value near the middle of it."""
        low, middle, high = np.quantile(points, [0.1, 0.5, 0.9], axis=0, method="nearest")
        least = points.min(axis=0)
        for column in np.lexsort((points.max(axis=0) - least, high - low))[::-1]:
            values = points[:, column]
            cut = middle[column] if middle[column] > least[column] else values[values > least[column]].min(initial=np.inf)
            if cut < np.inf:
                return int(column), float(cut)
        return None

    def place(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), np.int64)
        while (inner := np.flatnonzero(self.below[node] >= 0)).size:
            at = node[inner]
            node[inner] = self.below[at] + (points[inner, self.column[at]] >= self.cut[at])
        return node


def _matrix(rows, cols: list[str]) -> np.ndarray:
    return np.stack([rows[c].to_numpy() for c in cols], axis=1)


def _nearest(points: np.ndarray, others: np.ndarray, ids, k: int, reach: np.ndarray | None = None) -> tuple[pa.Array, pa.Array]:
    """For each point its ``k`` nearest rows among the others, by distance and id, and the distance of the last.

    ``ids`` lists the rows that each of the others stands for. With ``reach``, rows
    farther away than that are left out.
    """
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    sizes, every = ids.value_lengths().to_numpy(), ids.flatten().to_numpy()
    starts, distances, found, counts, last = np.cumsum(sizes) - sizes, [], [], [], []
    for at in range(0, len(points), STRIP):
        strip = points[at:at + STRIP]
        squares = sum((strip[:, None, i] - others[None, :, i])**2 for i in range(points.shape[1]))
        least = np.partition(squares, min(k, len(others)) - 1, axis=1)[:, min(k, len(others)) - 1]
        row, other = np.nonzero(squares <= least[:, None])
        away = np.sqrt(squares[row, other])
        if reach is not None:
            near = away <= reach[at + row]
            row, other, away = row[near], other[near], away[near]
        size = sizes[other]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        row, away, one = np.repeat(row, size), np.repeat(away, size), every[np.repeat(starts[other], size) + place]
        order = np.lexsort((one, away, row))
        row, away, one = row[order], away[order], one[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        count = np.bincount(row[kept], minlength=len(strip))
        distances.append(away[kept])
        found.append(one[kept])
        counts.append(count)
        ends = np.cumsum(count)
        last.append(np.where(count == k, np.append(away[kept], np.inf)[ends - 1], np.inf))
    near = pa.StructArray.from_arrays([np.concatenate(distances), np.concatenate(found)], ["distance", "id"])
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32), near), pa.array(np.concatenate(last))


def _distinct_vectors(points: DataFrame, id_col: str, cols: list[str], k: int) -> DataFrame:
    """Distinct vectors with their ``k`` smallest ids."""
    salt = F.pmod(F.xxhash64(F.col(id_col)), F.lit(DUPLICATE_SALT))
    first = Window.partitionBy(*cols, "_salt").orderBy(id_col)
    trimmed = (points.withColumn("_salt", salt)
               .withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= k))
    second = Window.partitionBy(*cols).orderBy(id_col)
    trimmed = trimmed.withColumn("_rn", F.row_number().over(second)).where(F.col("_rn") <= k)
    return trimmed.groupBy(*cols).agg(F.array_sort(F.collect_list(id_col)).alias("ids"))


def place_in_cells(vectors: DataFrame, cols: list[str]) -> DataFrame:
    """The vectors with the ``cell`` that each lies in; the cuts come from a sample of bounded size."""
    cells = min(MOST_CELLS, -(-vectors.count() // CELL_POINTS))
    sample = vectors.orderBy(F.xxhash64(*cols), *cols).limit(cells * SAMPLE_PER_CELL).select(*cols).toArrow()
    tree = vectors.sparkSession.sparkContext.broadcast(Cells(_matrix(sample, cols), cells))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(tree.value.place(_matrix(batch, cols))))

    schema = ", ".join(f"{c} double" for c in cols) + ", ids array<bigint>, cell bigint"
    return vectors.select(*cols, "ids").mapInArrow(place, schema).checkpoint()


def nearest_in_cell(placed: DataFrame, cols: list[str], k: int) -> DataFrame:
    """Each vector with the ``k`` nearest rows of its own cell and the distance within which nearer ones can be."""
    def search(cell: pa.Table) -> pa.Table:
        points = _matrix(cell, cols)
        near, reach = _nearest(points, points, cell["ids"], k)
        return cell.append_column("near", near).append_column("reach", reach)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema) + ", " + NEAR
    return placed.groupBy("cell").applyInArrow(search, schema).checkpoint()


def cell_visits(found: DataFrame, cols: list[str]) -> DataFrame:
    """A row for each vector and each other cell that may hold nearer rows, with that cell in ``cell``."""
    boxes = found.groupBy("cell").agg(*[f(c).alias(f"{n}_{c}") for c in cols for n, f in (("low", F.min), ("high", F.max))]).toArrow()
    cells = boxes["cell"].to_numpy()  # no more than MOST_CELLS
    low, high = (_matrix(boxes, [f"{n}_{c}" for c in cols]) for n in ("low", "high"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, reach, home = _matrix(batch, cols), batch["reach"].to_numpy(), batch["cell"].to_numpy()
            for at in range(0, len(points), STRIP):
                part = points[at:at + STRIP, None]
                gaps = np.maximum(np.maximum(low - part, part - high), 0)
                # A little less than the distance, in case rounding made it too long.
                near = np.sqrt((gaps**2).sum(axis=2)) * (1 - 1e-12) <= reach[at:at + STRIP, None]
                row, cell = np.nonzero(near & (home[at:at + STRIP, None] != cells))
                yield batch.select([*cols, "reach"]).take(pa.array(at + row)).append_column("cell", pa.array(cells[cell]))

    return found.select(*cols, "reach", "cell").mapInArrow(visit, ", ".join(f"{c} double" for c in cols) + ", reach double, cell bigint")


def nearest_in_visited(visits: DataFrame, placed: DataFrame, cols: list[str], k: int) -> DataFrame:
    """For each visit the nearest rows of the visited cell; a cell with many visitors is searched in several tasks."""
    visits = visits.checkpoint()
    blocks = visits.groupBy("cell").agg(F.ceil(F.count("*") / VISITORS).alias("blocks"))
    blocks = F.broadcast(blocks)  # no more than MOST_CELLS rows
    asking = visits.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64(*cols), "blocks")).drop("blocks")
    points = placed.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")

    def search(asking: pa.Table, points: pa.Table) -> pa.Table:
        if not len(asking) or not len(points):
            return asking.slice(0, 0).select(cols).append_column("near", pa.array([], pa.list_(pa.struct({"distance": pa.float64(), "id": pa.int64()}))))
        near, _ = _nearest(_matrix(asking, cols), _matrix(points, cols), points["ids"], k, asking["reach"].to_numpy())
        return asking.select(cols).append_column("near", near)

    return (asking.groupBy("cell", "block").cogroup(points.groupBy("cell", "block"))
            .applyInArrow(search, ", ".join(f"{c} double" for c in cols) + ", " + NEAR.rsplit(", ", 1)[0]))


def nearest_neighbours(points: DataFrame, id_col: str, cols: list[str], k: int = 5) -> DataFrame:
    """For every point, its min(k, points - 1) nearest other points by Euclidean distance.

    Returns (``id_col``, rank, neighbour_<id_col>, distance); rank 1 is the
    nearest, and equal distances are ordered by the smaller neighbour id.
    """
    pts = points.select(F.col(id_col).cast("long").alias(id_col), *[F.col(c).cast("double").alias(c) for c in cols]).checkpoint()
    # One more than wanted, as a point finds itself among them.
    vectors = _distinct_vectors(pts, id_col, cols, k + 1).checkpoint()
    schema = f"{id_col} long, rank int, neighbour_{id_col} long, distance double"
    if vectors.isEmpty():
        return points.sparkSession.createDataFrame([], schema)
    placed = place_in_cells(vectors, cols)
    found = nearest_in_cell(placed, cols, k + 1)
    more = nearest_in_visited(cell_visits(found, cols), placed, cols, k + 1)
    near = (found.select(*cols, "near").unionByName(more).groupBy(*cols)
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near")))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col(id_col)), 1, k)
    out = pts.join(near, cols).select(id_col, F.posexplode(others).alias("pos", "n"))
    return out.select(id_col, (F.col("pos") + 1).cast("int").alias("rank"),
                      F.col("n.id").alias(f"neighbour_{id_col}"), F.col("n.distance").alias("distance"))
