"""Approximate nearest neighbours by inner product, with learned partitions.

Vectors get one more component that makes them all equally long, so the largest
inner product with a query becomes the smallest angle to it. A neighbour graph over a sample of the vectors is cut into parts of equal
size that keep neighbours together. A small classifier learns which part a
vector's or a query's neighbours lie in. It places every vector in its likeliest
part and sends every query to as many parts as queries kept out of the fit need for
the wanted recall; within them the exact inner product ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.session import checkpoint_root
from paysift.sources.tables import read_table

# Vectors that the graph and the classifier are fitted on at most.
SAMPLE = 6_000
GRAPH_DEGREE = 10

# Vectors to a part on average; parts grow in number, not in size, up to what the sample can tell apart.
PART_ROWS = 1_000
MOST_PARTS = SAMPLE // 50

# Numbers in the vectors that meet in one task, where small parts are searched together, and visits of queries to them.
BLOCK_NUMBERS = 4 << 20
BLOCK_VISITS = 16_384

NEIGHBOURS = 20
RECALL = 0.94


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int, skip_self: bool) -> np.ndarray:
    out = []
    for at in range(0, len(queries), 1_000):
        scores = queries[at:at + 1_000] @ vectors.T
        if skip_self:
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out.append(np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, seed: int, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph into parts of equal size.

    Starting from cuts along the vectors' main directions, nodes move to the
    part that most of their neighbours are in; where a part would overflow,
    those with the most neighbours there go first.
    """
    n, room = len(graph), math.ceil(len(graph) / parts)
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(n, parts, replace=False)]
    part = np.zeros(n, np.int64)
    for step in range(rounds):
        if step < rounds // 2:
            liking = vectors @ centres.T
        else:
            liking = np.zeros((n, parts))
            np.add.at(liking, (np.repeat(np.arange(n), graph.shape[1]), part[graph].ravel()), 1.0)
            np.add.at(liking, (graph.ravel(), np.repeat(part, graph.shape[1])), 1.0)
            liking[np.arange(n), part] += 0.5
        free, waiting, part = np.full(parts, room), np.arange(n), np.full(n, -1)
        liking = liking + rng.random(liking.shape) * 1e-6
        while len(waiting):
            wish = np.argmax(np.where(free > 0, liking[waiting], -np.inf), axis=1)
            keen = np.argsort(-liking[waiting, wish], kind="stable")
            rank = np.zeros(len(waiting), np.int64)
            for p in np.unique(wish):
                own = keen[wish[keen] == p]
                rank[own] = np.arange(len(own))
            placed = rank < free[wish]
            part[waiting[placed]] = wish[placed]
            free -= np.bincount(wish[placed], minlength=parts)
            waiting = waiting[~placed]
        if step < rounds // 2:
            centres = np.stack([vectors[part == p].mean(axis=0) if (part == p).any() else centres[p] for p in range(parts)])
    return part


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of very large or small numbers in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Router:
    """A softmax classifier from vectors and queries to parts, and the number of parts a query needs.

    ``longest`` is the length of the longest of all vectors.
    """

    def __init__(self, vectors: np.ndarray, total: int, longest: float, seed: int = 3):
        self.longest = longest
        spare = len(vectors) // 6
        asking, vectors = vectors[:spare], vectors[spare:]
        self.probes, parts = 1, min(MOST_PARTS, max(1, round(total / PART_ROWS)), max(1, len(vectors) // 50))
        self.weights, self.bias = np.zeros((vectors.shape[1] + 1, parts)), np.zeros(parts)
        if parts == 1:
            return
        lifted, queries = self._lifted(vectors), self._as_queries(vectors)
        graph = _nearest(lifted, lifted, GRAPH_DEGREE, skip_self=True)
        part = balanced_parts(graph, lifted, parts, seed)
        own = np.eye(parts)[part]
        # Where a vector and its neighbours lie, and where the neighbours of the same vector as a query do.
        target = np.concatenate([own + own[graph].mean(axis=1),
                                 2 * own[_nearest(queries, lifted, GRAPH_DEGREE, skip_self=True)].mean(axis=1)]) / 2
        inputs = np.concatenate([lifted, queries])
        speed_w, speed_b = np.zeros_like(self.weights), np.zeros_like(self.bias)
        for _ in range(200):
            error = (self._probabilities(inputs) - target) / len(inputs)
            speed_w = 0.9 * speed_w - 8.0 * (inputs.T @ error + 1e-5 * self.weights)
            speed_b = 0.9 * speed_b - 8.0 * error.sum(axis=0)
            self.weights, self.bias = self.weights + speed_w, self.bias + speed_b
        near = _nearest(self._as_queries(asking), lifted, NEIGHBOURS, skip_self=False)
        order = self.route(asking, parts, queries=True)
        rank = np.argsort(order, axis=1)[np.arange(len(near))[:, None], self.route(vectors, 1)[near, 0]]
        reached = np.cumsum(np.bincount(rank.ravel(), minlength=parts)) / rank.size
        self.probes = int(np.searchsorted(reached, RECALL) + 1)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
        return np.append(scaled, rest, axis=1)

    def _as_queries(self, vectors: np.ndarray) -> np.ndarray:
        return np.append(_unit(vectors), np.zeros((len(vectors), 1)), axis=1)

    def _probabilities(self, inputs: np.ndarray) -> np.ndarray:
        logits = inputs @ self.weights + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def route(self, vectors: np.ndarray, parts: int, queries: bool = False) -> np.ndarray:
        """The likeliest parts of each vector or query, best first."""
        inputs = self._as_queries(vectors) if queries else self._lifted(vectors)
        return np.argsort(-self._probabilities(inputs), axis=1, kind="stable")[:, :parts].astype(np.int32)


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column]) if len(column) else np.zeros((0, 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, other than itself.

    Returns query_id, rank, vec_id and score; ties go to the smaller id.
    Vectors that are null, empty, zero or hold null, infinite or undefined
    numbers take no part, nor do those whose length differs from most others.
    Of equal vectors only the ``k + 1`` smallest ids can be among the results,
    so no more are searched. Repeated rows count once; of different vectors with one
    id each is searched, and the smallest asks.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)

    def usable(table: DataFrame) -> DataFrame:
        table = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.where(F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False)))

    alike = Window.partitionBy("same").orderBy("id")
    held = (usable(vectors).withColumn("same", F.xxhash64("v")).withColumn("n", F.dense_rank().over(alike))
            .where(F.col("n") <= k + 1).drop("n").distinct().drop("same").checkpoint())
    widths = held.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return spark.createDataFrame([], schema)
    held = held.where(F.size("v") == widths["width"])
    sample = held.orderBy(F.xxhash64(F.lit(5), "id"), "id").limit(SAMPLE).toPandas()
    largest = F.array_max(F.transform("v", F.abs))
    length = largest * F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + (x / largest)**2))
    router = spark.sparkContext.broadcast(Router(_matrix(sample["v"]), widths["count"], held.agg(F.max(length)).first()[0]))

    def placed(table: DataFrame, parts: int, queries: bool) -> DataFrame:
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = batch["v"].flatten().to_numpy().reshape(-1, widths["width"])
                found = router.value.route(matrix, parts, queries)
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], pa.ListArray.from_arrays(offsets, found.ravel())],
                                                 ["id", "v", "parts"])

        spread = table.mapInArrow(place, "id long, v array<double>, parts array<int>")
        return spread.select("id", "v", F.explode("parts").alias("part"))

    cells = placed(held, 1, queries=False).checkpoint()
    asking = usable(queries).where(F.size("v") == widths["width"]).groupBy("id").agg(F.min("v").alias("v"))
    asked = placed(asking, router.value.probes, queries=True).checkpoint()

    # Small parts share a bin, which is searched as one, so that a query brings few results to the final ranking.
    # Bins with large parts and those with many visits are dealt out in blocks; each block of one meets each of the other.
    room, bins, filled = max(1, BLOCK_NUMBERS // widths["width"]), [], 0
    for row in cells.groupBy("part").count().orderBy("part").collect():  # at most MOST_PARTS
        if not bins or filled + row["count"] > room:
            bins, filled = [*bins, []], 0
        filled += row["count"]
        bins[-1].append((row["part"], len(bins) - 1, -(-filled // room)))
    bins = [(part, number, own[-1][2]) for own in bins for part, number, _ in own]
    bins = F.broadcast(spark.createDataFrame(bins, "part int, bin int, vector_blocks long"))
    visits = asked.join(bins, "part").groupBy("bin").agg(F.ceil(F.count("*") / BLOCK_VISITS).alias("query_blocks"))
    blocks = F.broadcast(bins.join(visits, "bin"))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        return (table.join(blocks, "part").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
                .select("id", "v", "part", F.col("bin").alias("bin"), "vector_block", "query_block"))

    def rank(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        for part, own in theirs.groupby("part"):
            matrix, ids, visiting = _matrix(own["v"]), own["id"].to_numpy(), ours[ours["part"] == part]
            for at in range(0, len(visiting), 256):
                asking = visiting["id"].to_numpy()[at:at + 256]
                scores = _matrix(visiting["v"].iloc[at:at + 256]) @ matrix.T
                scores[asking[:, None] == ids] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k:-k + 1] if len(ids) > k else -np.inf
                row, column = np.nonzero((scores >= least) & (scores > -np.inf))  # ties of the last place included
                out.append(pd.DataFrame({"query_id": asking[row], "vec_id": ids[column], "score": scores[row, column]}))
        found = pd.concat(out).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    keys = ["bin", "vector_block", "query_block"]
    found = (dealt(asked, "query_block", "vector_block").groupBy(*keys)
             .cogroup(dealt(cells, "vector_block", "query_block").groupBy(*keys))
             .applyInPandas(rank, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
