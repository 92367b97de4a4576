"""Mixing sources to target shares by repeating or leaving out whole documents.

Each document of a source should appear ``target / source size`` times. The
whole part of that number is taken for certain; the fraction left is a
probability. Pivotal rounding settles two documents at a time: words move
from one to the other until one of them is in or out for certain, in a
direction drawn so that every document keeps its expected share. As words
and not documents are moved, the words taken from a source stay constant
throughout, and in the end differ from the target by less than one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions.joins import join_small
from paysift.session import checkpoint_root
from paysift.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MOST_COPIES = 2

# Undecided documents that meet in one group of the reduction tree.
GROUP_ROWS = 20_000


def text_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, share: float = SHARE_OF_ALL,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Add each source's ``target`` to a table of ``source`` and ``source_size``.

    The sources share ``share`` times all words by weight. A source whose part
    exceeds ``most_copies`` times its size stops there, and the others share
    the excess by weight, until none is above. Weights repeat along the
    sources in code point order, null last.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(order) - 1) % len(weights)
    sizes = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), position + 1))
    sizes = sizes.withColumn("limit", F.col("source_size") * F.lit(float(most_copies))).checkpoint()
    total = (sizes.agg(F.sum("source_size")).first()[0] or 0) * share
    level, before = 0.0, -1.0
    while level > before:  # words per unit of weight; it only rises as sources reach their limit
        before = level
        full = F.col("limit") <= F.lit(level) * F.col("weight")
        capped, open_weight = sizes.agg(F.sum(F.when(full, F.col("limit")).otherwise(0.0)),
                                        F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            break
        level = max(level, (total - capped) / open_weight)
    return sizes.withColumn("target", F.least("limit", F.lit(level) * F.col("weight"))).drop("limit", "weight")


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Pivotal rounding of one group: at most one row keeps a probability between 0 and 1.

    Larger documents go first, so what stays undecided is small. Rows carry
    the draws they use, so a group gives the same result wherever it runs.
    The order does not depend on the draws, which would favour some rows.
    """
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    size, draw, part = rows["size"].to_numpy(float), rows["draw"].to_numpy(float), rows["part"].to_numpy(float).copy()
    open_row = -1
    for i in range(len(rows)):
        if not 0 < part[i] < 1:
            continue
        if open_row < 0:
            open_row = i
            continue
        a, b = open_row, i
        up = min((1 - part[a]) * size[a], part[b] * size[b])  # words that can move from b to a
        down = min(part[a] * size[a], (1 - part[b]) * size[b])  # and from a to b
        words = up if draw[i] * (up + down) < down else -down
        part[a] += words / size[a]
        part[b] -= words / size[b]
        for k in (a, b):
            if part[k] * size[k] < 1e-6 or (1 - part[k]) * size[k] < 1e-6:
                part[k] = round(part[k])
        open_row = next((k for k in (b, a) if 0 < part[k] < 1), -1)
    return rows.assign(part=part)


def _draw(seed: int, use: int) -> Column:
    """A number from 0 to 1 for each row, another one for each ``use``.

    It depends on the row alone; repeated rows draw alike and stay interchangeable.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(use), "doc_id", "size"), 12) / float(2**52)


def choose_copies(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``copies``, the times each row is taken, to rows of doc_id, source, size, source_size and target.

    Undecided rows pass through a reduction tree: groups of one source settle
    all but one row each, and the rows left over meet in the next level, until
    a source has a single one, which a last draw decides. A large source fills
    many groups, so no task holds it whole. Every level and the last decision
    draw afresh: a row that is still open would else be known to have drawn
    high or low. Reruns give the same copies.
    """
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.floor(wanted + 1e-9)
    rows = (docs.select("doc_id", "source", "size", "source_size", "target")
            .withColumn("certain", F.when(F.col("size") > 0, certain).otherwise(0).cast("int"))
            .withColumn("part", F.when(F.col("size") > 0, F.greatest(wanted - certain, F.lit(0.0))).otherwise(0.0)))
    groups = max(1, math.ceil(docs.count() / GROUP_ROWS))
    settled, level = [], 0

    while True:
        key = F.pmod(F.xxhash64(F.lit(seed + level), "doc_id"), F.lit(groups)) if groups > 1 else F.lit(0)
        rows = rows.withColumn("draw", _draw(seed, level)).withColumn("group", key)
        rows = (rows.groupBy("source", "group").applyInPandas(lambda g: _settle(g), rows.schema)
                .drop("group", "draw").checkpoint())
        if groups == 1:
            break
        undecided = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(rows.where(~undecided))
        rows, groups, level = rows.where(undecided), math.ceil(groups / GROUP_ROWS), level + 1
    for part in settled:
        rows = rows.unionByName(part)
    last = F.when(_draw(seed, -1) < F.col("part"), 1).otherwise(0)
    copies = F.col("certain") + F.when((F.col("part") > 0) & (F.col("part") < 1), last).otherwise(F.col("part"))
    return rows.withColumn("copies", copies.cast("int")).drop("certain", "part")


def mix_sources(docs: DataFrame, text_col: str = "text", source_col: str = "source",
                id_col: str = "doc_id") -> DataFrame:
    """One row per document: its size in words, its source's size and target, and the copies to take.

    Null texts and texts without words have size 0 and are never taken. A null
    source is a source of its own. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        text_words(F.col(text_col)).alias("size")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return choose_copies(join_small(sized, targets, ["source"]))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of 150% of all words takes from every document."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                      "source", "copies")
