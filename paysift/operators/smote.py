"""SMOTE oversampling (Chawla et al., 2002) as Spark joins.

Each synthetic fraud row is x + u (y - x) for a fraud row x, one of its k
nearest fraud rows y and one u in [0, 1) shared by all features. The
number of synthetic rows brings the fraud class up to the legitimate one.
Parents are spread evenly over the fraud rows (in a seeded random order
for the remainder), and the neighbour and u of each synthetic row come
from seeded hashes, so the output depends only on the seed and the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.ranking import hash_rank, seeded_hash
from paysift.operators.neighbours import nearest_neighbours

# Features the models read as integers; synthetic values are truncated toward zero.
INTEGER_FEATURES = ("orig_zero_end", "type_code", "orig_zero_start", "is_high_amount",
                    "account_tx_count", "account_cashout_count")

UNIT = float(2 ** 53)


def _unit_interval(seed: int, purpose: str, *cols: str):
    """A seeded pseudo-random double in [0, 1) per row."""
    return F.pmod(seeded_hash(seed, purpose, *cols), F.lit(2 ** 53)).cast("double") / F.lit(UNIT)


def smote(rows: DataFrame, features: list[str], label: str = "is_fraud", id_col: str = "txn_id",
          k: int = 5, seed: int = 42,
          neighbours: DataFrame | None = None) -> DataFrame:
    """Synthetic minority rows: (parent_<id>, neighbour_<id>, features..., label = 1).

    ``rows`` holds both classes with complete features. Raises when there
    are k or fewer minority rows.
    """
    # The minority rows and their neighbours are read several times below;
    # checkpoints keep those reads from repeating (and re-planning) the
    # neighbour search and whatever produced ``rows``.
    minority = rows.where(F.col(label) == 1).select(id_col, *features).checkpoint()
    m = minority.count()
    n_major = rows.where(F.col(label) == 0).count()
    wanted = n_major - m
    spark = rows.sparkSession
    schema = rows.select(F.col(id_col).alias(f"parent_{id_col}"), F.col(id_col).alias(f"neighbour_{id_col}"),
                         *features, F.col(label)).schema
    if wanted <= 0:
        return spark.createDataFrame([], schema)
    if m <= k:
        raise ValueError(f"oversampling needs more than {k} minority rows, got {m}")
    if neighbours is None:
        neighbours = nearest_neighbours(minority, id_col, features, k).checkpoint()
    per_parent, extra = divmod(wanted, m)
    quota = minority.withColumn("_extra", F.lit(extra))
    ranked = hash_rank(quota, [], seed, "smote_parent", [id_col])
    copies = F.lit(per_parent) + F.when(F.col("rank") <= F.col("_extra"), 1).otherwise(0)
    parents = ranked.where(copies > 0).select(id_col, *features, F.explode(F.sequence(F.lit(1), copies)).alias("_j"))
    k_eff = min(k, m - 1)
    parents = parents.withColumn("rank", (F.pmod(seeded_hash(seed, "smote_pick", id_col, "_j"), F.lit(k_eff)) + 1)
                                 .cast("int"))
    parents = parents.withColumn("_u", _unit_interval(seed, "smote_gap", id_col, "_j"))
    nid = f"neighbour_{id_col}"
    picked = parents.join(neighbours.select(id_col, "rank", nid), [id_col, "rank"])
    other = minority.select(F.col(id_col).alias(nid), *[F.col(c).alias(f"y_{c}") for c in features])
    joined = picked.join(other, nid)
    out = []
    for c in features:
        value = F.col(c) + F.col("_u") * (F.col(f"y_{c}") - F.col(c))
        out.append((value.cast("int") if c in INTEGER_FEATURES else value).cast(schema[c].dataType).alias(c))
    return joined.select(F.col(id_col).alias(f"parent_{id_col}"), F.col(nid), *out,
                         F.lit(1).cast(schema[label].dataType).alias(label))
