"""Reasons for scores: how much each feature raised or lowered a transaction's fraud probability."""

from __future__ import annotations

from math import comb

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions import features as fx
from paysift.functions.ranking import running_sums
from paysift.operators.scoring import input_frame, model_inputs
from paysift.operators.training import positive_score
from paysift.schemas import SCORABLE_TYPES

# Contributions are rounded to this many places, so that the order of additions never shows.
PLACES = 12


def lower_medians(rows: DataFrame, columns: list[str]) -> dict[str, float]:
    """For each column, the smallest value with at least half of the rows at or below it."""
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]))
    counts = rows.select(value.alias("v")).groupBy("v.feature", "v.value").agg(F.count(F.lit(1)).alias("n"))
    upto = running_sums(counts, ["feature"], "value", ["n"])
    middle = upto.where(2 * F.col("cum_n") >= rows.count()).groupBy("feature").agg(F.min("value").alias("value"))
    return {r.feature: r.value for r in middle.collect()}


def set_weights(n: int, last: bool) -> list[float]:
    """Weights of p(S) in a feature's contribution, at ``differing * (n + 1) + size of S``.

    Only features that differ from the baseline's are switched. A set that holds the
    feature counts for the orders in which it is switched ``last`` within the set, one
    without it against those in which it comes next.
    """
    weights = [0.0] * (n + 1) ** 2
    for differing in range(1, n + 1):
        for size in range(1, differing + 1) if last else range(differing):
            share = 1 / (differing * comb(differing - 1, size - 1 if last else size))
            weights[differing * (n + 1) + size] = share if last else -share
    return weights


def explain_scores(transactions: DataFrame, model: PipelineModel, features: list[str]) -> DataFrame:
    """Each feature's share in the distance of a score from that of a typical transaction.

    The typical transaction (baseline) has the lower median of every feature. A
    feature's contribution is the change in probability when it switches from the
    baseline's value to the row's own, averaged over all orders in which the
    features can be switched, so contributions add up to the whole distance.

    Covers TRANSFER and CASH_OUT rows whose features are all filled; ``txn_id`` must
    be unique. The model sees each row once per set of switched features, leaving out
    features that equal the baseline's: switching them changes nothing. Those copies
    lie side by side, so they are summed before anything is shuffled.
    """
    n = len(features)
    inputs = model_inputs(transactions.where(fx.is_scorable()), features).where("_complete")
    rows = input_frame(inputs, features, ["txn_id"]).withColumn("type_code", fx.type_code().cast("double"))
    typical = lower_medians(rows, features)
    own = {f: F.col(f) for f in features if f != "type_code"}
    if "type_code" in features:
        own["type_code"] = F.col("type")
        typical["type_code"] = sorted(SCORABLE_TYPES)[int(typical.get("type_code", 0))]

    def value(i: int, feature: str):
        switched = F.col("_switched").bitwiseAND(F.lit(1 << i)) != 0
        return F.when(switched, own[feature]).otherwise(F.lit(typical.get(feature)))

    differs = sum((F.when(own[f] == F.lit(typical.get(f)), 0).otherwise(1 << i) for i, f in enumerate(features)), F.lit(0))
    switches = F.filter(F.sequence(F.lit(0), F.lit(2 ** n - 1)), lambda s: s.bitwiseAND(F.col("_differs")) == s)
    sets = rows.withColumn("_differs", differs).withColumn("_switched", F.explode(switches))
    mixed = sets.select("txn_id", "_differs", "_switched", *([] if "type_code" in features else ["type"]),
                        *[value(i, f).alias("type" if f == "type_code" else f) for i, f in enumerate(features)])
    p = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    scored = positive_score(model.transform(mixed)).select("txn_id", "_differs", "_switched", p.alias("p"))

    place = F.bit_count("_differs") * (n + 1) + F.bit_count("_switched")
    with_it, without_it = (F.array(*[F.lit(w) for w in set_weights(n, last)])[place] for last in (True, False))

    def contribution(i: int):
        def holds(features_set: str):
            return F.col(features_set).bitwiseAND(F.lit(1 << i)) != 0

        weight = F.when(holds("_switched"), with_it).when(holds("_differs"), without_it).otherwise(0.0)
        return F.round(F.sum(F.col("p") * weight), PLACES) + F.lit(0.0)

    return scored.groupBy("txn_id").agg(
        F.max(F.when(F.col("_switched") == F.col("_differs"), F.col("p"))).alias("fraud_probability"),
        F.max(F.when(F.col("_switched") == 0, F.col("p"))).alias("baseline_probability"),
        *[contribution(i).alias(f"by_{f}") for i, f in enumerate(features)])
