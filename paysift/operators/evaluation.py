"""Evaluation of scores against labels: ROC AUC, precision-recall curve and thresholds.

Every operator takes a DataFrame of grouping columns (by default
``model_version``), a ``score`` and a 0/1 ``label``. Scores are first counted
per distinct value (map-side combined), so a score shared by a third of all
rows is one row; running sums over the distinct scores are bucketed so no
task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.joins import join_small
from paysift.functions.metrics import rounded_ratio, safe_ratio
from paysift.functions.ranking import running_sums

GROUP = ["model_version"]
F1_EPSILON = 1e-9


def scored_pairs(predictions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each stored score with the true label of its transaction.

    Predictions without a matching transaction, or whose label is not 0/1,
    are left out; a transaction scored several times counts once per score.
    """
    labels = (transactions.where(F.col("is_fraud").isin(0, 1))
              .select("txn_id", F.col("is_fraud").alias("label")))
    scores = predictions.where(F.col("txn_id").isNotNull()).select(
        "model_version", "txn_id", F.col("fraud_probability").cast("double").alias("score"))
    return scores.join(labels, "txn_id")


def score_counts(pairs: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return pairs.groupBy(*group, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"))


def _totals(counts: DataFrame, group: list[str]) -> DataFrame:
    return counts.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def roc_auc(pairs: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Exact ROC AUC per group: the share of positive-negative pairs ranked right, ties half.

    Null when a group lacks either class. ``auc_num / auc_den`` is the exact
    rational, kept for exact rounding.
    """
    counts = score_counts(pairs, group)
    cum = running_sums(counts, group, "score", ["neg"])
    # 2 x (negatives strictly below + half the tied negatives), per positive
    term = F.col("pos").cast("decimal(38,0)") * (2 * (F.col("cum_neg") - F.col("neg")) + F.col("neg"))
    out = cum.groupBy(*group).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(term).alias("auc_num"))
    den = 2 * F.col("positives").cast("decimal(38,0)") * F.col("negatives")
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return out.select(
        *group,
        (F.col("positives") + F.col("negatives")).alias("pairs"),
        "positives", "negatives",
        F.when(both, F.col("auc_num").cast("double") / den.cast("double")).alias("roc_auc"),
        F.col("auc_num"), F.when(both, den).alias("auc_den"))


def classification_metrics(pairs: DataFrame, threshold: float = 0.5, group: list[str] = GROUP) -> DataFrame:
    """Confusion counts, precision, recall, F1 and AUC at ``score >= threshold``, 4 places."""
    conf = pairs.groupBy(*group).agg(
        F.count_if((F.col("score") >= threshold) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("score") >= threshold) & (F.col("label") == 0)).alias("fp"),
        F.count_if((F.col("score") < threshold) & (F.col("label") == 1)).alias("fn"))
    auc = roc_auc(pairs, group).select(*group, "auc_num", "auc_den")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return join_small(conf, auc, group).select(
        *group, "tp", "fp", "fn",
        rounded_ratio(tp, tp + fp).alias("precision"),
        rounded_ratio(tp, tp + fn).alias("recall"),
        rounded_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.when(F.col("auc_den").isNotNull(), rounded_ratio(F.col("auc_num"), F.col("auc_den")))
        .alias("roc_auc"))


def curve_points(pairs: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Precision-recall points, one per distinct score used as the threshold.

    Groups without a positive have no curve. Columns: group, threshold,
    tp, fp, pos (positives at exactly this score), P, precision, recall, f1.
    """
    counts = score_counts(pairs, group)
    totals = _totals(counts, group).where(F.col("P") > 0)
    cum = running_sums(counts, group, "score", ["pos", "neg"], descending=True)
    cum = join_small(cum, totals, group)
    p = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    r = F.col("cum_pos") / F.col("P")
    return cum.select(
        *group, F.col("score").alias("threshold"),
        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"), "pos", "P",
        p.alias("precision"), r.alias("recall"),
        (2 * p * r / (p + r + F1_EPSILON)).alias("f1"))


def pr_curve(pairs: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """The curve points plus the end point (no threshold, precision 1, recall 0)."""
    points = curve_points(pairs, group).select(*group, "threshold", "precision", "recall", "f1")
    ends = points.select(*group).distinct().select(
        *group, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"), F.lit(0.0).alias("f1"))
    return points.unionByName(ends)


def average_precision(pairs: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Step-wise area under the precision-recall curve, without interpolation."""
    points = curve_points(pairs, group)
    return points.groupBy(*group).agg(
        F.sum(F.col("pos") / F.col("P") * F.col("precision")).alias("average_precision"))


def best_f1_threshold(pairs: DataFrame, group: list[str] = GROUP, points: DataFrame | None = None) -> DataFrame:
    """The point with the highest F1; the lowest threshold wins ties."""
    points = points if points is not None else curve_points(pairs, group)
    best = F.max_by(F.struct("threshold", "precision", "recall", "f1"),
                    F.struct(F.col("f1"), -F.col("threshold")))
    return points.groupBy(*group).agg(best.alias("b")).select(*group, "b.*")


def recall_target_threshold(pairs: DataFrame, target: float = 0.98, group: list[str] = GROUP,
                            points: DataFrame | None = None) -> DataFrame:
    """The most precise point still reaching ``target`` recall; the lowest threshold wins ties."""
    points = points if points is not None else curve_points(pairs, group)
    best = F.max_by(F.struct("threshold", "precision", "recall"),
                    F.struct(F.col("precision"), -F.col("threshold")))
    return (points.where(F.col("recall") >= target).groupBy(*group).agg(best.alias("b"))
            .select(*group, F.lit(float(target)).alias("target"), "b.*"))


def operating_points(pairs: DataFrame, default: float = 0.5, target: float = 0.98,
                     group: list[str] = GROUP) -> DataFrame:
    """Curve points nearest the default, best-F1 and recall-target thresholds."""
    points = curve_points(pairs, group).cache()
    best = best_f1_threshold(pairs, group, points).select(*group, F.col("threshold").alias("best_f1"))
    rec = recall_target_threshold(pairs, target, group, points).select(
        *group, F.col("threshold").alias("recall_target"))
    targets = join_small(best, rec, group).select(
        *group, F.explode(F.array(
            F.struct(F.lit("default").alias("target"), F.lit(float(default)).alias("target_value")),
            F.struct(F.lit("best_f1").alias("target"), F.col("best_f1").alias("target_value")),
            F.struct(F.lit("recall_target").alias("target"), F.col("recall_target").alias("target_value")),
        )).alias("t")).select(*group, "t.*")
    near = F.min_by(F.struct("threshold", "precision", "recall"),
                    F.struct(F.round(F.abs(F.col("threshold") - F.col("target_value")), 12), F.col("threshold")))
    return (join_small(points.select(*group, "threshold", "precision", "recall"), targets, group)
            .groupBy(*group, "target", "target_value").agg(near.alias("p"))
            .select(*group, "target", "target_value", "p.*"))


def roc_auc_binned(pairs: DataFrame, bins: int = 10_000, group: list[str] = GROUP) -> DataFrame:
    """Approximate ROC AUC from probability bins: bounded work per group at any size.

    Scores in [0, 1] fall into ``bins`` equal bins; pairs in one bin count
    as ties. The per-group table has at most ``bins`` rows whatever the
    input size.
    """
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    binned = pairs.withColumn("score", b.cast("double"))
    auc = roc_auc(binned, group)
    return auc.where(F.col("roc_auc").isNotNull()).select(*group, "pairs", "roc_auc")


def live_model_performance(predictions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Recorded decisions against the true labels, per model version and source."""
    labels = (transactions.where(F.col("is_fraud").isin(0, 1))
              .select("txn_id", F.col("is_fraud").alias("label")))
    joined = predictions.select("model_version", "source", "txn_id", F.col("is_fraud").alias("decision")) \
        .join(labels, "txn_id", "left")
    d, lab = F.col("decision"), F.col("label")
    conf = joined.groupBy("model_version", "source").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count("label").alias("labelled"),
        F.count_if(d & (lab == 1)).alias("tp"),
        F.count_if(d & (lab == 0)).alias("fp"),
        F.count_if(~d & (lab == 1)).alias("fn"),
        F.count_if(~d & (lab == 0)).alias("tn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return conf.select(
        "model_version", "source", "scored", "labelled", "tp", "fp", "fn", "tn",
        rounded_ratio(tp, tp + fp).alias("precision"),
        rounded_ratio(tp, tp + fn).alias("recall"),
        rounded_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def threshold_analysis(pairs: DataFrame, target: float = 0.98, group: list[str] = GROUP) -> DataFrame:
    """AUC, average precision, best-F1 and recall-target thresholds in one row per group."""
    points = curve_points(pairs, group).cache()
    auc = roc_auc(pairs, group).select(*group, "roc_auc")
    ap = points.groupBy(*group).agg(
        F.sum(F.col("pos") / F.col("P") * F.col("precision")).alias("average_precision"))
    best = best_f1_threshold(pairs, group, points).select(
        *group, F.col("threshold").alias("f1_threshold"), F.col("f1").alias("best_f1"))
    rec = recall_target_threshold(pairs, target, group, points).select(
        *group, F.col("threshold").alias("recall_threshold"), F.col("precision").alias("recall_precision"))
    out = join_small(ap, auc, group)
    out = join_small(out, best, group)
    out = join_small(out, rec, group)
    return out.select(*group, "roc_auc", "average_precision", "f1_threshold", "best_f1",
                      "recall_threshold", "recall_precision")


def confusion_at(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Precision, recall and F1 of ``score >= threshold`` over one ungrouped score set."""
    c = scores.agg(
        F.count_if((F.col("score") >= threshold) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("score") >= threshold) & (F.col("label") == 0)).alias("fp"),
        F.count_if((F.col("score") < threshold) & (F.col("label") == 1)).alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select("tp", "fp", "fn",
                    safe_ratio(tp, tp + fp).alias("precision"),
                    safe_ratio(tp, tp + fn).alias("recall"),
                    safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def score_drift(predictions: DataFrame) -> DataFrame:
    """Per model version and day, how far its scores have moved from those of all earlier days.

    ``drift`` is the largest difference between the shares of scores at or below any
    value, null on a version's first day. Scores are counted by value first, and stored
    scores have four decimals, so a version has at most 10,001 rows for each day.
    """
    days = predictions.withColumn("day", F.to_date("scored_at"))
    figures = days.groupBy("model_version", "day").agg(
        F.count("*").alias("scores"), (F.sum("fraud_probability").cast("double") / F.count("*")).alias("mean_score"),
        (F.count_if("is_fraud") / F.count("*")).alias("flagged_rate"))
    earlier = Window.partitionBy("model_version").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    figures = figures.withColumn("scores_before", F.sum("scores").over(earlier))

    counted = days.groupBy("model_version", "day", "fraud_probability").agg(F.count("*").alias("n"))
    values = counted.select("model_version", "fraud_probability").distinct()
    # Every value of a version on each of its days, also where no score has it.
    grid = join_small(values, figures.select("model_version", "day", "scores", "scores_before"), ["model_version"])
    grid = grid.join(counted, ["model_version", "day", "fraud_probability"], "left")
    up_to = Window.partitionBy("model_version", "day").orderBy("fraud_probability")
    before = Window.partitionBy("model_version", "fraud_probability").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("at_most", F.coalesce(F.sum("n").over(up_to), F.lit(0)))
    apart = F.abs(F.col("at_most") / F.col("scores") - F.sum("at_most").over(before) / F.col("scores_before"))
    drift = grid.select("model_version", "day", apart.alias("apart")).groupBy("model_version", "day").agg(F.max("apart").alias("drift"))
    return join_small(figures.drop("scores_before"), drift, ["model_version", "day"]).select(
        "model_version", "day", "scores", "mean_score", "flagged_rate", "drift")
