"""Exploratory profiles of the transactions: the tables behind the analysis charts.

Every profile is one or two aggregations with map-side combining; results
are a handful of rows, so windows over them are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import features as fx
from paysift.functions.joins import join_small
from paysift.functions.ranking import running_sums

CORRELATION_COLUMNS = ("amount", "old_balance_orig", "new_balance_orig", "old_balance_dest",
                       "new_balance_dest", "is_fraud")


def dataset_summary(tx: DataFrame) -> DataFrame:
    """One row: rows, columns, fraud and legitimate counts and the fraud rate."""
    return tx.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(tx.columns)).cast("int").alias("column_count"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
        F.count_if(F.col("is_fraud") == 0).alias("legit_count"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
    )


def class_distribution(tx: DataFrame) -> DataFrame:
    """Rows and percentage share of each label value."""
    counts = tx.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select("is_fraud", "row_count",
                         (F.col("row_count") * 100.0 / total).alias("percent"))


def fraud_rate_by_type(tx: DataFrame) -> DataFrame:
    """Fraud rate of each type as written, highest first; null types left out."""
    rates = (tx.where(F.col("type").isNotNull()).groupBy("type")
             .agg(F.count(F.lit(1)).alias("row_count"),
                  F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate")))
    rank = F.rank().over(Window.orderBy(F.col("fraud_rate").desc()))
    return rates.select("type", "row_count", "fraud_rate", rank.cast("int").alias("type_rank"))


def _cents(money):
    return (money * 100).cast("decimal(38,0)")


def amount_histogram(tx: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width amount bins over each class's own range; every bin present.

    Bin membership is computed in whole cents with integer division, so an
    amount on a bin edge always falls in the upper bin and the class
    maximum in the last one.
    """
    ranges = tx.groupBy("is_fraud").agg(F.min("amount").alias("lo"), F.max("amount").alias("hi"))
    ranges = ranges.select(
        "is_fraud",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - F.lit(0.5)).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + F.lit(0.5)).otherwise(F.col("hi")).alias("hi"),
    )
    bin_of = F.least(
        F.call_function("div", _cents(F.col("amount") - F.col("lo")) * bins, _cents(F.col("hi") - F.col("lo"))) + 1,
        F.lit(bins)).cast("int")
    counts = (join_small(tx.select("is_fraud", "amount"), ranges, ["is_fraud"])
              .groupBy("is_fraud", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("row_count")))
    width = (F.col("hi").cast("double") - F.col("lo").cast("double")) / bins
    grid = ranges.select("is_fraud", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(
        "is_fraud", "bin",
        (F.col("lo").cast("double") + (F.col("bin") - 1) * width).alias("low"),
        (F.col("lo").cast("double") + F.col("bin") * width).alias("high"),
    )
    return (join_small(grid, counts, ["is_fraud", "bin"], "left")
            .select("is_fraud", "bin", "low", "high",
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def _holds_rank(rank_col: str):
    """The distinct value whose run of 0-based ranks contains ``rank_col``."""
    start = F.col("cum_n_at") - F.col("n_at")
    return (start <= F.col(rank_col)) & (F.col(rank_col) < F.col("cum_n_at"))


def exact_quantile(df: DataFrame, group_cols: list[str], value_col: str, q: float,
                   out_col: str = "value") -> DataFrame:
    """Exact quantile per group by linear interpolation at position (n - 1) q.

    Values are first counted per distinct value (map-side combined), then
    running counts over the distinct values locate the two order statistics
    around the position. No task ever holds a whole group.
    """
    synthetic = not group_cols
    if synthetic:
        group_cols = ["_q_group"]
        df = df.withColumn("_q_group", F.lit(0))
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n_at")))
    cum = running_sums(counts, group_cols, value_col, ["n_at"])
    sizes = counts.groupBy(*group_cols).agg(F.sum("n_at").alias("n"))
    cum = join_small(cum, sizes, group_cols)
    pos = (F.col("n") - 1).cast("double") * F.lit(float(q))
    lower = F.floor(pos)
    cum = cum.withColumn("_pos", pos).withColumn("_i", lower).withColumn("_j", F.least(lower + 1, F.col("n") - 1))
    picked = cum.where(_holds_rank("_i") | _holds_rank("_j")).groupBy(*group_cols).agg(
        F.first("_pos").alias("_pos"),
        F.first("_i").alias("_i"),
        F.min(value_col).alias("_a"),
        F.max(value_col).alias("_b"),
    )
    frac = F.col("_pos") - F.col("_i")
    a = F.col("_a").cast("double")
    b = F.col("_b").cast("double")
    out = picked.select(*group_cols, (a + (b - a) * frac).alias(out_col))
    return out.drop("_q_group") if synthetic else out


def amount_quantile(tx: DataFrame, q: float = 0.99) -> DataFrame:
    """Exact amount quantile of each class."""
    out = exact_quantile(tx, ["is_fraud"], "amount", q)
    return out.select("is_fraud", F.lit(float(q)).alias("q"), "value")


def amount_quantile_approx(tx: DataFrame, q: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Approximate amount quantile of each class: an amount of the class with rank error at most n / accuracy."""
    return tx.groupBy("is_fraud").agg(
        F.lit(float(q)).alias("q"),
        F.percentile_approx(F.col("amount").cast("double"), float(q), accuracy).alias("value"))


def zero_drain_rate(tx: DataFrame) -> DataFrame:
    """Share of each class of scorable transactions that leaves the origin at zero."""
    return (tx.where(fx.is_scorable()).groupBy("is_fraud")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("new_balance_orig") == 0).alias("drained"))
            .withColumn("rate", F.col("drained") / F.col("row_count")))


def correlation_matrix(tx: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, rows with both values present.

    One aggregation over columns cast to double once: per unordered pair the
    population covariance and the population variances of each column over
    the rows where the other is present too (the common factor cancels in
    r). The result is mirrored to both orders. Null when fewer than two rows
    or a constant column.
    """
    cols = list(columns)
    values = tx.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            tag = f"{i}_{cols.index(b)}"
            pairs.append((a, b, tag))
            both_a = F.when(F.col(b).isNotNull(), F.col(a))
            both_b = F.when(F.col(a).isNotNull(), F.col(b))
            aggs += [F.count(both_a).alias(f"n_{tag}"),
                     F.var_pop(both_a).alias(f"va_{tag}"),
                     F.var_pop(both_b).alias(f"vb_{tag}"),
                     ((F.max(both_a) > F.min(both_a)) & (F.max(both_b) > F.min(both_b))).alias(f"varies_{tag}")]
            if a != b:
                aggs.append(F.covar_pop(a, b).alias(f"c_{tag}"))
    moments = values.agg(*aggs)
    rows = []
    for a, b, tag in pairs:
        n, va, vb = (F.col(f"{k}_{tag}") for k in ("n", "va", "vb"))
        defined = (n >= 2) & F.col(f"varies_{tag}") & (va > 0) & (vb > 0)
        r = F.lit(1.0) if a == b else F.col(f"c_{tag}") / F.sqrt(va * vb)
        r = F.when(defined, r).cast("double")
        rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r"), n.cast("long").alias("pairs")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), r.alias("r"), n.cast("long").alias("pairs")))
    return moments.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def class_ratio(tx: DataFrame) -> DataFrame:
    """Legitimate-to-fraud ratio of scorable rows: the positive weight of the boosted model."""
    counts = tx.where(fx.is_scorable()).agg(
        F.count_if(F.col("is_fraud") == 0).alias("legit"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud"))
    return counts.withColumn("ratio", F.when(F.col("fraud") > 0, F.col("legit") / F.col("fraud")))


def class_profile_by_type(tx: DataFrame, q: float = 0.99) -> DataFrame:
    """Per type as written and class: counts, shares, drain rate and amount statistics."""
    keys = ["type", "is_fraud"]
    typed = tx.where(F.col("type").isNotNull())
    stats = typed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("new_balance_orig") == 0).alias("_drained"),
        F.sum("amount").alias("_amount_sum"),
        F.count("amount").alias("_amount_n"),
        F.max("amount").alias("max_amount"),
    )
    p99 = exact_quantile(typed, keys, "amount", q, out_col="p99_amount")
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy("type"))
    return (join_small(stats, p99, keys, "left")
            .select(*keys, "row_count", share.alias("type_share"),
                    (F.col("_drained") / F.col("row_count")).alias("drain_rate"),
                    (F.col("_amount_sum").cast("double") / F.col("_amount_n")).alias("mean_amount"),
                    "p99_amount", F.col("max_amount").cast("decimal(18,2)").alias("max_amount")))
