"""Account history and per-transaction feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions import features as fx

ACCOUNT_COLUMNS = ["name_orig", "tx_count", "avg_amount", "max_amount", "transfer_count",
                   "cashout_count", "zero_balance_starts"]


def account_partials(tx: DataFrame) -> DataFrame:
    """Per originating account: the additive parts of its history.

    Null names form one group. Every column is a sum, count or max, so the
    aggregate combines map-side before the shuffle, and a hot account costs
    one partial row per input partition rather than a hot reducer.
    """
    return tx.groupBy("name_orig").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_count"),
        F.max("amount").alias("max_amount"),
        F.count_if(F.col("type") == "TRANSFER").alias("transfer_count"),
        F.count_if(F.col("type") == "CASH_OUT").alias("cashout_count"),
        F.count_if(F.col("old_balance_orig") == 0).alias("zero_balance_starts"),
    )


def exact_mean(total: str, count: str):
    """``total / count`` rounded half up to 6 places as decimal(22,6); null when count is 0.

    Works in whole millionths, and divides only what is left without a
    remainder, so no intermediate rounding can move the last digit and no sum
    of amounts is too large.
    """
    doubled = f"CAST({total} * 2000000 + {count} AS DECIMAL(38,0))"
    parts = f"CAST({count} * 2 AS DECIMAL(20,0))"
    return F.expr(f"CASE WHEN {count} > 0 THEN CAST(CAST(({doubled} - {doubled} % {parts}) / {parts} AS DECIMAL(28,0))"
                  f" / 1000000 AS DECIMAL(22,6)) END")


def finish_accounts(partials: DataFrame) -> DataFrame:
    """Turn account partials into the published account features.

    The mean is the exact quotient rounded half up to 6 places, computed in
    integer millionths so no intermediate rounding can move the last digit.
    """
    return partials.select(
        "name_orig", "tx_count",
        exact_mean("amount_sum", "amount_count").alias("avg_amount"),
        F.col("max_amount").cast("decimal(18,2)").alias("max_amount"),
        "transfer_count", "cashout_count", "zero_balance_starts",
    )


def account_features(tx: DataFrame) -> DataFrame:
    """One row per originating account over all its transactions of every type."""
    return finish_accounts(account_partials(tx))


def transaction_features(tx: DataFrame) -> DataFrame:
    """One row per TRANSFER or CASH_OUT with balance features and account history.

    Account history is aggregated over all transactions before the type
    filter, then joined on ``name_orig`` (a null name has no history). The
    account side can be as large as the transactions, so the join is not
    forced to broadcast; adaptive execution splits a hot account's rows.
    """
    history = account_partials(tx).where(F.col("name_orig").isNotNull()).select(
        "name_orig",
        F.col("tx_count").alias("account_tx_count"),
        F.col("amount_sum").alias("account_amount_sum"),
        F.col("cashout_count").alias("account_cashout_count"),
    )
    scorable = tx.where(fx.is_scorable())
    joined = scorable.join(history, "name_orig", "left")
    return joined.select(
        "txn_id", "step", "type", "amount",
        "old_balance_orig", "new_balance_orig", "old_balance_dest", "new_balance_dest",
        fx.balance_diff_orig().alias("balance_diff_orig"),
        fx.balance_diff_dest().alias("balance_diff_dest"),
        fx.orig_zero_start().alias("orig_zero_start"),
        fx.orig_zero_end().alias("orig_zero_end"),
        fx.is_high_amount().alias("is_high_amount"),
        "account_tx_count", "account_cashout_count", "is_fraud",
    )


def serving_features(tx: DataFrame) -> DataFrame:
    """The five model inputs of every scorable transaction, without history.

    ``complete`` marks rows whose features are all present; only those can
    be scored.
    """
    cols = fx.serving_columns()
    out = tx.where(fx.is_scorable()).select("txn_id", *[c.alias(n) for n, c in cols.items()])
    return out.withColumn("complete", fx.all_not_null(list(cols)))


def cold_start_features(tx: DataFrame) -> DataFrame:
    """The thirteen-feature vector with history replaced by cold-start constants.

    Used to score transactions of accounts without history: not high
    amount, one transaction, no cash-outs.
    """
    return tx.where(fx.is_scorable()).select(
        "txn_id",
        fx.type_code().alias("type_code"),
        *[fx.as_double(c).alias(c) for c in ("amount", "old_balance_orig", "new_balance_orig",
                                             "old_balance_dest", "new_balance_dest")],
        fx.balance_diff_orig().cast("double").alias("balance_diff_orig"),
        fx.balance_diff_dest().cast("double").alias("balance_diff_dest"),
        fx.orig_zero_start().alias("orig_zero_start"),
        fx.orig_zero_end().alias("orig_zero_end"),
        F.lit(0).alias("is_high_amount"),
        F.lit(1).alias("account_tx_count"),
        F.lit(0).alias("account_cashout_count"),
    )
