"""Questions that need other rows of the same account, ring or payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.components import connected_components
from paysift.functions.joins import join_small
from paysift.schemas import TRANSACTIONS

VELOCITY_HOURS = (1, 24, 168)

TYPES = ("CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT")


def account_velocity(tx: DataFrame, hours: tuple = VELOCITY_HOURS) -> DataFrame:
    """Per transaction, the number and amount of its account's payments in the hours before its own.

    The own hour never counts, as the order within it is unknown, so nothing later
    leaks in. Rows without a name or an hour get nulls. Payments are first added up by
    account and hour: a busy account then has one row for each hour, and its
    transactions are spread over as many join keys.
    """
    by_hour = (tx.where("name_orig is not null and step is not null").groupBy("name_orig", "step")
               .agg(F.count("*").alias("n"), F.sum("amount").alias("amount")))
    order = Window.partitionBy("name_orig").orderBy("step")
    sums = []
    for h in hours:
        before = order.rangeBetween(-h, -1)
        sums += [F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"tx_count_{h}h"),
                 F.coalesce(F.sum("amount").over(before), F.lit(0)).cast("decimal(28,2)").alias(f"amount_{h}h")]
    return tx.select("txn_id", "name_orig", "step").join(by_hour.select("name_orig", "step", *sums), ["name_orig", "step"], "left").select(
        "txn_id", "name_orig", "step", *[f"{what}_{h}h" for h in hours for what in ("tx_count", "amount")])


def fraud_rings(tx: DataFrame) -> DataFrame:
    """Accounts that fraudulent payments connect, directly or through others.

    One row per account: the ring's smallest account name, and the ring's accounts,
    fraudulent payments and their amount. A payment with one name adds that account
    without connecting it; one without names plays no part.
    """
    ends = (F.coalesce("name_orig", "name_dest").alias("a"), F.coalesce("name_dest", "name_orig").alias("b"))
    pairs = (tx.where("is_fraud = 1").select(*ends, "amount").where("a is not null").groupBy("a", "b")
             .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount")).checkpoint())
    accounts = pairs.select(F.col("a").alias("account")).union(pairs.select("b")).distinct()
    rings = (accounts.join(connected_components(pairs).withColumnRenamed("node", "account"), "account", "left")
             .select("account", F.coalesce("component", "account").alias("ring")).checkpoint())
    paid = (pairs.withColumnRenamed("a", "account").join(rings, "account").groupBy("ring")
            .agg(F.sum("payments").alias("payments"), F.sum("amount").cast("decimal(28,2)").alias("amount")))
    sizes = rings.groupBy("ring").agg(F.count("*").alias("accounts")).join(paid, "ring")
    return join_small(rings, sizes, ["ring"], null_safe=False).select("account", "ring", "accounts", "payments", "amount")


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Each payment once, with its type spelled as scorers expect and the number of its deliveries.

    Types that differ from a known one only by case and outer spaces become that one.
    Rows that then agree in all but id and load time are deliveries of one payment,
    of which the earliest stays.
    """
    spelled = F.upper(F.trim("type"))
    # Only ASCII letters change case here: others could turn into a known name.
    known = F.when(F.col("type").rlike("^[ A-Za-z_]*$") & spelled.isin(*TYPES), spelled).otherwise(F.col("type"))
    payment = [c for c in TRANSACTIONS.fieldNames() if c not in ("txn_id", "ingested_at")]
    first = F.min(F.struct("ingested_at", "txn_id")).alias("first")
    return (tx.withColumn("type", known).groupBy(*payment).agg(first, F.count("*").alias("deliveries"))
            .select("*", "first.*").select(*TRANSACTIONS.fieldNames(), "deliveries"))
