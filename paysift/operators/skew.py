"""Serving skew: whether scoring requests carry the values that models are trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.sources.requests import COUNT_DEFAULTS, MONEY_FIELDS

NUMBERS = (*MONEY_FIELDS, *COUNT_DEFAULTS)


def serving_skew(requests: DataFrame, features: DataFrame) -> DataFrame:
    """For each of eight fields, how many requests agree with the feature table about their transaction.

    ``requests`` are validated ones; those rejected or about no transaction of
    ``features`` are left out, and several about one transaction all count.
    ``missing`` counts empty values of the feature table. Eight rows result
    even without requests.
    """
    asked = requests.where(F.col("valid") & F.col("txn_id").isNotNull()).select(
        "txn_id", F.col("type").alias("sent_type"), *[F.col(c).cast("double").alias(f"sent_{c}") for c in NUMBERS])
    stored = features.select("txn_id", "type", *[F.col(c).cast("double").alias(c) for c in NUMBERS])
    both = asked.join(stored, "txn_id")
    totals = [F.count(F.lit(1)).alias("requests")]
    for c in ("type", *NUMBERS):
        totals += [F.count_if(F.col(c).isNull()).alias(f"missing_{c}"),
                   F.count_if(F.col(c) == F.col(f"sent_{c}")).alias(f"same_{c}")]
    totals += [F.avg(F.abs(F.col(c) - F.col(f"sent_{c}"))).alias(f"mean_{c}") for c in NUMBERS]
    fields = [F.struct(F.lit(c).alias("field"), "requests", F.col(f"missing_{c}").alias("missing"), F.col(f"same_{c}").alias("same"),
                       (F.col("requests") - F.col(f"missing_{c}") - F.col(f"same_{c}")).alias("different"),
                       (F.col(f"mean_{c}") if c in NUMBERS else F.lit(None).cast("double")).alias("mean_difference"))
              for c in ("type", *NUMBERS)]
    return both.agg(*totals).select(F.inline(F.array(*fields)))
