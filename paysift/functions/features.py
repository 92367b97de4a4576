"""Column expressions for the transaction features.

Each feature is defined once here and shared by the feature table, the
batch scorer and the stream scorer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.schemas import SCORABLE_TYPES


def is_scorable(type_col: str = "type") -> Column:
    """Only exactly-spelled TRANSFER and CASH_OUT rows carry fraud; null never matches."""
    return F.col(type_col).isin(*SCORABLE_TYPES)


def balance_diff_orig(old: str = "old_balance_orig", new: str = "new_balance_orig") -> Column:
    """What left the originating account: old minus new; null if either is null."""
    return F.col(old) - F.col(new)


def balance_diff_dest(old: str = "old_balance_dest", new: str = "new_balance_dest") -> Column:
    """What reached the destination: new minus old, the opposite direction to the origin."""
    return F.col(new) - F.col(old)


def zero_flag(col: str) -> Column:
    """1 when the balance equals zero, else 0; a null balance gives 0."""
    return F.when(F.col(col) == 0, F.lit(1)).otherwise(F.lit(0))


def orig_zero_start(col: str = "old_balance_orig") -> Column:
    return zero_flag(col)


def orig_zero_end(col: str = "new_balance_orig") -> Column:
    return zero_flag(col)


def is_high_amount(amount: str = "amount", count: str = "account_tx_count",
                   total: str = "account_amount_sum") -> Column:
    """1 when the amount is strictly above three times its account's mean.

    Compared as amount x count > 3 x sum so no rounded mean is involved;
    exact ties give 0, and a row without account history gives 0.
    """
    return F.when(F.col(amount) * F.col(count) > F.col(total) * 3, F.lit(1)).otherwise(F.lit(0))


def type_code(col: str = "type") -> Column:
    """Model code of a scorable type: codes follow sorted names, CASH_OUT 0 and TRANSFER 1.

    Any other value has no code (null), so it cannot be scored.
    """
    return (F.when(F.col(col) == "CASH_OUT", F.lit(0))
            .when(F.col(col) == "TRANSFER", F.lit(1)))


def as_double(col: str) -> Column:
    return F.col(col).cast("double")


def serving_columns() -> dict[str, Column]:
    """The five serving features in model order, as model inputs."""
    return {
        "balance_diff_orig": balance_diff_orig().cast("double"),
        "orig_zero_end": orig_zero_end(),
        "new_balance_dest": as_double("new_balance_dest"),
        "amount": as_double("amount"),
        "type_code": type_code(),
    }


def all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
