"""Scoring requests: JSON objects received one per message.

Bodies are parsed with ``from_json`` into text fields, so a number and a
string holding a number both arrive as text and are checked with the same
pattern; keys are listed with ``json_object_keys`` to tell a missing key
from a null one. Counts written as text have to be digits only. Everything stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.schemas import SCORABLE_TYPES

MONEY_FIELDS = ("amount", "old_balance_orig", "new_balance_orig", "old_balance_dest", "new_balance_dest")
COUNT_DEFAULTS = {"account_tx_count": 1, "account_cashout_count": 0}

# A JSON number, or a string holding a plain decimal number.
NUMBER_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number: digits, optionally followed by a zero fraction.
WHOLE_PATTERN = r"^-?[0-9]+(\.0*)?$"
INTEGER_PATTERN = r"^-?[0-9]+$"
DIGITS_PATTERN = r"^[0-9]+$"

BODY_SCHEMA = ", ".join(f"{name} string" for name in
                        ("type", *MONEY_FIELDS, *COUNT_DEFAULTS, "txn_id"))

VALID_COLUMNS = ["txn_id", "type", *MONEY_FIELDS, *COUNT_DEFAULTS]


def _has(key: str) -> Column:
    return F.array_contains(F.col("_keys"), key)


def _is_text(key: str) -> Column:
    """Whether the body holds the key's value as a JSON string."""
    kind = F.schema_of_variant(F.try_variant_get("_values", f"$.{key}", "variant"))
    return F.coalesce(kind == "STRING", F.lit(False))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Validate each distinct request and apply defaults; rejected rows carry a reason.

    Re-delivered copies share a request id and are identical, so one per id
    is kept (a map-side combined aggregation).
    """
    unique = requests.dropDuplicates(["request_id"])
    parsed = unique.select(
        "request_id", "received_at",
        F.json_object_keys("body").alias("_keys"), F.try_parse_json("body").alias("_values"),
        F.from_json("body", BODY_SCHEMA).alias("_b"))
    b = {name: F.col(f"_b.{name}") for name in ("type", *MONEY_FIELDS, *COUNT_DEFAULTS, "txn_id")}

    reason = F.when(F.col("_keys").isNull(), F.lit("body is not a JSON object"))
    reason = reason.when(~_has("type") | b["type"].isNull(), F.lit("type is missing"))
    reason = reason.when(~b["type"].isin(*SCORABLE_TYPES),
                         F.concat(F.lit("type must be TRANSFER or CASH_OUT, got "), b["type"]))
    for name in MONEY_FIELDS:
        reason = reason.when(~_has(name), F.lit(f"{name} is missing"))
        reason = reason.when(b[name].isNull(), F.lit(f"{name} is null"))
        reason = reason.when(~b[name].rlike(NUMBER_PATTERN), F.lit(f"{name} is not a number"))
    for name in COUNT_DEFAULTS:
        whole = F.when(_is_text(name), b[name].rlike(DIGITS_PATTERN)).otherwise(b[name].rlike(WHOLE_PATTERN))
        reason = reason.when(b[name].isNotNull() & ~whole,
                             F.lit(f"{name} is not a whole number"))
        reason = reason.when(b[name].isNotNull() & b[name].try_cast("decimal(38,0)").try_cast("int").isNull(),
                             F.lit(f"{name} is too large"))

    valid = reason.isNull()
    fields = {
        "txn_id": F.when(b["txn_id"].rlike(INTEGER_PATTERN), b["txn_id"].try_cast("long")),
        "type": b["type"],
        **{name: b[name].try_cast("double") for name in MONEY_FIELDS},
        **{name: F.coalesce(b[name].try_cast("decimal(38,0)").try_cast("int"), F.lit(default))
           for name, default in COUNT_DEFAULTS.items()},
    }
    return parsed.select(
        "request_id", "received_at", valid.alias("valid"), reason.alias("reason"),
        *[F.when(valid, expr).alias(name) for name, expr in fields.items()])
