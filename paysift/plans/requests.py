"""Queries over scoring requests: their validation, and how they compare with the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import skew
from paysift.operators.features import transaction_features
from paysift.session import work_dir
from paysift.sources.requests import COUNT_DEFAULTS, MONEY_FIELDS, parse_requests
from paysift.sources.tables import read_table


def validate_requests(requests: DataFrame, out_dir: str) -> DataFrame:
    """Validate requests, write all of them and the rejects (with reasons) to their own tables."""
    parse_requests(requests).write.mode("overwrite").parquet(f"{out_dir}/validated")
    validated = requests.sparkSession.read.parquet(f"{out_dir}/validated")
    validated.where(~F.col("valid")).select("request_id", "received_at", "reason") \
        .write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return validated


def validate_scoring_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse and validate raw JSON scoring requests, applying defaults and giving rejects a reason."""
    return validate_requests(read_table(spark, data_dir, "scoring_requests"),
                             out_dir or work_dir(spark, "requests"))


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field by field, whether requests carry what the training table holds for the same transactions."""
    return skew.serving_skew(parse_requests(read_table(spark, data_dir, "scoring_requests")),
                             transaction_features(read_table(spark, data_dir, "transactions")))


def _money_checks() -> str:
    parts = []
    for name in ("amount", "old_balance_orig", "new_balance_orig", "old_balance_dest", "new_balance_dest"):
        parts.append(f"""
    WHEN json_type(body, '$.{name}') IS NULL THEN '{name} is missing'
    WHEN json_type(body, '$.{name}') = 'NULL' THEN '{name} is null'
    WHEN NOT regexp_matches(json_extract_string(body, '$.{name}'),
                            '^-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN '{name} is not a number'""")
    return "".join(parts)


def _count_checks() -> str:
    parts = []
    for name in ("account_tx_count", "account_cashout_count"):
        parts.append(f"""
    WHEN json_type(body, '$.{name}') NOT IN ('NULL') AND
         NOT regexp_matches(json_extract_string(body, '$.{name}'), '^-?[0-9]+(\\.0*)?$')
      THEN '{name} is not a whole number'""")
    return "".join(parts)


# Reference SQL over the stored tables, for checking the query above.
VALIDATE_SCORING_REQUESTS_SQL = f"""
WITH u AS (
  SELECT request_id, any_value(received_at) AS received_at, any_value(body) AS body
  FROM scoring_requests GROUP BY request_id
), r AS (
  SELECT request_id, received_at, body,
    CASE
    WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'body is not a JSON object'
    WHEN json_type(body, '$.type') IS NULL OR json_type(body, '$.type') = 'NULL' THEN 'type is missing'
    WHEN json_extract_string(body, '$.type') NOT IN ('TRANSFER', 'CASH_OUT')
      THEN 'type must be TRANSFER or CASH_OUT, got ' || json_extract_string(body, '$.type')
    {_money_checks()}
    {_count_checks()}
    END AS reason
  FROM u
)
SELECT request_id, received_at, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL AND regexp_matches(json_extract_string(body, '$.txn_id'), '^-?[0-9]+$')
            THEN TRY_CAST(json_extract_string(body, '$.txn_id') AS BIGINT) END AS txn_id,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.type') END AS type,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(body, '$.amount') AS DOUBLE) END AS amount,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(body, '$.old_balance_orig') AS DOUBLE) END AS old_balance_orig,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(body, '$.new_balance_orig') AS DOUBLE) END AS new_balance_orig,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(body, '$.old_balance_dest') AS DOUBLE) END AS old_balance_dest,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(body, '$.new_balance_dest') AS DOUBLE) END AS new_balance_dest,
       CASE WHEN reason IS NULL THEN COALESCE(CAST(CAST(json_extract_string(body, '$.account_tx_count') AS DECIMAL(38,0)) AS INTEGER), 1) END AS account_tx_count,
       CASE WHEN reason IS NULL THEN COALESCE(CAST(CAST(json_extract_string(body, '$.account_cashout_count') AS DECIMAL(38,0)) AS INTEGER), 0) END AS account_cashout_count
FROM r
"""

_SKEW_FIELDS = " UNION ALL ".join(f"""
SELECT '{name}' AS field, count(*) AS requests, count(*) FILTER (f.{name} IS NULL) AS missing,
       count(*) FILTER (f.{name}::DOUBLE = r.{name}::DOUBLE) AS same,
       count(*) FILTER (f.{name}::DOUBLE <> r.{name}::DOUBLE) AS different,
       avg(abs(f.{name}::DOUBLE - r.{name}::DOUBLE)) AS mean_difference
FROM r JOIN f USING (txn_id)""" for name in (*MONEY_FIELDS, *COUNT_DEFAULTS))

SERVING_SKEW_SQL = f"""
WITH r AS (SELECT * FROM ({VALIDATE_SCORING_REQUESTS_SQL}) WHERE valid), a AS (
  SELECT name_orig, count(*) AS account_tx_count, count(*) FILTER (type = 'CASH_OUT') AS account_cashout_count
  FROM transactions WHERE name_orig IS NOT NULL GROUP BY name_orig
), f AS (SELECT t.*, a.account_tx_count, a.account_cashout_count FROM transactions t LEFT JOIN a USING (name_orig)
         WHERE t.type IN ('TRANSFER', 'CASH_OUT'))
SELECT 'type' AS field, count(*) AS requests, 0 AS missing, count(*) FILTER (f.type = r.type) AS same,
       count(*) FILTER (f.type <> r.type) AS different, CAST(NULL AS DOUBLE) AS mean_difference
FROM r JOIN f USING (txn_id) UNION ALL {_SKEW_FIELDS}
"""
