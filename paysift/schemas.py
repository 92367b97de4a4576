"""Table schemas, column names and the fixed vocabularies of the fraud data."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
METRIC = T.DecimalType(6, 4)

# Transaction types that can carry fraud and are scored.
SCORABLE_TYPES = ("TRANSFER", "CASH_OUT")

# Column names of the transaction export files, in the export's own order.
EXPORT_COLUMNS = (
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
)

# Export name -> table column name.
EXPORT_TO_TABLE = {
    "step": "step",
    "type": "type",
    "amount": "amount",
    "nameOrig": "name_orig",
    "oldbalanceOrg": "old_balance_orig",
    "newbalanceOrig": "new_balance_orig",
    "nameDest": "name_dest",
    "oldbalanceDest": "old_balance_dest",
    "newbalanceDest": "new_balance_dest",
    "isFraud": "is_fraud",
    "isFlaggedFraud": "is_flagged_fraud",
}

INTEGER_EXPORT_COLUMNS = ("step", "isFraud", "isFlaggedFraud")
MONEY_EXPORT_COLUMNS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
NUMERIC_EXPORT_COLUMNS = INTEGER_EXPORT_COLUMNS[:1] + MONEY_EXPORT_COLUMNS + INTEGER_EXPORT_COLUMNS[1:]

# Length limits of the stored text columns.
MAX_TYPE_LENGTH = 20
MAX_NAME_LENGTH = 50

BALANCE_COLUMNS = ("old_balance_orig", "new_balance_orig", "old_balance_dest", "new_balance_dest")

# The five features the deployed models read, in model order.
SERVING_FEATURES = ("balance_diff_orig", "orig_zero_end", "new_balance_dest", "amount", "type_code")

# The thirteen features of the exploratory model, in model order.
FULL_FEATURES = (
    "type_code", "amount", "old_balance_orig", "new_balance_orig", "old_balance_dest",
    "new_balance_dest", "balance_diff_orig", "balance_diff_dest", "orig_zero_start",
    "orig_zero_end", "is_high_amount", "account_tx_count", "account_cashout_count",
)

# Algorithms in the order that wins exact AUC ties when choosing a champion.
ALGORITHM_PRIORITY = ("logreg", "random_forest", "xgboost")

TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("name_orig", T.StringType()),
    T.StructField("old_balance_orig", MONEY),
    T.StructField("new_balance_orig", MONEY),
    T.StructField("name_dest", T.StringType()),
    T.StructField("old_balance_dest", MONEY),
    T.StructField("new_balance_dest", MONEY),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("is_flagged_fraud", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCORING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

INGESTION_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("training_rows", T.LongType()),
    T.StructField("fraud_rate", METRIC),
    T.StructField("roc_auc", METRIC),
    T.StructField("precision_score", METRIC),
    T.StructField("recall_score", METRIC),
    T.StructField("f1_score", METRIC),
    T.StructField("cv_roc_auc_mean", T.DoubleType()),
    T.StructField("cv_roc_auc_std", T.DoubleType()),
    T.StructField("cv_f1_mean", T.DoubleType()),
    T.StructField("cv_f1_std", T.DoubleType()),
    T.StructField("cv_recall_mean", T.DoubleType()),
    T.StructField("cv_recall_std", T.DoubleType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("trained_at", T.TimestampNTZType()),
])

PREDICTIONS = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("old_balance_orig", MONEY),
    T.StructField("new_balance_orig", MONEY),
    T.StructField("old_balance_dest", MONEY),
    T.StructField("new_balance_dest", MONEY),
    T.StructField("fraud_probability", METRIC),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("threshold_used", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])
