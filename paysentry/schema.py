"""Column names, types and business constants of the transfer record.

The record follows the public PaySim mobile-money layout, spellings included
(``oldbalanceOrg`` beside ``newbalanceOrig``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields every scoring path needs, in contract order.
MESSAGE_FIELDS = [
    "step",
    "type",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
]

BALANCE_COLUMNS = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
MONEY_COLUMNS = ["amount", *BALANCE_COLUMNS]

LABEL_COLUMNS = ["isFraud", "isFlaggedFraud"]

# Bronze column order as delivered.
BRONZE_COLUMNS = [
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
    "ds",
]

# Silver drops the label columns.
SILVER_COLUMNS = [c for c in BRONZE_COLUMNS if c not in LABEL_COLUMNS]

# Columns the model never sees.
NON_MODEL_COLUMNS = ["nameOrig", "nameDest", "isFlaggedFraud", "type"]

DERIVED_FEATURES = [
    "errorBalanceOrig",
    "errorBalanceDest",
    "is_account_empty",
    "is_error_destiny_suspicious",
]

# The ten model inputs in their fixed order.
MODEL_FEATURES = [
    "step",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    *DERIVED_FEATURES,
]

# Business rule of the decision service: only these kinds can be fraud.
RISKY_TYPES = ("TRANSFER", "CASH_OUT")

# The five transaction kinds of a clean record.
KNOWN_TYPES = ("CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT")

DECISION_THRESHOLD = 0.5
DECISION_DIGITS = 6
EMPTY_ACCOUNT_LIMIT = 0.01
SUSPICIOUS_DEST_ERROR = 10000.0

# Hour 1 is the first hour of this day; a step's day is this plus (step - 1) // 24.
FIRST_STEP_DAY = "2026-04-01"

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
        T.StructField("ds", T.DateType()),
    ]
)

# The stream's fixed, all-nullable message schema.
MESSAGE_SCHEMA = T.StructType([f for f in BRONZE_SCHEMA.fields if f.name in MESSAGE_FIELDS])

# All that a message says about a transfer; ds is the day of a drop and belongs to none.
TRANSFER_SCHEMA = T.StructType([f for f in BRONZE_SCHEMA.fields if f.name != "ds"])

# Layout of a topic record, as a Kafka source delivers it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A tree-ensemble model stored as a table of nodes.
MODEL_TREES_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("tree_weight", T.DoubleType()),
    ]
)
