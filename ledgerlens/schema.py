"""Column names, roles and types of the payments table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

# The twelve payment columns, in source order.
PAYMENT_COLUMNS = [
    "Time",
    "Date",
    "Sender_account",
    "Receiver_account",
    "Amount",
    "Payment_currency",
    "Received_currency",
    "Sender_bank_location",
    "Receiver_bank_location",
    "Payment_type",
    "Is_laundering",
    "Laundering_type",
]

# Columns a payments store must have before modelling (names are case-sensitive).
REQUIRED_COLUMNS = [
    "Date",
    "Time",
    "Is_laundering",
    "Sender_account",
    "Receiver_account",
    "Amount",
    "Payment_currency",
    "Received_currency",
    "Receiver_bank_location",
    "Sender_bank_location",
    "Payment_type",
    "Laundering_type",
]

TEXT_COLUMNS = [
    "Time",
    "Date",
    "Payment_currency",
    "Received_currency",
    "Sender_bank_location",
    "Receiver_bank_location",
    "Payment_type",
    "Laundering_type",
]

# Categorical model inputs, in feature-vector order.
CATEGORICAL_COLUMNS = [
    "Payment_currency",
    "Received_currency",
    "Receiver_bank_location",
    "Sender_bank_location",
    "Payment_type",
]

CALENDAR_PARTS = ["year", "month", "day", "hour", "minute", "second"]

# Numeric slots of the feature vector, in order, before the categorical indexes.
NUMERIC_SLOTS = ["hour", "minute", "second", "year", "month", "day",
                 "Sender_account", "Receiver_account", "Amount"]

LABEL = "Is_laundering"
AMOUNT = "Amount"
KEY = "txn_id"

AMOUNT_TYPE = T.DecimalType(18, 2)
# sum() of decimal(18,2) widens by 10 digits.
MONEY_SUM_TYPE = T.DecimalType(28, 2)

# The reporting threshold that splits amounts into the 'low' and 'high' bands.
REPORTING_THRESHOLD = Decimal("10000")

CASH_DEPOSIT = "Cash Deposit"
CROSS_BORDER = "Cross-border"

PAYMENT_FIELDS = [
    T.StructField("Time", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Sender_account", T.LongType()),
    T.StructField("Receiver_account", T.LongType()),
    T.StructField("Amount", AMOUNT_TYPE),
    T.StructField("Payment_currency", T.StringType()),
    T.StructField("Received_currency", T.StringType()),
    T.StructField("Sender_bank_location", T.StringType()),
    T.StructField("Receiver_bank_location", T.StringType()),
    T.StructField("Payment_type", T.StringType()),
    T.StructField("Is_laundering", T.IntegerType()),
    T.StructField("Laundering_type", T.StringType()),
]

PAYMENT_SCHEMA = T.StructType(PAYMENT_FIELDS)
PAYMENTS_TABLE_SCHEMA = T.StructType([T.StructField("txn_id", T.LongType())] + PAYMENT_FIELDS)

# Name of the published model inside each version directory.
MODEL_NAME = "payment_risk_model"
