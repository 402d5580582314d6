"""Declared schemas, enum domains and constraints of the four bank tables.

Schemas are always declared, never inferred: inference would turn ids and
scores into other integer widths and silently misread mis-headed CSV files.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, STR, TS = T.LongType(), T.StringType(), T.TimestampNTZType()
MONEY = T.DecimalType(15, 2)
BYTE = T.ByteType()

CUSTOMERS = T.StructType([
    T.StructField("customer_id", LONG), T.StructField("full_name", STR),
    T.StructField("age", BYTE), T.StructField("gender", STR),
    T.StructField("city", STR), T.StructField("state", STR),
    T.StructField("phone", STR), T.StructField("email", STR),
    T.StructField("created_at", TS),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", LONG), T.StructField("customer_id", LONG),
    T.StructField("account_type", STR), T.StructField("branch_name", STR),
    T.StructField("balance", MONEY), T.StructField("status", STR),
    T.StructField("opened_at", TS),
])

TRANSACTIONS = T.StructType([
    T.StructField("txn_id", LONG), T.StructField("account_id", LONG),
    T.StructField("amount", MONEY), T.StructField("txn_type", STR),
    T.StructField("txn_time", TS), T.StructField("location_city", STR),
    T.StructField("device_id", STR), T.StructField("ip_address", STR),
    T.StructField("merchant_category", STR), T.StructField("status", STR),
])

FRAUD_ALERTS = T.StructType([
    T.StructField("alert_id", LONG), T.StructField("txn_id", LONG),
    T.StructField("fraud_type", STR), T.StructField("risk_score", BYTE),
    T.StructField("alert_time", TS), T.StructField("resolved", BYTE),
    T.StructField("notes", STR),
])

FEED_LINES = T.StructType([
    T.StructField("file_name", STR), T.StructField("line_no", LONG),
    T.StructField("line", STR), T.StructField("received_at", TS),
])

ALERT_RESOLUTIONS = T.StructType([T.StructField("alert_id", LONG), T.StructField("resolved_at", TS)])

# The card business keeps customer records of its own.
CARD_CUSTOMERS = T.StructType([
    T.StructField("card_customer_id", LONG), T.StructField("full_name", STR),
    T.StructField("phone", STR), T.StructField("email", STR),
    T.StructField("city", STR), T.StructField("created_at", TS),
])

SCHEMAS = {
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "transactions": TRANSACTIONS,
    "fraud_alerts": FRAUD_ALERTS,
    "feed_lines": FEED_LINES,
    "extract_lines": FEED_LINES,
    "alert_resolutions": ALERT_RESOLUTIONS,
    "card_customers": CARD_CUSTOMERS,
}
BANK_TABLES = ["customers", "accounts", "transactions", "fraud_alerts"]

# Enum domains in declaration order (the order also defines enum sorting).
GENDERS = ["Male", "Female", "Other"]
ACCOUNT_TYPES = ["Savings", "Current", "Salary", "NRI"]
ACCOUNT_STATUSES = ["Active", "Inactive", "Frozen", "Closed"]
TXN_TYPES = ["DEBIT", "CREDIT"]
TXN_STATUSES = ["SUCCESS", "FAILED", "PENDING"]

# Alert types raised by the rule job, in their declared spelling.
FRAUD_TYPES = ["Repeated Failed Attempts", "Night-Time High Value",
               "High Value Transfer", "Unusual Merchant Pattern"]

# Columns that must not be null (every column except fraud_alerts.notes).
NOT_NULL = {name: [f.name for f in SCHEMAS[name].fields if (name, f.name) != ("fraud_alerts", "notes")]
            for name in BANK_TABLES}

# Columns every loaded row must fill: what the typed tables promise.  Unlike
# the declared constraints above, location_city, device_id and ip_address
# may be missing in transactions, and notes in alerts.
REQUIRED = {
    "customers": ["customer_id", "full_name", "age", "gender", "city", "state", "phone",
                  "created_at"],
    "accounts": ["account_id", "customer_id", "account_type", "branch_name", "balance", "status",
                 "opened_at"],
    "transactions": ["txn_id", "account_id", "amount", "txn_type", "txn_time",
                     "merchant_category", "status"],
    "fraud_alerts": ["alert_id", "txn_id", "fraud_type", "risk_score", "alert_time", "resolved"],
}

# Unique columns per table (primary keys plus the customers' unique columns).
UNIQUE = {
    "customers": ["customer_id", "phone", "email"],
    "accounts": ["account_id"],
    "transactions": ["txn_id"],
    "fraud_alerts": ["alert_id"],
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("accounts", "customer_id", "customers", "customer_id"),
    ("transactions", "account_id", "accounts", "account_id"),
    ("fraud_alerts", "txn_id", "transactions", "txn_id"),
]

# "Now" of the data set: transactions end 2024-01-31 23:59:59.
DEFAULT_AS_OF = "2024-02-01 00:00:00"
