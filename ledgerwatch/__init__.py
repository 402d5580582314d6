"""ledgerwatch: bank-transaction fraud analytics on Spark DataFrames.

Operators take and return DataFrames over four bank tables (customers,
accounts, transactions, fraud_alerts) plus a raw landing feed of CSV lines.
Every operator is declared with the DataFrame API so Catalyst and AQE choose
the physical plan; hot accounts are split by time or value buckets instead of
being windowed as one partition.
"""

__version__ = "0.1.0"
