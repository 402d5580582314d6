"""Data-quality checks of the declared constraints of the four bank tables.

Not-null and domain rules are evaluated in one pass per table: every row
yields the array of rules it breaks, which is filtered and exploded, so
clean rows produce nothing and violations never need a second scan.
Uniqueness is a count per value; referential integrity is a left anti-join.
Nothing here drops rows: checks report, callers decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schema as S
from ledgerwatch.functions.text import text_in

def _domain_rules() -> list[tuple[str, str, Column]]:
    """Domain rules: (table, column, predicate that holds for a valid non-null value)."""
    return [
        ("customers", "age", F.col("age").between(18, 90)),
        ("customers", "gender", text_in("gender", S.GENDERS)),
        ("accounts", "account_type", text_in("account_type", S.ACCOUNT_TYPES)),
        ("accounts", "status", text_in("status", S.ACCOUNT_STATUSES)),
        ("transactions", "amount", F.col("amount") > 0),
        ("transactions", "txn_type", text_in("txn_type", S.TXN_TYPES)),
        ("transactions", "status", text_in("status", S.TXN_STATUSES)),
        ("fraud_alerts", "risk_score", F.col("risk_score").between(1, 100)),
        ("fraud_alerts", "resolved", F.col("resolved").isin(0, 1)),
    ]


def _row_id(table: str) -> str:
    return S.SCHEMAS[table].fieldNames()[0]


def _rule_structs(table: str) -> list[Column]:
    out = []
    for col in S.NOT_NULL[table]:
        out.append(F.struct(F.lit(f"not_null:{col}").alias("rule"),
                            F.col(col).isNull().alias("broken"),
                            F.lit(None).cast("string").alias("bad_value")))
    for t, col, valid in _domain_rules():
        if t == table:
            out.append(F.struct(F.lit(f"domain:{col}").alias("rule"),
                                (F.col(col).isNotNull() & ~F.coalesce(valid, F.lit(False))).alias("broken"),
                                F.col(col).cast("string").alias("bad_value")))
    return out


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table_name, row_id, rule) broken by a not-null or domain rule, once."""
    parts = []
    for table in S.BANK_TABLES:
        df = tables[table]
        rules = F.filter(F.array(*_rule_structs(table)), lambda s: s["broken"])
        parts.append(df.select(F.lit(table).alias("table_name"),
                               F.col(_row_id(table)).cast("bigint").alias("row_id"),
                               F.explode(rules).alias("r"))
                     .select("table_name", "row_id", "r.rule", "r.bad_value"))
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["table_name", "row_id", "rule"])


CHECK_DOMAINS_SQL = """
WITH v AS (
  SELECT 'customers' AS table_name, customer_id AS row_id, r.rule, r.bad_value FROM customers,
    unnest([
      {'rule': 'not_null:customer_id', 'broken': customer_id IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:full_name', 'broken': full_name IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:age', 'broken': age IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:gender', 'broken': gender IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:city', 'broken': city IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:state', 'broken': state IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:phone', 'broken': phone IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:email', 'broken': email IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:created_at', 'broken': created_at IS NULL, 'bad_value': NULL},
      {'rule': 'domain:age', 'broken': age IS NOT NULL AND NOT (age BETWEEN 18 AND 90), 'bad_value': CAST(age AS VARCHAR)},
      {'rule': 'domain:gender', 'broken': gender IS NOT NULL AND upper(rtrim(gender)) NOT IN ('MALE','FEMALE','OTHER'), 'bad_value': gender}
    ]) AS u(r) WHERE r.broken
  UNION ALL
  SELECT 'accounts', account_id, r.rule, r.bad_value FROM accounts,
    unnest([
      {'rule': 'not_null:account_id', 'broken': account_id IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:customer_id', 'broken': customer_id IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:account_type', 'broken': account_type IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:branch_name', 'broken': branch_name IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:balance', 'broken': balance IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:status', 'broken': status IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:opened_at', 'broken': opened_at IS NULL, 'bad_value': NULL},
      {'rule': 'domain:account_type', 'broken': account_type IS NOT NULL AND upper(rtrim(account_type)) NOT IN ('SAVINGS','CURRENT','SALARY','NRI'), 'bad_value': account_type},
      {'rule': 'domain:status', 'broken': status IS NOT NULL AND upper(rtrim(status)) NOT IN ('ACTIVE','INACTIVE','FROZEN','CLOSED'), 'bad_value': status}
    ]) AS u(r) WHERE r.broken
  UNION ALL
  SELECT 'transactions', txn_id, r.rule, r.bad_value FROM transactions,
    unnest([
      {'rule': 'not_null:txn_id', 'broken': txn_id IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:account_id', 'broken': account_id IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:amount', 'broken': amount IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:txn_type', 'broken': txn_type IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:txn_time', 'broken': txn_time IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:location_city', 'broken': location_city IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:device_id', 'broken': device_id IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:ip_address', 'broken': ip_address IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:merchant_category', 'broken': merchant_category IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:status', 'broken': status IS NULL, 'bad_value': NULL},
      {'rule': 'domain:amount', 'broken': amount IS NOT NULL AND NOT (amount > 0), 'bad_value': CAST(amount AS VARCHAR)},
      {'rule': 'domain:txn_type', 'broken': txn_type IS NOT NULL AND upper(rtrim(txn_type)) NOT IN ('DEBIT','CREDIT'), 'bad_value': txn_type},
      {'rule': 'domain:status', 'broken': status IS NOT NULL AND upper(rtrim(status)) NOT IN ('SUCCESS','FAILED','PENDING'), 'bad_value': status}
    ]) AS u(r) WHERE r.broken
  UNION ALL
  SELECT 'fraud_alerts', alert_id, r.rule, r.bad_value FROM fraud_alerts,
    unnest([
      {'rule': 'not_null:alert_id', 'broken': alert_id IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:txn_id', 'broken': txn_id IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:fraud_type', 'broken': fraud_type IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:risk_score', 'broken': risk_score IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:alert_time', 'broken': alert_time IS NULL, 'bad_value': NULL},
      {'rule': 'not_null:resolved', 'broken': resolved IS NULL, 'bad_value': NULL},
      {'rule': 'domain:risk_score', 'broken': risk_score IS NOT NULL AND NOT (risk_score BETWEEN 1 AND 100), 'bad_value': CAST(risk_score AS VARCHAR)},
      {'rule': 'domain:resolved', 'broken': resolved IS NOT NULL AND resolved NOT IN (0, 1), 'bad_value': CAST(resolved AS VARCHAR)}
    ]) AS u(r) WHERE r.broken)
SELECT DISTINCT table_name, row_id, rule, bad_value FROM v
"""


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of key and unique columns held by more than one row."""
    parts = []
    for table, cols in S.UNIQUE.items():
        for col in cols:
            parts.append(tables[table].where(F.col(col).isNotNull())
                         .groupBy(F.col(col).cast("string").alias("value"))
                         .agg(F.count(F.lit(1)).alias("occurrences"))
                         .where(F.col("occurrences") > 1)
                         .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                 "value", "occurrences"))
    return reduce(DataFrame.unionByName, parts)


CHECK_UNIQUE_KEYS_SQL = """
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS occurrences
FROM customers WHERE customer_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'customers', 'phone', phone, count(*) FROM customers WHERE phone IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'customers', 'email', email, count(*) FROM customers WHERE email IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'accounts', 'account_id', CAST(account_id AS VARCHAR), count(*) FROM accounts WHERE account_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'transactions', 'txn_id', CAST(txn_id AS VARCHAR), count(*) FROM transactions WHERE txn_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'fraud_alerts', 'alert_id', CAST(alert_id AS VARCHAR), count(*) FROM fraud_alerts WHERE alert_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
"""


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows (once per row_id) whose non-null reference has no parent row."""
    parts = []
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        keys = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull())
        orphans = (tables[child].select(F.col(_row_id(child)).cast("bigint").alias("row_id"), col)
                   .where(F.col(col).isNotNull())
                   .join(keys, col, "left_anti"))
        parts.append(orphans.select(F.lit(child).alias("child_table"), "row_id",
                                    F.lit(col).alias("fk_column"),
                                    F.col(col).cast("bigint").alias("fk_value")))
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["child_table", "row_id"])


CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT 'accounts' AS child_table, account_id AS row_id, 'customer_id' AS fk_column, customer_id AS fk_value
FROM accounts a WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
UNION ALL
SELECT DISTINCT 'transactions', txn_id, 'account_id', account_id
FROM transactions t WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
UNION ALL
SELECT DISTINCT 'fraud_alerts', alert_id, 'txn_id', txn_id
FROM fraud_alerts f WHERE txn_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM transactions t WHERE t.txn_id = f.txn_id)
"""


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per (table, rule), every declared rule listed, zeros included.

    Every row counts, repeated ones too.  Not-null and domain counts come from
    one conditional aggregate per table; unique counts from value counts;
    foreign-key counts from an anti-join.
    """
    parts = []
    for table in S.BANK_TABLES:
        structs = _rule_structs(table)
        names = [f"not_null:{c}" for c in S.NOT_NULL[table]] + \
                [f"domain:{c}" for t, c, _ in _domain_rules() if t == table]
        sums = [F.sum(F.when(s["broken"], 1).otherwise(0)).alias(f"r{i}")
                for i, s in enumerate(structs)]
        agg = tables[table].agg(*sums)
        pairs = F.array(*[F.struct(F.lit(n).alias("rule"),
                                   F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("bigint").alias("violations"))
                          for i, n in enumerate(names)])
        parts.append(agg.select(F.lit(table).alias("table_name"), F.explode(pairs).alias("p"))
                     .select("table_name", "p.rule", "p.violations"))
    for table, cols in S.UNIQUE.items():
        for col in cols:
            counts = (tables[table].where(F.col(col).isNotNull()).groupBy(col)
                      .agg(F.count(F.lit(1)).alias("n")))
            parts.append(counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                                    .cast("bigint").alias("violations"))
                         .select(F.lit(table).alias("table_name"), F.lit(f"unique:{col}").alias("rule"),
                                 "violations"))
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        keys = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull())
        orphans = (tables[child].select(col).where(F.col(col).isNotNull())
                   .join(keys.distinct(), col, "left_anti"))
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit(child).alias("table_name"), F.lit(f"fk:{col}").alias("rule"),
                             "violations"))
    return reduce(DataFrame.unionByName, parts)


def quality_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """All violating rows in one review table: (table_name, rule, row_id, value)."""
    d = check_domains(tables).select("table_name", "rule", "row_id", F.col("bad_value").alias("value"))
    u = []
    for table, cols in S.UNIQUE.items():
        for col in cols:
            dup = (tables[table].where(F.col(col).isNotNull()).groupBy(col)
                   .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(col))
            u.append(tables[table].join(dup, col, "left_semi")
                     .select(F.lit(table).alias("table_name"), F.lit(f"unique:{col}").alias("rule"),
                             F.col(_row_id(table)).cast("bigint").alias("row_id"),
                             F.col(col).cast("string").alias("value")))
    fk = check_foreign_keys(tables).select(
        F.col("child_table").alias("table_name"), F.concat(F.lit("fk:"), "fk_column").alias("rule"),
        "row_id", F.col("fk_value").cast("string").alias("value"))
    return reduce(DataFrame.unionByName, [d, *u, fk])


def write_violations(tables: dict[str, DataFrame], path: str) -> None:
    """Write violating rows for review, laid out by table and rule."""
    (quality_violations(tables)
     .withColumn("rule_key", F.regexp_replace("rule", ":", "_"))
     .write.mode("overwrite").partitionBy("table_name", "rule_key").parquet(path))


DATA_QUALITY_REPORT_SQL = """
WITH nn AS (
  SELECT 'customers' AS table_name, 'not_null:' || c AS rule, n AS violations FROM (
    SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE full_name IS NULL) AS full_name,
           count(*) FILTER (WHERE age IS NULL) AS age, count(*) FILTER (WHERE gender IS NULL) AS gender,
           count(*) FILTER (WHERE city IS NULL) AS city, count(*) FILTER (WHERE state IS NULL) AS state,
           count(*) FILTER (WHERE phone IS NULL) AS phone, count(*) FILTER (WHERE email IS NULL) AS email,
           count(*) FILTER (WHERE created_at IS NULL) AS created_at FROM customers) UNPIVOT (n FOR c IN (COLUMNS(*)))
  UNION ALL
  SELECT 'accounts', 'not_null:' || c, n FROM (
    SELECT count(*) FILTER (WHERE account_id IS NULL) AS account_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
           count(*) FILTER (WHERE account_type IS NULL) AS account_type, count(*) FILTER (WHERE branch_name IS NULL) AS branch_name,
           count(*) FILTER (WHERE balance IS NULL) AS balance, count(*) FILTER (WHERE status IS NULL) AS status,
           count(*) FILTER (WHERE opened_at IS NULL) AS opened_at FROM accounts) UNPIVOT (n FOR c IN (COLUMNS(*)))
  UNION ALL
  SELECT 'transactions', 'not_null:' || c, n FROM (
    SELECT count(*) FILTER (WHERE txn_id IS NULL) AS txn_id, count(*) FILTER (WHERE account_id IS NULL) AS account_id,
           count(*) FILTER (WHERE amount IS NULL) AS amount, count(*) FILTER (WHERE txn_type IS NULL) AS txn_type,
           count(*) FILTER (WHERE txn_time IS NULL) AS txn_time, count(*) FILTER (WHERE location_city IS NULL) AS location_city,
           count(*) FILTER (WHERE device_id IS NULL) AS device_id, count(*) FILTER (WHERE ip_address IS NULL) AS ip_address,
           count(*) FILTER (WHERE merchant_category IS NULL) AS merchant_category, count(*) FILTER (WHERE status IS NULL) AS status
    FROM transactions) UNPIVOT (n FOR c IN (COLUMNS(*)))
  UNION ALL
  SELECT 'fraud_alerts', 'not_null:' || c, n FROM (
    SELECT count(*) FILTER (WHERE alert_id IS NULL) AS alert_id, count(*) FILTER (WHERE txn_id IS NULL) AS txn_id,
           count(*) FILTER (WHERE fraud_type IS NULL) AS fraud_type, count(*) FILTER (WHERE risk_score IS NULL) AS risk_score,
           count(*) FILTER (WHERE alert_time IS NULL) AS alert_time, count(*) FILTER (WHERE resolved IS NULL) AS resolved
    FROM fraud_alerts) UNPIVOT (n FOR c IN (COLUMNS(*)))),
dom AS (
  SELECT 'customers' AS table_name, 'domain:age' AS rule, count(*) FILTER (WHERE age IS NOT NULL AND NOT age BETWEEN 18 AND 90) AS violations FROM customers
  UNION ALL SELECT 'customers', 'domain:gender', count(*) FILTER (WHERE gender IS NOT NULL AND upper(rtrim(gender)) NOT IN ('MALE','FEMALE','OTHER')) FROM customers
  UNION ALL SELECT 'accounts', 'domain:account_type', count(*) FILTER (WHERE account_type IS NOT NULL AND upper(rtrim(account_type)) NOT IN ('SAVINGS','CURRENT','SALARY','NRI')) FROM accounts
  UNION ALL SELECT 'accounts', 'domain:status', count(*) FILTER (WHERE status IS NOT NULL AND upper(rtrim(status)) NOT IN ('ACTIVE','INACTIVE','FROZEN','CLOSED')) FROM accounts
  UNION ALL SELECT 'transactions', 'domain:amount', count(*) FILTER (WHERE amount IS NOT NULL AND NOT amount > 0) FROM transactions
  UNION ALL SELECT 'transactions', 'domain:txn_type', count(*) FILTER (WHERE txn_type IS NOT NULL AND upper(rtrim(txn_type)) NOT IN ('DEBIT','CREDIT')) FROM transactions
  UNION ALL SELECT 'transactions', 'domain:status', count(*) FILTER (WHERE status IS NOT NULL AND upper(rtrim(status)) NOT IN ('SUCCESS','FAILED','PENDING')) FROM transactions
  UNION ALL SELECT 'fraud_alerts', 'domain:risk_score', count(*) FILTER (WHERE risk_score IS NOT NULL AND NOT risk_score BETWEEN 1 AND 100) FROM fraud_alerts
  UNION ALL SELECT 'fraud_alerts', 'domain:resolved', count(*) FILTER (WHERE resolved IS NOT NULL AND resolved NOT IN (0, 1)) FROM fraud_alerts),
uq AS (
  SELECT 'customers' AS table_name, 'unique:customer_id' AS rule, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS violations FROM (SELECT count(*) n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
  UNION ALL SELECT 'customers', 'unique:phone', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM customers WHERE phone IS NOT NULL GROUP BY phone)
  UNION ALL SELECT 'customers', 'unique:email', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM customers WHERE email IS NOT NULL GROUP BY email)
  UNION ALL SELECT 'accounts', 'unique:account_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id)
  UNION ALL SELECT 'transactions', 'unique:txn_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM transactions WHERE txn_id IS NOT NULL GROUP BY txn_id)
  UNION ALL SELECT 'fraud_alerts', 'unique:alert_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM fraud_alerts WHERE alert_id IS NOT NULL GROUP BY alert_id)),
fk AS (
  SELECT 'accounts' AS table_name, 'fk:customer_id' AS rule, count(*) AS violations FROM accounts a
   WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
  UNION ALL SELECT 'transactions', 'fk:account_id', count(*) FROM transactions t
   WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
  UNION ALL SELECT 'fraud_alerts', 'fk:txn_id', count(*) FROM fraud_alerts f
   WHERE txn_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM transactions t WHERE t.txn_id = f.txn_id))
SELECT * FROM nn UNION ALL SELECT * FROM dom UNION ALL SELECT * FROM uq UNION ALL SELECT * FROM fk
"""
