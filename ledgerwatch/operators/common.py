"""Building blocks shared by the operators: owners, dedup, risk ladders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.tables import distinct_txns


def txns(transactions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project ``columns`` (plus txn_id) and keep one row per txn_id.

    Projecting before the dedup keeps the txn_id shuffle as narrow as the
    query needs.
    """
    cols = ["txn_id"] + [c for c in columns if c != "txn_id"]
    return distinct_txns(transactions.select(*cols))


def alerted_txns(transactions: DataFrame, fraud_alerts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`txns`, for transactions with an alert only.

    Few transactions have one, so the others go before the dedup.
    """
    cols = ["txn_id"] + [c for c in columns if c != "txn_id"]
    return txns(transactions.select(*cols).join(fraud_alerts.select("txn_id"), "txn_id", "left_semi"), columns)


def owners(accounts: DataFrame, customers: DataFrame,
           account_cols: Sequence[str] = (), customer_cols: Sequence[str] = ()) -> DataFrame:
    """Accounts that have a customer, with the requested columns of both.

    Joining the two dimensions first means a fact table is shuffled once (by
    account_id) instead of once per dimension.  AQE picks broadcast or
    sort-merge from the measured sizes, so nothing is broadcast unchecked.
    """
    a = accounts.select("account_id", "customer_id", *[c for c in account_cols
                                                       if c not in ("account_id", "customer_id")])
    c = customers.select("customer_id", *[x for x in customer_cols if x != "customer_id"])
    return a.join(c, "customer_id", "inner")


def with_owner(facts: DataFrame, accounts: DataFrame, customers: DataFrame,
               account_cols: Sequence[str] = (), customer_cols: Sequence[str] = ()) -> DataFrame:
    """Inner-join fact rows to their account and the account's customer."""
    dims = owners(accounts, customers, account_cols, customer_cols)
    keep = [c for c in dims.columns if c in account_cols or c in customer_cols]
    return facts.join(dims.select("account_id", *keep), "account_id", "inner")


def ladder(value: Column, steps: Sequence[tuple[float, str]], otherwise: str,
           inclusive: bool = False) -> Column:
    """Tier label: the first ``(threshold, label)`` with value above threshold.

    ``inclusive`` switches the comparison from ``>`` to ``>=``.
    """
    expr = None
    for threshold, label in steps:
        cond = value >= threshold if inclusive else value > threshold
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def avg_double(c: str | Column) -> Column:
    """Mean of a decimal column as double."""
    return F.avg(c).cast("double")
