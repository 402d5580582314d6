"""The deduplicated transactions table, laid out by month of txn_time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch import schema as S
from ledgerwatch.sources.tables import distinct_txns

MONTH = "txn_month"


def transactions_deduplicated(transactions: DataFrame) -> DataFrame:
    """One row per txn_id, all columns as stored (repeated rows are identical copies)."""
    return distinct_txns(transactions).select(*S.TRANSACTIONS.fieldNames())


def write_deduplicated(transactions: DataFrame, path: str) -> None:
    """Write the deduplicated table partitioned by ``txn_month`` (yyyy-MM).

    Month directories let later jobs prune by time; rows are clustered by
    month before the write so each task writes few files.
    """
    out = transactions_deduplicated(transactions).withColumn(
        MONTH, F.date_format("txn_time", "yyyy-MM"))
    out.repartition(MONTH, (F.abs(F.hash("txn_id")) % 16)).write.mode("overwrite") \
        .partitionBy(MONTH).parquet(path)


def read_deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """Read the monthly table back with the declared transaction schema."""
    schema = T.StructType(S.TRANSACTIONS.fields + [T.StructField(MONTH, T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*S.TRANSACTIONS.fieldNames())


TRANSACTIONS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM transactions"
