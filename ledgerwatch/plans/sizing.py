"""Numbers of partitions that follow the size of the rows, not only the session's settings."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def partitions_for(rows: DataFrame) -> int:
    """Partitions that keep a task near ``ROWS_PER_TASK`` rows; at least the session's shuffle partitions.

    Counts ``rows``, which reads no columns where they come straight from a table.
    """
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-rows.count() // ROWS_PER_TASK))
