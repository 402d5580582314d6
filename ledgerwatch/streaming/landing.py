"""Landing-feed stream: files loaded as they arrive, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.sources.landing import LandingLoader
from ledgerwatch.streaming.common import for_each_batch


def landing_feed_stream(spark: SparkSession, stream: DataFrame, root: str) -> LandingLoader:
    """Run the landing loader on every micro-batch of feed lines.

    The epoch id is the loader's batch number: a replayed epoch that already
    committed is skipped, one that did not is redone in full, and lines loaded
    by an earlier batch are never loaded again.
    """
    loader = LandingLoader(spark, f"{root}/tables")
    for_each_batch(stream, lambda batch, epoch_id: loader.run(batch, batch=epoch_id + 1),
                   f"{root}/checkpoint")
    return loader
