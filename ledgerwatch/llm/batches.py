"""Reading texts in tasks: word lists, and batches of bounded size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def bound_batches(spark: SparkSession, most: int = 4_000_000) -> None:
    """Have the session hand rows to Python in batches of about ``most`` bytes.

    Batches are bounded by their number of rows otherwise, and ten thousand long
    texts fill a task's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; none for a null text."""
    return (text or "").encode("utf-8", "replace").lower().split()


def runs(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` bytes of text, whole texts each."""
    start = size = 0
    for k, n in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        size += n
        if size >= most:
            yield start, k + 1
            start, size = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def coded(lists: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of some texts, every word's place among them, and the texts' lengths."""
    index: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    codes = np.fromiter(map(index.__getitem__, chain.from_iterable(lists)), np.int64, int(sizes.sum()))
    return list(index), codes, sizes
