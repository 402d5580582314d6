"""Stretches of a text that repeat one phrase over and over, and texts without the repeats.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that holds the phrase at least ``TIMES`` times and that neither
neighbouring word continues.  Every run of period ``q`` covers two grid points
``q`` apart, on a grid whose step grows with ``q``; so a harmonic number of
candidates finds them all, and the texts' grammar says how far each extends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwatch.llm.batches import bound_batches, coded, runs
from ledgerwatch.llm.grammar import compress, extend

TIMES, LEAST = 4, 6
# Bytes of text compressed together, and candidates looked at together.
BATCH_BYTES, CANDIDATES = 4_000_000, 1_000_000


def _candidates(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of equal words, one period apart, such that every run holds a pair; with their periods."""
    longest = np.where(sizes >= LEAST, sizes // TIMES, 0)
    text = np.repeat(np.arange(len(sizes)), longest)
    period = np.arange(len(text)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    step = np.maximum((TIMES - 1) * period, LEAST - period)
    points = -(-(sizes[text] - period) // step)
    ends = np.cumsum(points)
    a = 0
    while a < len(text):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] - points[a] + CANDIDATES, side="right")))
        part = np.repeat(np.arange(a, b), points[a:b])
        nth = np.arange(len(part)) - (ends[part] - points[part] - ends[a] + points[a])
        at, q = starts[text[part]] + nth * step[part], period[part]
        same = symbols[at] == symbols[at + q]
        yield at[same], q[same]
        a = b


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs in some texts, given their words as numbers end to end, and the texts' numbers of words.

    Returns (text, start, length, period), in order of text, start and period.
    """
    # A symbol of its own before each text and at the end keeps runs within their text.
    starts = np.cumsum(sizes) - sizes + np.arange(1, len(sizes) + 1)
    symbols = np.empty(len(codes) + len(sizes) + 1, np.int64)
    marks = np.append(starts - 1, len(symbols) - 1)
    inner = np.ones(len(symbols), bool)
    inner[marks] = False
    symbols[inner] = codes
    symbols[marks] = int(codes.max(initial=0)) + 1 + np.arange(len(marks))

    levels = compress(symbols)
    mirror = [level.mirrored() for level in levels]
    last = len(symbols) - 1
    found = [np.empty((0, 3), np.int64)]
    for at, q in _candidates(symbols, starts, sizes):
        first = at + 1 - extend(mirror, last - at, last - at - q)
        length = at + q + extend(levels, at, at + q) - first
        long = length >= np.maximum(LEAST, TIMES * q)
        found.append(np.unique(np.stack((first, length, q), 1)[long], axis=0))
    rows = np.unique(np.concatenate(found), axis=0)
    # A stretch also has the multiples of its period; the smallest comes first.
    smallest = np.ones(len(rows), bool)
    smallest[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
    first, length, q = rows[smallest].T
    text = np.searchsorted(starts, first, side="right") - 1
    order = np.lexsort((q, first))
    return text[order], (first - starts[text])[order], length[order], q[order]


def _collapsed(words: list[bytes], runs_of: list[tuple[int, int, int]]) -> str:
    keep = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs_of:
        keep[start + period] += 1
        keep[start + length] -= 1
    kept = np.cumsum(keep[:-1]) == 0
    return b" ".join([w for w, k in zip(words, kept.tolist(), strict=True) if k] if runs_of else words).decode("utf-8", "replace")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in runs(batch["text"], BATCH_BYTES):
            part = batch.slice(a, b - a)
            lists = [(t or "").encode("utf-8", "replace").split() for t in part["text"].to_pylist()]
            _, codes, sizes = coded(lists)
            of: list[list[tuple[int, int, int]]] = [[] for _ in lists]
            for text, *run in zip(*map(np.ndarray.tolist, find_runs(codes, sizes)), strict=True):
                of[text].append(tuple(run))
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.record_batch({
                "doc_id": part["doc_id"], "runs": pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in x] for x in of], kind),
                "collapsed": pa.array([_collapsed(w, r) for w, r in zip(lists, of, strict=True)], pa.string())})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each row of ``docs`` (doc_id, text), and the text with each run's phrase kept once.

    Returns one row each of (doc_id, runs, collapsed).  ``runs`` is an array of
    (start, length, period) in words, counted from 0, by start and period.
    ``collapsed`` has the words that are left, joined by one space; a word goes
    if it lies in any run after that run's first period.  A null text counts as
    empty: no runs, and an empty text.  Repeated ids and rows stay as they are,
    other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
