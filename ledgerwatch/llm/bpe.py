"""Byte-level BPE encoding and decoding with a public vocabulary file.

A word is merged in place: its part boundaries and the ranks of adjacent
parts lie in two contiguous arrays; the smallest rank is found by a scan, its
boundary deleted, and the two neighbouring ranks looked up again.  Words that
a worker has not met before are merged together, one row of a matrix each.
Runs longer than ``SHORT`` bytes, where repeated scans would be quadratic,
use a heap of ranks and give the same parts.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerwatch.llm.batches import bound_batches, runs

SHORT = 48
NONE = np.int32(2**31 - 1)
# Entries of a worker's word cache; it starts anew when full.
CACHE_WORDS = 300_000
# Bytes of text that are encoded together.
BATCH_BYTES = 4_000_000
# The split pattern of this family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""


def byte_letters() -> dict[str, int]:
    """The printable letter by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merge ranks and added tokens of one tokenizer file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.tokens = [b""] * (1 + max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]))
        for text, i in ids.items():
            self.tokens[i] = bytes(letters[c] for c in text)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text, i in self.added.items():
            self.tokens[i] = text.encode()
        self.first = np.zeros(256, np.int32)
        for letter, b in letters.items():
            self.first[b] = ids[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank_of = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        self.words: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN).findall
        self.cut = (regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")").split
                    if self.added else lambda text: [text])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of adjacent parts, NONE where they don't merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at], NONE)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids, as int32 bytes, of words of at most SHORT bytes each."""
        n, size = len(words), np.fromiter(map(len, words), np.int64, len(words))
        width = int(size.max())
        inside = np.arange(width) < size[:, None]
        parts = np.full((n, width + 1), -1, np.int32)
        parts[:, :width][inside] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full((n, width + 1), NONE, np.int32)
        both = inside[:, 1:]
        ranks[:, : width - 1][both] = self.ranks(parts[:, : width - 1][both], parts[:, 1:width][both])
        done, live = np.full((n, width), -1, np.int32), np.arange(n)
        columns = np.arange(width)
        while len(live):
            at = ranks.argmin(1)
            rows = np.arange(len(live))
            low = ranks[rows, at]
            if (over := low == NONE).any():
                done[live[over]] = parts[over, :width]
                keep = ~over
                live, parts, ranks, at, low = live[keep], parts[keep], ranks[keep], at[keep], low[keep]
                rows = np.arange(len(live))
            if not len(live):
                break
            # Delete the boundary between parts `at` and `at + 1`.
            later = columns + (columns > at[:, None])
            parts[:, :width] = np.take_along_axis(parts, later, 1)
            ranks[:, :width] = np.take_along_axis(ranks, columns + (columns >= at[:, None]), 1)
            parts[rows, at] = self.merged[low]
            follows = parts[rows, at + 1] >= 0
            ranks[rows, at] = np.where(follows, self.ranks(parts[rows, at], parts[rows, at + 1]), NONE)
            back = at > 0
            ranks[rows[back], at[back] - 1] = self.ranks(parts[rows[back], at[back] - 1], parts[rows[back], at[back]])
        used = (done >= 0).sum(1)
        return [row[:k].tobytes() for row, k in zip(done, used.tolist(), strict=True)]

    def merge_long(self, word: bytes) -> bytes:
        """The same for a run of any length, in n log n steps."""
        parts = self.first[np.frombuffer(word, np.uint8)].tolist()
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        start = self.ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(r, i) for i, r in enumerate(start) if r != NONE]
        now = [*start, NONE]
        heapq.heapify(heap)
        rank = lambda a, b: int(self.ranks(np.array([parts[a]]), np.array([parts[b]]))[0])
        while heap:
            r, i = heapq.heappop(heap)
            if now[i] != r:
                continue
            gone = after[i]
            parts[i], parts[gone], now[gone] = int(self.merged[r]), -1, NONE
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0:
                    now[a] = rank(a, after[a]) if after[a] < n else NONE
                    if now[a] != NONE:
                        heapq.heappush(heap, (now[a], a))
        return np.array([p for p in parts if p >= 0], np.int32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Merge the words that the cache lacks."""
        if len(self.words) + len(words) > CACHE_WORDS:
            self.words.clear()
        by_width: dict[int, list[str]] = {}
        for w in words - self.words.keys():
            size = len(w.encode())
            if size > SHORT:
                self.words[w] = self.merge_long(w.encode())
            else:
                by_width.setdefault((size + 3) // 4, []).append(w)
        for group in by_width.values():
            for k in range(0, len(group), 20_000):
                some = group[k : k + 20_000]
                self.words.update(zip(some, self.merge_short([w.encode() for w in some]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as int32 bytes; strings of added tokens count as those tokens."""
        pieces = []
        for text in texts:
            own: list[str | int] = []
            for k, run in enumerate(self.cut(text)):
                own += [self.added[run]] if k % 2 else self.split(run)
            pieces.append(own)
        self.learn({p for own in pieces for p in own if p.__class__ is str})
        marks = {i: np.int32(i).tobytes() for i in self.added.values()}
        look = self.words.__getitem__
        return [b"".join(map(look, own)) if not any(a in text for a in self.added)
                else b"".join(marks[p] if p.__class__ is int else look(p) for p in own)
                for own, text in zip(pieces, texts, strict=True)]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids array<int>).

    ``vocabulary`` is the content of a tokenizer file.  A null or empty text
    gives an empty array, repeated rows give equal arrays, an empty table no rows.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voc = _vocabulary(shared.value)
        for batch in batches:
            for a, b in runs(batch["text"], BATCH_BYTES):
                ids = voc.encode([t or "" for t in batch["text"][a:b].to_pylist()])
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][a:b], pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``, the decoded ``ids``, to the rows of :func:`encode`; null ids give an empty text."""
    bound_batches(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voc = _vocabulary(shared.value)
        for batch in batches:
            ids = batch["ids"]
            for k in range(0, len(ids), 256):
                some = ids[k : k + 256]
                flat, ends = some.flatten().to_numpy(), np.cumsum([0, *some.value_lengths().fill_null(0).to_pylist()]).tolist()
                texts = [voc.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][k : k + 256], some, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
