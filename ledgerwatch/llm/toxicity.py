"""Toxic spans tagged by a linear-chain conditional random field.

Labels mark whole documents, so tokens are labelled first: over all labelled
documents it is counted in how many toxic and clean ones a word, or a word's
beginning, occurs, and a toxic document's tokens with a marked excess of the
former are its offending ones.  The field learns from tokens labelled so.  Its
forward-backward marginals give the offending spans and, taken together, the
document's score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import bound_batches, coded, runs, words_of
from ledgerwatch.llm.chains import Walk, backward, forward
from ledgerwatch.session import scratch_path

FEATURES = 1 << 18
BEGINNINGS = (3, 4, 5)
EDGES = b"".join(bytes([b]) for b in range(33, 127) if not chr(b).isalnum())
# Features are counted in at most so many labelled documents of each label.
LEARN_DOCS = 12_000
# The field is fitted to at most so many documents of each label, of at most so many words.
FIT_DOCS, FIT_WORDS = 1500, 3000
FIT_ROUNDS = 25
# A feature speaks for toxic tokens from this log ratio of its shares in toxic and clean documents.
EXCESS = 2.0
BATCH_BYTES = 2_000_000


@lru_cache(50_000)
def features(word: bytes) -> tuple[int, ...]:
    """Hashed word and beginnings of a word, without punctuation at its ends; 0 stands for none."""
    word = word.strip(EDGES)
    return (crc32(word) % FEATURES or 1, *((crc32(word[:k], k) % FEATURES or 1) if len(word) > k else 0 for k in BEGINNINGS))


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each feature occurs."""
    seen = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for a, b in runs(batch["text"], BATCH_BYTES):
            for text, toxic in zip(batch["text"][a:b].to_pylist(), batch["toxic"][a:b].to_pylist(), strict=True):
                seen[toxic, list({f for w in set(words_of(text)) for f in features(w)})] += 1
    used = np.flatnonzero(seen.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[1, used]), pa.array(seen[0, used])], ["feature", "toxic", "clean"])


def _signature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hash of a text's word triples, which most near copies of it share."""
    for batch in batches:
        sign = []
        for text in batch["text"]:
            w = words_of(text.as_py())
            sign.append(min((crc32(b" ".join(w[k : k + 3])) for k in range(max(1, len(w) - 2))), default=0))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(sign, pa.int64())], ["doc_id", "toxic", "sign"])


class Field:
    """Weights of a field with the tags clean (0) and toxic (1)."""

    def __init__(self, weights: np.ndarray, step: np.ndarray):
        self.weights, self.step = weights, step
        self.slope, self.base = 1.0, 0.0

    def emissions(self, words: list[bytes]) -> np.ndarray:
        return self.weights[np.array([features(w) for w in words], np.int64).reshape(len(words), 1 + len(BEGINNINGS))].sum(1)

    def odds(self, emitted: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability of being toxic, and each text's evidence: log odds of its likelier tokens together.

        Tokens that are hardly toxic don't add up, so a long clean text scores like a short one.
        """
        walk = Walk(sizes)
        weights = np.ones((len(emitted), 2))
        weights[:, 1] = np.exp(np.clip(emitted, -30, 30))[walk.at]
        ahead, scales = forward(weights.copy(), walk, START, np.exp(self.step))
        marks, _ = backward(ahead, scales, weights, walk, np.exp(self.step))
        toxic = np.empty(len(emitted))
        toxic[walk.at] = marks[:, 1]
        odds, some = toxic / np.maximum(1 - toxic, 1e-9), sizes > 0
        starts, found = (np.cumsum(sizes) - sizes)[some], np.full(len(sizes), -20.0)
        if len(starts):
            likely = np.add.reduceat(np.where(toxic > 0.1, odds, 0), starts)
            found[some] = np.log(np.maximum(likely, np.maximum.reduceat(odds, starts)) + 1e-9)
        return toxic, found

    def score(self, odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * odds, -500, 500)))


START = np.array([0.9, 0.1])


def _fit(texts: list[str], toxic: np.ndarray, excess: np.ndarray) -> Field:
    """Gradient ascent on the likelihood of the labelled tokens, then a logistic curve over the documents' odds."""
    words, codes, sizes = coded([words_of(t) for t in texts])
    own = np.array([features(w) for w in words], np.int64).reshape(len(words), 1 + len(BEGINNINGS))
    offends = np.where(own > 0, excess[own], -np.inf).max(1, initial=-np.inf) >= EXCESS
    tags = offends[codes] & np.repeat(toxic > 0, sizes)
    field = Field(np.clip(excess, -3, 5) - 1.5, np.log(np.array([[0.98, 0.02], [0.9, 0.1]])))
    field.weights[0] = 0
    walk = Walk(sizes)
    tagged = np.bincount(codes, tags, len(words))
    follows = np.ones(len(codes), bool)
    follows[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    seen = np.bincount(2 * np.roll(tags, 1)[follows] + tags[follows], minlength=4).reshape(2, 2)
    speed = np.full(FEATURES, 1e-3)
    for _ in range(FIT_ROUNDS if len(codes) else 0):
        weights = np.ones((len(codes), 2))
        weights[:, 1] = np.exp(np.clip(field.emissions(words), -30, 30))[codes][walk.at]
        ahead, scales = forward(weights.copy(), walk, START, np.exp(field.step))
        marks, steps = backward(ahead, scales, weights, walk, np.exp(field.step))
        expected = np.bincount(codes[walk.at], marks[:, 1], len(words))
        slope = np.bincount(own.ravel(), np.repeat(tagged - expected, own.shape[1]), FEATURES) - 0.02 * field.weights
        slope[0] = 0
        speed += slope**2
        field.weights += 0.5 * slope / np.sqrt(speed)
        field.step += 0.5 * (seen - steps) / (1 + seen.sum(1, keepdims=True))
    _, odds = field.odds(field.emissions(words)[codes], sizes)
    odds = np.clip(odds, -20, 20)
    for _ in range(200 if len(texts) else 0):
        miss = toxic - field.score(odds)
        x = np.stack([np.ones(len(odds)), odds])
        p = field.score(odds)
        bend = (x * (p * (1 - p))) @ x.T + 0.5 * np.eye(2)
        move = np.linalg.solve(bend, x @ miss - 0.01 * np.array([field.base, field.slope - 1]))
        field.base, field.slope = field.base + np.clip(move[0], -1, 1), max(0.05, field.slope + np.clip(move[1], -1, 1))
        if abs(move).max() < 1e-6:
            break
    return field


def pick(labels: DataFrame) -> DataFrame:
    """At most LEARN_DOCS rows (doc_id, toxic) of each label, by the hash of their ids."""
    marks = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    some = [marks.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_DOCS) for k in (0, 1)]
    return some[0].unionByName(some[1])


def train(docs: DataFrame, labels: DataFrame) -> Field:
    """Fit a field to the ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) mark.

    Of near copies, one document counts, so that a page copied a thousand times
    doesn't make its words look toxic.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = scratch_path(spark, "labelled")
    labelled = docs.select("doc_id", "text").join(F.broadcast(pick(labels)), "doc_id")
    labelled.write.parquet(path)
    labelled = spark.read.schema(f"doc_id {labelled.schema['doc_id'].dataType.simpleString()}, text string, toxic int").parquet(path)
    one = (labelled.mapInArrow(_signature, labelled.select("doc_id", "toxic").schema.add("sign", "long"))
           .groupBy("toxic", "sign").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    path = scratch_path(spark, "labelled-once")
    labelled.join(F.broadcast(one), "doc_id", "left_semi").write.parquet(path)
    labelled = spark.read.schema(labelled.schema).parquet(path)
    counts = (labelled.select("text", "toxic").mapInArrow(_presence, "feature long, toxic long, clean long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow().to_pydict())
    toxic, clean = np.zeros(FEATURES), np.zeros(FEATURES)
    toxic[counts["feature"]], clean[counts["feature"]] = counts["toxic"], counts["clean"]
    total = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    usual = (total.get(1, 0) + 1) / (total.get(0, 0) + 1)
    excess = np.log((toxic + 4 * usual) / (clean + 4) / usual)
    few = labelled.where(F.size(F.split("text", " ")) <= FIT_WORDS)
    some = [few.where(F.col("toxic") == k).select("text", "toxic", F.xxhash64("doc_id").alias("draw")).orderBy("draw").limit(FIT_DOCS).toArrow()
            for k in (0, 1)]
    texts, tags = [t for x in some for t in x["text"].to_pylist()], [t for x in some for t in x["toxic"].to_pylist()]
    return _fit(texts, np.array(tags, float), excess)


def _spans(text: str, toxic: np.ndarray) -> list[tuple[int, int]]:
    """Character offsets of the tokens that are toxic more likely than not."""
    out, at, raw = [], 0, text.encode("utf-8", "replace")
    low, chars, counted = raw.lower(), 0, 0
    for word, p in zip(low.split(), toxic, strict=True):
        at = low.index(word, at)
        if p > 0.5:
            chars += len(raw[counted:at].decode("utf-8"))
            counted = at
            out.append((chars, chars + len(word.decode("utf-8"))))
        at += len(word)
    return out


def tag_texts(docs: DataFrame, field: Field, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(row, score, spans) per row of ``docs``, where ``row`` is a struct of the columns to ``carry``.

    ``spans`` holds the [start, end) character offsets of offending tokens.  A
    null, empty or blank text has no spans and the lowest score there is.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    place = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shared.value
        for batch in batches:
            column = batch["row"].field("text") if "text" in carry else batch["text"]
            for a, b in runs(column, BATCH_BYTES):
                texts = column[a:b].to_pylist()
                words, codes, sizes = coded([words_of(t) for t in texts])
                toxic, odds = now.odds(now.emissions(words)[codes] if words else np.zeros(0), sizes)
                ends = np.cumsum(sizes)
                found = np.bincount(np.repeat(np.arange(b - a), sizes), toxic > 0.5, b - a) > 0
                spans = [[{"start": s, "end": e} for s, e in _spans(texts[k], toxic[ends[k] - sizes[k] : ends[k]])] if found[k] else []
                         for k in range(b - a)]
                yield pa.RecordBatch.from_arrays([batch["row"][a:b], pa.array(now.score(np.clip(odds, -20, 20))), pa.array(spans, pa.list_(place))],
                                                 ["row", "score", "spans"])

    rows = docs.select(F.struct(*carry).alias("row"), *([] if "text" in carry else ["text"]))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double, spans array<struct<start:int,end:int>>")
