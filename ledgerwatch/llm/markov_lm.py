"""A hidden Markov language model trained and applied by Spark.

Hidden states emit word classes, of which there is a fixed number, and a class
emits its words by their counts in the training texts:

    P(word | state) = P(class of word | state) * (count + 1) / (words of class + distinct words of class + 1)

The class tables are small enough to send to every task, while the word counts,
which grow with the corpus, stay in a table and reach the texts by a join.
Baum-Welch expectations are summed over the training texts by Spark, and the
scaled forward recursion gives the exact probability of a whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import bound_batches, coded, runs, words_of
from ledgerwatch.llm.chains import Walk, backward, forward
from ledgerwatch.session import scratch_path

STATES = 8
CLASSES = 8192
# The end of a text is a token of its own; no word is empty.
END = b""
# Most frequent words, whose counts each task holds; all others get theirs by a join.
FREQUENT = 200_000
# The first pass over the texts learns from slices that double in size, the first two 1/32 of the texts each.
DOUBLINGS = 5
# Rounds over all texts after that.
ROUNDS = 2
BATCH_BYTES = 4_000_000


def word_class(word: bytes) -> int:
    """Short words by themselves, longer ones by how they begin and end; 0 is the end of a text."""
    if not word:
        return 0
    return 1 + crc32(word if len(word) <= 4 else word[:2] + b"." + word[-3:]) % (CLASSES - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        words = list(seen)
        out = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(map(word_class, words), pa.int32()),
                                          pa.array(seen.values(), pa.int64())], ["word", "class", "n"])
        seen.clear()
        return out

    for batch in batches:
        for text in batch["text"]:
            seen.update(words_of(text.as_py()))
            seen[END] += 1
            if len(seen) > 1_000_000:
                yield flush()
    if seen:
        yield flush()


def count_words(texts: DataFrame) -> DataFrame:
    """(word, class, n) over all texts, with one end for each text."""
    return (texts.select("text").mapInArrow(_count, "word binary, class int, n long")
            .groupBy("word", "class").agg(F.sum("n").alias("n")))


def _encoder(frequent: dict[bytes, int]):
    """Texts to class sequences, with what the frequent words add and the other words by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch["text"], BATCH_BYTES):
                words, codes, sizes = coded([[*words_of(t), END] for t in batch["text"][a:b].to_pylist()])
                found = np.fromiter((frequent.get(w, -1) for w in words), np.int64, len(words))
                classes = np.fromiter(map(word_class, words), np.uint16, len(words))[codes].tobytes()
                row, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
                known, rare = found[codes] >= 0, found[codes] < 0
                logs = np.bincount(row, np.where(known, np.log10(np.maximum(found[codes], 0) + 1), 0), len(sizes))
                pairs, times = np.unique(row[rare] * len(words) + codes[rare], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(len(sizes) + 1) * len(words)).astype(np.int32))
                names = pa.array([words[k] for k in (pairs % len(words)).tolist()], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][a:b] for c in ("row", "doc_id", "learns")), pa.array(sizes), pa.array(logs),
                     pa.array(np.bincount(row, known, len(sizes)).astype(np.int64)),
                     pa.array([classes[2 * (e - n) : 2 * e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary()),
                     pa.ListArray.from_arrays(cuts, names), pa.ListArray.from_arrays(cuts, pa.array(times))],
                    ["row", "doc_id", "learns", "n_tokens", "logs", "known", "classes", "words", "times"])

    return run


class Model:
    """Start, step and emission probabilities of the states."""

    def __init__(self, usual: np.ndarray, seed: int = 1):
        """``usual``: how often each class occurs, never 0."""
        draw = np.random.default_rng(seed)
        self.usual = usual / usual.sum()
        self.start = np.full(STATES, 1 / STATES)
        self.step = np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES)
        self.emit = self.usual[:, None] * np.exp(0.5 * draw.standard_normal((len(usual), STATES)))
        self.emit /= self.emit.sum(0)

    def expect(self, classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, steps and emissions in some sequences."""
        walk = Walk(sizes)
        visited = classes[walk.at]
        weights = self.emit[visited]
        ahead, scales = forward(weights.copy(), walk, self.start, self.step)
        seen, steps = backward(ahead, scales, weights, walk, self.step)
        emitted = np.stack([np.bincount(visited, seen[:, s], len(self.emit)) for s in range(STATES)], 1)
        return seen[: len(sizes)].sum(0), steps, emitted

    def learn(self, start: np.ndarray, steps: np.ndarray, emitted: np.ndarray) -> None:
        """New probabilities from expected counts; a little of the usual share keeps every class possible."""
        self.start = (start + 0.1) / (start + 0.1).sum()
        self.step = (steps + 0.1) / (steps + 0.1).sum(1, keepdims=True)
        self.emit = emitted + self.usual[:, None] * (10 + 0.001 * emitted.sum(0))
        self.emit /= self.emit.sum(0)

    def score(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 probability of each class sequence."""
        walk = Walk(sizes)
        _, scales = forward(self.emit[classes[walk.at]], walk, self.start, self.step)
        return walk.per_sequence(np.log10(scales))


def _sequences(column: pa.Array, most: int = 1_000_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for a, b in runs(column, most):
        some = column[a:b].to_pylist()
        yield a, b, np.frombuffer(b"".join(some), np.uint16), np.fromiter((len(x) // 2 for x in some), np.int64, b - a)


def train(encoded: DataFrame, usual: np.ndarray) -> Model:
    """Baum-Welch over all of ``encoded``, with the expected counts summed by Spark in every round.

    In the first pass each text is seen once, in slices drawn at random, and the
    model learns after each slice; early slices are small, as they only need to
    tell the states apart.  Then come ROUNDS rounds over all texts.
    """
    model = Model(usual)
    states = [f"s{s}" for s in range(STATES)]
    draw = F.pmod(F.xxhash64("row"), F.lit(1 << DOUBLINGS))
    ends = [0, *(1 << k for k in range(DOUBLINGS + 1))]
    slices = [encoded.where((draw >= a) & (draw < b)) for a, b in pairwise(ends)]
    for texts in [*slices, *[encoded] * ROUNDS]:
        now = encoded.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + STATES + CLASSES, STATES))
            for batch in batches:
                for _, _, classes, sizes in _sequences(batch["classes"]):
                    first, steps, emitted = now.value.expect(classes, sizes)
                    total += np.concatenate([first[None], steps, emitted])
            used = np.flatnonzero(total.sum(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, s]) for s in range(STATES))], ["k", *states])

        rows = (texts.select("classes").mapInArrow(run, "k long, " + ", ".join(f"{s} double" for s in states))
                .groupBy("k").agg(*[F.sum(s).alias(s) for s in states]).toArrow())
        total = np.zeros((1 + STATES + CLASSES, STATES))
        total[rows["k"].to_numpy()] = np.stack([rows[s].to_numpy() for s in states], 1)
        if len(rows):
            model.learn(total[0], total[1 : 1 + STATES], total[1 + STATES :])
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on the rows of ``docs`` where ``learns`` is true and score every row.

    ``docs`` holds doc_id, text and learns.  Returns (doc_id, learns, n_tokens,
    n_known, train_tokens, base_score, score), one row for each row of ``docs``:
    ``base_score`` is the log10 probability under smoothed word counts alone,
    ``score`` under the model.  A null text counts as empty and has just its
    end; a null in ``learns`` counts as false.  With nothing to learn from,
    every word is unknown.  Repeated rows are scored alike.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select("doc_id", "text", F.coalesce("learns", F.lit(False)).alias("learns"))
    path = scratch_path(spark, "word-counts")
    count_words(docs.where("learns")).write.parquet(path)
    counts = spark.read.schema("word binary, class int, n long").parquet(path)
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow().to_pydict()
    n, v = np.zeros(CLASSES), np.zeros(CLASSES)
    n[by_class["class"]], v[by_class["class"]] = by_class["n"], by_class["v"]
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").toArrow().to_pydict()
    frequent = spark.sparkContext.broadcast(dict(zip(top["word"], top["n"], strict=True)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    path = scratch_path(spark, "class-sequences")
    (docs.withColumn("row", F.monotonically_increasing_id())
     .mapInArrow(lambda batches: _encoder(frequent.value)(batches),
                 f"row long, doc_id {kind}, learns boolean, n_tokens long, logs double, known long, "
                 "classes binary, words array<binary>, times array<long>").write.parquet(path))
    encoded = spark.read.parquet(path)

    within = np.log10(n + v + 1)
    model = spark.sparkContext.broadcast((train(encoded.where("learns"), n + v + 1), within))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hidden, less = model.value
        for batch in batches:
            for a, b, classes, sizes in _sequences(batch["classes"]):
                row = np.repeat(np.arange(b - a), sizes)
                chain = hidden.score(classes, sizes) - np.bincount(row, less[classes], b - a)
                yield pa.RecordBatch.from_arrays([*(c[a:b] for c in batch.columns[:-1]), pa.array(chain)],
                                                 [*batch.schema.names[:-1], "chain"])

    chained = encoded.select("row", "doc_id", "learns", "n_tokens", "logs", "known", "classes").mapInArrow(
        run, f"row long, doc_id {kind}, learns boolean, n_tokens long, logs double, known long, chain double")
    others = (encoded.select("row", F.inline(F.arrays_zip("words", "times"))).withColumnRenamed("words", "word")
              .join(counts.select("word", "n"), "word")
              .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"), F.sum("times").alias("others")))
    train_tokens, distinct = int(n.sum()), int(v.sum())
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0))
    return chained.join(others, "row", "left").select(
        "doc_id", "learns", "n_tokens", (F.col("known") + F.coalesce("others", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (logs + F.col("chain")).alias("score"))
