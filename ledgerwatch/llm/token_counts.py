"""Token counts of texts under a SentencePiece model, without encoding the texts.

No piece of these models reaches past the white space before a word, so a text
splits into pre-tokens whose pieces don't depend on each other.  Each distinct
pre-token of the corpus is encoded once; a text's count is the sum over its
pre-tokens of frequency times pieces.

The commonest pre-tokens, a bounded number, are handed to every task.  The rest
meet their piece counts in a join, where none of them is common enough to weigh
on one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerwatch.llm.batches import bound_batches
from ledgerwatch.session import scratch_path

# Pre-tokens handed to every task, and the most characters of each: some MB as a rule, 50 MB at most.
COMMON, COMMON_CHARS = 200_000, 64
# Distinct pre-tokens that a task holds before it passes their counts on.
HELD = 200_000

PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")


def pre_tokens(text: str) -> list[str]:
    """The parts of a text that are encoded independently; a text begins as if after a space."""
    return PRE_TOKEN.findall(" " + text.replace("▁", " ")) if text else []


@lru_cache(maxsize=2)
def _processor(model: bytes) -> SentencePieceProcessor:
    found = SentencePieceProcessor(model_proto=model)
    pieces = map(found.id_to_piece, range(len(found)))
    if any("\n" in p or "▁" in p.lstrip("▁") for p in pieces) or found.encode(" a  b ") != found.encode("▁a▁▁b▁"):
        raise ValueError("pieces of this model reach across white space or drop it")
    return found


def _piece_counts(words: list[str], model: bytes) -> list[int]:
    # A line feed in front keeps the model from adding a space to the word; with the space before it, it makes two pieces.
    return [len(ids) - 2 for ids in _processor(model).encode(["\n" + w for w in words], num_threads=1)]


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pre-token with the number of times that it occurs, added up within a task as far as memory allows."""
    seen: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(seen.keys(), pa.string()), "uses": pa.array(seen.values(), pa.int64())})

    for batch in batches:
        for text in batch["text"]:
            seen.update(pre_tokens(text.as_py() or ""))
            if len(seen) > HELD:
                yield passed_on()
                seen.clear()
    yield passed_on()


def piece_table(docs: DataFrame, model: bytes) -> DataFrame:
    """Every distinct pre-token of ``docs`` (text): word, uses in all texts, and the pieces it is made of."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("pieces", pa.array(_piece_counts(batch["word"].to_pylist(), model), pa.int64()))

    words = docs.select("text").mapInArrow(_distinct, "word string, uses long")
    return words.groupBy("word").agg(F.sum("uses").alias("uses")).mapInArrow(encode, "word string, uses long, pieces long")


def count_tokens(docs: DataFrame, model: bytes, common: int = COMMON) -> DataFrame:
    """Size and token count of each row of ``docs`` (doc_id, text) under the SentencePiece ``model`` file's content.

    Returns one row each of (doc_id, n_bytes, n_tokens).  The count is that of
    the library without begin and end tokens; strings such as ``<s>`` in a text
    are ordinary text.  A null text counts as empty, with no bytes and tokens.
    Repeated ids and rows stay as they are, other columns are ignored.
    ``common`` is the number of pre-tokens handed to every task.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = scratch_path(spark, "pieces")
    piece_table(docs, model).write.parquet(path)
    pieces = spark.read.parquet(path)
    top = pieces.where(F.length("word") <= COMMON_CHARS).orderBy(F.desc("uses"), "word").limit(common).toArrow()
    frequent = spark.sparkContext.broadcast(dict(zip(top["word"].to_pylist(), top["pieces"].to_pylist(), strict=True)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            sums, rest = [], []
            for text in batch["text"]:
                uses = Counter(pre_tokens(text.as_py() or ""))
                sums.append(sum(n * known.get(w, 0) for w, n in uses.items()))
                rest.append([(w, n) for w, n in uses.items() if w not in known])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()).fill_null(0),
                "sum": pa.array(sums, pa.int64()), "rest": pa.array(rest, pa.map_(pa.string(), pa.int64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(add_up, f"doc_id {kind}, n_bytes long, sum long, rest map<string, long>")
    path = scratch_path(spark, "token-sums")
    counted.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    rare = (rows.select("row", F.explode("rest").alias("word", "n")).join(pieces.select("word", "pieces"), "word")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("more")))
    return rows.drop("rest").join(rare, "row", "left").select(
        "doc_id", "n_bytes", (F.col("sum") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
