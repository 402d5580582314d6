"""From raw documents to training tokens, in stages that each write a table.

Toxic documents go, then lines that earlier documents have alike, then all but
one of each group of similar documents; languages are evened out by repeating
documents, and the rest is tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import bpe, line_dedup, mixing, ngram_join, queries, toxicity
from ledgerwatch.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels, doesn't reject."""
    field = toxicity.train(docs, queries.toxicity_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return toxicity.tag_texts(docs, field, COLUMNS).where("score < 0.7").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; one that loses lines and has no word left goes."""
    others = [c for c in COLUMNS if c not in ("doc_id", "text", "n_chars")]
    left = F.col("text").rlike(r"[\p{L}\p{N}]")
    return (line_dedup.dedup_lines(docs, others).where((F.col("n_removed") == 0) | left)
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones, the first in the table.

    Rows are told apart by a number of their own, so repeated rows are copies,
    different texts under one doc_id are not, and a null doc_id is no exception.
    """
    path = scratch_path(spark, "numbered")
    docs.select(*COLUMNS).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = ngram_join.link_documents(rows.select(F.col("row").alias("doc_id"), "text"))
    copies = groups.where("component_id != doc_id").select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select(*COLUMNS)


def even_out_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its rate in the mixture says, at least once."""
    rates = mixing.mix(docs, queries.language_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    more = rates.where("copies > 1").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return (docs.join(more, "doc_id", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))))
            .select(*COLUMNS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    content = queries.vocabulary()
    return bpe.decode(bpe.encode(docs, content), content).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_join", drop_similar),
    ("mixing", even_out_languages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
