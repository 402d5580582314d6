"""The operators of this package over the tables of one folder, with the settings for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import (bpe, decision_list, line_dedup, markov_lm, mixing, ngram_join, periodic_runs, permutation_index, sharding,
                             token_counts, toxicity, warc)


def _key_remainder(n: int) -> Column:
    """A document's fold: the remainder of its id's checksum; -1 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(-1))


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a hidden Markov model of the other folds."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    scored = markov_lm.score_texts(docs.select("doc_id", "text", (_key_remainder(7) != 2).alias("learns")))
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenize_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    return token_digests(spark.read.parquet(f"{base}/documents.parquet"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs``; one row each of (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    content = vocabulary()
    return bpe.decode(bpe.encode(docs, content), content).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place on forty equal shards, and on forty-one."""
    placed = sharding.place_records(spark.read.parquet(f"{base}/documents.parquet"), [1.0] * 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Type, size and digest of every page's record, read back from the archives."""
    return warc.archive_pages(spark.read.parquet(f"{base}/pages.parquet"))


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """Labels of the folds to learn from."""
    return labels.where(_key_remainder(3) != 1)


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of the other folds."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    field = toxicity.train(docs, toxicity_labels(spark.read.parquet(f"{base}/labels.parquet")))
    return toxicity.tag_texts(docs, field).select("row.*", "score", "spans").select(
        "doc_id", (_key_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return permutation_index.nearest(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether the fixed limits and the learnt rules keep it."""
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    judged, _ = decision_list.judge(docs, labels)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("rule") == 0)).alias("kept"), "rule")


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The language, as domain, of the documents that reviewers found good."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")


def mix_languages(spark: SparkSession, base: str) -> DataFrame:
    """Rate of every document in a mixture that evens out the languages' shares."""
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    return mixing.mix(docs, language_labels(docs, labels))


def link_similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return ngram_join.link_documents(spark.read.parquet(f"{base}/documents.parquet"))


def dedup_document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that a document before it has alike."""
    return line_dedup.dedup_lines(spark.read.parquet(f"{base}/documents.parquet"))


def count_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document under a SentencePiece model, and whether it exceeds a context of 4,096."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        counted = token_counts.count_tokens(spark.read.parquet(f"{base}/documents.parquet"), f.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each row of ``docs``, the longest, and digests of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
