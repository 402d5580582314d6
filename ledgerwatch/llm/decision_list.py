"""Quality rules learnt as an ordered list of threshold conjunctions.

Sequential covering: a rule grows by the threshold that gains most on the
labelled rows it still covers, loses conditions again that don't hold on rows
kept aside, and takes the rows it covers out of the next rule's sight.  All
statistics are grouped counts by Spark; the list itself becomes one ordered
conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.columns import let, repeated_lines, repeated_words, words
from ledgerwatch.session import scratch_path

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_capitals", "n_digits", "n_marks"]
# What rules may test: shares of words and characters, so that a text's length alone says little.
TESTS = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "dup_lines": "n_dup_lines",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
}
QUANTILES = [0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.98, 0.99, 0.995]
MOST_RULES, MOST_CONDITIONS = 8, 3
# A rule must reject so rightly on the rows kept aside, and cover so many bad ones while growing.
PRECISION, SUPPORT = 0.9, 8


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, MEASURES...) for every row; a null text measures 0 throughout."""
    text = F.coalesce("text", F.lit(""))
    own = lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
                             repeated_words(w).alias("n_repeat_words"), F.size(F.array_distinct(w)).alias("n_distinct"))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return docs.select(
        "doc_id", let(words(F.col("text")), own).alias("w"), count("[#*$%&|<>]").alias("n_symbols"), repeated_lines(F.col("text")).alias("n_dup_lines"),
        count(r"\p{Lu}").alias("n_capitals"), count("[0-9]").alias("n_digits"), count("[!?]").alias("n_marks"),
    ).select("doc_id", *[(F.col(f"w.{m}") if m in ("n_words", "word_chars", "n_repeat_words", "n_distinct") else F.col(m)).cast("long").alias(m)
                         for m in MEASURES])


@dataclass(frozen=True)
class Condition:
    """``test`` above its ``cut``, or at most that."""

    test: str
    cut: float
    above: bool
    # Place of the test and of the cut among the candidates.
    at: int
    bin: int

    def column(self) -> Column:
        value = F.expr(TESTS[self.test])
        return value > self.cut if self.above else value <= self.cut

    def binned(self) -> Column:
        value = F.get("bins", F.lit(self.at))
        return value > self.bin if self.above else value <= self.bin

    def __str__(self) -> str:
        return f"{self.test} {'>' if self.above else '<='} {self.cut:g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.binned() for c in rule], F.lit(True))


def _grow(rows: DataFrame, cuts: list[list[float]]) -> Rule:
    """The conjunction that greedy gains lead to."""
    rule: Rule = ()
    names = list(TESTS)
    while len(rule) < MOST_CONDITIONS:
        counts: dict[tuple[int, int], tuple[int, int]] = {
            (r["pos"], r["col"]): (r["bad"], r["n"] - r["bad"]) for r in
            rows.where(_all(rule)).select(F.posexplode("bins"), "bad").groupBy("pos", "col").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")).collect()}
        total = [sum(v[k] for (pos, _), v in counts.items() if pos == 0) for k in (0, 1)]
        if not total[0] or not total[1]:
            break
        before, best = log2(total[0] / sum(total)), (0.0, None)
        for at, own in enumerate(cuts):
            low = [0, 0]
            for bin_, cut in enumerate(own):
                low = [a + b for a, b in zip(low, counts.get((at, bin_), (0, 0)), strict=True)]
                for above, (bad, good) in ((False, low), (True, [a - b for a, b in zip(total, low, strict=True)])):
                    if bad >= SUPPORT:
                        gain = bad * (log2(bad / (bad + good)) - before)
                        best = max(best, (gain, Condition(names[at], cut, above, at, bin_)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule += (best[1],)
    return rule


def _prune(rule: Rule, aside: DataFrame) -> tuple[Rule, float]:
    """The rule's beginning that is worth most on rows kept aside, and its precision there."""
    found = aside.agg(*[F.struct(F.coalesce(F.sum(F.when(_all(rule[:k]), F.col("bad"))), F.lit(0)).alias("bad"),
                                 F.count(F.when(_all(rule[:k]), 1)).alias("n")).alias(f"r{k}") for k in range(1, len(rule) + 1)]).first()
    worth = [((2 * r["bad"] - r["n"]) / (r["n"] + 2), r["bad"] / max(r["n"], 1)) for r in found]
    k = max(range(len(rule)), key=lambda i: worth[i][0])
    return rule[: k + 1], worth[k][1]


def learn(labelled: DataFrame) -> list[Rule]:
    """Rules that find the bad rows of ``labelled`` (MEASURES..., bad 0 or 1), in order.

    No rows, or none of one kind, give no rules.
    """
    spark = labelled.sparkSession
    tests = labelled.select("bad", *[F.expr(e).cast("double").alias(t) for t, e in TESTS.items()])
    found = tests.agg(*[F.percentile_approx(t, QUANTILES, 10_000).alias(t) for t in TESTS]).first()
    if found[0] is None:
        return []
    cuts = [sorted(set(found[t])) for t in TESTS]
    below = lambda test, own: sum((F.when(F.col(test) > c, 1).otherwise(0) for c in own), F.lit(0))
    bins = F.array(*[below(t, own) for t, own in zip(TESTS, cuts, strict=True)])
    path = scratch_path(spark, "rule-bins")
    tests.select("bad", bins.alias("bins"), (F.rand(7) < 1 / 3).alias("aside")).write.parquet(path)
    rows, rules = spark.read.parquet(path), []
    while len(rules) < MOST_RULES:
        rule = _grow(rows.where("not aside"), cuts)
        if not rule:
            break
        rule, precision = _prune(rule, rows.where("aside"))
        if precision < PRECISION:
            break
        rules.append(rule)
        rows = rows.where(~_all(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a measured row, from 1; 0 where none does."""
    out = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(reduce(lambda a, b: a & b, [c.column() for c in rule]), k).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """Measure ``docs``, learn rules from ``labels`` (doc_id, quality 1 or 0), and apply them.

    Returns (doc_id, MEASURES..., rule) with one row for each of ``docs``, and
    the rules.  Labels that are null or of unknown documents are passed over.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "measures")
    measure(docs).write.parquet(path)
    measured = spark.read.parquet(path)
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    rules = learn(measured.join(marks, "doc_id"))
    return measured.withColumn("rule", verdict(rules)), rules
