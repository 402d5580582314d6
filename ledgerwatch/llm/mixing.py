"""Mixing documents to target weights of domains that they belong to by degrees.

A naive Bayes classifier, learnt from labelled documents, gives each document
its share in every domain.  Accelerated projected gradient descent then fits a
rate per document, how often it is to be seen, so that the expected tokens of
each domain match the targets.  Each step sums the domains' totals over all
documents; the documents' rates follow from the few numbers of all steps.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.columns import let, words
from ledgerwatch.session import scratch_path

BUCKETS = 4096
# Labelled documents that the classifier learns from, per domain.
FIT_DOCS = 2000
# Share of its target by which a domain may miss it.
CLOSE = 0.002
# Steps in a row that bring the totals less than a thousandth closer, after which fitting ends.
STALLED = 3
# Independent words that a text's evidence is worth at most.
EVIDENCE = 10


def _numbers(values: list[float]) -> Column:
    """A constant array, as one literal."""
    return F.split(F.lit(",".join(f"{v:.9g}" for v in values)), ",").cast("array<double>")


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def learn_domains(labelled: DataFrame) -> dict[str, list[float]]:
    """Log share of each word bucket by domain, from at most FIT_DOCS rows (doc_id, text, domain) of each."""
    counts = labelled.select("domain", F.explode(F.transform(words(F.lower("text")), _bucket)).alias("b")).groupBy("domain", "b").count().collect()
    domains = sorted({r["domain"] for r in counts})
    total = {d: sum(r["count"] for r in counts if r["domain"] == d) for d in domains}
    table = {d: [log(0.5 / (total[d] + BUCKETS / 2))] * BUCKETS for d in domains}
    for r in counts:
        table[r["domain"]][r["b"]] = log((r["count"] + 0.5) / (total[r["domain"]] + BUCKETS / 2))
    return table


def memberships(docs: DataFrame, table: dict[str, list[float]]) -> DataFrame:
    """(doc_id, n_tokens, shares) per row: the posterior of each domain, in their order in ``table``.

    The classifier weighs every word of a text, but trusts them all together no
    more than EVIDENCE independent ones, so texts of two languages keep a share
    in both.  A text without words belongs to all domains alike.
    """
    rows = [_numbers(r) for r in table.values()]
    mean = lambda b, row: F.aggregate(b, F.lit(0.0), lambda s, x: s + F.get(row, x)) * F.lit(float(EVIDENCE)) / F.greatest(F.size(b), F.lit(EVIDENCE))
    own = let(F.transform(words(F.lower("text")), _bucket),
              lambda b: F.struct(F.size(b).cast("long").alias("n_tokens"), F.array(*[mean(b, r) for r in rows]).alias("logs")))
    odds = let(F.transform("m.logs", lambda x: F.exp(x - F.array_max("m.logs"))),
               lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda s, y: s + y)))
    return docs.select("doc_id", own.alias("m")).select("doc_id", "m.n_tokens", odds.alias("shares"))


def _rate(steps: list[tuple[float, list[float]]], least: float) -> Column:
    """A document's rate after some steps: each first goes on in the last direction, then against its domains' surplus."""
    start = F.lit(max(1.0, float(least)))
    if not steps:
        return start
    taken = F.array(*[F.struct(F.lit(float(lead)).alias("lead"), F.array(*[F.lit(float(v)) for v in move]).alias("move")) for lead, move in steps])
    along = lambda move: F.aggregate(F.zip_with(move, F.col("shares"), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    go = lambda s, step: F.struct(
        F.greatest(F.lit(float(least)), s["rate"] + step["lead"] * (s["rate"] - s["last"]) - along(step["move"])).alias("rate"),
        s["rate"].alias("last"))
    return F.aggregate(taken, F.struct(start.alias("rate"), start.alias("last")), go)["rate"]


def fit_rates(members: DataFrame, weights: list[float], total: float | None = None,
              least: float = 0.0) -> tuple[Column, list[float], list[float]]:
    """Rates for ``members`` whose expected domain totals match ``weights``: the column, the targets and the totals reached.

    ``total``: tokens of the whole mixture, by default those there are; ``least``
    is the lowest rate allowed.  Steps go on until every target is met within
    CLOSE.  Targets out of reach are met as closely as the rates allow, by least
    squares: the steps end after STALLED in a row that hardly help.
    """
    k = len(weights)
    tokens = [F.col("n_tokens") * F.get("shares", F.lit(i)) for i in range(k)]
    n, *held = (float(x or 0) for x in members.agg(F.sum("n_tokens"), *map(F.sum, tokens)).first())
    if not n:
        return _rate([], least), [0.0] * k, [0.0] * k
    goal = [w / sum(weights) * (total or n) for w in weights]
    # Squared misses count relative to the domain's size; steps of one then always descend.
    sizes = [max(h, n * 1e-6) for h in held]
    missed = lambda now: sum((a - b) ** 2 / size for a, b, size in zip(now, goal, sizes, strict=True))
    steps: list[tuple[float, list[float]]] = []
    reached = last = [h * max(1.0, least) for h in held]
    lead, pace, stalled = 0.0, 1.0, 0
    # Only documents above the lowest rate can reduce a surplus, so at first they go further, by what the others can't do.
    bold, free = True, [0.0] * k
    while stalled < STALLED and max(abs(a - b) / max(b, n / 1000) for a, b in zip(reached, goal, strict=True)) >= CLOSE:
        ahead = [a + lead * (a - b) for a, b in zip(reached, last, strict=True)]
        step = lead, [(a - b) / (max(f, n * 1e-6) if bold and f and a > b else size)
                      for a, b, size, f in zip(ahead, goal, sizes, free, strict=True)]
        found = members.withColumn("rate", _rate([*steps, step], least)).agg(
            *[F.sum(F.col("rate") * t) for t in tokens], *[F.sum(F.when(F.col("rate") > least, t).otherwise(0.0)) for t in tokens]).first()
        now = list(found[:k])
        stalled = stalled + 1 if missed(now) > 0.999 * missed(reached) else 0
        if missed(now) > missed(reached):
            # Went too far: step again from the same rates, without a lead.
            lead, pace, bold = 0.0, 1.0, False
            continue
        steps.append(step)
        last, reached, free = reached, now, found[k:]
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        lead, pace = (pace - 1) / faster, faster
    return _rate(steps, least), goal, reached


def mix(docs: DataFrame, labelled: DataFrame, power: float = 0.7, least: float = 1.0) -> DataFrame:
    """Rates that temper the domains' weights to the given ``power`` of their shares.

    ``docs``: doc_id and text; ``labelled``: doc_id and domain of some of them.
    Returns (doc_id, n_tokens, domains, shares, rate, copies, targets, reached)
    per row of ``docs``; ``copies`` rounds the rate up or down by the row's own
    draw, ``targets`` and ``reached`` are the domains' tokens in the whole mixture.  With
    ``least`` at 1 the mixture grows until no document needs to go.  Without
    labelled rows every rate is 1.
    """
    spark = docs.sparkSession
    few = None
    labelled = labelled.where("domain is not null and doc_id is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    for (domain,) in labelled.select("domain").distinct().orderBy("domain").collect():
        own = labelled.where(F.col("domain") == domain).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCS)
        few = own if few is None else few.unionByName(own)
    table = learn_domains(docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")) if few is not None else {}
    table = table or {"all": [0.0] * BUCKETS}
    path = scratch_path(spark, "memberships")
    memberships(docs, table).write.parquet(path)
    members = spark.read.parquet(path)
    have = members.agg(*[F.coalesce(F.sum(F.col("n_tokens") * F.get("shares", F.lit(i))), F.lit(0.0)).alias(f"s{i}") for i in range(len(table))]).first()
    weights = [max(h, 1e-9) ** power for h in have]
    total = max(h * sum(weights) / w for h, w in zip(have, weights, strict=True)) if least >= 1 else None
    rate, targets, reached = fit_rates(members, weights, total, least)
    draw = (F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) + 0.5) / (1 << 30)
    return members.withColumn("rate", rate).select(
        "doc_id", "n_tokens", F.array(*[F.lit(d) for d in table]).alias("domains"), "shares", "rate",
        F.floor(F.col("rate") + draw).cast("int").alias("copies"),
        _numbers(targets).alias("targets"), _numbers(reached).alias("reached"))
