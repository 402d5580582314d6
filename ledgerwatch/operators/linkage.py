"""People whom the bank and its card business hold under separate records.

All pairs of the two tables are a mix of pairs about one person and pairs about
two.  How often each field agrees in either kind is estimated by
expectation-maximisation over all pairs, which needs only the number of pairs
per pattern of agreement.  These numbers come from value counts: the pairs that
agree on some fields are the products of the counts of equal values, summed up.
No pair is formed unless it agrees on a name, phone or email.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("full_name", "phone", "email", "city")
MARKS = ("name_agrees", "phone_agrees", "email_agrees", "city_agrees")
# A pair is listed only if it agrees on one of the first three fields; a shared city alone says little.
IDENTIFYING = 3

Pattern = tuple[bool, ...]


def _keys(records: DataFrame, key: str) -> DataFrame:
    """The fields as compared: without case and outer spaces."""
    return records.select(key, *[F.lower(F.trim(f)).alias(f) for f in FIELDS])


def pattern_counts(left: DataFrame, right: DataFrame) -> dict[Pattern, int]:
    """Number of pairs of a row of ``left`` and one of ``right`` for each pattern of agreement on the fields."""
    chosen = [c for n in range(len(FIELDS) + 1) for c in combinations(range(len(FIELDS)), n)]
    sets = F.array(*[F.struct(F.lit(i).alias("set"), *[(F.col(f) if k in c else F.lit(None).cast("string")).alias(f) for k, f in enumerate(FIELDS)])
                     for i, c in enumerate(chosen)])
    counted = (left.select(*FIELDS, F.lit(1).alias("l"), F.lit(0).alias("r"))
               .unionByName(right.select(*FIELDS, F.lit(0).alias("l"), F.lit(1).alias("r")))
               .select(F.explode(sets).alias("s"), "l", "r"))
    # A null agrees with nothing, so a record counts for a set of fields only if it has them all.
    has_all = reduce(lambda a, b: a | b, [(F.col("s.set") == i) & reduce(lambda a, b: a & b, [F.col(f"s.{FIELDS[k]}").isNotNull() for k in c], F.lit(True))
                                          for i, c in enumerate(chosen)])
    sums = (counted.where(has_all).groupBy("s").agg(F.sum("l").cast("decimal(19,0)").alias("l"), F.sum("r").cast("decimal(19,0)").alias("r"))
            .groupBy("s.set").agg(F.sum(F.col("l") * F.col("r")).alias("pairs")).collect())
    at_least = {frozenset(chosen[r["set"]]): int(r["pairs"]) for r in sums}
    # Pairs that agree on exactly these fields: those that agree on them at least, less those that agree on more.
    exactly: dict[frozenset[int], int] = {}
    for c in map(frozenset, reversed(chosen)):
        exactly[c] = at_least.get(c, 0) - sum(n for more, n in exactly.items() if more > c)
    return {tuple(k in c for k in range(len(FIELDS))): n for c, n in exactly.items()}


def match_probabilities(counts: Mapping[Pattern, int], share: float = 0.01, same: float = 0.9, other: float = 0.1,
                        tolerance: float = 1e-6) -> dict[Pattern, float]:
    """Chance that a pair with each pattern is one person, by expectation-maximisation from the given start.

    Estimates are (k + 1) / (n + 2), which keeps them off 0 and 1.  Ends when
    none changes by more than ``tolerance`` of itself.
    """
    n_fields, total = len(next(iter(counts))), sum(counts.values())
    rates = [share, *[same] * n_fields, *[other] * n_fields]

    def chance(pattern: Pattern) -> float:
        one, two = rates[0], 1 - rates[0]
        for agrees, m, u in zip(pattern, rates[1 : n_fields + 1], rates[n_fields + 1 :], strict=True):
            one *= m if agrees else 1 - m
            two *= u if agrees else 1 - u
        return one / (one + two)

    while True:
        matched = {p: n * chance(p) for p, n in counts.items()}
        all_matched = sum(matched.values())
        new = [(all_matched + 1) / (total + 2)]
        new += [(sum(m for p, m in matched.items() if p[f]) + 1) / (all_matched + 2) for f in range(n_fields)]
        new += [(sum(counts[p] - m for p, m in matched.items() if p[f]) + 1) / (total - all_matched + 2) for f in range(n_fields)]
        settled = all(abs(a - b) <= tolerance * b for a, b in zip(new, rates, strict=True))
        rates = new
        if settled:
            return {p: chance(p) for p in counts}


def customer_record_linkage(customers: DataFrame, card_customers: DataFrame) -> DataFrame:
    """Pairs of a bank and a card record that agree on name, phone or email, with the chance that they are one person."""
    bank, card = _keys(customers, "customer_id"), _keys(card_customers, "card_customer_id")
    chances = match_probabilities(pattern_counts(bank, card))
    b, c = bank.alias("b"), card.alias("c")

    def agrees(field: str) -> Column:
        return F.coalesce(F.col(f"b.{field}") == F.col(f"c.{field}"), F.lit(False))

    # Each pair comes from the first field that it agrees on, so none is there twice.
    joins = []
    for k in range(IDENTIFYING):
        met = b.join(c, F.col(f"b.{FIELDS[k]}") == F.col(f"c.{FIELDS[k]}"))
        for earlier in FIELDS[:k]:
            met = met.where(~agrees(earlier))
        joins.append(met.select("customer_id", "card_customer_id", *[agrees(f).alias(m) for f, m in zip(FIELDS, MARKS, strict=True)]))
    by_number = sorted(chances, key=lambda p: sum(2**k for k, yes in enumerate(p) if yes))
    number = sum((F.col(m).cast("int") * 2**k for k, m in enumerate(MARKS)), F.lit(1))
    return reduce(DataFrame.unionByName, joins).withColumn(
        "match_probability", F.element_at(F.array(*[F.lit(chances[p]) for p in by_number]), number))
