"""Similarity join of texts on word n-grams by vertical partitioning.

The hashes of all n-grams are cut into fragments.  One task sees all texts'
n-grams of one fragment, and so finds which of them several texts share, and
how many do.  A text can only have a partner if nearly all of its n-grams are
shared, which leaves few texts.  Their candidate pairs come from the rarest
shared n-grams; the overlap of a pair is counted part by part of the n-gram
order and summed.

Large groups of near copies never become all pairs: texts link to one
representative first, and only pairs that lie in different groups after that
are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import bound_batches, coded, runs, words_of
from ledgerwatch.plans.components import connected_components
from ledgerwatch.session import scratch_path

WORDS = 5
PERCENT = 75
# Bits of an n-gram's hash that the join compares; the first PART_BITS name its part.
GRAM_BITS, PART_BITS = 54, 3
# N-grams that one fragment holds, and bits of the fewest fragments.
FRAGMENT_GRAMS, LEAST_BITS = 4_000_000, 6
# Sets of one group that are compared at once with others that may belong to it.
BLOCK_SETS = 1000
BATCH_BYTES = 4_000_000


def gram_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's n-grams; a shorter text is one n-gram, one without words has none."""
    words, codes, sizes = coded([words_of(t) for t in texts])
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[codes]
    step = np.uint64(0x9E3779B97F4A7C15)
    rolled = own[: max(0, len(own) - WORDS + 1)].copy()
    for k in range(1, WORDS):
        rolled = rolled * step + own[k : k + len(rolled)]
    rolled ^= rolled >> np.uint64(29)
    rolled *= np.uint64(0xBF58476D1CE4E5B9)
    rolled ^= rolled >> np.uint64(32)
    out, start = [], 0
    for n in sizes.tolist():
        if n >= WORDS:
            out.append(np.unique(rolled[start : start + n - WORDS + 1]))
        else:
            out.append(np.array([xxhash.xxh3_64_intdigest(own[start : start + n].tobytes(), n)][: min(n, 1)], np.uint64))
        start += n
    return out


def _digest(grams: np.ndarray) -> int | None:
    """One number for a whole set, null for the empty one."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63) if len(grams) else None


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in runs(batch["text"], BATCH_BYTES):
            sets = gram_sets(batch["text"][a:b].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], pa.array(map(len, sets), pa.int64()), pa.array(map(_digest, sets), pa.int64())],
                                             ["doc_id", "n_shingles", "set_id"])


def _cut(bits: int):
    """Texts to rows of (fragment, packed sets): whose n-grams they are, how many each has, and their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch["text"], BATCH_BYTES):
                sets = {d: g for g in gram_sets(batch["text"][a:b].to_pylist()) if (d := _digest(g)) is not None}
                if not sets:
                    continue
                grams = np.concatenate(list(sets.values())) >> np.uint64(64 - GRAM_BITS)
                owner = np.repeat(np.arange(len(sets)), [len(g) for g in sets.values()])
                ids = np.fromiter(sets, np.int64, len(sets))
                fragment = (grams >> np.uint64(GRAM_BITS - bits)).astype(np.int64)
                order = np.argsort(fragment, kind="stable")
                cuts = np.searchsorted(fragment[order], np.arange((1 << bits) + 1))
                rows = []
                for f in np.flatnonzero(np.diff(cuts)).tolist():
                    some = order[cuts[f] : cuts[f + 1]]
                    who, times = np.unique(owner[some], return_counts=True)
                    rest = grams[some] & np.uint64((1 << 48) - 1)
                    rows.append((f, ids[who].tobytes(), times.astype(np.int32).tobytes(), (rest >> np.uint64(16)).astype(np.uint32).tobytes(), rest.astype(np.uint16).tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 4], strict=True)],
                                                 ["fragment", "sets", "times", "high", "low"])

    return run


def _shared(bits: int):
    """Of one fragment, the n-grams that several sets hold: a row for each of these sets, with how many hold each."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        grams = join("high", np.uint32).astype(np.int64) << 16 | join("low", np.uint16)
        owner = np.repeat(join("sets", np.int64), join("times", np.int32))
        order = np.argsort(grams, kind="stable")
        grams, owner = grams[order], owner[order]
        same = grams[1:] == grams[:-1]
        several = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        grams, owner = grams[several], owner[several]
        order = np.lexsort((owner, grams))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        grams, owner = grams[new], owner[new]
        _, at, times = np.unique(grams, return_inverse=True, return_counts=True)
        keep = times[at] > 1
        grams, owner, times = grams[keep], owner[keep], times[at][keep]
        order = np.argsort(owner, kind="stable")
        ids, starts = np.unique(owner[order], return_index=True)
        cuts = pa.array(np.append(starts, len(order)).astype(np.int32))
        top = key[0].as_py() >> (bits - (GRAM_BITS - 48)) << 48
        return pa.table({"set_id": ids, "grams": pa.ListArray.from_arrays(cuts, pa.array(grams[order] | top)),
                         "times": pa.ListArray.from_arrays(cuts, pa.array(times[order].astype(np.int32)))})

    return run


def _links(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar enough: partial overlaps, summed."""
    size = F.size(F.array_intersect("a_grams", "b_grams"))
    side = lambda s: parts.select(F.col("set_id").alias(s), "part", F.col("n").alias(f"{s}_n"), F.col("grams").alias(f"{s}_grams"))
    return (pairs.join(side("b"), "b").join(side("a"), ["a", "part"])
            .groupBy("a", "b").agg(F.sum(size).alias("both"), F.first("a_n").alias("a_n"), F.first("b_n").alias("b_n"))
            .where(100 * F.col("both") >= PERCENT * (F.col("a_n") + F.col("b_n") - F.col("both"))).select("a", "b"))


def _block_links(left: pa.Table, right: pa.Table) -> pa.Table:
    """Similar sets of two blocks that lie in different groups: for each of the left, one link to each group."""
    pairs: list[tuple[int, int]] = []
    if len(left) and len(right):
        ids, sizes, homes = (right[c].to_numpy() for c in ("set_id", "n", "home"))
        lists = right["grams"].combine_chunks()
        flat = lists.flatten().to_numpy()
        order = np.argsort(flat, kind="stable")
        row = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())[order]
        grams, first, times = np.unique(flat[order], return_index=True, return_counts=True)
        for set_id, n, home, own in zip(*(left[c].to_pylist() for c in ("set_id", "n", "home")), left["grams"], strict=True):
            own = own.values.to_numpy()
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            at = at[grams[at] == own]
            many = times[at]
            both = np.bincount(row[np.repeat(first[at] - np.cumsum(many) + many, many) + np.arange(many.sum())], minlength=len(ids))
            near = np.flatnonzero((100 * both >= PERCENT * (n + sizes - both)) & (homes != home))
            pairs += [(set_id, int(ids[k])) for k in near[np.unique(homes[near], return_index=True)[1]]]
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})


def _alike(n: Column, shared: Column, other_n: Column, other_shared: Column) -> Column:
    """Whether two sets can overlap enough, which they do at most in what either shares with anyone."""
    both = F.least(shared, other_shared)
    return 100 * both >= PERCENT * (n + other_n - both)


def link_sets(docs: DataFrame, total: int, sizes: DataFrame) -> DataFrame:
    """(vertex, component) for the sets of ``docs`` that are linked with others; ``sizes`` holds set_id and n."""
    spark = docs.sparkSession
    bits = max(LEAST_BITS, (total // FRAGMENT_GRAMS).bit_length())
    shared = (docs.select("text").mapInArrow(_cut(bits), "fragment int, sets binary, times binary, high binary, low binary")
              .groupBy("fragment").applyInArrow(_shared(bits), "set_id long, grams array<long>, times array<int>"))
    whole = (shared.groupBy("set_id").agg(F.flatten(F.collect_list("grams")).alias("grams"), F.flatten(F.collect_list("times")).alias("times"))
             .join(sizes, "set_id").where(100 * F.size("grams") >= PERCENT * F.col("n"))
             # The less of its own a set has, the more of its near copies are similar to it.
             .withColumn("central", F.aggregate("times", F.lit(0).cast("long"), lambda s, x: s + x) / F.col("n"))
             .withColumn("shared", F.size("grams")))
    path = scratch_path(spark, "shared-grams")
    whole.write.parquet(path)
    whole = spark.read.parquet(path)

    # Two similar sets share one of their rarest grams: those that come first when unshared ones count as rarest.
    first = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 2 - (F.col("n") - F.size("grams"))
    rare = F.slice(F.sort_array(F.arrays_zip("times", "grams")), F.lit(1), F.greatest(first, F.lit(1)).cast("int"))
    path = scratch_path(spark, "rare-grams")
    me = F.struct("central", "set_id", "n", "shared")
    whole.select(me.alias("me"), F.explode(rare).alias("g")).select("me", F.col("g.grams").alias("gram")).write.parquet(path)
    rare = spark.read.parquet(path)
    path = scratch_path(spark, "gram-parts")
    (whole.select("set_id", "n", F.explode(F.sequence(F.lit(0), F.lit((1 << PART_BITS) - 1))).alias("part"), "grams")
     .select("set_id", "n", "part", F.filter("grams", lambda g: F.shiftright(g, GRAM_BITS - PART_BITS) == F.col("part")).alias("grams"))
     .write.parquet(path))
    parts = spark.read.parquet(path)

    heads = rare.groupBy("gram").agg(F.max("me").alias("head"), F.count("*").alias("k")).where("k > 1").drop("k")
    alike = lambda x, y: _alike(F.col(f"{x}.n"), F.col(f"{x}.shared"), F.col(f"{y}.n"), F.col(f"{y}.shared"))
    stars = (rare.join(heads, "gram").where((F.col("me.set_id") != F.col("head.set_id")) & alike("me", "head"))
             .select(F.col("head.set_id").alias("a"), F.col("me.set_id").alias("b")).distinct())
    path = scratch_path(spark, "star-links")
    _links(stars, parts).write.parquet(path)
    links = spark.read.parquet(path)
    groups = connected_components(links, "a", "b")

    # What is left: sets that share a rare gram but lie in different groups.  They
    # meet under the group that most of the gram's sets belong to, in blocks.
    placed = (rare.join(groups, F.col("me.set_id") == F.col("vertex"), "left")
              .select("gram", F.col("me.set_id").alias("set_id"), F.coalesce("component", "me.set_id").alias("home")))
    mixed = (placed.groupBy("gram", "home").count().groupBy("gram")
             .agg(F.max_by("home", F.struct("count", "home")).alias("main"), F.count("*").alias("k")).where("k > 1").drop("k"))
    path = scratch_path(spark, "mixed-groups")
    placed.join(mixed, "gram").select("main", "set_id", "home").distinct().write.parquet(path)
    among = spark.read.parquet(path)
    blocks = among.groupBy("main").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    heaps = among.count() // BLOCK_SETS + 1
    among = (among.join(blocks, "main").join(whole.select("set_id", "n", "grams"), "set_id")
             .withColumn("heap", F.pmod(F.xxhash64("main"), F.lit(heaps)).cast("int")))
    left = among.where("home != main").withColumn("i", own).withColumn("j", every)
    # New columns throughout, or the two sides couldn't be told apart.
    right = among.withColumn("j", own).withColumn("i", every)
    right = right.select(*[F.col(c).alias(c) for c in right.columns])
    found = left.groupBy("heap", "i", "j").cogroup(right.groupBy("heap", "i", "j")).applyInArrow(_block_links, "a long, b long")
    path = scratch_path(spark, "other-links")
    found.write.parquet(path)
    more = spark.read.parquet(path)
    if more.limit(1).count() == 0:
        return groups
    return connected_components(links.unionByName(more), "a", "b")


def link_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``.

    ``component_id`` is the smallest doc_id that a chain of similar texts leads
    to.  A null, empty or blank text has no n-grams and stays by itself, as does
    a row without an id.  Repeated rows are equal texts like others.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select("doc_id", "text")
    path = scratch_path(spark, "gram-sets")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.mapInArrow(_measure, f"doc_id {kind}, n_shingles long, set_id long").write.parquet(path)
    measured = spark.read.parquet(path)
    total = measured.agg(F.sum("n_shingles")).first()[0] or 0
    linked = link_sets(docs, total, measured.where("set_id is not null").groupBy("set_id").agg(F.first("n_shingles").alias("n")))
    placed = (measured.join(linked.withColumnRenamed("vertex", "set_id"), "set_id", "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("home")))
    least = placed.where("home is not null").groupBy("home").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "home", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))
