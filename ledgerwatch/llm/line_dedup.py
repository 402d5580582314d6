"""Removes repeated and nearly repeated lines across a corpus.

Lines are compared by their character shingles: MinHash signatures, cut into
bands, bring similar lines together with high recall, the exact Jaccard
similarity decides, and connected components of the links keep one line each.
Lines too short for a shingle are compared as they are.

Exactly equal lines are one entry throughout.  Lines with equal bands link to
one of them and to their neighbour, first within a task and then among the
tasks' own picks, so a line copied into a third of all documents costs each task
one entry, and no group of copies becomes all its pairs.  Where lines with an
equal band lie in different components after that, as those of one template do,
they are compared with each other in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import bound_batches, runs
from ledgerwatch.llm.union_find import components
from ledgerwatch.session import scratch_path

SHINGLE, SIMILAR = 10, 0.75
# Values in a signature, and in each of its bands; the bands cut the signature twice, in two orders.
SIGNATURE, ROWS = 32, 4
ORDERS = np.stack([np.arange(SIGNATURE), np.random.default_rng(6).permutation(SIGNATURE)])
BANDS = len(ORDERS) * SIGNATURE // ROWS
# Entries of bands that one task compares.
FRAGMENT_ENTRIES = 1_000_000
# The filter for candidate lines has so many 64-bit words, whatever the corpus.
FILTER_WORDS = 1 << 18
# Lines of a band value that one task compares with as many others.
BLOCK_LINES = 1000
# Bits of the sketch that rules out most pairs of a block.
SKETCH_BITS = 1024
BATCH_BYTES = 4_000_000
# Characters of lines that are hashed together, few enough for a processor's cache.
BLOCK = 1 << 16
# Odd factors, one for each value of a signature.
FACTORS = np.random.default_rng(5).integers(1, 1 << 31, SIGNATURE, np.uint32) * np.uint32(2) + np.uint32(1)


def _shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lines' shingles in a row, and where each line's begin."""
    lines = [x.lower() for x in lines]
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    one = chars * np.uint32(0x9E3779B1)
    one ^= one >> np.uint32(15)
    n = len(one) - SHINGLE + 1
    # Windows of two, four and eight characters, then of ten.
    two = one[:-1] * np.uint32(0x01000193) + one[1:]
    four = two[:-2] * np.uint32(0x2F0B4F47) + two[2:]
    rolled = (four[:-4] * np.uint32(0x5BD1E995) + four[4:])[:n] * np.uint32(0x1B873593) + two[8 : 8 + n]
    rolled ^= rolled >> np.uint32(16)
    rolled *= np.uint32(0x85EBCA6B)
    rolled ^= rolled >> np.uint32(13)
    starts = np.cumsum(sizes) - sizes
    inside = np.ones(n, bool)
    for k in range(1, SHINGLE):
        across = starts[1:] - k
        inside[across[(across >= 0) & (across < n)]] = False
    return rolled[inside], np.concatenate([[0], np.cumsum(sizes - SHINGLE + 1)])


def band_values(lines: list[str]) -> np.ndarray:
    """A 64-bit value for each line and band of its signature; lines have SHINGLE characters at least."""
    least = np.empty((SIGNATURE, len(lines)), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)))
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], BLOCK)), len(lines))).tolist()
    for a, b in zip(cuts, cuts[1:], strict=False):
        hashes, starts = _shingles(lines[a:b])
        product = np.empty_like(hashes)
        for k, factor in enumerate(FACTORS):
            np.multiply(hashes, factor, out=product)
            least[k, a:b] = np.minimum.reduceat(product, starts[:-1])
    out = np.empty((len(lines), BANDS), np.uint64)
    for b, rows in enumerate(ORDERS.reshape(BANDS, ROWS)):
        value = np.full(len(lines), b + 1, np.uint64)
        for r in rows:
            value = (value ^ least[r]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(31)
        out[:, b] = value
    return out


def _links(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between entries of equal value (two keys and the value), and the places of the values' first entries.

    The links of a value name all its keys, if there are several.
    """
    mixed = (keys.astype(np.uint64) ^ values) * np.uint64(0xD6E8FEB86659FD93)
    order = np.lexsort((mixed, values))
    values, keys = values[order], keys[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = np.flatnonzero(~new)
    left, right = np.concatenate([keys[first[later]], keys[later - 1]]), np.concatenate([keys[later], keys[later]])
    links = np.stack([np.minimum(left, right), np.maximum(left, right), np.tile(values[later], 2).view(np.int64)], 1)[left != right]
    links = np.unique(links, axis=0) if len(links) else links
    return links[:, 0], links[:, 1], links[:, 2], order[new]


def line_key(line: str) -> int:
    """What Spark's xxhash64 makes of the line."""
    value = xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), 42)
    return value - (1 << 64) if value >> 63 else value


def _band(fragments: int):
    """Texts to rows of packed entries (fragment, keys, values), or of links found already (fragment below 0, two keys for each value)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch["text"], BATCH_BYTES):
                lines = list({x: 0 for t in batch["text"][a:b].to_pylist() for x in (t or "").split("\n") if len(x) >= SHINGLE})
                if not lines:
                    continue
                keys = np.repeat(np.fromiter(map(line_key, lines), np.int64, len(lines)), BANDS)
                values = band_values(lines).ravel()
                left, right, shared, first = _links(values, keys)
                keys, values = keys[first], values[first]
                fragment = (values % np.uint64(fragments)).astype(np.int64)
                order = np.argsort(fragment, kind="stable")
                cuts = np.searchsorted(fragment[order], np.arange(fragments + 1))
                rows = [(f, keys[o].tobytes(), values[o].tobytes()) for f in np.flatnonzero(np.diff(cuts)).tolist() for o in [order[cuts[f] : cuts[f + 1]]]]
                if len(left):
                    rows.append((-1 - int(abs(left[0]) % fragments), np.stack([left, right], 1).tobytes(), shared.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32(), pa.binary(), pa.binary()], strict=True)],
                                                 ["fragment", "keys", "values"])

    return run


def _join(key: tuple, table: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64)
    values = np.frombuffer(b"".join(table["values"].to_pylist()), np.uint64)
    left, right, shared = (keys[::2], keys[1::2], values.view(np.int64)) if key[0].as_py() < 0 else _links(values, keys)[:3]
    return pa.table({"a": left, "b": right, "value": shared})


def _alike(x: set[int], y: set[int]) -> bool:
    return min(len(x), len(y)) >= SIMILAR * max(len(x), len(y)) and (both := len(x & y)) >= SIMILAR * (len(x) + len(y) - both)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets of character shingles are similar enough."""
    for batch in (batch.slice(i, j - i) for batch in batches for i, j in runs(batch["a_line"], BLOCK)):
        n = len(batch)
        hashes, starts = _shingles(batch["a_line"].to_pylist() + batch["b_line"].to_pylist())
        line = np.repeat(np.arange(2 * n, dtype=np.uint64), np.diff(starts))
        # Sorted by pair, shingle and side, what both lines have lies next to each other.
        entries = np.sort((line % n) << np.uint64(33) | hashes.astype(np.uint64) << np.uint64(1) | (line >= n))
        entries = entries[np.append(True, entries[1:] != entries[:-1])]
        pair = (entries >> np.uint64(33)).astype(np.int64)
        shared = np.bincount(pair[1:][entries[1:] >> np.uint64(1) == entries[:-1] >> np.uint64(1)], minlength=n)
        keep = shared >= SIMILAR * (np.bincount(pair, minlength=n) - shared)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep))


def _sketches(lines: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each line's distinct shingles, how many they are, and the parity of their number at each bit of a sketch.

    Two sketches differ in no more bits than there are shingles in only one of the lines.
    """
    hashes, starts = _shingles(lines)
    sets = [np.unique(hashes[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    at = np.concatenate(sets).astype(np.int64) % SKETCH_BITS + np.repeat(np.arange(len(sets)) * SKETCH_BITS, sizes)
    odd = np.bincount(at, minlength=len(sets) * SKETCH_BITS).astype(np.uint8) & 1
    return sets, sizes, np.packbits(odd).view(np.uint64).reshape(len(sets), -1)


def _block_links(left: pa.Table, right: pa.Table) -> pa.Table:
    """Links between the components of similar lines of two blocks, as many as it takes to join these."""
    pairs: list[tuple[int, int]] = []
    if len(left) and len(right):
        both = pa.concat_tables([left, right]).select(["key", "line", "home"])
        keys, place = np.unique(both["key"].to_numpy(), return_index=True)
        both = both.take(place)
        (sets, sizes, bits), homes = _sketches(both["line"].to_pylist()), both["home"].to_numpy().copy()
        mine, others = (np.unique(np.searchsorted(keys, t["key"].to_numpy())) for t in (left, right))
        other_bits, other_sizes = bits[others], sizes[others]
        for k in mine.tolist():
            apart = np.bitwise_count(other_bits ^ bits[k]).sum(1, dtype=np.int64)
            # Similar lines have at most this share of all their shingles apart.
            near = others[(apart * (1 + SIMILAR) <= (1 - SIMILAR) * (sizes[k] + other_sizes) + 1e-6) & (homes[others] != homes[k])]
            own = set(sets[k].tolist()) if len(near) else set()
            for j in near.tolist():
                if homes[j] != homes[k] and _alike(own, set(sets[j].tolist())):
                    pairs.append((int(homes[k]), int(homes[j])))
                    homes[homes == homes[j]] = homes[k]
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})


def _other_links(links: DataFrame, groups: DataFrame, lines: DataFrame) -> DataFrame:
    """Links (a, b) between ``groups`` that have similar lines with the same value of a band; a line in no group is one."""
    spark = links.sparkSession
    path = scratch_path(spark, "band-lines")
    (links.select("value", F.explode(F.array("a", "b")).alias("key")).distinct()
     .join(groups, "key", "left").select("value", "key", F.coalesce("component", "key").alias("home")).write.parquet(path))
    placed = spark.read.schema("value long, key long, home long").parquet(path)
    # Two lines of a value have been compared already.
    blocks = lambda n: F.ceil(n / BLOCK_LINES).cast("int")
    mixed = (placed.groupBy("value", "home").count().groupBy("value")
             .agg(F.max_by("home", F.struct("count", "home")).alias("main"), F.sum("count").alias("n"), F.max("count").alias("most"))
             .where("n > 2 and n > most").select("value", "main", blocks(F.col("n") - F.col("most")).alias("rows"), blocks(F.col("n")).alias("columns")))
    path = scratch_path(spark, "mixed-bands")
    placed.join(mixed, "value").write.parquet(path)
    among = spark.read.schema("value long, key long, home long, main long, rows int, columns int").parquet(path)
    heaps = among.count() // BLOCK_LINES + 1
    among = among.join(lines, "key").withColumn("heap", F.pmod(F.xxhash64("value"), F.lit(heaps)).cast("int"))
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = among.where("home != main").withColumn("i", own("rows")).withColumn("j", every("columns"))
    # New columns throughout, or the two sides couldn't be told apart.
    right = among.withColumn("j", own("columns")).withColumn("i", every("rows"))
    side = lambda d: d.select(*[F.col(c).alias(c) for c in ("heap", "i", "j", "key", "line", "home")]).groupBy("heap", "i", "j")
    return side(left).cogroup(side(right)).applyInArrow(_block_links, "a long, b long")


def _lines(docs: DataFrame) -> DataFrame:
    # Blank lines only part the others.
    return (docs.select("doc_id", F.xxhash64("text").alias("content"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(r"(?U)\S"))
            .withColumn("key", F.xxhash64("line")))


def similar_lines(docs: DataFrame) -> DataFrame:
    """(key, component) for the distinct lines that are linked with others."""
    spark = docs.sparkSession
    bound_batches(spark)
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    # A line has a hundred characters or more, on the whole.
    fragments = max(32, int(size / 100 * BANDS / FRAGMENT_ENTRIES))
    path = scratch_path(spark, "band-links")
    (docs.select("text").mapInArrow(_band(fragments), "fragment int, keys binary, values binary")
     .groupBy("fragment").applyInArrow(_join, "a long, b long, value long").write.parquet(path))
    links = spark.read.schema("a long, b long, value long").parquet(path)
    path = scratch_path(spark, "line-pairs")
    links.select("a", "b").distinct().write.parquet(path)
    pairs = spark.read.schema("a long, b long").parquet(path)

    # Only candidates' lines need to be shuffled: a filter of fixed size holds back most others.
    place = lambda key: F.pmod(F.shiftright(key, 6), F.lit(FILTER_WORDS)).cast("int")
    words = np.zeros(FILTER_WORDS, np.int64)
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key"))
    found = keys.groupBy(place(F.col("key")).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    held = spark.sparkContext.broadcast(words)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch["text"], BATCH_BYTES):
                lines = list({x: 0 for t in batch["text"][a:b].to_pylist() for x in (t or "").split("\n") if len(x) >= SHINGLE})
                keys = np.fromiter(map(line_key, lines), np.int64, len(lines))
                some = np.flatnonzero(held.value[(keys >> 6) % FILTER_WORDS] >> (keys & 63) & 1)
                yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array([lines[i] for i in some.tolist()], pa.string())], ["key", "line"])

    path = scratch_path(spark, "candidate-lines")
    (docs.select("text").mapInArrow(candidates, "key long, line string").join(keys.distinct(), "key", "left_semi")
     .dropDuplicates(["key"]).write.parquet(path))
    lines = spark.read.schema("key long, line string").parquet(path)
    side = lambda s: lines.select(F.col("key").alias(s), F.col("line").alias(f"{s}_line"))
    path = scratch_path(spark, "line-links")
    pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_line", "b_line").mapInArrow(_verify, "a long, b long").write.parquet(path)
    similar = spark.read.schema("a long, b long").parquet(path)
    groups = components(similar).withColumnRenamed("vertex", "key")

    path = scratch_path(spark, "other-links")
    _other_links(links, groups, lines).write.parquet(path)
    more = spark.read.schema("a long, b long").parquet(path)
    if more.limit(1).count() == 0:
        return groups
    # These links join whole components, and lines that were in none.
    joined = components(more).select(F.col("vertex").alias("component"), F.col("component").alias("joined"))
    return (groups.join(joined, "component", "full").select(F.coalesce("key", "component").alias("key"), F.coalesce("joined", "component").alias("component")))


def dedup_lines(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Keep, of similar lines, the one in the smallest doc_id, and there the first.

    Returns (doc_id, text, n_lines, n_removed) and the columns to ``carry`` for
    every row of ``docs``; a null text stays null and has no lines.  Blank lines stay.
    A document whose lines all go has an empty text.  Rows with the same doc_id
    and text count as one document, different texts under one doc_id as several;
    rows without a doc_id lose no lines.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", *carry)
    path = scratch_path(spark, "line-groups")
    document = ["doc_id", "content"]
    (_lines(docs).select(*document, "line_no", "key").where("doc_id is not null")
     .join(similar_lines(docs), "key", "left").select(*document, "line_no", F.coalesce("component", "key").alias("group")).write.parquet(path))
    placed = spark.read.parquet(path)
    first = placed.groupBy("group").agg(F.min(F.struct(*document, "line_no")).alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = (placed.join(first, "group").where(F.struct(*document, "line_no") != F.col("first"))
            .groupBy(*document).agg(F.collect_set("line_no").alias("gone")))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("gone", i)), "\n")
    return docs.withColumn("content", F.xxhash64("text")).join(gone, document, "left").select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"), *carry)
