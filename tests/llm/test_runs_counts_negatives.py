"""Periodic runs, token counts and hard negatives against brute force and the tokenizer's library, on made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import grammar, hard_negatives, periodic_runs, queries, token_counts
from ledgerwatch.llm.batches import coded

TEXT = "doc_id long, text string, runs string, word string"
VECTOR = "vec_id long, embedding array<double>, label int, id string, score double"


def runs_by_hand(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying each period at each place."""
    found: dict = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and j > i:
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def stutter(draw: random.Random) -> list[int]:
    """Words over a small vocabulary, some phrases of which are repeated."""
    n, few = draw.choice([0, 1, 5, 6, 20, 60, 150]), draw.choice([1, 2, 3, 30])
    words = [draw.randrange(few) for _ in range(n)]
    for _ in range(draw.randrange(4) if n > 8 else 0):
        start = draw.randrange(n)
        period = draw.randrange(1, 2 + (n - start) // 4)
        for i in range(start + period, min(n, start + period * draw.randrange(2, 9))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_a_trial_of_every_period(seed):
    draw = random.Random(seed)
    texts = [stutter(draw) for _ in range(draw.randrange(1, 12))]
    _, codes, sizes = coded([[b"%d" % w for w in t] for t in texts])
    got = list(zip(*map(np.ndarray.tolist, periodic_runs.find_runs(codes, sizes)), strict=True))
    assert got == [(k, *run) for k, t in enumerate(texts) for run in runs_by_hand(t)]


def test_common_extensions_equal_comparison_symbol_by_symbol():
    draw = np.random.default_rng(5)
    symbols = np.append(np.tile(draw.integers(0, 3, 40), 5), 9)
    i, j = np.triu_indices(200, 1)
    want = [next(n for n in range(201) if symbols[a + n] != symbols[b + n]) for a, b in zip(i, j, strict=True)]
    assert grammar.extend(grammar.compress(symbols), i, j).tolist() == want


def test_collapsed_texts_keep_one_phrase_and_odd_texts_give_a_row(spark):
    texts = ["so " + "ha ha ho " * 5 + "end", "a\x1cb " * 7, None, "", " \n", "w " * 30_000, "one two", "one two"]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)] + [(None, "null id", "x", "y")], TEXT)
    found = periodic_runs.collapse_runs(docs).collect()
    rows = {r.doc_id: (r.collapsed, [tuple(x) for x in r.runs]) for r in found}
    assert rows[0] == ("so ha ha ho end", [(1, 15, 3)])
    assert rows[1] == ("a\x1cb", [(0, 7, 1)])
    assert rows[2] == rows[3] == rows[4] == ("", [])
    assert rows[5] == ("w", [(0, 30_000, 1)])
    assert rows[6] == rows[7] == ("one two", []) and len(found) == 9
    digests = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    assert (digests[0].n_runs, digests[0].start, digests[0].length, digests[0].period, digests[0].exponent_milli) == (1, 1, 15, 3, 5000)
    assert digests[6].n_runs == 0 and digests[6].length is None and digests[6].runs_sha256 is not None
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.mark.parametrize("common", [token_counts.COMMON, 5])
def test_token_counts_equal_the_library(spark, model, common):
    draw = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "漢字", "▁", "'re", "9", "!?", "\x00", "<s>", "</s>", "<0x0A>", "ing", "🙂"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(300)]
    texts += ["", " ", "\n", " \n ", "x" * 5000, "word " * 20_000, texts[0], None]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)] + [(0, "again", "x", "y"), (None, "null id", "x", "y")], TEXT)
    library = token_counts.SentencePieceProcessor(model_proto=model)
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model, common).collect())
    assert got == sorted((-1 if r.doc_id is None else r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "")))
                         for r in docs.collect())
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0


def negatives_by_hand(rows: dict[int, tuple[list[int], int]], anchors: list[int]) -> set:
    """(anchor, positive, rank, negative, both scores) by scoring every row against each anchor."""
    out = set()
    for a in anchors:
        score = {i: int(np.dot(v, rows[a][0])) for i, (v, _) in rows.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if rows[i][1] == rows[a][1]][:5]:
            fit = [i for i in ranked if rows[i][1] != rows[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, r, i, score[p], score[i]) for r, i in enumerate(fit[:10], 1)}
    return out


def test_hard_negatives_equal_a_comparison_with_every_row(spark):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(6, 8))
    # Clusters of vectors that differ in length, with many equal ones among them.
    vectors = [(centres[k % 6] + draw.normal(size=8) * 0.1 * (k % 4)) * draw.choice([0.2, 1, 3]) for k in range(900)]
    labels = [int(x) for x in draw.integers(0, 4, 900)]
    made = [(k, [float(x) for x in v], label, "x", 0.5) for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(900, None, 1, "x", 0.5), (1000, [1.0, None], 1, "x", 0.5), (1100, [float("nan")] * 8, 1, "x", 0.5), (1200, made[0][1], None, "x", 0.5),
           (None, made[0][1], 1, "x", 0.5), (1300, [], 1, "x", 0.5), (1400, [0.0] * 8, 2, "x", 0.5), (1500, [1.5, 2.0], 2, "x", 0.5), made[100]]
    table = spark.createDataFrame(made + odd, VECTOR)
    taking_part = {i: (v, label) for i, v, label, *_ in made + [odd[5], odd[6], odd[7]]}
    whole = {i: ([int(np.floor(256 * x)) for x in v] + [0] * (8 - len(v)), label) for i, (v, label) in taking_part.items()}
    got = hard_negatives.mine(table, F.col("vec_id") % 100 == 0).collect()
    assert {tuple(r) for r in got} == negatives_by_hand(whole, [i for i in whole if i % 100 == 0])
    assert len(got) == len(set(got)) > 100
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_buckets_of_falling_length_and_coordinate_ranges_lose_no_neighbour():
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(40, 6)) * 300 + draw.normal(size=(60, 40, 6)) * 20).reshape(-1, 6).astype(np.int64)
    vectors = vectors[np.argsort(-(vectors ** 2).sum(1))]
    batch = pa.record_batch({"id": pa.array(range(2400)), "label": pa.array([0] * 2400), "vector": pa.array(vectors.tolist(), pa.list_(pa.int64()))})
    whole = hard_negatives.Bucket(batch, 6)
    rows = whole.within(whole.units[700], 0.98)
    assert not isinstance(rows, slice) and len(rows) < 720
    assert set(np.flatnonzero(whole.units @ whole.units[700] >= 0.98)) <= set(rows.tolist())

    buckets = [hard_negatives.Bucket(batch.slice(k, 50), 6) for k in range(0, 2400, 50)]
    for anchor in range(0, 2400, 97):
        search = hard_negatives.Search(anchor, 0, vectors[anchor], [hard_negatives.LOWEST], [hard_negatives.HIGHEST], 7)
        for bucket in buckets:
            search.meet(bucket, True)
        scores = vectors @ vectors[anchor]
        ranked = sorted((i for i in range(2400) if i != anchor), key=lambda i: (-scores[i], i))
        assert search.found[0][1].tolist() == ranked[:7]
