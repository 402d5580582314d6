"""Training-data operators against brute force, round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from math import isclose, log10, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerwatch.llm import (bpe, columns, decision_list, line_dedup, markov_lm, mixing, ngram_join, permutation_index, queries, sharding,
                             toxicity, union_find, warc)

DOC = "doc_id long, text string, score double, n string"
ODD = [None, "", " \n\t ", "one", "one", "Ünï çödé 漢字 🙂\x1c x", "w " * 30_000, "a" * 20_000]


def prose(seed: int, n: int, words: list[str] | None = None) -> str:
    """Made-up prose."""
    draw = random.Random(seed)
    words = words or ["".join(draw.choices("abcdefghij", k=4)) for _ in range(400)]
    return " ".join(draw.choices(words, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with further columns whose names the operators use too."""
    rows = [(k, t, 0.5, "x") for k, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[3], (None, "null id", 0.5, "x")], DOC)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_shard(odd, empty, spark):
    keys = spark.range(4000).selectExpr("id % 3000 as doc_id", "'t' as text")
    rows = sharding.place_records(keys, [1.0, 1.0, 2.0]).collect()
    size = Counter(r.shard for r in rows)
    assert 1.7 < size[2] / size[0] < 2.3
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in size.items())
    assert len({(r.doc_id, r.shard) for r in rows}) == 3000
    assert all(r.grown_shard in (r.shard, 3) for r in rows) and any(r.grown_shard == 3 for r in rows)
    assert sharding.place_records(odd, [1.0, 1.0]).count() == 10
    assert sharding.place_records(empty, [1.0]).count() == 0


def test_tokens_equal_the_tokenizers_library(odd, empty):
    import os

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    content = queries.vocabulary()
    draw = random.Random(3)
    texts = ["".join(draw.choices(["a", "b", "the", " ", "\n", "é", "漢", "'re", "9", "!?", "\x1d", "<|endoftext|>"], k=40)) for _ in range(500)]
    found = bpe.Vocabulary(content).encode(texts + ["ab" * 300])
    assert [np.frombuffer(f, np.int32).tolist() for f in found] == [e.ids for e in library.encode_batch(texts + ["ab" * 300], add_special_tokens=False)]
    rows = bpe.decode(bpe.encode(odd, content), content).collect()
    assert sorted(r.text for r in rows) == sorted([*(t or "" for t in ODD), "one", "null id"])
    assert bpe.encode(empty, content).count() == 0


def test_archives_round_trip(spark, empty):
    page = "<p>" + prose(1, 60) + "</p>"
    rows = [(5, "u", page), (3, "u\r\nX: y", page), (9, None, page), (1, "v", "short"), (2, "v", "short"), (4, "w", None), (None, "w", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_pages(pages).collect()}
    assert len(got) == 7
    assert {k: r.refers_to for k, r in got.items()} == {5: 3, 3: None, 9: 3, 1: None, 2: None, 4: None, None: None}
    assert got[5].payload_digest == got[3].payload_digest and got[9].payload_bytes == len(page) and got[4].payload_bytes == 0
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_a_text_found_once_is_archived_whatever_else_has_its_page_id(spark, tmp_path):
    shared, own = "<p>" + prose(1, 60), "<p>" + prose(2, 60)
    rows = [(1, "u", shared), (2, "u", shared), (2, "u", own), (2, "u", own), (3, "u", own)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archives")
    got = sorted((r.page_id, r.refers_to or 0, (r.payload or b"").decode()) for r in warc.read_archives(spark, f"{tmp_path}/archives").collect())
    assert got == sorted([(1, 0, shared), (2, 1, ""), (2, 0, own), (2, 0, own), (3, 2, "")])


def test_neighbours_are_the_nearest(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(draw.standard_normal((900, 16)))]
    rows += [(1000 + i, rows[0][1]) for i in range(9)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    got: dict[int, list] = {}
    for r in permutation_index.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    units = {i: np.array(v) / sqrt(np.dot(v, v)) for i, v in rows[:909]}
    want = {q: sorted(((-round(float(units[q] @ u), 12), i) for i, u in units.items() if i != q))[:5] for q in units if q % 50 == 0}
    assert got.keys() == want.keys()
    assert [i for i, _ in got[0]] == [1000, 1001, 1002, 1003, 1004]
    assert np.mean([len({i for i, _ in got[q]} & {i for _, i in w}) / 5 for q, w in want.items()]) >= 0.9


def test_similar_lines_keep_one(spark, odd, empty):
    lines = [prose(k, 30) for k in range(40)]
    near = [x[:60] + "Q" + x[61:] for x in lines]
    docs = spark.createDataFrame([(k, f"Title\n{a}\n{b}") for k, (a, b) in enumerate(zip(lines, near[1:] + near[:1], strict=True))], "doc_id long, text string")
    rows = line_dedup.dedup_lines(docs).collect()
    left = Counter(line[:50] for r in rows if r.text for line in r.text.split("\n"))
    assert left.pop("Title") == 1 and set(left.values()) == {1} and len(left) == 40
    kept = {r.doc_id: r for r in line_dedup.dedup_lines(odd).collect() if r.doc_id is not None}
    assert kept[0].text is None and kept[3].text == "one" and kept[7].n_removed == 0
    assert line_dedup.dedup_lines(empty).count() == 0


def test_copies_of_short_lines_go_and_blank_lines_stay(spark):
    texts = ["All rights reserved.\n\nOne\n吾輩は猫である。", "Own words\n\nAll rights reserved.\n \t\nOne", "吾輩は猫である。\n\nTwo\nALL RIGHTS RESERVED."]
    rows = line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in rows} == {0: (texts[0], 0), 1: ("Own words\n\n \t", 2), 2: ("\nTwo", 2)}


def test_different_texts_under_one_id_lose_only_lines_that_stay_elsewhere(spark):
    shared, own = prose(1, 20), [prose(k, 20) for k in (2, 3, 4)]
    rows = [(1, f"{own[0]}\n{shared}"), (1, f"{shared}\n{own[1]}"), (1, f"{shared}\n{own[1]}"), (2, f"{own[2]}\n{shared}"), (None, shared)]
    left = [r.text for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.doc_id is not None]
    assert len(left) == 4 and {x for t in left for x in t.split("\n")} == {shared, *own}
    assert sum(shared in t.split("\n") for t in set(left)) == 1


@pytest.mark.parametrize("links_per_task", [5, 1000])
def test_components_join_across_tasks(spark, links_per_task):
    chain = [(k, k + 3) for k in range(0, 300)] + [(1001, 1000), (7, 4)]
    links = spark.createDataFrame(random.Random(1).sample(chain, len(chain)), "a long, b long").repartition(16)
    found = {r.vertex: r.component for r in union_find.components(links, links_per_task).collect()}
    assert found == {k: k % 3 for k in range(303)} | {1000: 1000, 1001: 1000}
    assert union_find.components(links.limit(0)).count() == 0


def test_near_copies_are_found_among_many_lines_of_one_template(spark):
    draw, frame = random.Random(8), prose(7, 40)[:176]
    letters = lambda n: "".join(draw.choices("klmnopqrstuvwxyz", k=n))
    lines = []
    for _ in range(600):
        own = letters(14)
        lines += [f"{frame} {own}{letters(23)}", f"{frame} {own}{letters(23)}"]
    shingles = lambda x: {x[k : k + 10] for k in range(len(x) - 9)}
    alike = lambda a, b: len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert alike(lines[0], lines[1]) > 0.77 and alike(lines[0], lines[2]) < 0.70
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(8)
    kept = {r.doc_id for r in line_dedup.dedup_lines(docs).collect() if r.text}
    assert kept >= set(range(0, 1200, 2)) and len(kept) < 620


def test_documents_of_short_lines_lose_only_their_shared_footer(spark):
    footer = "This footer stands below each of these made-up texts."
    texts = [f"{prose(1, 20)}\n{footer}", f"Roses bloom\nviolets wilt\n{footer}", f"春眠不覚暁\n{footer}", footer, f"--\n{footer}"]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {0: texts[0], 1: "Roses bloom\nviolets wilt", 2: "春眠不覚暁"}


def brute_components(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = t.lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))}
    home = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    home[a] = home[b] = min(home[a], home[b])
    return home


def test_similar_documents_form_the_components_of_all_pairs(spark, odd, empty):
    draw, texts = random.Random(4), {}
    for k in range(12):
        words = prose(k, 80).split()
        for copy in range(6):
            own = list(words)
            for _ in range(draw.randint(0, 4)):
                own[draw.randrange(80)] = "changed" + str(draw.randrange(10**6))
            texts[100 - k * 6 - copy] = " ".join(own)
    texts |= {200: "just four words here", 201: "JUST four  words here", 202: ""}
    got = ngram_join.link_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_components(texts)
    linked = [(r.doc_id, r.component_id) for r in ngram_join.link_documents(odd).collect()]
    assert len(linked) == 10 and (4, 3) in linked and (0, 0) in linked and (None, None) in linked
    assert ngram_join.link_documents(empty).count() == 0


def test_repeated_words_and_lines_are_counted_as_by_hand(spark):
    rows = [("a b c x a b c", 6), ("a a a a a", 5), ("a b c d", 0), ("", 0), (None, 0), ("a b c a b c a b", 8)]
    got = spark.createDataFrame(rows, "text string, want int").select("want", columns.repeated_words(columns.words(F.col("text"))).alias("n")).collect()
    assert all(r.n == r.want for r in got)
    lines = spark.createDataFrame([("x\nx\n\n\n \n \ny\nx",)], "text string").select(columns.repeated_lines(F.col("text")).alias("n"))
    assert lines.first().n == 2


def test_rules_separate_junk(spark, odd, empty):
    good = [(k, prose(k, 60), 1) for k in range(150)]
    junk = [(1000 + k, prose(k, 60).replace(" ", "## "), 0) for k in range(60)]
    both = spark.createDataFrame(good + junk, "doc_id long, text string, quality int")
    rows, rules = decision_list.judge(both.select("doc_id", "text"), both.select("doc_id", "quality"))
    assert rules and all((r.rule > 0) == (r.doc_id >= 1000) for r in rows.collect())
    assert decision_list.judge(odd, both.limit(0))[0].count() == 10
    assert decision_list.judge(empty, both)[0].count() == 0


def test_toxic_spans_and_held_out_scores(spark, odd, empty):
    # "zzgrim" and "zzfoul" are made-up insults.
    common = prose(0, 400).split()
    rows = [(k, prose(k, 40, common) + (" zzgrim Zzfoul, " if k % 4 == 0 else " ") + prose(k + 1, 20, common), int(k % 4 == 0)) for k in range(240)]
    both = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    field = toxicity.train(both.where("doc_id < 160"), both.where("doc_id < 160"))
    texts = {k: t for k, t, _ in rows}
    for r in toxicity.tag_texts(both.where("doc_id >= 160"), field).select("row.*", "score", "spans").collect():
        assert (r.score >= 0.7) == (r.doc_id % 4 == 0)
        assert [texts[r.doc_id][s.start : s.end] for s in r.spans] == (["zzgrim", "Zzfoul,"] if r.doc_id % 4 == 0 else [])
    assert all(0 <= r.score <= 0.7 for r in toxicity.tag_texts(odd, field).collect())
    assert toxicity.tag_texts(empty, toxicity.train(empty, both.limit(0))).count() == 0


def test_language_model_beats_word_counts_and_counts_exactly(spark, odd, empty):
    kinds = [prose(k, 80).split() for k in (1, 2)]
    rows = [(k, prose(k, 60, kinds[k % 2]), k % 5 != 0) for k in range(400)] + [(999, None, False)]
    got = markov_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learns boolean")).collect()
    seen = Counter(w for _, t, learns in rows if learns for w in [*t.split(), ""])
    total, distinct = sum(seen.values()), len(seen)
    texts = {k: (t or "").split() + [""] for k, t, _ in rows}
    for r in got:
        assert r.train_tokens == total and r.n_tokens == len(texts[r.doc_id]) and r.n_known == sum(seen[w] > 0 for w in texts[r.doc_id])
        assert isclose(r.base_score, sum(log10((seen[w] + 1) / (total + distinct + 1)) for w in texts[r.doc_id]), rel_tol=1e-9)
    assert sum(r.score for r in got if not r.learns) > sum(r.base_score for r in got if not r.learns)
    assert markov_lm.score_texts(odd.withColumn("learns", F.lit(True))).count() == 10
    assert markov_lm.score_texts(empty.withColumn("learns", F.lit(True))).count() == 0


def test_forward_recursion_equals_the_sum_over_all_paths():
    from itertools import product

    model = markov_lm.Model(np.arange(1.0, 6.0))
    classes = np.array([3, 1, 4, 2], np.int64)
    paths = sum(model.start[p[0]] * np.prod([model.step[a, b] for a, b in zip(p, p[1:], strict=False)]) * np.prod([model.emit[c, s] for c, s in zip(classes, p, strict=True)])
                for p in product(range(markov_lm.STATES), repeat=4))
    assert isclose(model.score(classes, np.array([4]))[0], log10(paths), rel_tol=1e-9)


def test_expected_counts_equal_the_sum_over_all_paths():
    from itertools import product

    model = markov_lm.Model(np.arange(1.0, 6.0))
    classes = np.array([3, 1, 3], np.int64)
    first, steps, emitted = np.zeros(markov_lm.STATES), np.zeros_like(model.step), np.zeros_like(model.emit)
    whole = 10 ** model.score(classes, np.array([3]))[0]
    for p in product(range(markov_lm.STATES), repeat=3):
        share = model.start[p[0]] * model.step[p[0], p[1]] * model.step[p[1], p[2]] * np.prod(model.emit[classes, p]) / whole
        first[p[0]] += share
        np.add.at(steps, (p[:2], p[1:]), share)
        np.add.at(emitted, (classes, p), share)
    for got, want in zip(model.expect(classes, np.array([3])), (first, steps, emitted), strict=True):
        assert np.allclose(got, want)


def test_training_sums_its_counts_over_every_text(spark):
    draw = np.random.default_rng(3)
    texts = [draw.integers(1, 60, draw.integers(1, 40)).astype(np.uint16) for _ in range(300)]
    usual = np.bincount(np.concatenate(texts), minlength=markov_lm.CLASSES) + 1.0
    table = spark.createDataFrame([(k, bytearray(t.tobytes())) for k, t in enumerate(texts)], "row long, classes binary").repartition(5)
    slot = {r.row: r.slot for r in table.selectExpr("row", "pmod(xxhash64(row), 32) as slot").collect()}
    want = markov_lm.Model(usual)
    for a, b in [(0, 1), (1, 2), (2, 4), (4, 8), (8, 16), (16, 32), (0, 32), (0, 32)]:
        some = [t for k, t in enumerate(texts) if a <= slot[k] < b]
        want.learn(*want.expect(np.concatenate(some), np.array([len(t) for t in some])))
    got = markov_lm.train(table, usual)
    assert np.allclose(got.emit, want.emit) and np.allclose(got.step, want.step) and np.allclose(got.start, want.start)


@pytest.mark.parametrize("weights,least", [([1.0, 1.0, 1.0], 0.0), ([5.0, 1.0, 2.0], 1.0), ([1.0, 0.0, 3.0], 0.5)])
def test_rates_are_as_close_as_plain_descent_gets(spark, weights, least):
    draw = np.random.default_rng(5)
    shares, n = draw.dirichlet([0.2, 0.3, 0.1], 200), draw.integers(1, 50, 200)
    members = spark.createDataFrame([(int(k), s.tolist()) for k, s in zip(n, shares, strict=True)], "n_tokens long, shares array<double>")
    sizes = n @ shares
    goal = np.array(weights) / sum(weights) * n.sum()
    rates = np.ones(200)
    for _ in range(20_000):
        rates = np.maximum(least, rates - shares @ (((rates * n) @ shares - goal) / sizes))
    miss = lambda totals: np.sqrt((((np.array(totals) - goal) ** 2) / sizes).sum() / n.sum())
    rate, targets, reached = mixing.fit_rates(members, weights, least=least)
    assert np.allclose(targets, goal) and miss(reached) < miss((rates * n) @ shares) + 0.01
    rows = members.withColumn("rate", rate).collect()
    assert min(r.rate for r in rows) >= least
    assert np.allclose(sum(r.rate * r.n_tokens * np.array(r.shares) for r in rows), reached)


def test_mixture_meets_its_targets(spark, odd, empty):
    kinds = [prose(k, 80).split() for k in (1, 2)]
    docs = spark.createDataFrame([(k, prose(k, 50, kinds[k % 5 == 0])) for k in range(500)], "doc_id long, text string")
    labelled = docs.select("doc_id", F.when(F.col("doc_id") % 5 == 0, "rare").otherwise("usual").alias("domain")).where("doc_id < 100")
    got = mixing.mix(docs, labelled, power=0.0).collect()
    tokens = Counter()
    for r in got:
        assert r.rate >= 1 and r.copies in (int(r.rate), int(r.rate) + 1)
        tokens[r.doc_id % 5 == 0] += r.rate * r.n_tokens
    assert isclose(tokens[True], tokens[False], rel_tol=0.02)
    assert all(isclose(a, b, rel_tol=mixing.CLOSE) for a, b in zip(got[0].reached, got[0].targets, strict=True))
    assert all(r.rate == 1 for r in mixing.mix(odd, labelled.limit(0)).collect())
    assert mixing.mix(empty, labelled).count() == 0
