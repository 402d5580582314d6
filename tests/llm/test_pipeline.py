"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklm", k=5)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in rows], DOCS)


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    one, two, three = prose(1, 200), prose(2, 200), prose(3, 200)
    rows = [(1, one), (1, one), (2, one + " end"), (None, one), (2, two), (5, two), (None, three), (6, None), (7, ""), (8, "")]
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_similar(spark, table(spark, rows), "").collect()]
    texts = [t for _, t in left]
    assert sum((t or "").startswith(one) for t in texts) == 1
    assert texts.count(two) == texts.count(three) == 1
    assert texts.count("") == 2 and texts.count(None) == 1


def test_all_stages_lead_from_documents_to_tokens(spark, tmp_path):
    # Insults made up for the test mark the toxic documents.
    insults = ["zork", "blarg", "grumph"]
    draw = random.Random(4)
    rows, labels = [], []
    for k in range(240):
        toxic = k % 4 == 0
        words = prose(100 + k, 80).split()
        if toxic:
            for _ in range(25):
                words.insert(draw.randrange(len(words)), draw.choice(insults))
        rows.append((k, " ".join(words)))
        labels.append((k, 1, int(toxic)))
    rows += [(500, rows[1][1]), (501, None), (502, "")]
    base = str(tmp_path)
    table(spark, rows).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    found = corpus_pipeline.run(spark, base).collect()
    kept = {r.doc_id for r in found}
    assert len(kept & {k for k in range(240) if k % 4 == 0}) <= 3
    assert len(kept & {k for k in range(240) if k % 4}) >= 177
    assert 500 not in kept
    original = dict(rows)
    assert all(r.n_tokens == len(r.ids) and r.text == (original[r.doc_id] or "") for r in found)
