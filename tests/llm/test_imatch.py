"""Fingerprints: equal for equal texts, alike for edited ones; the next document against a plain sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dimflow.llm import imatch


def test_next_document(spark, monkeypatch):
    monkeypatch.setattr(imatch, "DOCS_PER_RANGE", 7)
    ids = [*range(0, 200, 3), 10**12, -5, None]
    docs = spark.createDataFrame([(k, f"text {k}", "old") for k in ids], "doc_id long, text string, next string")
    got = {r["doc_id"]: r["next"]["text"] for r in imatch.with_next(docs, ["text"]).collect()}
    order = sorted(ids, key=lambda k: (k is None, -(k or 0)))
    assert got == {k: f"text {order[(at + 1) % len(order)]}" for at, k in enumerate(order)}
    one = docs.filter("doc_id = 3")
    assert [r["next"]["text"] for r in imatch.with_next(one, ["text"]).collect()] == ["text 3"]
    assert imatch.with_next(docs.limit(0), ["text"]).count() == 0


def test_fingerprints(spark):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(3000)]
    rows = []
    for k in range(400):
        own = rng.sample(words, rng.choice([8, 60, 300]))
        edited = own[:len(own) * 3 // 4] + rng.sample(words, len(own) // 4)
        rows.append((k, " ".join(own), " ".join(edited), " ".join(rng.sample(words, len(own)))))
    rows += [(900, None, "", ""), (901, "", None, "  "), (902, "w1 W1\nw2", "w2 w1", "x"), (903, "w5 " * 50_000, "w5", "w6")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    terms = imatch.lexicon(docs.select("text"), least=0.005, most=0.5)
    prints = [imatch.fingerprint(F.col(c), terms) for c in ("text", "edited", "other")]
    found = docs.select("doc_id", *[p.alias(c) for p, c in zip(prints, "abc")]).select(
        "doc_id", "a", "b", imatch.hex_text(F.col("a")).alias("hex"),
        imatch.likeness(F.col("a"), F.col("b")).alias("edited"), imatch.likeness(F.col("a"), F.col("c")).alias("other"))
    got = {r["doc_id"]: r for r in found.collect()}
    assert all(got[k]["edited"] == 1.0 for k in (900, 901, 902, 903))  # the same distinct terms
    assert all(0 <= r["other"] <= 1 and len(r["hex"]) == 4 * len(r["a"]) for r in got.values())
    assert sum(got[k]["edited"] > got[k]["other"] for k in range(400)) >= 390
