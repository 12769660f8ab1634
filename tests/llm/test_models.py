"""Language and toxicity models: exact parts against brute force, and accuracy on texts held out."""

from __future__ import annotations

import random

import numpy as np

from dimflow.llm import language, toxicity

SYLLABLES = {"aa": ["th", "er", "on", "an", "ing"], "bb": ["sch", "ung", "ein", "ü", "keit"], "cc": ["ción", "os", "ado", "ll", "que"]}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(words))


def test_language(spark):
    rng = random.Random(1)
    rows = [(k, prose(rng, lang, rng.randrange(3, 60)), lang if k < 450 else None, "x")
            for k, lang in enumerate(rng.choices(sorted(SYLLABLES), k=600))]
    truth = {k: lang for k, lang in enumerate(random.Random(1).choices(sorted(SYLLABLES), k=1))}
    odd = [(1000, None, "aa", "x"), (1001, "", None, "x"), (1002, "12 !? \n", "bb", "x"), (None, "thering", None, "x"),
           (1003, "sch ung " * 20_000, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs, language.train(docs)).collect()}
    right = [got[k][0] == next(lang for lang, own in SYLLABLES.items() if any(text.split()[0].startswith(s) for s in own))
             for k, text, lang, _ in rows if lang is None]
    assert sum(right) / len(right) > 0.97 and truth
    assert all(got[k][0] == "und" for k in (1000, 1001, 1002)) and got[None][0] == "aa" and got[1003][0] == "bb"
    assert all(0 <= score <= 1 for _, score in got.values())
    assert language.train(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}


def test_presence_kernel():
    one, two = language.ngrams("abcab"), language.ngrams("ABX")
    assert one.sum() == 3 + 3 + 3  # a b c, ab bc ca, abc bca cab
    assert (one & two).sum() == 3 and language.ngrams("").sum() == 0


def test_index_finds_the_nearest_over_all_terms():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", [1 / (k + 1) for k in range(26)], k=rng.randrange(9)))
             for _ in range(1500)]
    terms = {chr(97 + k): k for k in range(24)}
    weights = np.array([rng.random() ** 4 for _ in terms])
    vectors = [toxicity.vector(text, terms, weights) for text in texts]
    index = toxicity.BlockMaxIndex(np.repeat(np.arange(1500), [len(t) for t, _ in vectors]), np.concatenate([t for t, _ in vectors]),
                                   np.concatenate([w for _, w in vectors]), 1500, len(terms))
    dense = np.zeros((1500, len(terms)))
    for row, (numbers, values) in zip(dense, vectors):
        row[numbers] = values
    for k in range(100):
        cosines = np.round(dense @ dense[k], 12)
        want = [n for n in np.lexsort((np.arange(1500), -cosines)).tolist() if cosines[n] > 0][:25]
        found, values = index.nearest(*vectors[k], 25)
        assert found.tolist() == want and np.allclose(values, cosines[want])


def test_rare_insults_rank_toxic_texts_first(spark):
    """Invented insults, each in few of the examples."""
    rng = random.Random(5)
    insults = [f"zz{prose(rng, 'aa', 1)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(400)]
    rows = []
    for k in range(4600):
        words, toxic = prose(rng, "aa", rng.randrange(20, 90)).split(), int(k % 4 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((k, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(docs.filter("doc_id >= 4000"), toxicity.train(docs, docs.filter("doc_id < 4000"))).toPandas()
    toxic, clean = (scored.loc[scored["toxic"] == y, "score"].to_numpy() for y in (1, 0))
    assert (toxic[:, None] > clean).mean() > 0.95
    assert (toxic >= 0.7).mean() > 0.7 and (clean >= 0.7).mean() < 0.01


def test_toxicity(spark):
    """Texts and insults made up for the test; one label in fifty is wrong."""
    rng = random.Random(4)
    insults = ["badword", "uglyword", "rudeword"]
    rows, labels, truth = [], [], {}
    for k in range(1500):
        words = prose(rng, "aa", rng.randrange(5, 60)).split()
        truth[k] = int(rng.random() < 0.2)
        for _ in range(3 * truth[k]):
            words.insert(rng.randrange(len(words) + 1), rng.choice(insults).title() + "!")
        rows.append((k, " ".join(words), 0))
        if k < 1000:
            labels.append((k, truth[k] if rng.random() > 0.02 else 1 - truth[k]))
    rows += [(2000, None, 0), (2001, "", 0), (None, "a badword b uglyword", 0), (2002, "th er " * 20_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([*labels, (None, 1), (5, None), (3, labels[3][1])], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert sum((got[k]["score"] >= 0.7) == truth[k] for k in range(1000, 1500)) >= 490
    assert got[None]["score"] >= 0.7 and got[None]["evidence"]
    assert all(got[k]["score"] < 0.4 and not got[k]["evidence"] for k in (2000, 2001)) and got[2002]["score"] < 0.4
    none = toxicity.score(docs, toxicity.train(docs, labels.limit(0)))
    assert all(r["score"] < 1e-6 for r in none.collect())
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0
    assert np.isfinite([r["score"] for r in got.values()]).all()
