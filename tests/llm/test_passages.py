"""Repeated passages against a brute-force search over all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from dimflow.llm import passages


def brute_force(texts: list[str | None], window: int) -> list[tuple[str, int, int]]:
    docs = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(words[i:i + window]) for words in docs for i in range(len(words) - window + 1))
    out = []
    for words in docs:
        gone = {k for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1
                for k in range(i, i + window)}
        out.append((" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return out


def made_texts() -> list[str | None]:
    """Texts made up for the test: random words with passages of many lengths put into several of them."""
    rng = random.Random(3)
    word = lambda: rng.choice(["ab", "é", "c", "dd", "漢字", "x" * 40, "e,", "\x1c", "　"]) + str(rng.randrange(60))
    shared = [[word() for _ in range(n)] for n in (11, 12, 13, 20, 40)]
    texts: list[str | None] = []
    for _ in range(60):
        words = [word() for _ in range(rng.randrange(80))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            passage = rng.choice(shared)
            words[at:at] = passage[rng.randrange(4):]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return [*texts, texts[5], texts[5], None, "", "  \n", "same " * 50, " ".join(str(i) for i in range(30_000))]


def test_equals_brute_force(spark):
    texts = made_texts()
    ids = [k if k % 9 else None for k in range(len(texts))]  # some rows without an id
    docs = spark.createDataFrame(list(zip(ids, texts, range(len(texts)))), "doc_id long, text string, shared int")
    found = passages.drop_repeated_passages(docs, window=12)
    assert found.columns == ["doc_id", "text", "shared", "kept", "n_words", "n_removed"]
    got = {r["shared"]: (r["kept"], r["n_words"], r["n_removed"]) for r in found.collect()}
    want = brute_force(texts, 12)
    assert [got[k] for k in range(len(texts))] == want
    assert sum(n for _, _, n in want) > 500


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.drop_repeated_passages(docs).count() == 0


def test_equal_runs_have_equal_hashes_anywhere():
    one, two = passages.word_hashes("a bb ccc dd"), passages.word_hashes("\tx yy  a bb ccc dd z")
    assert (one == two[2:6]).all() and len(set(two.tolist())) == 7
    assert (passages.run_hashes(one, 3) == passages.run_hashes(two, 3)[2:4]).all()
    assert np.array_equal(passages.word_hashes(""), np.empty(0, np.uint64))
