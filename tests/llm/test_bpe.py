"""Byte-level BPE against the tiktoken library, and round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from dimflow.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def odd_texts() -> list[str]:
    """Texts made up for the test, with all kinds of white space, digits and letters."""
    rng = random.Random(1)
    return ["", " ", "  ", " a", "a ", "\n a", "<|endoftext|>", "don't I'LL we'll", "a" * 5000, "ab" * 999, "🙂🙂 👩‍👩‍👧", "x\x85y \x1c z",
            *("".join(rng.choice("ab \n'stéß漢1²!\x1c\x85　") for _ in range(rng.randrange(60))) for _ in range(4000))]


def test_equals_tiktoken(ranks):
    encoding = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    for text, packed in zip(texts, bpe.BlockEncoder(ranks).encode(texts), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == encoding.encode_ordinary(text), text


def test_order_of_merges():
    """A merge that makes a pair of lower rank must let that pair go first (vocabulary made up for the test)."""
    ranks = {bytes([b]): b for b in range(256)}
    ranks |= {b"abc": 256, b"bc": 257, b"xab": 258, b"ab": 300}
    encoding = tiktoken.Encoding("own", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    words = ["".join(rng.choice("abcx") for _ in range(rng.randrange(1, 12))) for _ in range(2000)]
    packed = bpe.MergeReplay(ranks).encode([w.encode() for w in words])
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [encoding.encode_ordinary(w) for w in words]


def test_round_trip_in_spark(spark, ranks):
    texts = [*odd_texts()[:200], None]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, tokens string")
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == {k: t or "" for k, t in enumerate(texts)}
    assert all(len(r["tokens"]) == 4 * r["n_tokens"] for r in rows)
    assert bpe.encode(docs.limit(0), ranks).count() == 0
