"""SimHash groups against all pairs of fingerprints."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dimflow.llm import simhash
from dimflow.llm.components import connected_components


def plain_simhash(text: str | None, shingle: int) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    runs = [" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(nodes: list[int], linked) -> dict[int, int]:
    """The smallest node reachable from each, by brute force."""
    root = {n: n for n in nodes}
    for a, b in sorted(linked):
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return root


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_masks_cover_every_pair(radius):
    masks = np.array(simhash.covering_masks(radius), np.int64).view(np.uint64)
    rng = random.Random(radius)
    for _ in range(3000):
        changed = np.uint64(sum(1 << b for b in rng.sample(range(64), radius)))
        assert ((masks & changed) == 0).any()


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    texts: list[str | None] = [None, "", " \n", "One", "one two", "É ß 漢字 one two three", "x " * 3000]
    for _ in range(25):
        words = [rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(rng.randrange(1, 90))]
        for _ in range(rng.randrange(1, 8)):  # near copies
            copy = list(words)
            copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(rng.choice((words, copy))))
    ids = [*range(100, 100 + len(texts)), 100, None]
    texts += [texts[9], texts[10]]  # a repeated id and a null one
    docs = spark.createDataFrame(list(zip(ids, texts, range(len(ids)))), "doc_id long, text string, print int")
    rows = simhash.near_duplicates(docs).collect()
    prints = sorted({plain_simhash(t, 4) for t in texts})
    root = roots_of(prints, [(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 4])
    least = {}
    for i, t in zip(ids, texts):
        if i is not None:
            least[root[plain_simhash(t, 4)]] = min(i, least.get(root[plain_simhash(t, 4)], i))
    want = sorted((i is None, i or 0, plain_simhash(t, 4), least[root[plain_simhash(t, 4)]]) for i, t in zip(ids, texts))
    assert sorted((r[0] is None, r[0] or 0, r["print"] % (1 << 64), r["component_id"]) for r in rows) == want
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(root.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_a_bucket_is_connected_like_all_pairs():
    rng = random.Random(4)
    prints = {rng.getrandbits(5) | rng.getrandbits(3) << 61 for _ in range(60)} | {rng.getrandbits(64) for _ in range(20)}
    ordered = sorted(prints)
    a, b = simhash.bucket_links(np.array(ordered, np.uint64), 1)
    near = [(x, y) for x, y in itertools.combinations(ordered, 2) if (x ^ y).bit_count() <= 1]
    assert roots_of(ordered, zip(a.tolist(), b.tolist())) == roots_of(ordered, near)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199), (-5, 199)]
    rng = random.Random(1)
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = sorted({n for link in links for n in link})
    assert {r["node"]: r["root"] for r in found} == {n: r for n, r in roots_of(nodes, links).items() if n != r}
