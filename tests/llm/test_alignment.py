"""Alignment of two tokenizers against plain Python over the libraries' own tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from dimflow.llm import alignment, jobs


def groups_of(text: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor) -> list[tuple[list, list]]:
    """Groups of token ids, cut at each byte where tokens of both sides end."""
    if not text:
        return []
    sign = alignment.byte_of_sign()
    whole = (" " + text).encode()
    sides = [[(k, bytes(map(sign.__getitem__, a.id_to_token(k)))) for k in a.encode(" " + text, add_special_tokens=False).ids],
             [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode())
              for k in b.encode(text)]]
    if any(b"".join(t for _, t in side) != whole for side in sides):
        return []
    ends = []
    for side in sides:
        at, own = 0, {}
        for k, token in side:
            at += len(token)
            own[at] = k
        ends.append(own)
    found, group = [], ([], [])
    for at in sorted(ends[0].keys() | ends[1].keys()):
        for own, ids in zip(ends, group):
            if at in own:
                ids.append(own[at])
        if at in ends[0] and at in ends[1]:
            found.append(group)
            group = ([], [])
    return found


def expected(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    grouped = [groups_of(text, a, b) for text in texts]
    links = [Counter((x, y) for own_a, own_b in groups for x in own_a for y in own_b) for groups in grouped]
    count = Counter(pair for own in links for pair in own)
    best: dict[int, int] = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    return [(sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), own.total(),
             sum(n for p, n in own.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in own.items()),
             hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest()
             if groups else "") for groups, own in zip(grouped, links)]


def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["the", "Straße", "naïve", "東京都", "data", "12345", "  ", "\n", "don't", "😀", "<|endoftext|>", "<s>", "x" * 30, "<0x41>"]
    drawn = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)]
    return [None, "", " ", "a▁b", "\x00", "ab" * 5000, "=" * 3000, "ภาษาไทย" * 50, f"a{' ' * 9000}b\n{chr(10) * 7000}",
            " " * 6000, *drawn, drawn[0], drawn[0]]


def test_query_equals_plain_python(spark, tmp_path):
    own = texts()
    (spark.createDataFrame([(k, t, k, k) for k, t in enumerate(own)], "doc_id long, text string, n_a int, links int")
     .repartition(3).write.parquet(str(tmp_path / "documents.parquet")))
    got = jobs.align_tokenizers(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == expected(own)


def test_rare_pairs_are_joined(spark):
    docs = alignment.align(spark.createDataFrame([(t,) for t in texts()], "text string"), alignment.Vocabularies.read())
    docs = docs.select("text", "aligned.links")
    counts = alignment.pair_counts(docs, kept=10)
    whole = sorted(alignment.weigh_links(docs, counts).collect(), key=str)
    assert whole == sorted(alignment.weigh_links(docs, counts, frequent=5).collect(), key=str)
    assert alignment.weigh_links(docs.limit(0), alignment.pair_counts(docs.limit(0))).count() == 0


def test_pieces_of_any_size_share_the_same_ends():
    rng = np.random.default_rng(1)
    for n, m, piece in [(0, 0, 4), (1, 1, 1), (50, 70, 1), (50, 70, 7), (300, 20, 16), (0, 9, 2)]:
        a, b = (np.sort(rng.choice(400, k, replace=False)) for k in (n, m))
        at_a, at_b = alignment.shared_ends(a, b, piece)
        both = np.intersect1d(a, b)
        assert (a[at_a] == both).all() and (b[at_b] == both).all() and len(at_a) == len(both)


def test_large_groups_give_the_same_links(monkeypatch):
    a, b = np.array([5, 5, 6, 7]), np.array([1, 2, 1])
    def total() -> Counter:
        found: Counter = Counter()
        for group, pair, n in alignment.links_of(a, b, np.array([2, 3]), np.array([1, 2])):
            for g, p, k in zip(group.tolist(), pair.tolist(), n.tolist()):
                found[g, p >> 32, p & 0xffffffff] += k
        return found
    usual = total()
    assert usual == {(0, 5, 1): 2, (0, 5, 2): 2, (0, 6, 1): 1, (0, 6, 2): 1, (1, 7, 1): 1}
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 2)
    assert total() == usual
