"""Personal data: patterns against plain regular expressions, decoding against all choices of spans.

All addresses and numbers are made up for the test.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from dimflow.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CHECKS = {"email": lambda s: True, "ip": pd_.is_address, "card": pd_.is_card, "phone": pd_.is_phone}


def test_patterns_equal_plain_ones():
    rng = random.Random(8)
    parts = ["a.b", "@", "x-y", ".", "1", "255", "256", "4111111111111111", " ", "-", "+", "(", ")", "%", "_", "é", "٣", "\n", "0"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))
        want = [(k, *m.span()) for k, (kind, plain) in enumerate(PLAIN.items())
                for m in re.finditer(plain, text) if CHECKS[kind](m[0])]
        assert pd_.pattern_spans(text) == want, text


def test_checks():
    assert pd_.luhn("4111111111111111") and not pd_.luhn("4111111111111112")
    assert pd_.is_address("000255.1.2.3") and not pd_.is_address("1.2.3.256")


def test_decoding_takes_the_best_spans():
    text = "+1 (017) 55 a@b.c 77"
    stretch = next(pd_.stretches(text))
    weights = np.random.default_rng(1).normal(size=(pd_.FEATURES, len(pd_.KINDS)))
    table, n = stretch.scores(weights), len(stretch.tokens)
    best = -np.inf
    for marks in itertools.product((False, True), repeat=n - 1):  # every way to cut the tokens into runs
        cuts = [0, *(k + 1 for k, cut in enumerate(marks) if cut), n]
        best = max(best, sum(max(table[j, j - i - 1].max(), 0.0 if j - i == 1 else -np.inf) for i, j in itertools.pairwise(cuts)))
    index = {(stretch.tokens[i][0], stretch.tokens[j - 1][1]): (i, j) for i, j in stretch.pairs}
    score = sum(table[index[a, b][1], index[a, b][1] - index[a, b][0] - 1, kind] for kind, a, b in pd_.decode(stretch, weights))
    assert abs(score - best) < 1e-9


def test_find(spark):
    rng = random.Random(2)
    def card() -> str:
        while not pd_.luhn(number := "4" + "".join(rng.choices("0123456789", k=15))):
            pass
        return number
    made = [lambda: f"ab.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com", card,
            lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
            lambda: f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
            lambda: f'token = "{rng.getrandbits(160):040x}"', lambda: f"in {rng.randrange(1900, 2030)}"]
    rows = [(k, f"words here {rng.choice(made)()} and there {rng.choice(made)()}", 1) for k in range(400)]
    rows += [(900, None, 1), (901, "", 1), (None, "x@y.example", 1), (902, "7 " * 30_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = {r["doc_id"]: r["spans"] for r in pd_.find(docs, pd_.train(docs)).collect()}
    secrets = 0
    for doc_id, text, _ in rows:
        base = [(pd_.KINDS[k], a, b) for k, a, b in pd_.pattern_spans(text or "")]
        assert [tuple(s[:3]) for s in found[doc_id] if s["by_pattern"]] == base
        secrets += sum(re.fullmatch("[0-9a-f]{40}", text[s["start"]:s["end"]]) is not None for s in found[doc_id])
    assert secrets >= 0.9 * sum((text or "").count("token") for _, text, _ in rows)
    assert not found[900] and not found[901] and len(found[None]) == 1
    assert pd_.find(docs.limit(0), pd_.train(docs.limit(0))).count() == 0
