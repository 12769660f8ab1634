"""Repeated runs of lines against a brute-force search."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from dimflow.llm import line_dedup


def telling(text: str | None) -> list[tuple[int, str]]:
    """Lines with a letter or digit, and where they stand."""
    return [(k, line) for k, line in enumerate((text or "").split("\n")) if any(c.isalnum() for c in line)]


def runs(text: str | None, window: int) -> list[tuple[int, tuple]]:
    """Start and lines of each run: of ``window`` lines, of fewer with 50 words, or a whole shorter text."""
    lines = [line for _, line in telling(text)]
    found = [(at, tuple(lines[at:at + size])) for size in range(1, window + 1) for at in range(len(lines) - size + 1)]
    return [(at, run) for at, run in found
            if len(run) == window or len(" ".join(run).split()) >= 50 or len(run) == len(lines)]


def brute_force(docs: list[tuple], window: int) -> list[str | None]:
    """Drop each line of a run that equals an earlier one, apart from it, and what stands between these lines."""
    order = sorted(range(len(docs)), key=lambda k: (docs[k][0] is None, docs[k][0] or 0))
    first: dict[tuple, tuple[int, int]] = {}
    for k in order:
        for at, run in runs(docs[k][1], window):
            first.setdefault(run, (k, at))
    out = []
    for k, (_, text) in enumerate(docs):
        gone: set[int] = set()
        places = [at for at, _ in telling(text)]
        for at, run in runs(text, window):
            doc, start = first[run]
            if doc != k or at >= start + len(run):
                gone |= set(range(places[at], places[at + len(run) - 1] + 1))
        out.append(text if not gone else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(6)
    shared = [f"shared line {k}" for k in range(12)]
    docs: list[tuple] = []
    for k in range(150):
        lines = [f"own {rng.randrange(400)}" for _ in range(rng.randrange(1, 9))]
        if k % 3:
            at, start = rng.randrange(len(lines)), rng.randrange(9)
            lines[at:at] = shared[start:start + rng.randrange(1, 7)]
        for _ in range(rng.randrange(4)):  # anywhere, within shared runs too
            lines.insert(rng.randrange(len(lines) + 1), rng.choice(["", "", "---", "}"]))
        docs.append((k, "\n".join(lines)))
    docs += [(900, None), (901, ""), (902, "\n" * 9), (903, "same\n" * 20), (904, docs[4][1]), (None, docs[7][1]),
             (905, "\n".join(str(k) for k in range(5000)))]
    table = spark.createDataFrame([(*d, k) for k, d in enumerate(docs)], "doc_id long, text string, start int")
    found = line_dedup.drop_repeated_lines(table)
    assert found.columns == ["doc_id", "text", "start", "n_lines", "n_removed"]
    got = {r["start"]: r for r in found.collect()}
    assert [got[k]["text"] for k in range(len(docs))] == brute_force(docs, 3)
    assert all((r["n_removed"] == 0) == (r["text"] == docs[k][1]) for k, r in got.items())
    assert sum(r["n_removed"] for r in got.values()) > 100
    kept = {line for r in got.values() for _, line in telling(r["text"])}
    assert {line for _, text in docs for _, line in telling(text)} == kept


def test_rows_with_one_id_and_empty_table(spark):
    text = "a\nb\nc\nd"
    docs = spark.createDataFrame([(1, text), (1, text), (1, text + "\ne")], "doc_id long, text string")
    left = sorted(r["text"] for r in line_dedup.drop_repeated_lines(docs).collect())
    assert left in (["a\nb\nc\nd", "a\nb\nc\nd", "e"], ["", "", "a\nb\nc\nd\ne"])
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_long_lines_and_short_texts(spark):
    long, half, rest = (" ".join(f"{w}{k}" for k in range(n)) for w, n in (("a", 60), ("b", 30), ("c", 25)))
    docs = [(1, f"one\n{long}\ntwo\n{half}\n{rest}"), (2, f"three\n{long}\nfour\nfive"), (3, f"{half}\n{rest}\nsix"),
            (4, f"{half}\nseven\none"), (5, "short\ntext"), (6, "short\ntext"), (7, "short"), (8, ""), (9, "")]
    left = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [left[k]["text"] for k, _ in docs] == brute_force(docs, 3) == [
        docs[0][1], "three\nfour\nfive", "six", docs[3][1], "short\ntext", "", "short", "", ""]
    assert [left[k]["n_removed"] for k, _ in docs] == [0, 1, 2, 0, 0, 2, 0, 0, 0]


def test_headings_between_blank_lines_stay(spark):
    texts = ["Alpha text\n\nReferences\n\nfirst end", "Beta text\n\nReferences\n\nsecond end", "x\n\n\n\ny", "z\n\n\n\nw", "}\n}\n}", "}\n}\n}"]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["text"] for r in left.orderBy("doc_id").collect()] == texts


def test_long_repeated_texts_take_linear_time_behind_a_filter(spark):
    text = "\n".join(f"line {k}" for k in range(6000))
    docs = spark.createDataFrame([(k, f"{k} first\n{text}") for k in range(3)], "doc_id long, text string")
    start = time.monotonic()
    left = line_dedup.drop_repeated_lines(docs).filter("n_removed = 0 or text <> ''").withColumn("n", F.length("text"))
    assert {r["doc_id"]: r["n_removed"] for r in left.collect()} == {0: 0, 1: 6000, 2: 6000}
    assert time.monotonic() - start < 60
