"""Source mixing against targets worked out step by step."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from dimflow.llm import mixing


def stepwise_targets(sizes: dict, weights: tuple, total: float, most: float) -> dict:
    """Share the total by weight; hold sources at their limit and share the excess until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, free, target = total * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        above = [s for s in free if level * weight[s] > most * sizes[s]]
        for s in above or free:
            target[s] = most * sizes[s] if above else level * weight[s]
        left -= sum(target[s] for s in above)
        free -= set(above or free)
    return target


def test_mix(spark):
    rows = [(k, f"s{k % 7}" if k % 7 else None, "w " * (1 + k * k % 37) + "é", 1) for k in range(3000)]
    rows += [(9000 + k, "hot", "a b\tc\x0bd　e " * (k % 5), 1) for k in range(2000)]  # a source with a third of the rows
    rows += [(None, "s1", None, 1), (None, None, "", 1), (7, "s1", "x", 1), (7, "s1", "x", 1), (1, "wordless", " ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target int")
    mixed = mixing.mix(docs, weight=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0))
    got = mixed.collect()
    assert len(got) == len(rows)
    sizes, taken, target, longest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert all(r["source_size"] == sizes[r["source"]] for r in got)
    want = stepwise_targets(sizes, (5, 2, 1), 1.5, 2)
    assert all(abs(target[s] - want[s]) < 1e-6 for s in want)
    want = {s: t for s, t in want.items() if sizes[s]}
    assert all(abs(taken[s] - want[s]) <= longest[s] for s in want)
    again = {(r["doc_id"], r["source"], r["text"]): r["copies"] for r in
             mixing.mix(docs.repartition(5), weight=F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)).collect()}
    assert again == {(r["doc_id"], r["source"], r["text"]): r["copies"] for r in got}
    in_part = {s for s in want if want[s] % sizes[s] > 0.2 * sizes[s]} - {"wordless"}
    drawn = {even: sum(r["copies"] for r in got if r["source"] in in_part and r["size"]
                       and (r["doc_id"] % 2 == 0) == even) for even in (True, False)}
    assert drawn[True] > 1.1 * drawn[False]  # better documents are likelier to be drawn
    assert mixing.repeat(mixed).count() == sum(r["copies"] for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix(docs).count() == 0
