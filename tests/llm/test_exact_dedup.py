"""Exact duplicates against grouping the whole texts in Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimflow.llm import exact_dedup, jobs


def plain(text: str | None) -> bytes:
    return (text or "").encode().lower()  # bytes: A-Z only


def brute_force(docs: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for k, text in docs:
        groups[plain(text)].append(k)
    return sorted((k, max(groups[plain(t)]), len(groups[plain(t)]), k == max(groups[plain(t)]), hashlib.sha256(plain(t)).hexdigest())
                  for k, t in docs)


def documents() -> list[tuple]:
    rng = random.Random(8)
    texts = [f"{w} {k % 90}" for k in range(300) for w in ("Text", "tExt", "Ärger", "ärger")]
    texts += ["HOT copy"] * 700 + [None, "", None, "long " * 30000, "LONG " * 30000]
    rng.shuffle(texts)
    return [(k, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("small", [False, True])
def test_query_equals_brute_force(spark, tmp_path, monkeypatch, small):
    docs = documents()
    if small:  # keys of few values, small buckets, few marks: chains, splits and false marks
        monkeypatch.setattr(exact_dedup, "key_of", lambda text: F.xxhash64(F.length(text), F.substring(text, -1, 1)))
        for name, value in {"BUCKET_BYTES": 3000, "HELD_BYTES": 900, "MARK_BITS": 64, "HOT_SHARE": 3}.items():
            monkeypatch.setattr(exact_dedup, name, value)
    (spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, key string, size int")
     .repartition(4).write.parquet(str(tmp_path / "documents.parquet")))
    found = jobs.exact_duplicate_groups(spark, str(tmp_path))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == brute_force(docs)


def test_null_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b"), (None, "b"), (5, "c"), (5, "c"), (None, "d")],
                                 "doc_id long, text string")
    found = exact_dedup.exact_duplicates(docs, F.col("text")).drop("digest").collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted(
        [(None, 3, 2, False), (3, 3, 2, True), *[(None, None, 2, True)] * 2, *[(5, 5, 2, True)] * 2, (None, None, 1, True)], key=str)
    assert exact_dedup.exact_duplicates(docs.limit(0), F.col("text")).count() == 0


def test_buckets_split_until_they_fit(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_BYTES", 100)
    keys = spark.range(500).select(F.xxhash64("id").alias("key"), F.when(F.col("id") == 7, 5000).otherwise(10).alias("size"))
    buckets = exact_dedup.directory(keys)
    shift = np.uint64(65 - len(buckets).bit_length())
    own = keys.toPandas()
    own["bucket"] = buckets[(own["key"].to_numpy().view(np.uint64) >> shift).astype(int)]
    sizes = own.groupby("bucket")["size"].agg(["sum", "max"])
    assert (sizes["sum"] - sizes["max"] <= 100).all() and len(sizes) > 40
    assert set(np.unique(buckets)) == set(range(buckets.max() + 1))
