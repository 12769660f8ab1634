"""Exact duplicates, through an extendible-hash index on shared files.

Every text has a 64-bit key. A text whose key no other has is unique, and is
never moved. The others go into the index. Its directory leads from the first
bits of a key to a bucket; while a bucket holds too much, the directory doubles
and the bucket is split at the next bit. So each bucket is a range of keys of
bounded size, whatever the number of texts.

Each bucket has one owner task, which gets its texts in the order of their
keys. Texts that share a key form a chain: a text is compared byte by byte with
those in the chain and joins the one it equals, or is added to it. The owner
writes one row for each different text, and every document looks its own up.

Copies are counted within each task before they are sent to an owner. A text
that a third of all documents hold makes one row a task, not one a document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import stored

#: Bytes of different texts in a bucket, buckets at most (then they grow instead), and bits of the directory.
BUCKET_BYTES = 32 << 20
MOST_BUCKETS = 1 << 17
MOST_BITS = 24
#: Bits that mark repeated keys. Keys that share a bit with one are compared for nothing, but rightly.
MARK_BITS = 1 << 26
#: Bytes of texts that a task holds to find copies among its own.
HELD_BYTES = 32 << 20
#: Groups that hold more than one in so many documents are looked up by broadcast.
HOT_SHARE = 1000


def key_of(text: Column) -> Column:
    return F.xxhash64(text)


def ascii_lower(text: Column) -> Column:
    """A text with A-Z in lower case, other letters as they are; empty if null."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())


def directory(keys: DataFrame) -> np.ndarray:
    """The bucket for each value of the first bits of a key; 2^d values for d bits.

    ``keys`` has different keys (``key``) with the bytes of their texts
    (``size``). A bucket that only one text makes too large stays as it is.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    capacity = max(BUCKET_BYTES, 2 * total // MOST_BUCKETS)
    bits = min(MOST_BITS, max(0, math.ceil(math.log2(max(total, 1) / capacity))))
    buckets = np.arange(1 << bits)
    left = keys
    while bits < MOST_BITS:
        first = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")
        full = (left.groupBy(first.alias("first")).agg(F.sum("size").alias("all"), F.max("size").alias("largest"))
                .filter(F.col("all") - F.col("largest") > capacity).select("first"))
        split = np.array([r[0] for r in full.collect()], np.int64)  # buckets, not texts: bounded by the directory
        if not len(split):
            break
        left = left.join(F.broadcast(keys.sparkSession.createDataFrame(pd.DataFrame({"first": split}))),
                         first == F.col("first"), "left_semi")
        buckets, bits = np.repeat(buckets, 2), bits + 1
        buckets[2 * split + 1] = buckets.max() + 1 + np.arange(len(split))
    return buckets


def marked(keys: DataFrame) -> np.ndarray:
    """Bits, as 64-bit words, of which each stands for the keys with one remainder by ``MARK_BITS``."""
    bit = F.pmod("key", F.lit(MARK_BITS))
    words = (keys.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, int(pmod(key, {MARK_BITS}) % 64))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())  # MARK_BITS / 64 rows at most
    out = np.zeros(max(MARK_BITS // 64, 1), np.int64)
    out[words["word"].to_numpy(int)] = words["bits"]
    return out


def chained(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One entry for each different text (``key``, ``text``, ``n``, ``keep_id``) of rows that come in the order of their keys."""
    key, chain = None, []
    for own, text, n, doc_id in rows:
        if own != key:
            yield from ((key, *entry) for entry in chain)
            key, chain = own, []
        for entry in chain:
            if entry[0] == text:
                entry[1] += n
                entry[2] = max(entry[2], doc_id, key=lambda k: (k is not None, k))
                break
        else:
            chain.append([text, n, doc_id])
    yield from ((key, *entry) for entry in chain)


def rows_of(batch: pd.DataFrame) -> Iterator[tuple]:
    ids = (None if pd.isna(k) else int(k) for k in batch["doc_id"])
    return zip(batch["key"].tolist(), batch["text"], batch["n"].tolist(), ids)


def build_index(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored index: ``key``, ``digest``, ``group_size`` and ``keep_id`` of each different text.

    ``docs`` has ``doc_id`` (long), ``key`` and ``text`` (binary); ``keys`` the
    different keys that repeat, with ``size``. Texts of other keys are left
    out, apart from a few that :func:`marked` can't tell from these.
    """
    shared = docs.sparkSession.sparkContext.broadcast((marked(keys), directory(keys)))  # both bounded
    n_buckets = int(shared.value[1].max()) + 1

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks, buckets = shared.value
        shift = np.uint64(64 - int(len(buckets)).bit_length() + 1)
        held, size = [], 0

        def out() -> pd.DataFrame:
            own = pd.concat(held) if held else pd.DataFrame({"doc_id": [], "key": [], "text": []})
            own = pd.DataFrame(chained(rows_of(own.assign(n=1).sort_values("key"))), columns=["key", "text", "n", "doc_id"])
            key = own["key"].to_numpy(np.int64)
            first = key.view(np.uint64) >> shift if len(buckets) > 1 else np.zeros(len(key), np.uint64)
            return own.assign(bucket=buckets[first.astype(np.int64)], doc_id=own["doc_id"].astype("Int64"))

        for batch in batches:
            bit = batch["key"].to_numpy() % MARK_BITS
            own = batch[(marks[bit >> 6] >> (bit & 63)) & 1 == 1]
            held.append(own)
            size += int(own["text"].map(len).sum())
            if size > HELD_BYTES:
                yield out()
                held, size = [], 0
        yield out()

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = chained(row for batch in batches for row in rows_of(batch))
        while part := [(key, hashlib.sha256(text).hexdigest(), n, keep) for (key, text, n, keep), _ in zip(found, range(10_000))]:
            yield pd.DataFrame(part, columns=["key", "digest", "group_size", "keep_id"]).astype({"keep_id": "Int64"})

    sent = docs.mapInPandas(combine, "bucket long, key long, text binary, n long, doc_id long")
    return stored(sent.repartitionById(n_buckets, F.col("bucket").cast("int")).sortWithinPartitions("key")
                  .mapInPandas(own, "key long, digest string, group_size long, keep_id long"), "index")


def exact_duplicates(docs: DataFrame, text: Column) -> DataFrame:
    """Groups of documents with equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` for each row.

    ``text`` is what is compared; a null one counts as empty. The row with the
    largest ``doc_id`` of a group stays (``kept``); a null id stays only if the
    group has no other. Rows equal in id and text stay or go together. The
    digest is the SHA-256 of the text's UTF-8. An empty table stays empty;
    other columns are ignored.
    """
    text = F.coalesce(text, F.lit(""))
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", key_of(F.col("text")).alias("key"), F.sha2("text", 256).alias("digest"),
        F.octet_length("text").cast("long").alias("size")), "keys")
    repeated = stored(rows.groupBy("key").agg(F.count("*").alias("n"), F.max("size").alias("size")).filter("n > 1"), "repeated")
    index = build_index(docs.select(F.col("doc_id").cast("long").alias("doc_id"), key_of(text).alias("key"),
                                    text.cast("binary").alias("text")), repeated.select("key", "size"))

    hot = F.broadcast(index.filter(F.col("group_size") > rows.count() / HOT_SHARE))  # fewer than HOT_SHARE rows
    on = ["key", "digest"]
    joined = rows.join(hot, on).unionByName(rows.join(hot, on, "left_anti").join(index, on, "left"), allowMissingColumns=True)
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "digest")
