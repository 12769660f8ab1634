"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint bit is set if it is set in over half of the hashes of a text's
word shingles, so similar texts differ in few bits. To find all pairs within
``radius`` bits, each fingerprint is masked in ``2^(radius + 1) - 1`` ways.
Bit positions carry the nonzero vectors of ``radius + 1`` bits, and a mask
keeps the positions whose vector has an odd product with the mask's own
vector. Any ``radius`` vectors leave one nonzero vector orthogonal to them all:
under that mask the differing bits vanish, and the pair meets in its bucket.
No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from dimflow.llm.common import stored, text_key
from dimflow.llm.components import connected_components

HASH_SEED = 42
#: Shingle hashes whose bits are counted at a time.
COUNTED = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text, as a signed 64-bit integer; 0 if it has no words.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time; a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, length: end + 1 + length))
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = list(zip(starts, ends[shingle - 1:])) or [(0, len(joined))]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), COUNTED):
        digests = b"".join([xxh64_digest(joined[a:b], HASH_SEED) for a, b in spans[at:at + COUNTED]])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    """Fingerprints of whole texts as a long column; texts without words, null ones too, have 0."""

    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(of_texts, "long")(text)


def covering_masks(radius: int) -> list[int]:
    """The masks, as signed 64-bit integers, under one of which any pair within ``radius`` bits agrees."""
    vectors = (1 << radius + 1) - 1
    masks = []
    for own in range(1, vectors + 1):
        kept = sum(1 << bit for bit in range(64) if (own & (bit % vectors + 1)).bit_count() % 2)
        masks.append(kept - (1 << 64) if kept >> 63 else kept)
    return masks


def bucket_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the distinct (unsigned) fingerprints of a bucket as all pairs within ``radius`` bits would.

    Searches outward from one fingerprint at a time. What it reaches leaves
    the bucket at once, so a tight group costs one comparison each, and a
    group of n gets n - 1 links.
    """
    links, roots = [], []
    rest = prints
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append(found)
                roots.append(np.full(len(found), root))
                reached.extend(found)
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *links]), np.concatenate([none, *roots])


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct fingerprints in its column ``print``. A task reads
    its buckets in order, one Arrow batch at a time, and holds one bucket's
    fingerprints, 8 bytes each.
    """
    masks = F.array(*[F.lit(m) for m in covering_masks(radius)])
    masked = prints.select("print", F.posexplode(masks).alias("mask", "kept")).select(
        F.xxhash64("mask", F.col("print").bitwiseAND(F.col("kept"))).alias("bucket"), "print")
    sorted_buckets = masked.repartition("bucket").sortWithinPartitions("bucket")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the bucket that the last batch ended in
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def links_of(bucket: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
            cuts = np.concatenate(([0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)]))
            sizes = np.diff(cuts)
            # Buckets of two are compared all at once.
            two = cuts[:-1][sizes == 2]
            near = two[np.bitwise_count(own[two] ^ own[two + 1]) <= radius]
            found = [(own[near], own[near + 1])]
            for start, size in zip(cuts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                found.append(bucket_links(own[start:start + size], radius))
            a, b = (np.concatenate(side) for side in zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], schema=schema)

        for batch in batches:
            bucket, own = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(bucket):
                continue
            whole = np.searchsorted(bucket, bucket[-1])  # where the last bucket begins
            if whole or held and held[0][0][0] != bucket[-1]:
                held.append((bucket[:whole], own[:whole]))
                yield links_of(*(np.concatenate(side) for side in zip(*held)))
                held = []
            held.append((bucket[whole:], own[whole:]))
        if held:
            yield links_of(*(np.concatenate(side) for side in zip(*held)))

    return sorted_buckets.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One narrow row per document with the group of near-duplicates that it belongs to.

    ``docs`` has ``doc_id`` and ``text``. Documents are linked if their
    fingerprints differ in at most ``radius`` bits, and groups are what links
    connect. Returns ``doc_id``, ``text_key`` (a hash of the text, which tells
    rows with one id apart), ``print`` (the fingerprint), ``group`` (the
    smallest fingerprint of the group) and ``component_id`` (its smallest
    document id; null if all ids are null). Equal texts cost one fingerprint
    in the search, however many there are. An empty table has no groups.
    """
    rows = stored(docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                              fingerprint(F.col("text"), shingle).alias("print")), "simhash")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(near_links(prints.select("print"), radius))
    groups = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("group"))
    least = groups.groupBy("group").agg(F.min("least_id").alias("component_id"))
    named = groups.select("print", "group").join(least, "group")
    return rows.join(named, "print").select("doc_id", "text_key", "print", "group", "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Columns stay as they are. Null ids come last, and equal ids are told
    apart by a hash of the text.
    """
    found = near_duplicates(docs, shingle, radius)
    first = Window.partitionBy("group").orderBy(F.asc_nulls_last("doc_id"), "text_key")
    kept = (found.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .withColumn("_place", F.row_number().over(first)).filter("_place = 1")
            .select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_text")))
    return (docs.withColumn("_text_key", text_key(F.col("text")))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_key") == F.col("_kept_text")),
                  "left_semi")
            .dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns))
