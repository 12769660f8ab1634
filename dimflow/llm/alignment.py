"""Alignment of the tokens that two tokenizers make of one text.

Both tokenizers cut the same bytes. Where tokens of both end at one byte, the
text falls into groups: the shortest stretches that either side covers with
whole tokens. Tokens of one group are linked, and how many documents hold a
pair of linked ids tells which ids of the two vocabularies belong together.

The ends of both token sequences are merged by merge path. Diagonals at equal
distances cut the merge into pieces of equal work, however the tokens are
spread; a binary search finds where each diagonal crosses the path. A piece is
merged by itself and yields the ends that both sides share; ends and groups
that lie across the border of two pieces are put together afterwards.

Documents per pair are counted over the corpus. The counts come back to the
documents in two ways: the most frequent pairs, a bounded number, are
broadcast, and the links of the others are joined by pair. Frequent pairs
would overload single tasks of such a join, rare ones can't.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.bpe import PATTERN
from dimflow.llm.common import stored

#: Token ends that a piece of the merge holds.
PIECE = 1 << 16
#: Characters of text aligned together.
BLOCK_CHARS = 1_000_000
#: Links of a group that are listed at once.
LINKS_AT_ONCE = 1 << 20
#: White space that the split pattern can't take in one match; its engine would run out of stack.
LONG_SPACE = regex.compile(r"\s{5000,}")


def byte_of_sign() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes follow
    from character 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Vocabularies:
    """Files of the two tokenizers: a byte-level BPE (json) and a sentencepiece model."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> Vocabularies:
        """The 50k byte-level and the 32k piece vocabulary of a folder, TOKENIZER_DIR by default."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with (open(os.path.join(folder, "byte_bpe_50k.json"), "rb") as a,
              open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b):
            return cls(a.read(), b.read())


class Tokenizers:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, files: Vocabularies):
        model = json.loads(files.byte_level)
        special = {t["id"] for t in model["added_tokens"]}
        sign = byte_of_sign()
        ranks = {bytes(map(sign.__getitem__, token)): k for token, k in model["model"]["vocab"].items() if k not in special}
        made = [ranks[bytes(map(sign.__getitem__, "".join(m if isinstance(m, list) else m.split(" "))))]
                for m in model["model"]["merges"]]
        if made != sorted(made):
            raise ValueError("the ids of the byte-level vocabulary don't follow the order of its merges")
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_word = tiktoken.Encoding("word", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.a_bytes[k] = token
        self.b_bytes = [self._piece(k) for k in range(self.b.get_piece_size())]

    def encode_a(self, text: str) -> np.ndarray:
        """Byte-level ids of a text; long white space is one word of the split pattern and encoded as such."""
        parts, at = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))  # the last one belongs to what follows
            parts += [(self.a, text[at:space.start()]), (self.a_word, text[space.start():end])]
            at = end
        return np.concatenate([by.encode_to_numpy(part, allowed_special=set(), disallowed_special=())
                               for by, part in [*parts, (self.a, text[at:])]])

    def _piece(self, k: int) -> bytes:
        piece = self.b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()


def crossings(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """Where the diagonals cross the merge path of two sorted arrays: how many of ``a`` come before each.

    Diagonals lie ``piece`` apart, with the first at 0 and the last at the
    end of both. Of equal values, that of ``a`` comes first.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        other = diagonals - middle - 1
        first = np.zeros(len(low), bool)
        first[open_] = a[middle[open_]] <= b[other[open_]]  # then a's value comes before the diagonal
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the ends that stand in both, which are sorted and have no repeats."""
    cut_a = crossings(a, b, piece)
    cut_b = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b)) - cut_a
    found = []
    for (a0, a1), (b0, b1) in zip(pairwise(cut_a.tolist()), pairwise(cut_b.tolist())):
        if a0 and b0 < len(b) and a[a0 - 1] == b[b0]:  # the border runs between the two
            found.append((np.array([a0 - 1]), np.array([b0])))
        ends = np.concatenate((a[a0:a1], b[b0:b1]))
        order = ends.argsort(kind="stable")  # merges the two runs
        ends = ends[order]
        both = np.flatnonzero(ends[1:] == ends[:-1])
        found.append((order[both] + a0, order[both + 1] - (a1 - a0) + b0))
    return (np.concatenate([x for x, _ in found] or [np.empty(0, int)]),
            np.concatenate([x for _, x in found] or [np.empty(0, int)]))


def links_of(a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Linked id pairs: the group of each, the pair as ``a << 32 | b``, and how often it is linked there.

    ``end_a`` and ``end_b`` are the places of the last token of each group.
    """
    start_a, start_b = np.append(0, end_a[:-1] + 1), np.append(0, end_b[:-1] + 1)
    size_a, size_b = end_a - start_a + 1, end_b - start_b + 1
    large = size_a * size_b > LINKS_AT_ONCE
    for g in np.flatnonzero(large):  # repeated ids are counted first, then paired row by row
        ids_a, times_a = np.unique(a[start_a[g]:end_a[g] + 1], return_counts=True)
        ids_b, times_b = np.unique(b[start_b[g]:end_b[g] + 1], return_counts=True)
        for k, times in zip(ids_a, times_a):
            yield np.full(len(ids_b), g), k << 32 | ids_b, times * times_b
    groups = np.flatnonzero(~large)
    links = np.cumsum(size_a[groups] * size_b[groups])
    for part in np.split(groups, np.searchsorted(links, np.arange(LINKS_AT_ONCE, links[-1] if len(links) else 0, LINKS_AT_ONCE))):
        n = size_a[part] * size_b[part]
        group = np.repeat(part, n)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield (group, a[start_a[group] + place // size_b[group]] << 32 | b[start_b[group] + place % size_b[group]],
               np.ones(len(group), int))


class Aligner:
    """Aligns the two tokenizers' tokens of many texts at once."""

    def __init__(self, files: Vocabularies):
        self.files = files
        self.tokenizers = Tokenizers(files)
        names = [[str(k).encode() for k in range(len(x))] for x in (self.tokenizers.a_bytes, self.tokenizers.b_bytes)]
        #: Ids as they stand within a group and at the end of their side of it.
        self.written = [b"%b%b" % (name, sign) for side, last in zip(names, b"|;") for sign in (b",", bytes([last])) for name in side]
        self.lengths = [np.array([len(t) for t in x]) for x in (self.tokenizers.a_bytes, self.tokenizers.b_bytes)]

    def align(self, texts: Iterator[str | None]) -> Iterator[tuple]:
        """Numbers of tokens of both sides, groups and links, the groups as text, and packed links, of each text."""
        block, size = [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                yield from self._align_block(block)
                block, size = [], 0
        if block:
            yield from self._align_block(block)

    def _tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none for an empty text or one that a side's tokens don't give back."""
        t = self.tokenizers
        a_ids, b_ids = [], []
        for text, b in zip(texts, t.b.encode(texts, num_threads=1)):
            whole = " " + text
            a = t.encode_a(whole) if text else []
            whole = whole.encode()
            if (not text or b"".join(map(t.b_bytes.__getitem__, b)) != whole
                    or b"".join(map(t.a_bytes.__getitem__, a.tolist())) != whole):
                a, b = [], []
            a_ids.append(np.array(a, np.int64))
            b_ids.append(np.array(b, np.int64))
        return a_ids, b_ids

    def _align_block(self, texts: list[str]) -> Iterator[tuple]:
        a_ids, b_ids = self._tokens(texts)
        n_a, n_b = (np.array([len(x) for x in ids]) for ids in (a_ids, b_ids))
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        # Texts follow one another. Both sides end with each text, so no group reaches into the next.
        end_a, end_b = shared_ends(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]))
        doc = np.repeat(np.arange(len(texts)), n_a)[end_a]

        size_a, size_b = np.diff(end_a, prepend=-1), np.diff(end_b, prepend=-1)
        written = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[end_a], last_b[end_b] = True, True
        names_a, names_b = len(self.lengths[0]), len(self.lengths[1])
        written[np.arange(len(a)) + np.repeat(end_b + 1 - size_b, size_a)] = a + last_a * names_a
        written[np.arange(len(b)) + np.repeat(end_a + 1, size_b)] = b + last_b * names_b + 2 * names_a

        codes, times = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for group, pair, n in links_of(a, b, end_a, end_b):
            codes.append((doc[group] * names_a + (pair >> 32)) * names_b + (pair & 0xffffffff))
            times.append(n)
        codes, inverse = np.unique(np.concatenate(codes), return_inverse=True)
        times = np.bincount(inverse, np.concatenate(times), len(codes)).astype(np.int64)
        of_doc, code = np.divmod(codes, names_a * names_b)
        pair = code // names_b << 32 | code % names_b

        groups = np.bincount(doc, minlength=len(texts)).tolist()
        links = np.bincount(of_doc, times, len(texts)).astype(np.int64).tolist()
        link_at = np.searchsorted(of_doc, np.arange(len(texts) + 1)).tolist()
        token_at = np.append(0, np.cumsum(n_a + n_b)).tolist()
        for k, (own_a, own_b) in enumerate(zip(n_a.tolist(), n_b.tolist())):
            text = b"".join(map(self.written.__getitem__, written[token_at[k]:token_at[k + 1]].tolist()))[:-1]
            own = slice(link_at[k], link_at[k + 1])
            yield own_a, own_b, groups[k], links[k], text, pack(pair[own], times[own])


def pack(pairs: np.ndarray, times: np.ndarray) -> bytes:
    """Links of a document: all pairs as 64-bit integers, then the number of each as 32-bit integers."""
    return pairs.astype("<u8").tobytes() + times.astype("<u4").tobytes()


def unpack(links: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(links) // 12
    return np.frombuffer(links, "<u8", n).astype(np.int64), np.frombuffer(links, "<u4", n, 8 * n).astype(np.int64)


#: The aligner that a Python worker used last; later tasks with the same files go on with it.
_last: list[Aligner] = []


def _aligner(files: Vocabularies) -> Aligner:
    if not _last or _last[0].files != files:
        _last[:] = [Aligner(files)]
    return _last[0]


def align(docs: DataFrame, files: Vocabularies) -> DataFrame:
    """Documents with the aligned tokens of their whole texts, in the struct column ``aligned``.

    Its fields: ``n_a`` and ``n_b`` (tokens of each side), ``n_groups``,
    ``n_links``, ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``) and ``links``
    (packed id pairs, see :func:`pack`). Both sides encode the text behind a
    space; strings of special tokens are plain text. Texts that are null,
    empty or not given back whole by both sides have no tokens. Rows are
    aligned one by one, repeated ones too; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)  # bounded by the vocabularies

    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = ["n_a", "n_b", "n_groups", "n_links", "groups", "links"]
        rows, size = [], 0
        for row in _aligner(shared.value).align(chain.from_iterable(batches)):
            rows.append(row)
            size += len(row[4]) + len(row[5])
            if size >= 8 * BLOCK_CHARS:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)

    kind = "n_a long, n_b long, n_groups long, n_links long, groups binary, links binary"
    return docs.withColumn("aligned", F.pandas_udf(aligned, kind)(F.col("text")))


def pair_counts(links: DataFrame, kept: int = 1 << 20) -> DataFrame:
    """How many documents hold each pair of linked ids: ``pair``, ``n``, and ``best`` if no pair of its first id has more.

    ``links`` has a column ``links`` of packed pairs, one row a document. Each
    task adds its documents up first, ``kept`` pairs at a time.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, n = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                own = [unpack(x)[0] for x in batch["links"].iloc[at:at + 1000] if x]
                new, new_n = np.unique(np.concatenate([np.empty(0, np.int64), *own]), return_counts=True)
                pairs, inverse = np.unique(np.concatenate((pairs, new)), return_inverse=True)
                n = np.bincount(inverse, np.concatenate((n, new_n)), len(pairs)).astype(np.int64)
                if len(pairs) > kept:
                    yield pd.DataFrame({"pair": pairs, "n": n})
                    pairs, n = pairs[:0], n[:0]
        yield pd.DataFrame({"pair": pairs, "n": n})

    counts = stored(links.select("links").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")),
                    "link-counts")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return counts.join(most, first == F.col("first")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh_links(docs: DataFrame, counts: DataFrame, frequent: int = 1 << 18) -> DataFrame:
    """Documents with ``n_best`` (links whose pair is a best one) and ``count_sum`` (the counts of all links added up).

    ``docs`` has a column ``links``, which goes; ``counts`` comes from
    :func:`pair_counts`. The ``frequent`` most frequent pairs are broadcast,
    links of other pairs are joined.
    """
    counts = stored(counts, "link-counts")
    known = counts.orderBy(F.desc("n"), "pair").limit(frequent).toPandas().sort_values("pair")
    shared = docs.sparkSession.sparkContext.broadcast(  # bounded by frequent
        (known["pair"].to_numpy(np.int64), known["n"].to_numpy(np.int64), known["best"].to_numpy(bool)))

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs, n, best = shared.value
        for batch in batches:
            rows = []
            for links in batch:
                own, times = unpack(links or b"")
                at = np.minimum(pairs.searchsorted(own), len(pairs) - 1) if len(pairs) else np.zeros(len(own), int)
                found = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                at, seen = at[found], times[found]
                rows.append((int(seen[best[at]].sum()), int((seen * n[at]).sum()), own[~found], times[~found]))
            yield pd.DataFrame(rows, columns=["n_best", "count_sum", "pairs", "times"])

    weighed = F.pandas_udf(weigh, "n_best long, count_sum long, pairs array<long>, times array<long>")
    others = [c for c in docs.columns if c not in ("links", "n_best", "count_sum")]
    docs = docs.select(*others, weighed("links").alias("_own"))
    if len(known) < frequent:  # every pair was broadcast
        return docs.select(*others, "_own.n_best", "_own.count_sum")
    docs = stored(docs.withColumn("_row", F.expr("uuid()")), "links")
    rare = (docs.select("_row", F.explode(F.arrays_zip("_own.pairs", "_own.times")).alias("link"))
            .select("_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair")
            .groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
                                 F.sum(F.col("times") * F.col("n")).alias("_sum")))
    return docs.join(rare, "_row", "left").select(
        *others, (F.col("_own.n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("_own.count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))
