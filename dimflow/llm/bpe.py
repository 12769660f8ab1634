"""Byte-level BPE encoding and decoding.

The words of a block of documents are encoded together: an inverted index
leads from each token pair, by the rank of the token it makes, to the places
where it stands, and merges are applied in rank order over all words at once.
A merge touches only its neighbours, whose new pairs are put into the index.
A word's encoding doesn't depend on other words, so blocks can be of any size,
and the result is that of encoding each word alone. Words seen before are
looked up.

Tokens are kept as a binary column of little-endian unsigned 32-bit ids, the
layout of token files for training.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabularies; ``\s`` is Unicode white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose words are merged together.
BLOCK_CHARS = 2_000_000
#: Encoded chunks that a Python worker keeps.
KEPT_CHUNKS = 500_000
#: Results handed back to Spark at a time.
ROWS_BACK = 500
#: Finds a space with other white space (or what some call white space) beside it.
BESIDE_SPACE = re.compile(r" (?:\s|(?<=\s.))").search


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token ranks from a rank file (base64 token and rank on each line).

    The default is the 50k byte-level vocabulary in the folder TOKENIZER_DIR.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes words by replaying the merges of a vocabulary over all of them at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {}  # every two tokens that make a third
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs))
        self.made = np.array([pairs[p] for p in self.pairs.tolist()])

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that neighbours make; -1 where they make none or one is missing (-1)."""
        pair = left << 32 | right
        at = np.minimum(self.pairs.searchsorted(pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.made[at], -1)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word."""
        if not words:
            return []
        # All words in a row; -1 stands behind each, and where a merge took a token.
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        ids = self.bytes[text]
        ids[ends] = -1
        word_of = np.repeat(np.arange(len(words)), ends - starts + 1)
        for k, word in enumerate(words):  # a whole word in the vocabulary is one token
            rank = self.ranks.get(word)
            if rank is not None:
                ids[starts[k]:ends[k]] = -1
                ids[starts[k]] = rank
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        where: dict[int, list[np.ndarray]] = {}
        due: list[int] = []

        def index(places: np.ndarray, ranks: np.ndarray) -> None:
            """Put token pairs that make a token into the index."""
            found = np.flatnonzero(ranks >= 0)
            if not len(found):
                return
            ranks, places = ranks[found], places[found]
            if len(found) > 1:
                order = ranks.argsort(kind="stable")
                ranks, places = ranks[order], places[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b in pairwise(cuts):
                rank = int(ranks[a])
                if rank not in where:
                    where[rank] = []
                    heapq.heappush(due, rank)
                where[rank].append(places[a:b])

        index(np.arange(len(ids) - 1), self.rank_of(ids[:-1], ids[1:]))
        while due:
            merged = heapq.heappop(due)
            places = where.pop(merged)
            places = np.sort(np.concatenate(places)) if len(places) > 1 else places[0]
            right = after[places]
            valid = self.rank_of(ids[places], ids[right]) == merged  # else a merge took one of the two
            if not valid.all():
                places, right = places[valid], right[valid]
            if len(places) > 1:
                own = word_of[places]
                later = np.concatenate(([False], own[1:] == own[:-1]))
                if later.any():  # one merge a word at a time, the leftmost first: it may make a pair that goes before
                    index(places[later], np.full(int(later.sum()), merged))
                    places, right = places[~later], right[~later]
            ids[places], ids[right] = merged, -1
            behind = after[right]
            after[places], before[behind] = behind, places
            left = before[places]
            index(np.concatenate((left, places)), np.concatenate((
                np.where(left >= 0, self.rank_of(ids[left], ids[places]), -1), self.rank_of(ids[places], ids[behind]))))
        kept = ids >= 0
        packed = ids[kept].astype("<u4").tobytes()
        cuts = np.concatenate(([0], np.cumsum(kept)[ends] * 4)).tolist()
        return [packed[a:b] for a, b in pairwise(cuts)]


class BlockEncoder:
    """Encodes texts block by block, keeping the encodings of words seen before.

    Texts are first cut before each space. As a lone space always begins a
    word of the split pattern, such a chunk can be split by itself and looked
    up as a whole. Where white space stands beside the space, the pattern
    splits the whole text instead.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.replay = MergeReplay(ranks)
        self.split = regex.compile(PATTERN).findall
        self.chunks: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed token ids of each text; a null text is encoded like an empty one."""
        block, size = [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[str]) -> Iterator[bytes]:
        if len(self.chunks) > KEPT_CHUNKS:
            self.chunks.clear()
        docs = []
        for text in block:
            if BESIDE_SPACE(text):
                docs.append((self.split(text), ()))
            else:
                first, *rest = text.split(" ")
                docs.append((self.split(first), rest))
        chunks = {chunk: self.split(" " + chunk) for chunk in set().union(*(rest for _, rest in docs)) - self.chunks.keys()}
        words = dict.fromkeys(chain(*chunks.values(), *(own for own, _ in docs)))
        for word in words:  # a word behind a space may be known as a chunk of its own
            words[word] = self.chunks.get(word[1:]) if word[0] == " " else None
        new = [word for word, packed in words.items() if packed is None]
        words.update(zip(new, self.replay.encode([w.encode() for w in new]), strict=True))
        for chunk, parts in chunks.items():
            self.chunks[chunk] = b"".join([words[part] for part in parts])
        for own, rest in docs:
            yield b"".join(chain(map(words.__getitem__, own), map(self.chunks.__getitem__, rest)))


#: The encoder that a Python worker used last; later tasks with the same vocabulary go on with it.
_last: list[BlockEncoder] = []


def _encoder(ranks: dict[bytes, int]) -> BlockEncoder:
    if not _last or _last[0].replay.ranks != ranks:
        _last[:] = [BlockEncoder(ranks)]
    return _last[0]


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Documents with ``tokens``, the packed ids of their whole texts, and ``n_tokens``.

    Special tokens' strings in a text are ordinary text. Null and empty texts
    have no tokens. Other columns are kept; ones named like the new columns
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # bounded by the vocabulary

    def tokens_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(shared.value)
        for texts in batches:
            for packed in batched(encoder.encode(texts), ROWS_BACK):
                yield pd.Series(packed, dtype=object)

    tokens_of = F.pandas_udf(tokens_of, "binary")
    return (docs.withColumn("tokens", tokens_of(F.col(text)))
            .withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long")))


def decode(docs: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens") -> DataFrame:
    """Documents with ``decoded``, the UTF-8 bytes that their packed token ids stand for.

    Null tokens give null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def bytes_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: token for token, rank in shared.value.items()}.__getitem__
        for batch in batches:
            for packed in batched(batch, ROWS_BACK):
                yield pd.Series([None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))
                                 for ids in packed], dtype=object)

    return docs.withColumn("decoded", F.pandas_udf(bytes_of, "binary")(F.col(tokens)))
