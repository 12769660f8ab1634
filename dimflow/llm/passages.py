"""Removal of passages that stand in more than one place, by repeated-phrase automata.

A passage counts as repeated if a window of ``window`` consecutive words has
the same word sequence as one that starts elsewhere.

1. Each window selects one phrase of ``PHRASE`` words, the one with the
   smallest hash, so equal windows select equal phrases. Phrases selected in
   one place only are done with.
2. Documents with shared phrases are read block by block. Each block compiles
   an Aho-Corasick automaton of the phrases that its documents share with
   others, and streams them through it to locate every occurrence. The
   automata are thus sharded like the documents: none grows with the corpus,
   and no document meets an automaton that has nothing to do with it.
3. Every window around an occurrence is hashed and counted. Those found in one
   place only are struck out; what is left is repeated.

Texts are named by their hash, so exact copies share one name. They are
known to be repeated as a whole, and only one of them is searched. A word is
one character for the automaton (20 bits of its hash); windows are compared by
64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import stored, text_key

PHRASE = 8
FACTOR = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(FACTOR, -1, 1 << 64)


class Powers:
    """Powers of the hash factor and its inverse, computed as far as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def first(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            steps = np.full(max(n, 1 << 16), FACTOR, np.uint64), np.full(max(n, 1 << 16), INVERSE, np.uint64)
            for own in steps:
                own[0] = 1
            cls.up, cls.down = (np.multiply.accumulate(own) for own in steps)
        return cls.up[:n], cls.down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans of a sequence, equal for equal content wherever it stands."""
    up, down = Powers.first(len(values) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate((values + np.uint64(1)) * up[:-1])))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word of a text; words end at the space and ASCII control white space."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return span_hashes(data.astype(np.uint64), edges[::2], edges[1::2])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    starts = np.arange(max(len(words) - length + 1, 0))
    return span_hashes(words, starts, starts + length)


def selected_phrases(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the phrases that a text's windows select."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    phrases = run_hashes(words, PHRASE)
    per_window = np.lib.stride_tricks.sliding_window_view(phrases, window - PHRASE + 1)
    places = np.unique(per_window.argmin(axis=1) + np.arange(len(per_window)))
    return places, phrases[places].view(np.int64)


def as_characters(words: np.ndarray) -> str:
    """A text with one character for each word."""
    return ((words >> np.uint64(44)).astype("<u4") + np.uint32(0xE000)).tobytes().decode("utf-32-le")


def candidate_windows(texts: list[np.ndarray], shared: list[np.ndarray], window: int) -> list[np.ndarray]:
    """Starts of each text's windows that hold one of its shared phrases, wherever the phrase occurs in it.

    ``texts`` are word hashes; ``shared`` has a position of each shared phrase.
    """
    automaton = ahocorasick.Automaton()
    lines = [as_characters(words) for words in texts]
    own = [{line[at:at + PHRASE] for at in places} for line, places in zip(lines, shared)]
    for phrase in set().union(*own):
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    found = []
    for line, phrases in zip(lines, own):
        windows = len(line) - window + 1
        if not phrases or windows < 1:
            found.append(np.empty(0, np.int64))
            continue
        at = np.array([end - PHRASE + 1 for end, phrase in automaton.iter(line) if phrase in phrases])
        edges = np.zeros(windows + 1, np.int64)
        np.add.at(edges, np.clip(at - (window - PHRASE), 0, windows), 1)
        np.add.at(edges, np.minimum(at + 1, windows), -1)
        found.append(np.flatnonzero(np.cumsum(edges[:-1])))
    return found


def in_one_place(rows: DataFrame, content: str) -> DataFrame:
    """Contents with ``alone``: whether all their rows name one place (``text_key``, ``at``)."""
    return rows.groupBy(content).agg(
        F.min("text_key").alias("text_key"), F.max("text_key").alias("_last_key"),
        F.min("at").alias("at"), F.max("at").alias("_last_at")).select(
        content, "text_key", "at",
        ((F.col("text_key") == F.col("_last_key")) & (F.col("at") == F.col("_last_at"))).alias("alone"))


def drop_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Documents with ``kept``, their words outside repeated passages joined by one space.

    ``docs`` has ``doc_id`` and ``text``. Each word covered by a repeated
    window goes, in every place where the window stands; whether one is
    repeated is judged on the texts as given. Adds ``n_words`` and
    ``n_removed`` too; columns with these names are replaced, ``text`` stays.
    Null texts have no words, and texts shorter than a window lose none.
    """
    docs = docs.drop("kept", "n_words", "n_removed").withColumn("_key", text_key(F.col("text")))

    def phrases_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = [(key, *selected_phrases(word_hashes(text or ""), window))
                     for key, text in zip(rows["_key"], rows["text"])]
            yield pd.DataFrame({
                "phrase": np.concatenate([p for _, _, p in parts]),
                "text_key": np.repeat([k for k, _, _ in parts], [len(p) for _, _, p in parts]),
                "at": np.concatenate([a for _, a, _ in parts]).astype(np.int32)})

    def windows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [word_hashes(text) for text in rows["text"]]
            starts = candidate_windows(texts, list(rows["shared"]), window)
            yield pd.DataFrame({
                "content": np.concatenate([run_hashes(w, window)[s] for w, s in zip(texts, starts)]).view(np.int64),
                "text_key": np.repeat(rows["_key"].to_numpy(), [len(s) for s in starts]),
                "at": np.concatenate(starts).astype(np.int32)})

    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.concat(batch, axis=1, keys=["text", "shared", "alone", "copies"])
            texts = [word_hashes(text or "") for text in rows["text"]]
            nothing = np.empty(0, np.int64)
            shared = [nothing if s is None or n > 1 else s for s, n in zip(rows["shared"], rows["copies"])]
            repeated = candidate_windows(texts, shared, window)
            kept, removed = [], []
            for k, text in enumerate(rows["text"]):
                words = (text or "").encode().split()
                starts = repeated[k]
                if rows["copies"].iloc[k] > 1:
                    starts = np.arange(max(len(words) - window + 1, 0))
                elif rows["alone"].iloc[k] is not None:
                    starts = np.setdiff1d(starts, rows["alone"].iloc[k])
                edges = np.zeros(len(words) + 1, np.int64)
                edges[starts] += 1
                edges[starts + window] -= 1
                covered = np.cumsum(edges[:-1]) > 0
                removed.append(int(covered.sum()))
                if removed[-1]:
                    words = [words[at] for at in np.flatnonzero(~covered).tolist()]
                kept.append(b" ".join(words).decode())
            yield pd.DataFrame({"kept": kept, "n_words": [len(t) for t in texts], "n_removed": removed})

    phrases = stored(docs.select("_key", "text").mapInPandas(phrases_of, "phrase long, text_key long, at int"),
                     "phrases")
    several = in_one_place(phrases, "phrase").filter(~F.col("alone")).select("phrase")
    shared = (phrases.join(several, "phrase", "left_semi")
              .groupBy("text_key", "phrase").agg(F.min("at").alias("at"))
              .groupBy("text_key").agg(F.collect_list("at").alias("shared")))
    copies = docs.groupBy(F.col("_key").alias("text_key")).agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("least_id"))
    known = stored(copies.join(shared, "text_key", "left").filter("copies > 1 or shared is not null"), "shared-phrases")

    one_each = (docs.select("doc_id", "text", "_key").join(known.filter("shared is not null"), F.col("_key") == F.col("text_key"))
                .filter(F.col("doc_id").eqNullSafe(F.col("least_id"))).select("_key", "text", "shared"))
    alone = (in_one_place(one_each.mapInPandas(windows_of, "content long, text_key long, at int"), "content")
             .filter("alone").groupBy("text_key").agg(F.collect_list("at").alias("alone")))
    known = stored(known.select("text_key", "copies", "shared").join(alone, "text_key", "left"), "passages")
    known = known.select(*[F.col(c).alias(f"_{c}") for c in known.columns])  # documents may have such columns

    judged = F.pandas_udf(judge, "kept string, n_words long, n_removed long")(
        "text", "_shared", "_alone", F.coalesce("_copies", F.lit(1)))
    return (docs.join(known, F.col("_key") == F.col("_text_key"), "left")
            .withColumn("_judged", judged)
            .select(*[c for c in docs.columns if c != "_key"], "_judged.*"))
