"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field beside them.

Patterns find e-mail addresses, IP addresses, card and telephone numbers in
their usual forms. The field looks at every stretch with digits or an ``@``
and scores whole candidate spans: how long they are, how many digits they
have, whether these pass the checks of a card or an address, what stands
before them. Dynamic programming over spans of bounded length chooses
boundaries and kinds together. It finds what patterns miss because of where
they begin or end, and secrets such as access tokens, for which there is no
fixed form.

The field is trained on the corpus itself: spans that the patterns accept, and
long values assigned to a name such as ``token``, are its examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import labelled_sample

#: Kinds of spans in the order of output; the first four have patterns.
KINDS = ("email", "ip", "card", "phone", "secret")
LONGEST = 16  # tokens of a span
MOST_TOKENS = 400  # of a stretch that is decoded at once; longer ones are cut between chunks
CONTEXT = 24  # characters before a span

Span = tuple[int, int, int]  # number of the kind, start, end

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+").match
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++").finditer
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
ASSIGNED = re.compile(r"(?i)\b(?:token|key|secret|password)\s?[=:]\s?[\"']?([A-Za-z0-9+/_-]{16,})").finditer
CUE = re.compile(r"(?i)(token|key|secret|password)\W*\Z").search
STRETCH = re.compile(r"\S*[0-9@]\S*(?: \S*[0-9]\S*)*").finditer
TOKEN = re.compile(r"[A-Za-z0-9]+|\S").finditer
NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is right for a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_address(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(p.isdecimal() and len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)


def is_card(text: str) -> bool:
    digits = NOT_DIGIT.sub("", text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return 8 <= len(NOT_DIGIT.sub("", text)) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap, found from each ``@`` so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = DOMAIN(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans that fit the patterns and pass their checks, by kind and start."""
    found = [(0, start, end) for start, end in emails(text)]
    for kind, matches, passes in ((1, ADDRESS, is_address), (2, CARD, is_card), (3, PHONE, is_phone)):
        found += [(kind, *m.span()) for m in matches(text) if passes(m[0])]
    return found


def features(text: str, start: int, end: int, tokens: int) -> list[float]:
    """What the field knows about a whole span."""
    span = text[start:end]
    digits = len(NOT_DIGIT.sub("", span))
    letters = sum(map(str.isalpha, span))
    whole = span[0].isalnum() and span[-1].isalnum()
    card = not letters and whole and is_card(span)
    domain = span.rpartition("@")[2]
    return [1.0, tokens / LONGEST, float(whole), float(span[0] == "+" and span[-1].isdecimal()),
            float("@" in span[1:-1] and "." in domain[1:-1] and " " not in span and whole),
            float(is_address(span)), float(card),
            float(not letters and 8 <= digits <= 15 and "." not in span), float(digits > 15 and not card),
            float(tokens == 1 and len(span) >= 16 and letters > 0 and digits > 0),
            float(bool(CUE(text[max(0, start - CONTEXT):start]))), float(letters > 0 and digits == 0)]


FEATURES = 12


class Stretch:
    """A part of a text whose spans are chosen together, with the features of every candidate span."""

    def __init__(self, text: str, tokens: list[tuple[int, int]]):
        self.tokens = tokens
        n = len(tokens)
        self.pairs = [(i, j) for j in range(1, n + 1) for i in range(max(0, j - LONGEST), j)]
        self.features = np.array([features(text, tokens[i][0], tokens[j - 1][1], j - i) for i, j in self.pairs])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Scores by token after the end, length less one, and kind."""
        table = np.full((len(self.tokens) + 1, LONGEST, len(KINDS)), -np.inf)
        ends, lengths = np.array([(j, j - i - 1) for i, j in self.pairs]).T
        table[ends, lengths] = self.features @ weights
        return table


def stretches(text: str) -> Iterator[Stretch]:
    """The parts of a text with digits or an ``@``."""
    for match in STRETCH(text):
        tokens = [t.span() for t in TOKEN(text, *match.span())]
        for at in range(0, len(tokens), MOST_TOKENS):
            yield Stretch(text, tokens[at:at + MOST_TOKENS])


def decode(stretch: Stretch, weights: np.ndarray) -> list[Span]:
    """The best choice of spans; tokens outside spans score 0."""
    table, n = stretch.scores(weights), len(stretch.tokens)
    best, choice = np.zeros(n + 1), [(1, -1)] * (n + 1)
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        reach = min(LONGEST, j)
        total = table[j, :reach] + best[j - reach:j][::-1, None]
        length, kind = divmod(int(total.argmax()), len(KINDS))
        if total[length, kind] > best[j]:
            best[j], choice[j] = total[length, kind], (length + 1, kind)
    found, j = [], n
    while j:
        length, kind = choice[j]
        if kind >= 0:
            found.append((kind, stretch.tokens[j - length][0], stretch.tokens[j - 1][1]))
        j -= length
    return found[::-1]


def log_sum(values: np.ndarray) -> float:
    top = values.max()
    return top + np.log(np.exp(values - top).sum()) if np.isfinite(top) else top


def gradient(stretch: Stretch, weights: np.ndarray, truth: set[Span]) -> np.ndarray:
    """Gradient of the log-likelihood of the true spans: their features less those expected."""
    table, n = stretch.scores(weights), len(stretch.tokens)
    ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
    by_span = np.logaddexp.reduce(table, axis=2)
    for j in range(1, n + 1):
        reach = min(LONGEST, j)
        ahead[j] = log_sum(np.append(by_span[j, :reach] + ahead[j - reach:j][::-1], ahead[j - 1]))
    for i in range(n - 1, -1, -1):
        reach = np.arange(1, min(LONGEST, n - i) + 1)
        behind[i] = log_sum(np.append(by_span[i + reach, reach - 1] + behind[i + reach], behind[i + 1]))
    starts, ends = np.array(stretch.pairs).T
    chance = np.exp(table[ends, ends - starts - 1] + (ahead[starts] + behind[ends])[:, None] - ahead[n])
    true = np.array([[(kind, stretch.tokens[i][0], stretch.tokens[j - 1][1]) in truth for kind in range(len(KINDS))]
                     for i, j in stretch.pairs], float)
    return stretch.features.T @ (true - chance)


def fit(texts: list[str], rounds: int = 40, penalty: float = 0.02) -> np.ndarray:
    """Weights of the features for each kind, by gradient steps on the likelihood of known spans."""
    examples = []
    for text in texts:
        truth = set(pattern_spans(text)) | {(4, *m.span(1)) for m in ASSIGNED(text)}
        examples += [(s, truth) for s in stretches(text)]
    weights, squares = np.zeros((FEATURES, len(KINDS))), np.full((FEATURES, len(KINDS)), 1e-6)
    weights[0] = -2
    for _ in range(rounds if examples else 0):
        step = sum(gradient(s, weights, truth) for s, truth in examples) / len(examples) - penalty * weights / 10
        squares += step ** 2
        weights += step / np.sqrt(squares)
    return weights


def train(docs: DataFrame, examples: int = 3000, longest: int = 400) -> np.ndarray:
    """A field trained on stretches from at most ``examples`` documents, ``longest`` of them at most."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = [(doc_id, text[max(0, m.start() - CONTEXT):m.end()]) for doc_id, text in
                     zip(rows["doc_id"], rows["text"]) for m in STRETCH(text or "") if m.end() - m.start() <= 120]
            yield pd.DataFrame(parts, columns=["doc_id", "part"]).astype({"doc_id": "int64", "part": "str"})

    sample = labelled_sample(docs, docs.select("doc_id", F.lit(1).alias("label")), examples)
    parts = (sample.mapInPandas(cut, "doc_id long, part string").orderBy(F.xxhash64("doc_id", "part"), "part")
             .limit(longest).collect())
    return fit([r["part"] for r in parts])


def find(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Documents with ``spans``: the personal data in their whole texts.

    ``spans`` is an array of (``kind``, ``start``, ``end``, ``by_pattern``),
    offsets in code points with the end left out, sorted by kind in the order
    of ``KINDS`` and start. Spans of the field never overlap those of the
    patterns, which all stay. Null and empty texts have none. A column named
    ``spans`` is replaced.
    """

    def spans_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for text in texts:
                text = text or ""
                fixed = pattern_spans(text)
                taken = sorted((start, end) for _, start, end in fixed)
                starts = np.array([start for start, _ in taken], int)
                ends = np.maximum.accumulate([end for _, end in taken]) if taken else starts
                more = []
                for span in (s for stretch in stretches(text) for s in decode(stretch, weights)):
                    before = int(starts.searchsorted(span[2]))  # spans that begin before this one ends
                    if not before or ends[before - 1] <= span[1]:
                        more.append(span)
                found.append([{"kind": KINDS[kind], "start": start, "end": end, "by_pattern": by}
                              for kind, start, end, by in sorted([(*s, True) for s in fixed] + [(*s, False) for s in more])])
            yield pd.Series(found, dtype=object)

    spans = F.pandas_udf(spans_of, "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    return docs.withColumn("spans", spans(F.col("text")))
