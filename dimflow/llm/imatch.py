"""Document fingerprints by I-Match over randomised lexicon subsets.

Terms that nearly all documents hold say little about one of them, and rare
ones change with every edit. The lexicon keeps the terms between: those whose
share of documents, and so inverse document frequency, lies in a band. A
document's lexicon terms, distinct and sorted, are hashed once for each of a
number of random subsets of the lexicon. An edit changes the hashes of the
subsets that hold a changed term, and leaves the others.

Subsets come in three densities, so that texts of a few words as well as very
long ones have subsets that hold about one of their terms. All steps are
DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.common import text_key

#: Terms are told apart by a hash, and their documents are counted by its upper bits.
TERM_BITS = 18
SUBSETS = 32
#: Each density keeps one in so many terms of the one before.
THINNING_BITS = 3
DENSITIES = 3
#: Fewer subsets than these say little about how alike two texts are.
TELLING_SUBSETS = 8
EMPTY_HASH = 42  # xxhash64 of an empty array
DOCS_PER_RANGE = 5000
MOST_RANGES = 10_000


def term_hashes(text: Column) -> Column:
    """Hashes of a text's distinct lower-case words; none for a null text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))  # white space at either end leaves ""


def term_number(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - TERM_BITS).cast("int")


def lexicon(docs: DataFrame, least: float = 0.001, most: float = 0.1) -> Column:
    """The terms that a share of ``least`` to ``most`` of all documents hold, as an array of 32-bit words.

    The array has a fixed size, whatever the number of documents and terms.
    """
    counts = (docs.select(F.explode(term_hashes(F.col("text"))).alias("term"))
              .groupBy(term_number(F.col("term")).alias("number")).agg(F.count("*").alias("n")))
    total = docs.count()
    kept = counts.filter((F.col("n") >= least * total) & (F.col("n") <= most * total))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % 32)
    words = {r["word"]: r["bits"] for r in kept.groupBy(F.floor(F.col("number") / 32).alias("word"))
             .agg(F.bit_or(bit).alias("bits")).collect()}  # 8,192 rows at most
    return F.expr(f"array({', '.join(f'{words.get(k, 0)}L' for k in range((1 << TERM_BITS) // 32))})")


def fingerprint(text: Column, terms: Column) -> Column:
    """The hashes of a text over all lexicon subsets; 0 for a subset with none of its terms.

    ``terms`` is the lexicon. Null texts count as empty. Equal texts have
    equal fingerprints.
    """

    def in_lexicon(term: Column) -> Column:
        number = term_number(term)
        word = F.get(terms, F.shiftright(number, 5))
        return F.call_function("shiftright", word, number.bitwiseAND(F.lit(31))).bitwiseAND(F.lit(1)) == 1

    def hashes(own: Column) -> Column:
        subset = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
        return F.transform(subset, lambda k: F.pmod(F.xxhash64(
            F.filter(own, lambda t: F.shiftrightunsigned(t, 16).bitwiseAND(F.lit(SUBSETS - 1)) == k))
            - EMPTY_HASH, F.lit(1 << 16)).cast("int"))

    def thinned(own: Column, density: int) -> Column:
        if not density:
            return own
        return F.filter(own, lambda t: t.bitwiseAND(F.lit((1 << THINNING_BITS * density) - 1)) == 0)

    sorted_terms = F.array_sort(F.filter(term_hashes(text), in_lexicon))
    # The array of one keeps the sorted terms from being worked out again for each subset.
    return F.flatten(F.transform(F.array(sorted_terms), lambda own: F.concat(
        *[hashes(thinned(own, d)) for d in range(DENSITIES)])))


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes at the density where it is largest.

    Subsets that hold terms of neither text are left out.
    """
    shares = []
    for density in range(DENSITIES):
        pairs = F.zip_with(F.slice(left, density * SUBSETS + 1, SUBSETS), F.slice(right, density * SUBSETS + 1, SUBSETS),
                           lambda x, y: F.when((x == 0) & (y == 0), 0).when(x == y, 2).otherwise(1))
        equal = F.size(F.filter(pairs, lambda p: p == 2))
        held = F.size(F.filter(pairs, lambda p: p > 0))
        shares.append(equal / F.greatest(held, F.lit(TELLING_SUBSETS)))
    return F.when(left == right, 1.0).otherwise(F.greatest(*shares))


def hex_text(prints: Column) -> Column:
    return F.array_join(F.transform(prints, lambda x: F.lower(F.lpad(F.hex(x), 4, "0"))), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Documents with ``next``, a struct of these columns of the document that follows by descending id.

    ``docs`` has ``doc_id`` and ``text``. Null ids come last, equal ids in the
    order of their texts' hashes, and the first document follows the last.
    Ids are cut into ranges of about equal numbers, each ordered by itself;
    the first row of a range is copied to the end of the range before.
    """
    ranges = min(MOST_RANGES, math.ceil(docs.count() / DOCS_PER_RANGE))
    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    cuts = docs.select(F.percentile_approx("doc_id", shares, 10 * ranges + 100)).first()[0] or []
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))])
    own_range = F.when(F.col("doc_id").isNull(), F.size(cuts) + 1).otherwise(
        F.size(F.filter(cuts, lambda c: c > F.col("doc_id"))))
    rows = docs.withColumns({"_key": text_key(F.col("text")), "_range": own_range})

    first = F.max(F.struct("doc_id", "_key")).alias("first")
    firsts = rows.groupBy("_range").agg(first)
    in_turn = Window.orderBy("_range")  # one row a range
    firsts = firsts.select(
        F.col("first.doc_id").alias("_first_id"), F.col("first._key").alias("_first_key"),
        F.coalesce(F.lag("_range").over(in_turn), F.max("_range").over(Window.partitionBy())).alias("_before"))
    rows = rows.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("_first_id"))
                     & (F.col("_key") == F.col("_first_key")), "left")
    places = F.array_compact(F.array(
        F.struct(F.col("_range").alias("at"), F.lit(False).alias("copy")),
        F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("at"), F.lit(True).alias("copy")))))
    rows = rows.withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.at").orderBy("_place.copy", F.desc_nulls_last("doc_id"), F.desc("_key"))
    return (rows.withColumn("next", F.lead(F.struct(*columns)).over(order)).filter(~F.col("_place.copy"))
            .select(*[c for c in docs.columns if c != "next"], "next"))
