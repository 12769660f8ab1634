"""Removal of repeated runs of lines, by winnowing.

Lines without a letter or digit (blank ones, rules, closing brackets) say
nothing about a text, so runs are made of the others. A run counts if it has
``window`` of them, if it is shorter but holds ``LONG_WORDS`` words, or if it is
the whole of a shorter text.

Of every ``window`` successive line hashes the smallest is selected. Runs that
two documents share thus select the same fingerprints, which are fewer than the
lines. Fingerprints that stand in one place only are done with. Around the
others the match is extended both ways, over all runs that hold the selected
line. A run that equals an earlier one is a repeat, and its lines go, with the
blank ones between them.

All steps are DataFrame functions. Each place is joined with one row for its
fingerprint and one for its run, never with other places, so a line that a
third of all documents hold makes no pairs. The most frequent of these rows are
broadcast, so such a line doesn't fill one task either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import join_counted, stored, text_key, word_count

LONG_WORDS = 50


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` needs it for each element of an array.

    A named column would not do: Spark may put its expression in the place of
    the name, for example to filter rows earlier.
    """
    return F.transform(F.array(value), use)[0]


def telling(line: Column) -> Column:
    """The line has a letter or a digit."""
    return line.rlike(r"[\p{L}\p{N}]")


def selected(window: int) -> Column:
    """Runs to look at: ``fingerprint``, the hashes ``around`` it, the number of the first of them, and the run's ``size``.

    Needs ``hashes`` and ``words`` of a text's telling lines.
    """
    n = F.size("hashes")

    def least(start: Column) -> Column:
        places = F.sequence(start, start + window - 1)
        return F.array_min(F.transform(places, lambda k: F.struct(F.get("hashes", k - 1).alias("hash"), k.alias("at"))))

    starts = F.when(n >= window, F.sequence(F.lit(1), n - window + 1)).otherwise(F.array().cast("array<int>"))
    first = lambda chosen: F.greatest(chosen["at"] - window + 1, F.lit(1))
    winnowed = F.transform(F.array_distinct(F.transform(starts, least)), lambda chosen: F.struct(
        chosen["hash"].alias("fingerprint"), first(chosen).alias("first"), F.lit(window).alias("size"),
        F.slice("hashes", first(chosen), chosen["at"] + window - first(chosen)).alias("around")))

    def short(size: int) -> Column:
        """Runs of fewer lines, each its own fingerprint."""
        def counts(start: Column) -> Column:
            words = F.aggregate(F.slice("words", start, F.lit(size)), F.lit(0).cast("long"), lambda a, b: a + b)
            return (words >= LONG_WORDS) | (n == size)

        starts = F.when(n >= size, F.sequence(F.lit(1), n - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(F.filter(starts, counts), lambda start: F.struct(
            F.array_min(F.slice("hashes", start, F.lit(size))).alias("fingerprint"), start.alias("first"),
            F.lit(size).alias("size"), F.slice("hashes", start, F.lit(size)).alias("around")))

    return F.concat(winnowed, *map(short, range(1, window)))


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """Places (``doc_id``, ``text_key``, ``start``, ``size``, in telling lines) of runs that stand somewhere before.

    Documents come in the order of their ids (null last), rows with one id in
    that of their text's hash; rows equal in both count as one document. A
    run that overlaps the first one in its own document is no repeat.
    """
    places = stored(
        docs.filter(F.col("text").isNotNull())
        .select("doc_id", text_key(F.col("text")).alias("text_key"), F.filter(lines_of(F.col("text")), telling).alias("lines"))
        .select("doc_id", "text_key", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
                F.transform("lines", word_count).alias("words"))
        .select("doc_id", "text_key", F.explode(selected(window)).alias("s")).select("doc_id", "text_key", "s.*"), "lines")

    def repeated(rows: DataFrame, key: str, start: str) -> DataFrame:
        """One row for each key that stands in several places: the ``earliest`` of them and the number of rows."""
        place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", start)
        return (rows.groupBy(key).agg(F.min(place).alias("earliest"), F.max(place).alias("end"), F.count("*").alias("n"))
                .filter("earliest <> end").drop("end"))

    shared = join_counted(places, repeated(places, "fingerprint", "first").drop("earliest"), "fingerprint")
    around = F.sequence(F.lit(1), F.size("around") - F.col("size") + 1)
    runs = shared.select("doc_id", "text_key", "size", F.explode(F.transform(around, lambda k: F.struct(
        (F.col("first") + k - 1).alias("start"), F.xxhash64(F.slice("around", k, F.col("size"))).alias("content")))).alias("run"))
    runs = stored(runs.select("doc_id", "text_key", "size", "run.*"), "runs")
    matched = join_counted(runs, repeated(runs, "content", "start"), "content")
    overlaps = (F.col("earliest.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("earliest.text_key") == F.col("text_key"))
                & (F.col("start") < F.col("earliest.start") + F.col("size")))
    return matched.filter(~overlaps).select("doc_id", "text_key", "start", "size")


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Documents without the runs of lines that stand somewhere before.

    Runs have ``window`` or more telling lines, or fewer with ``LONG_WORDS``
    words or more. A text with fewer telling lines than the window is a run
    too, and its lines go if they equal those of a whole earlier one.

    ``docs`` has ``doc_id`` and ``text``; other columns stay as they are. The
    first occurrence of every line is kept. Adds ``n_lines`` and ``n_removed``
    (columns with these names are replaced). Null texts and texts without a
    telling line stay as they are; a text that loses all lines becomes empty.
    Rows equal in id and text are treated alike. An empty table stays empty.
    """
    removed = repeated_runs(docs, window).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("start", "size")).alias("_runs"))

    def left(lines: Column) -> Column:
        """What is left of a text with repeats."""
        numbers = F.sequence(F.lit(1), F.size(lines))
        told = F.filter(numbers, lambda k: telling(F.get(lines, k - 1)))
        gone = once(told, lambda told: F.array_distinct(F.flatten(F.transform("_runs", lambda run: F.sequence(
            F.get(told, run["start"] - 1), F.get(told, run["start"] + run["size"] - 2))))))
        return once(gone, lambda gone: F.struct(
            F.array_join(F.transform(F.array_except(numbers, gone), lambda k: F.get(lines, k - 1)), "\n").alias("text"),
            F.size(lines).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_removed")))

    lines = lines_of(F.col("text"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long")
    as_before = F.struct("text", n_lines.alias("n_lines"), F.lit(0).cast("long").alias("n_removed"))
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return (docs.select(*others).withColumn("_text_key", text_key(F.col("text")))
            .join(removed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
            .withColumn("_left", F.when(F.col("_runs").isNull(), as_before).otherwise(once(lines, left)))
            .select(*["_left.text" if c == "text" else c for c in others], "_left.n_lines", "_left.n_removed"))
