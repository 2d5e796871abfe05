"""Spelling variants: group rare words with the frequent word one edit away.

Words are found through an index of grams of variable length. A gram grows by a
character for as long as its beginning is frequent among the words, so lists of
words that share one stay short. Every position of a word starts a gram that depends
on its own characters alone, so one edit affects only the grams that span it. A word
is looked up by the two rarest of its grams that no edit can affect both: every near
word stands in the list of one of them. The lists are merged and verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm import tables

LETTER = "[A-Za-zÀ-ÿ]"
MIN_CHARS, MIN_COUNT = 7, 2
#: How many times more frequent a word must be to count as the right form of another.
FORM_RATIO = 10

#: Characters of the shortest and longest grams.
SHORTEST, LONGEST = 3, 7
#: Words from which on a gram is frequent, and most frequent grams that are kept. Neither changes the result.
FREQUENT, MAX_FREQUENT = 50, 200_000
#: Words that share a gram from which on no word is looked up by it.
LONG_LIST = 300
#: Fills the grams at a word's end.
END = "\0"


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the texts' runs of letters, with A-Z in lower case, and how often each occurs."""

    run = re.compile(f"{LETTER}{{{min_chars},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Bytes have A-Z alone in lower case, and no other letter.
            lowered = (t.encode().lower().decode() for t in batch["text"].to_pylist() if t)
            words = Counter(chain.from_iterable(map(run.findall, lowered)))
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count)


def frequent_grams(words: DataFrame, scratch: tables.Scratch, frequent: int = FREQUENT, most: int = MAX_FREQUENT) -> dict[str, int]:
    """Grams that many words hold, with their counts: those worth making longer. At most so many."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded = [(w + END * LONGEST, len(w)) for w in batch["word"].to_pylist()]
            found = Counter(w[p : p + n] for w, size in padded for n in range(SHORTEST, LONGEST + 1) for p in range(size))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["gram", "n"])

    counted = words.select("word").mapInArrow(count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = scratch.save(counted.where(F.col("n") >= frequent), "frequent_grams")
    # The least count to keep is found first, so that the rest never leaves the cluster.
    kept, least = 0, None
    for r in grams.groupBy("n").agg(F.count("*").alias("grams")).orderBy(F.desc("n")).collect():  # a row for each count
        kept += r.grams
        if kept > most:
            break
        least = r.n
    return {} if least is None else {r.gram: r.n for r in grams.where(F.col("n") >= least).collect()}


def variable_grams(word: str, frequent: dict[str, int]) -> list[str]:
    """The gram that starts at each position: the shortest that is not frequent, or the longest allowed."""
    padded, out = word + END * LONGEST, []
    for p in range(len(word)):
        n = SHORTEST
        while n < LONGEST and padded[p : p + n] in frequent:
            n += 1
        out.append(padded[p : p + n])
    return out


def looked_up(grams: list[str], frequent: dict[str, int]) -> tuple[int, ...]:
    """Places of the two rarest grams without a character in common: no edit affects both.
    Empty if the word has no such two."""
    costs = [(frequent.get(g, 0), -len(g), p) for p, g in enumerate(grams)]
    rarest_from = list(accumulate(reversed(costs), min))[::-1]
    pairs = ((a, rarest_from[a[2] + len(grams[a[2]])]) for a in costs if a[2] + len(grams[a[2]]) < len(grams))
    best = min(((a[0] + b[0], a[:2], b[:2], a[2], b[2]) for a, b in pairs), default=None)
    return best[3:] if best else ()


def gram_index(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """(word, gram, place, sought) for each gram of each word; ``sought`` marks those that the
    word is looked up by, and is null for all grams of a word that has not enough."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch["word"].to_pylist():
                grams = variable_grams(word, frequent)
                sought = looked_up(grams, frequent)
                rows += [(word, g, p, p in sought if sought else None) for p, g in enumerate(grams)]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = (pa.string(), pa.string(), pa.int32(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "gram", "place", "sought"])

    return words.select("word").mapInArrow(index, "word string, gram string, place int, sought boolean")


def sorted_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """A join that shuffles and sorts both sides. Spark judges a table by its compressed file, and
    would send one that unfolds into many more rows to every task, through the driver's memory."""
    return left.join(right.hint("merge"), key, how)


def deletions(word: Column) -> Column:
    """The word, and the word without each of its characters."""
    place = F.sequence(F.lit(1), F.length(word))
    shorter = F.transform(place, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.array_append(shorter, word))


def near_words(words: DataFrame, scratch: tables.Scratch, long_list: int = LONG_LIST, frequent: int = FREQUENT) -> DataFrame:
    """(word, near): both directions of every two words that one insertion, deletion or replacement turns into each other.

    A word whose lists are very long, or that has no two grams to be looked up by, is
    found by the near words that have. Only two words of this kind could miss each
    other, so they are matched by their deletions: words one edit apart have one in
    common, and only so many words as there are letters and places share it.
    """
    index = scratch.save(gram_index(words, frequent_grams(words, scratch, frequent)), "grams")
    lists = index.groupBy("gram").agg(F.count("*").alias("words"), F.bool_or("sought").alias("sought"))
    long_lists = lists.where((F.col("words") > long_list) & F.col("sought")).select("gram")
    crowded = index.where("sought").join(long_lists, "gram", "left_semi").select("word")
    crowded = scratch.save(crowded.unionAll(index.where("sought is null").select("word")).distinct(), "crowded")

    seekers = sorted_join(index.where("sought"), crowded, "word", "left_anti").select("gram", "word", F.col("place").alias("at"))
    listed = index.select("gram", F.col("word").alias("near"), "place")
    shifted = (F.abs(F.col("at") - F.col("place")) <= 1) & (F.abs(F.length("word") - F.length("near")) <= 1)
    similar = sorted_join(seekers, listed, "gram").where(shifted & (F.col("word") != F.col("near")))

    cut = crowded.select("word", F.explode(deletions(F.col("word"))).alias("cut"))
    crossed = sorted_join(cut, cut.withColumnRenamed("word", "near"), "cut").where("word < near")

    pairs = similar.select("word", "near").unionAll(crossed.select("word", "near")).where(F.levenshtein("word", "near", 1) == 1)
    pairs = scratch.save(pairs.select(F.least("word", "near").alias("word"), F.greatest("word", "near").alias("near")).distinct(), "pairs")
    return pairs.unionAll(pairs.select("near", "word"))


def last_forms(forms: DataFrame, scratch: tables.Scratch) -> DataFrame:
    """(word, root): where a chain of forms ends, from (word, form). Each round doubles the steps taken."""
    roots, rounds = scratch.save(forms.select("word", F.col("form").alias("root")), "roots0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        rounds += 1
        joined = scratch.save(sorted_join(roots, further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots{rounds}")
        roots = joined.select("word", "root")
        if not joined.where("moved").limit(1).count():
            return roots


def spelling_variants(docs: DataFrame, form_ratio: int = FORM_RATIO, long_list: int = LONG_LIST, frequent: int = FREQUENT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of at least MIN_CHARS letters found MIN_COUNT times.

    A word's form is the most frequent word one edit away, the first in code-point
    order among equals, if it is form_ratio times as frequent; ``root`` follows forms to
    the last. Null and empty texts have no words.
    """
    scratch = tables.Scratch(docs.sparkSession, "spelling_variants")
    words = scratch.save(word_counts(docs), "words")
    near = near_words(words, scratch, long_list, frequent)
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = sorted_join(near, counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = sorted_join(words, best, "word", "left")
    is_form = -F.col("best.less") >= form_ratio * F.col("n")
    judged = scratch.save(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    ), "judged")
    roots = last_forms(judged.where("form is not null"), scratch)
    return sorted_join(judged, roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
