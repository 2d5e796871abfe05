"""Documents that contain benchmark items.

The items form a BM25 inverted index, and every passage of every document is a
query against it. Scores are shares of an item's score against itself, so one
threshold fits items of all lengths. As in block-max WAND, whatever cannot
reach the threshold is never scored, here for a whole batch of passages at once:

1. Each item leaves its most frequent terms out of the index, as long as they alone
   stay far below it. So only passages with enough weight of indexed terms look at
   postings.
2. Items lie in blocks. A passage skips a block if the greatest weights its
   terms have there, with all that terms left out can add, stay too low.
3. Items of the remaining blocks are scored in full.

What is retrieved must then hold the score, the item's question and its answer within
a stretch of about the item's length, so that words scattered over a long passage do
not add up. Numbers count as words, since an answer is often just a number.

Items of like length share an index, whose passages are as long as they need.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import tables
from orderstar.llm.wordhash import LOWER, NON_ALPHANUMERICS, Words, blocks, ngram_hashes

#: Least score of a match, as a share of the item's score against itself.
THRESHOLD = 0.6
#: Least share of the word pairs of an item's question, and of its answer, that a passage must hold.
MIN_OVERLAP = 0.6
K1, B = 1.2, 0.75
#: Items in a block of the index, and in one index. More items make more indexes, searched in turn.
BLOCK_ITEMS, INDEX_ITEMS = 16, 20_000
#: Characters of the items in one index, about.
INDEX_CHARS = 50_000_000
#: Items whose stretches have up to so many words share an index, and then those up to GROWTH times as many.
SHORT_STRETCH, GROWTH = 128, 4
#: A term in over this share of the distinct items counts as frequent. An item's frequent terms
#: are left out of the index up to this share of its score; the others are indexed all the same.
FREQUENT_SHARE, MAX_LEFT_OUT = 0.05, THRESHOLD / 2
LOOKUP_BITS = 22


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last line or else last sentence is its answer; a single sentence is cut in its middle."""
    text = text.strip()
    for end in (r"\n+\s*", r"(?<=[.?!])\s+"):
        if cuts := list(re.finditer(end, text)):
            return text[: cuts[-1].start()], text[cuts[-1].end() :]
    words = text.split()
    return " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])


def text_words(text: str) -> np.ndarray:
    return np.concatenate([b.hashes(LOWER) for b in blocks(pa.array([text]), NON_ALPHANUMERICS)])


def word_pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words; of the word itself if there is but one."""
    return np.unique(ngram_hashes(words, 2) if len(words) > 1 else words)


def stretch(words: int) -> int:
    """Words among which an item of so many words must lie; some may be put in between."""
    return words + words // 2 + 8


def held_from(elements: np.ndarray, weights: np.ndarray, passage: np.ndarray, width: int) -> np.ndarray:
    """For each place in a passage, the weight of the distinct elements that stand in the width places from there on.

    elements are sorted. An element counts for the places after its last occurrence
    up to its next one, if that is less than width away.
    """
    if not len(elements):
        return np.zeros(len(passage))
    element = np.minimum(np.searchsorted(elements, passage), len(elements) - 1)
    at = np.flatnonzero(elements[element] == passage)
    if not len(at):
        return np.zeros(len(passage))
    at = at[np.argsort(element[at], kind="stable")]
    element = element[at]
    last = np.where(np.diff(element, prepend=-1) == 0, np.roll(at, 1), -1)
    first, n = np.maximum(last, at - width) + 1, len(passage) + 1
    return np.cumsum(np.bincount(first, weights[element], n) - np.bincount(at + 1, weights[element], n))[:-1]


def share_from(part: np.ndarray, words: np.ndarray, pairs: np.ndarray, width: int) -> np.ndarray:
    """For each place, the share of a question's or answer's word pairs, or of its only word, in the width words from there on."""
    if not len(part):
        return np.ones(len(words))
    each = np.full(len(part), 1 / len(part))
    share = held_from(part, each, words, width)
    share[: len(pairs)] += held_from(part, each, pairs, width - 1)
    return share


def best_stretch(index: Index, item: int, words: np.ndarray) -> tuple[int, float, float, float] | None:
    """Where a passage holds the item best: the stretch's first word, its score, and its shares of question and answer."""
    width, pairs = int(index.width[item]), ngram_hashes(words, 2)
    score = held_from(*index.words[item], words, width)
    question, answer = (share_from(part, words, pairs, width) for part in index.pairs[item])
    score, question, answer = (np.round(x, 9) for x in (score, question, answer))
    places = np.flatnonzero((score >= THRESHOLD) & (question >= MIN_OVERLAP) & (answer >= MIN_OVERLAP))
    if not len(places):
        return None
    # Of equals the last, which begins with the item's first word.
    at = places[np.lexsort((places, answer[places], question[places], score[places]))[-1]]
    return int(at), float(score[at]), float(question[at]), float(answer[at])


def sums_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, index = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(index, values, len(distinct))


@dataclass(frozen=True)
class Postings:
    """For each indexed term a list of numbered entries (items or blocks) with the term's weight there."""

    bounds: np.ndarray
    entry: np.ndarray
    weight: np.ndarray

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the terms' lists: the place in terms, the entry and the weight."""
        sizes = np.diff(self.bounds)[terms]
        at = np.repeat(self.bounds[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(np.arange(len(terms)), sizes), self.entry[at], self.weight[at]


@dataclass(frozen=True)
class Index:
    step: int  #: words that passages advance by; each is two steps long, and no item's stretch is longer than one
    width: np.ndarray  #: words of each item's stretch
    indexed: np.ndarray  #: sorted hashes of the terms that are indexed for some item
    known: np.ndarray  #: whether an indexed term has these leading bits
    greatest: np.ndarray  #: greatest weight of each indexed term
    items: Postings
    blocks: Postings
    rest: np.ndarray  #: weight of the terms that each item leaves out
    block_rest: np.ndarray  #: the greatest of them in each block
    item_id: np.ndarray
    words: list[tuple[np.ndarray, np.ndarray]]  #: each item's distinct terms and their weights
    pairs: list[tuple[np.ndarray, np.ndarray]]  #: word pairs of each item's question and answer


@dataclass(frozen=True)
class Statistics:
    """What the weights of terms depend on, counted over all items, however many indexes they make."""

    terms: np.ndarray  #: sorted hashes
    df: np.ndarray  #: items that hold each term
    items: int
    mean_words: float


def item_statistics(benchmark: DataFrame) -> Statistics:
    """Count the terms of all items that have words. Copies of an item make its terms no more frequent.
    The counts take 16 bytes for each distinct word."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([text_words(t).view(np.int64) for t in batch["text"].to_pylist()], pa.list_(pa.int64()))], ["words"])

    distinct = benchmark.select("text").mapInArrow(split, "words array<bigint>").where(F.size("words") > 0).groupBy("words").agg(F.count("*").alias("copies"))
    total = distinct.agg(F.count("*").alias("items"), (F.sum(F.col("copies") * F.size("words")) / F.sum("copies")).alias("mean_words")).first()
    counts = distinct.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").count().toArrow()
    terms, df = counts["term"].to_numpy().view(np.uint64), counts["count"].to_numpy()
    order = np.argsort(terms)
    return Statistics(terms[order], df[order], total["items"], total["mean_words"] or 0.0)


def build_indexes(item_id: list[int], texts: list[str], known: Statistics) -> list[Index]:
    """Index the items that have words, those of like length together."""
    found = [(i, t, w) for i, t in zip(item_id, texts, strict=True) if len(w := text_words(t))]
    found.sort(key=lambda x: (len(x[2]), x[0]))  # items of like length have like weights, so blocks have tight bounds
    lengths = np.array([len(w) for *_, w in found])
    counts = [np.unique(w, return_counts=True) for *_, w in found]
    terms, df = known.terms, known.df
    idf = np.log(1 + (known.items - df + 0.5) / (df + 0.5))
    words = []
    for (t, n), length in zip(counts, lengths, strict=True):
        weight = idf[np.searchsorted(terms, t)] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / known.mean_words))
        words.append((t, weight / weight.sum()))
    frequent = df > max(2, FREQUENT_SHARE * known.items)
    longest, groups = SHORT_STRETCH, {}
    for i, n in enumerate(lengths):
        while stretch(int(n)) > longest:
            longest *= GROWTH
        groups.setdefault(longest, []).append(i)
    return [build_index([found[i] for i in group], [words[i] for i in group], terms, df, frequent) for group in groups.values()]


def build_index(found: list[tuple[int, str, np.ndarray]], words: list[tuple[np.ndarray, np.ndarray]], terms: np.ndarray, df: np.ndarray, frequent: np.ndarray) -> Index:
    """Index items (id, text, words), sorted by length, with their terms' weights. terms has the terms of all
    indexes, df the number of items with each, and frequent whether it may be left out."""
    entry = np.repeat(np.arange(len(found)), [len(t) for t, _ in words])
    term = np.searchsorted(terms, np.concatenate([np.zeros(0, dtype=np.uint64), *(t for t, _ in words)]))
    weight = np.concatenate([np.zeros(0), *(w for _, w in words)])
    order = np.lexsort((term, -df[term], entry))  # each item's terms, the most frequent first
    entry, term, weight = entry[order], term[order], weight[order]
    total = np.cumsum(weight)
    first = np.searchsorted(entry, np.arange(len(found)))
    left_out = frequent[term] & (total - (total - weight)[first][entry] <= MAX_LEFT_OUT)
    rest = np.bincount(entry[left_out], weight[left_out], len(found))
    entry, weight, (indexed, term) = entry[~left_out], weight[~left_out], np.unique(terms[term[~left_out]], return_inverse=True)

    def postings(entry: np.ndarray) -> Postings:
        order = np.lexsort((entry, term))
        first = np.flatnonzero(np.diff(term[order], prepend=-1) | np.diff(entry[order], prepend=-1))
        top = np.maximum.reduceat(weight[order], first) if len(first) else weight
        return Postings(np.searchsorted(term[order][first], np.arange(len(indexed) + 1)), entry[order][first], top)

    items = postings(entry)
    known = np.zeros(1 << LOOKUP_BITS, dtype=bool)
    known[indexed >> np.uint64(64 - LOOKUP_BITS)] = True
    block_rest = np.maximum.reduceat(rest, np.arange(0, len(rest), BLOCK_ITEMS)) if len(rest) else rest
    greatest = np.maximum.reduceat(items.weight, items.bounds[:-1]) if len(indexed) else np.zeros(0)
    pairs = [tuple(word_pairs(text_words(part)) for part in question_and_answer(t)) for _, t, _ in found]
    width = np.array([stretch(len(w)) for *_, w in found])
    return Index(int(width.max()), width, indexed, known, greatest, items, postings(entry // BLOCK_ITEMS), rest, block_rest, np.array([i for i, *_ in found], dtype=np.int64), words, pairs)


def candidates(index: Index, b: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages and items that can reach the threshold, and the first word of every step.

    A passage is named by its first step; steps are numbered through the block's rows.
    """
    words = np.diff(b.bounds)
    steps = -(-words // index.step)
    first_step = np.cumsum(steps) - steps
    step_start = np.repeat(b.bounds[:-1] - index.step * first_step, steps) + index.step * np.arange(steps.sum())
    hit = np.flatnonzero(index.known[hashes >> np.uint64(64 - LOOKUP_BITS)])
    term = np.searchsorted(index.indexed, hashes[hit])
    right = index.indexed[np.minimum(term, len(index.indexed) - 1)] == hashes[hit] if len(index.indexed) else np.zeros(0, dtype=bool)
    hit, term = hit[right], term[right]
    step = np.searchsorted(step_start, hit, side="right") - 1
    starts_row = np.zeros(len(step_start) + 1, dtype=bool)
    starts_row[first_step[steps > 0]] = True
    earlier = ~starts_row[step]  # the word also lies in the passage that begins a step before
    passage, term = np.concatenate([step, step[earlier] - 1]), np.concatenate([term, term[earlier]])
    needed = THRESHOLD - index.rest.max(initial=0) - 1e-9
    enough = np.bincount(passage, index.greatest[term], len(step_start)) >= needed
    key = np.unique(passage[enough[passage]] * len(index.indexed) + term[enough[passage]])
    passage, term = np.divmod(key, max(len(index.indexed), 1))
    n_blocks, n_items = max(len(index.block_rest), 1), max(len(index.rest), 1)
    at, block, weight = index.blocks.of(term)
    near, bound = sums_by(passage[at] * n_blocks + block, weight)
    near = near[bound + index.block_rest[near % n_blocks] >= THRESHOLD - 1e-9]
    at, item, weight = index.items.of(term)
    inside = np.isin(passage[at] * n_blocks + item // BLOCK_ITEMS, near)
    pair, score = sums_by(passage[at][inside] * n_items + item[inside], weight[inside])
    pair = pair[score + index.rest[pair % n_items] >= THRESHOLD - 1e-9]
    return pair // n_items, pair % n_items, step_start


def search_task(batches: Iterable[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    indexes: list[Index] = shared.value
    for batch in batches:
        doc_id, rows = batch.column("doc_id").to_numpy(), []
        for b in blocks(batch.column("text"), NON_ALPHANUMERICS):
            hashes = b.hashes(LOWER)
            for index in indexes:
                passages, items, step_start = candidates(index, b, hashes)
                for item, at in zip(items, step_start[passages], strict=True):
                    row = b.row[at]
                    words = hashes[at : min(at + 2 * index.step, b.bounds[row + 1])]
                    terms, weight = index.words[item]
                    if weight[np.isin(terms, words)].sum() >= THRESHOLD - 1e-9 and (best := best_stretch(index, item, words)):
                        rows.append((doc_id[b.first_row + row], index.item_id[item], at - b.bounds[row] + best[0], *best[1:]))
        names = ("doc_id", "item_id", "passage_start", "score", "question_overlap", "answer_overlap")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains, with the best passage.

    docs has doc_id and text, benchmark has item_id and text. passage_start counts
    words from the document's first. Null and empty texts match nothing, and rows
    without an id are left out. Rows that share an id count as one.
    """
    tables.ready(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    benchmark = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    size = benchmark.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    parts = max(1, -(-size["items"] // INDEX_ITEMS), -(-size["chars"] // INDEX_CHARS))
    known = item_statistics(benchmark)
    schema = "doc_id bigint, item_id bigint, passage_start bigint, score double, question_overlap double, answer_overlap double"
    found = []
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(build_indexes([r.item_id for r in rows], [r.text for r in rows], known))
        found.append(docs.mapInArrow(lambda batches, shared=shared: search_task(batches, shared), schema))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap", (-F.col("passage_start")).alias("before"))).alias("best")
    grouped = reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id").agg(best)
    return grouped.select("doc_id", "item_id", (-F.col("best.before")).alias("passage_start"), "best.score", "best.question_overlap", "best.answer_overlap")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_benchmark_items(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their columns as they are."""
    return docs.join(find_benchmark_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
