"""Removing passages that stand earlier in the corpus.

A window is a run of 20 words. Every word that lies in a window whose words also
start earlier, in a document with a smaller id or earlier in the same one, is
removed. Few windows repeat, so a count-min sketch goes first:

1. Each task counts in a sketch; the sketches are added up. Not each window is
   counted, but its anchor: of the ten-word runs within it, the one with the
   least hash. Equal windows have equal anchors, and neighbouring windows mostly
   share theirs, so a sixth of the entries does.
2. The sketch never counts too low. Windows whose anchor it has seen once are
   unique and go no further; all others are grouped by their exact words.

When a corpus outgrows the largest sketch, more unique windows reach the exact
grouping; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import tables
from orderstar.llm.wordhash import blocks, mix, ngram_hashes

WINDOW_WORDS, ANCHOR_WORDS = 20, 10
#: Text bytes for each cell of a sketch row, and least and most cells (powers of two).
BYTES_PER_CELL, CELL_BITS = 32, (16, 27)
#: Cells that travel as one row when sketches are added up.
SLICE_CELLS = 1 << 18
#: An anchor counted this often has its windows grouped one by one, so that no task gets them all.
FREQUENT = 200


@dataclass
class Anchored:
    """Windows of some rows, gathered by anchor: each anchor has up to 11 windows in a row."""

    row: np.ndarray  #: row of each anchor
    start: np.ndarray  #: word, counted within the row, at which its first window starts
    anchor: np.ndarray  #: hash of the anchor's words
    bounds: np.ndarray  #: first window of each anchor, and the number of windows
    window: np.ndarray  #: hash of each window's words


def anchored_windows(texts: pa.Array) -> Iterator[Anchored]:
    for b in blocks(texts):
        words = b.hashes()
        if len(words) < WINDOW_WORDS:
            continue
        least, place = ngram_hashes(words, ANCHOR_WORDS), np.arange(len(words) - ANCHOR_WORDS + 1)
        for step in (1, 2, 4, WINDOW_WORDS - ANCHOR_WORDS + 1 - 8):  # the least of 2, 4, 8, then 11 neighbours
            lower = least[step:] < least[:-step]
            least, place = np.where(lower, least[step:], least[:-step]), np.where(lower, place[step:], place[:-step])
        window = ngram_hashes(words, WINDOW_WORDS)
        inside = np.flatnonzero(b.row[WINDOW_WORDS - 1 :] == b.row[: len(window)])
        if not len(inside):
            continue
        place = place[inside]
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        at = inside[first]
        yield Anchored(b.first_row + b.row[at], at - b.bounds[b.row[at]], least[at], np.append(first, len(inside)), window[inside])


def cells(anchor: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells of an anchor in the sketch's two rows."""
    mask = np.uint64((1 << bits) - 1)
    return (anchor & mask).astype(np.int64), ((anchor >> np.uint64(64 - bits)) & mask).astype(np.int64) + (1 << bits)


def add_counts(sketch: np.ndarray, cell: np.ndarray) -> None:
    """Count cells; a full counter stays at 255."""
    distinct, times = np.unique(cell, return_counts=True)
    sketch[distinct] = np.minimum(sketch[distinct] + times, 255)


def sketch_task(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    sketch = np.zeros(2 << bits, dtype=np.uint8)
    for batch in batches:
        for found in anchored_windows(batch.column(0)):
            for cell in cells(found.anchor, bits):
                add_counts(sketch, cell)
    pack = zstandard.ZstdCompressor(level=1).compress
    for k in range(0, len(sketch), SLICE_CELLS):
        part = sketch[k : k + SLICE_CELLS]
        if part.any():
            yield pa.record_batch({"slice": pa.array([k // SLICE_CELLS], pa.int32()), "counts": pa.array([pack(part.tobytes())], pa.binary())})


def merge_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the slices; of each cell only "twice or more" and "frequent" are kept, a bit each."""
    sums: dict[int, np.ndarray] = {}
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
            part = np.frombuffer(unpack(counts.as_py()), dtype=np.uint8)
            sums[k] = np.minimum(sums[k] + part.astype(np.uint16), 255) if k in sums else part.astype(np.uint16)
    for k, part in sums.items():
        twice, frequent = (pa.array([np.packbits(part >= least).tobytes()], pa.binary()) for least in (2, FREQUENT))
        yield pa.record_batch({"slice": pa.array([k], pa.int32()), "twice": twice, "frequent": frequent})


@dataclass(frozen=True)
class Sketch:
    bits: int
    twice: np.ndarray  #: a bit for each cell counted twice or more
    frequent: np.ndarray

    def seen(self, anchor: np.ndarray, level: np.ndarray) -> np.ndarray:
        one, two = (level[c >> 3] >> (7 - (c & 7)) & 1 for c in cells(anchor, self.bits))
        return (one & two).astype(bool)


def corpus_sketch(docs: DataFrame) -> Sketch:
    """The merged sketch of all anchors. Its bits, at most 2**26 bytes, pass through the driver."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // BYTES_PER_CELL).bit_length(), CELL_BITS[0]), CELL_BITS[1])
    parts = docs.select("text").mapInArrow(lambda batches: sketch_task(batches, bits), "slice int, counts binary")
    slices = max(1, (2 << bits) // SLICE_CELLS)
    merged = parts.repartition(min(slices, 64), "slice").mapInArrow(merge_task, "slice int, twice binary, frequent binary")
    twice, frequent = np.zeros((2 << bits) // 8, dtype=np.uint8), np.zeros((2 << bits) // 8, dtype=np.uint8)
    for row in merged.toLocalIterator():
        at = row["slice"] * SLICE_CELLS // 8
        for level, name in ((twice, "twice"), (frequent, "frequent")):
            part = np.frombuffer(row[name], dtype=np.uint8)
            level[at : at + len(part)] = part
    return Sketch(bits, twice, frequent)


def bits_of(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flags of consecutive items as the bits of one number for each group of up to 31."""
    place = np.arange(len(flags)) - np.repeat(bounds[:-1], np.diff(bounds))
    return np.add.reduceat(flags.astype(np.int64) << place, bounds[:-1]) if len(flags) else np.zeros(0, dtype=np.int64)


def later_copies(ids: np.ndarray) -> np.ndarray:
    """For each id, whether it stands earlier in the array."""
    later = np.ones(len(ids), dtype=bool)
    later[np.unique(ids, return_index=True)[1]] = False
    return later


def candidate_task(batches: Iterable[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Windows that may repeat, by anchor. Those with an earlier copy in the same batch need no
    grouping: their bits are set in "later", and they are sent without hashes, keyed by document."""
    sketch: Sketch = shared.value
    for batch in batches:
        order = np.argsort(batch.column("row_id").to_numpy(), kind="stable")
        batch = batch.take(pa.array(order))
        ids = batch.column("row_id").to_numpy()
        for found in anchored_windows(batch.column("text")):
            chosen = sketch.seen(found.anchor, sketch.twice)
            sizes = np.diff(found.bounds)
            window = found.window[np.repeat(chosen, sizes)]
            row, start, anchor, sizes = found.row[chosen], found.start[chosen], found.anchor[chosen], sizes[chosen]
            often = sketch.seen(anchor, sketch.frequent)
            single = np.repeat(often, sizes)
            if single.any():  # a row for each window of a frequent anchor
                parent = np.repeat(np.arange(len(sizes)), sizes)
                offset = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                head = single | (offset == 0)
                parent, offset = parent[head], offset[head]
                row, start = row[parent], start[parent] + offset
                anchor = np.where(often[parent], anchor[parent] ^ window[head], anchor[parent])
                sizes = np.where(often[parent], 1, sizes[parent])
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            known = later_copies(window)
            later = bits_of(known, bounds)
            done = later == (1 << sizes) - 1
            hashes = window[~np.repeat(done, sizes)].view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.where(done, 0, sizes))]), pa.int32()), pa.array(hashes))
            doc = ids[row]
            key = np.where(done, mix(doc.astype(np.uint64)), anchor).view(np.int64)
            yield pa.record_batch(
                {"key": pa.array(key), "row_id": pa.array(doc), "start": pa.array(start.astype(np.int32)), "windows": lists, "later": pa.array(np.where(done, later, 0).astype(np.int32))}
            )


def exact_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, document and start, the windows that are not the first with their words."""
    last, seen = None, np.zeros(0, dtype=np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        key, lists = batch.column("key").to_numpy(), batch.column("windows")
        sizes = lists.value_lengths().to_numpy()
        of_window = np.repeat(key, sizes)
        ids = mix(lists.flatten().to_numpy().view(np.uint64) ^ mix(of_window.view(np.uint64)))
        before = seen if key[0] == last else seen[:0]
        known = later_copies(np.concatenate([before, ids]))[len(before) :]
        carried = [before] if key[-1] == last else []
        last, seen = key[-1], np.unique(np.concatenate([*carried, ids[of_window == key[-1]]]))
        later = batch.column("later").to_numpy().astype(np.int64)
        some = sizes > 0
        later[some] = bits_of(known, np.concatenate([[0], np.cumsum(sizes[some])]))
        keep = np.flatnonzero(later)
        yield pa.record_batch(
            {"row_id": batch.column("row_id").take(pa.array(keep)), "start": batch.column("start").take(pa.array(keep)), "later": pa.array(later[keep].astype(np.int32))}
        )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(row_id, start, later): bit k of later is set if the window at word start + k also starts earlier."""
    shared = docs.sparkSession.sparkContext.broadcast(corpus_sketch(docs))
    found = docs.select("row_id", "text").mapInArrow(
        lambda batches: candidate_task(batches, shared), "key bigint, row_id bigint, start int, windows array<bigint>, later int"
    )
    return found.repartition("key").sortWithinPartitions("key", "row_id", "start").mapInArrow(exact_task, "row_id bigint, start int, later int")


def without_windows(texts: pa.Array, windows: pa.Array) -> pa.Array:
    """Each text's words, joined by one space, without those that the windows cover."""
    out, counts, removed = [], [], []
    for text, found in zip(texts.fill_null("").cast(pa.large_binary()).to_pylist(), windows, strict=True):
        words = text.split()
        counts.append(len(words))
        if found.is_valid and len(found.values):
            start, later = (found.values.field(k).to_numpy() for k in (0, 1))
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            for k in range(WINDOW_WORDS - ANCHOR_WORDS + 1):
                at = start[later >> k & 1 == 1] + k
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW_WORDS, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
        removed.append(counts[-1] - len(words))
        out.append(b" ".join(words).decode())
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for each document.

    text is what is left, its words joined by one space. Null and empty texts, and
    those of under 20 words, have nothing to remove. Rows that share a doc_id are
    documents of their own, in the order of their texts; rows without one come last.
    """
    tables.ready(docs.sparkSession)
    docs = tables.numbered(docs, tables.Scratch(docs.sparkSession, "repeated_passages"))
    windows = repeated_windows(docs).groupBy("row_id").agg(F.collect_list(F.struct("start", "later")).alias("windows"))
    kept = F.arrow_udf(without_windows, "text string, n_words bigint, n_removed bigint")
    joined = docs.join(windows, "row_id", "left")
    return joined.select("doc_id", kept("text", "windows").alias("kept")).select("doc_id", "kept.*")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many repeat earlier text, and a digest of the rest."""
    kept = remove_repeated_passages(tables.read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
