"""Rules that drop short, repetitive or incompressible text.

Word, symbol and repetition counts come first. Then zstandard ratios (compressed
bytes over raw bytes) of the whole text and of fixed chunks must lie in a band
for their length: text below the band repeats itself, text above it is noise
such as encoded data. Short texts compress less, so their band lies higher.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import tables
from orderstar.llm.wordhash import Words, blocks, mix, ngram_hashes

MIN_WORDS = 50
#: Most words, per cent, that may lie in a three-word sequence found again in the text.
MAX_REPEATED_PERCENT = 50
#: Bands of the compression ratio: raw bytes up to which each holds, least and greatest ratio.
BANDS = ((500, 0.35, 1.00), (2_000, 0.30, 0.85), (10_000, 0.25, 0.75), (float("inf"), 0.15, 0.72))
#: Bytes of a chunk. What is left over at a text's end belongs to its last chunk.
CHUNK_BYTES = 4096
#: Greatest share of a text's chunks that may lie outside their band.
MAX_BAD_CHUNKS = 0.5

IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
RESULT = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, ratio double, bad_chunks double, base_failed boolean, kept boolean"


def outside_band(raw: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    limits, low, high = np.array(BANDS).T
    band = np.searchsorted(limits, raw)
    return (ratio < low[band]) | (ratio > high[band])


def repeated_words(b: Words) -> np.ndarray:
    """Per row, the words inside three-word sequences that the row has at least twice."""
    grams = ngram_hashes(b.hashes(), 3)
    inside = b.row[2:] == b.row[: len(grams)] if len(grams) else np.zeros(0, dtype=bool)
    place = np.flatnonzero(inside)
    keys = mix(grams[place] + b.row[place].astype(np.uint64))
    order = np.argsort(keys)
    twin = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][twin]] = again[order[:-1][twin]] = True
    covered = np.zeros(len(b.row), dtype=bool)
    for k in range(3):
        covered[place[again] + k] = True
    return np.bincount(b.row[covered], minlength=b.rows)


def measure(texts: pa.Array) -> pa.Array:
    """The counts, ratios and verdicts of RESULT for each text."""
    zstd = zstandard.ZstdCompressor(level=3, write_content_size=False)
    parts = []
    for b in blocks(texts):
        per_row = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[b.row_start])
        n_words = np.diff(b.bounds)
        in_words = np.bincount(b.row, b.end - b.start, b.rows)
        word_chars = in_words - per_row((b.data & 0xC0) == 0x80)
        repeated = repeated_words(b)
        duplicates, ratio, bad_chunks = np.zeros(b.rows), np.zeros(b.rows), np.zeros(b.rows)
        raw = b.data.tobytes()
        for i, (lo, hi) in enumerate(zip(b.row_start[:-1].tolist(), b.row_start[1:].tolist(), strict=True)):
            text = raw[lo:hi]
            lines = [x for x in text.split(b"\n") if x and not x.isspace()]
            duplicates[i] = len(lines) - len(set(lines))
            if text:
                ratio[i] = len(zstd.compress(text)) / len(text)
                bounds = [*range(0, max(len(text) - CHUNK_BYTES, 0) + 1, CHUNK_BYTES), len(text)]
                chunks = [text[a:b] for a, b in pairwise(bounds)]
                sizes = np.array([len(c) for c in chunks])
                packed = np.array([len(zstd.compress(c)) for c in chunks]) if len(chunks) > 1 else sizes * ratio[i]
                bad_chunks[i] = outside_band(sizes, packed / sizes).mean()
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        kept = ~failed & ~outside_band(np.diff(b.row_start), ratio) & (bad_chunks <= MAX_BAD_CHUNKS)
        counts = [pa.array(x.astype(np.int64)) for x in (n_words, word_chars, per_row(IS_SYMBOL[b.data]), duplicates, repeated)]
        names = [c.split()[0] for c in RESULT.split(", ")]
        parts.append(pa.StructArray.from_arrays([*counts, *map(pa.array, (ratio, bad_chunks, failed, kept))], names))
    return pa.concat_arrays(parts) if parts else measure(pa.array([""]))[:0]


def quality_rules(text: Column) -> Column:
    """A struct of the counts, ratios and verdicts. A null text counts as empty, which fails."""
    return F.arrow_udf(measure, RESULT)(text)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, and whether the rules keep it."""
    docs = tables.read(spark, folder, "documents")
    return docs.select("doc_id", quality_rules(F.col("text")).alias("rules")).select("doc_id", "rules.*")
