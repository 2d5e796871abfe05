"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles, so similar texts differ in few bits. Fingerprints within
the radius must agree in at least two of four 16-bit blocks; those that share
two blocks are compared bit-sliced: the bits of many fingerprints lie in 64
planes, and a few logical operations on a plane advance 64 distances at once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import tables
from orderstar.llm.components import connected_components
from orderstar.llm.wordhash import blocks

SEED = 42
SHINGLE_WORDS, RADIUS = 3, 2
#: Fingerprints in a comparison task, about, and most in a group before it is divided by further bits.
TASK_ROWS, LARGE_GROUP = 200_000, 20_000

#: The five multipliers of XXH64.
P1, P2, P3, P4, P5 = (
    np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """XXH64 of many slices of a byte array, all short ones at once."""
    size = end - start
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    fours = np.ndarray(len(data) + 1, dtype="<u4", buffer=padded, strides=(1,))
    h = size.astype(np.uint64) + np.uint64(SEED) + P5
    at = start.copy()
    for least in (8, 16, 24):
        k = np.flatnonzero(size >= least)
        h[k] = _turn(h[k] ^ (_turn(eights[at[k]] * P2, 31) * P1), 27) * P1 + P4
        at[k] += 8
    k = np.flatnonzero(end - at >= 4)
    h[k] = _turn(h[k] ^ (fours[at[k]].astype(np.uint64) * P1), 23) * P2 + P3
    at[k] += 4
    for _ in range(3):
        k = np.flatnonzero(at < end)
        h[k] = _turn(h[k] ^ (padded[at[k]].astype(np.uint64) * P5), 11) * P1
        at[k] += 1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    h ^= h >> np.uint64(32)
    long = np.flatnonzero(size >= 32)
    if len(long):
        raw = data.tobytes()
        h[long] = [xxhash.xxh64_intdigest(raw[i:j], SEED) for i, j in zip(start[long].tolist(), end[long].tolist(), strict=True)]
    return h


def majority(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per row of hashes, the bits set in over half of them; 0 for an empty row.

    Eight counters of a byte each share a number, so sums run over at most 255 hashes.
    """
    out = np.zeros(len(bounds) - 1, dtype=np.uint64)
    sizes = np.diff(bounds)
    rows = np.flatnonzero(sizes)
    if not len(rows):
        return out
    pieces = -(-sizes[rows] // 255)
    first = np.cumsum(pieces) - pieces
    starts = np.repeat(bounds[:-1][rows] - 255 * first, pieces) + 255 * np.arange(pieces.sum())
    for bit in range(8):
        ones = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(ones, starts).astype("<u8").view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(sums, first, axis=0, dtype=np.int64)
        for byte in range(8):
            out[rows] |= (2 * counts[:, byte] > sizes[rows]).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Each text's fingerprint as a signed number; 0 for one without words."""
    raw = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    plain = pa.array([b" ".join(t.lower().split()) for t in raw], pa.large_binary()).cast(pa.large_string())
    parts = [np.zeros(0, dtype=np.uint64)]
    for b in blocks(plain):
        words = np.diff(b.bounds)
        shingles = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
        bounds = np.concatenate([[0], np.cumsum(shingles)])
        first = np.arange(bounds[-1]) + np.repeat(b.bounds[:-1] - bounds[:-1], shingles)
        last = np.minimum(first + shingle_words, np.repeat(b.bounds[1:], shingles)) - 1
        parts.append(majority(xxh64(b.data, b.start[first], b.end[last]), bounds))
    return pa.array(np.concatenate(parts).view(np.int64))


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed 64-bit number."""

    def fingerprint(texts: pa.Array) -> pa.Array:
        return fingerprints(texts, shingle_words)

    return F.arrow_udf(fingerprint, "bigint")(text)


def near_pairs(values: np.ndarray, group: np.ndarray, step: int, radius: int) -> np.ndarray:
    """Places i where values i and i + step are of one group and differ in at most radius bits.

    The bit planes of all differences are counted with a carry-save counter.
    After every eight planes, words whose 64 distances all exceed the radius are dropped.
    """
    same = np.flatnonzero(group[step:] == group[:-step])
    if not len(same):
        return same
    difference = values[same] ^ values[same + step]
    padded = np.zeros(-(-len(same) // 64) * 64, dtype="<u8")
    padded[: len(same)] = difference
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    alive = np.arange(planes.shape[1])
    digits = [np.zeros(len(alive), dtype=np.uint64) for _ in range((radius + 1).bit_length())]
    over = np.zeros(len(alive), dtype=np.uint64)
    for start in range(0, 64, 8):
        for plane in planes[start : start + 8, alive]:
            carry = plane
            for k, digit in enumerate(digits):
                digits[k], carry = digit ^ carry, digit & carry
            over |= carry
            above = np.zeros_like(over)  # whether the counter exceeds the radius, from its highest digit down
            equal = ~above
            for k in reversed(range(len(digits))):
                if radius >> k & 1:
                    equal &= digits[k]
                else:
                    above |= equal & digits[k]
                    equal &= ~digits[k]
            over |= above
        stay = over != np.uint64(0xFFFFFFFFFFFFFFFF)
        alive, over, digits = alive[stay], over[stay], [d[stay] for d in digits]
    near = np.unpackbits((~over).astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(near)
    place = alive[word] * 64 + bit
    return same[np.sort(place[place < len(same)])]


def _links(rows: pa.Table, radius: int) -> pa.Table:
    """Links enough to connect all near fingerprints of each group: never more than it has rows."""
    rows = rows.sort_by([(c, "ascending") for c in ("blocks", "shared", "fingerprint")])
    column = lambda name: rows[name].to_numpy()
    values, docs = column("fingerprint").view(np.uint64), column("doc_id")
    new = np.ones(len(values), dtype=bool)
    new[1:] = np.any([column(c)[1:] != column(c)[:-1] for c in ("blocks", "shared")], axis=0)
    group = np.cumsum(new)
    size = np.bincount(group)[group]
    root, found = np.arange(len(values)), []
    active = np.arange(len(values))
    for step in range(1, int(size.max(initial=1))):
        if step & (step - 1) == 0:
            active = np.flatnonzero(size > step)
        near = near_pairs(values[active], group[active], step, radius)
        a, b = active[near], active[near + step]
        apart = root[a] != root[b]
        for i, j in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            while root[i] != i:
                i = root[i]
            while root[j] != j:
                j = root[j]
            if i != j:
                root[max(i, j)] = min(i, j)
                found.append((i, j))
        while found and (root[root] != root).any():
            root = root[root]
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": docs[pairs[:, 0]], "b": docs[pairs[:, 1]]})


def block_masks(bits: range | np.ndarray, radius: int) -> list[int]:
    """Masks of every two of radius + 2 blocks of the bits. Numbers that differ in at most
    radius of the bits agree under at least one mask."""
    parts = [sum(1 << int(b) for b in part) for part in np.array_split(bits, radius + 2)]
    return [one | two for one, two in combinations(parts, 2)]


def signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask)


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect fingerprints within the radius.

    distinct has one row (fingerprint, doc_id) for each fingerprint. Two within the
    radius agree in two of radius + 2 blocks, so each is sent to the groups of every
    two blocks. A group of over LARGE_GROUP fingerprints is divided in the same way
    by its other bits, which leaves out no pair. With radius 2, fingerprints then
    agree in 48 bits, so no group can have more than 65,536.
    """
    masks = block_masks(range(64), radius)
    finer = [[mask | m for m in block_masks(np.array([b for b in range(64) if not mask >> b & 1]), radius)] for mask in masks]

    def grouped(rows: DataFrame, choice: Column, first: Column) -> DataFrame:
        """A row for each mask of the choice, with the mask's number and the bits under it."""
        sent = rows.select("fingerprint", "doc_id", first.alias("first"), F.posexplode(choice).alias("place", "mask"))
        return sent.select("fingerprint", "doc_id", (F.col("first") + F.col("place")).alias("blocks"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))

    groups = grouped(distinct, F.array(*map(signed, masks)), F.lit(0))
    # Few groups have two members, so their counts are mostly small enough to be broadcast, and single members never move.
    sizes = groups.groupBy("blocks", "shared").count().where(F.col("count") > 1)
    members = groups.join(sizes, ["blocks", "shared"])
    divided = grouped(
        members.where(F.col("count") > LARGE_GROUP),
        F.get(F.array(*(F.array(*map(signed, m)) for m in finer)), F.col("blocks")),
        (F.col("blocks") + 1) * len(masks),
    )
    members = members.where(F.col("count") <= LARGE_GROUP).drop("count").unionByName(divided)
    tasks = max(16, distinct.count() * len(masks) // TASK_ROWS)
    compare = lambda rows: _links(rows, radius)
    return members.groupBy(F.pmod(F.xxhash64("blocks", "shared"), F.lit(tasks))).applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each document.

    Documents are linked if their fingerprints differ in at most radius bits; the
    component is the smallest doc_id that links reach. Null texts and those without
    words have fingerprint 0 and are linked like any other. Exact copies meet as one
    fingerprint before anything is compared. Rows that share a doc_id are one
    document; rows without one belong to no component (null).
    """
    tables.ready(docs.sparkSession)
    scratch = tables.Scratch(docs.sparkSession, "near_duplicates")
    prints = scratch.save(docs.select("doc_id", simhash(docs["text"], shingle_words).alias("fingerprint")), "fingerprints")
    distinct = scratch.save(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct")
    components = connected_components(fingerprint_links(distinct, radius), scratch)
    named = distinct.join(components, distinct["doc_id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", component)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal, and its group of near duplicates."""
    found = near_duplicates(tables.read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents without all near duplicates but the one with the smallest doc_id.
    Rows without a doc_id stay, as do all rows of a doc_id that stays."""
    dropped = near_duplicates(docs, shingle_words, radius).where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
