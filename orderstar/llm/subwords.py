"""Encode texts into the token ids of a BPE tokenizer, and decode them.

Texts are encoded by their stretches between white space, each distinct one once. Very
long stretches and texts are halved again and again, so that their pieces are encoded in
parallel by different tasks. A cut spoils tokens beside it. So when two halves are put together,
a window around the cut is encoded afresh, and grows until it has a token in common
with each half: the same id for the same characters. What lies beyond these tokens
stays as it was, since a BPE encoding is right if every two tokens in a row are. Tokens
so near to an end that the text behind it could have changed them do not count.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderstar.llm import tables

#: Most characters of a piece, and of a stretch that is not cut; those of the first window beside a cut.
PIECE_CHARS, WINDOW_CHARS = 16_384, 64
#: Characters from which on a text is cut even if it has white space: it would keep one task busy.
WHOLE_CHARS = 1_000_000
#: Characters before the end of a piece whose tokens may depend on what follows: the longest
#: added token or contraction that could begin there.
LOOK_AHEAD = 16
#: Bytes of text and tokens sent to or from a Python task at once, about.
BATCH_BYTES = 4_000_000
#: A word with the white space before it. Tokenizers drop white space or split in front of it.
STRETCH = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: Stretches whose ids a worker remembers, and those that it encodes in one call.
REMEMBERED, ENCODED_AT_ONCE = 300_000, 1_000


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """The tokenizer, and the stretches that this worker has encoded with it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def encode_stretches(stretches: list[str], tokenizer: Tokenizer) -> Iterator[tuple[str, bytes]]:
    """Each stretch with its token ids as 32-bit integers. Those that begin with white space are
    encoded many at once, as if they followed each other in a text."""
    after_space = [s for s in stretches if s[0] in " \n" and s[-1] not in " \n"]
    for i in range(0, len(after_space), ENCODED_AT_ONCE):
        part = after_space[i : i + ENCODED_AT_ONCE]
        found = tokenizer.encode("".join(part), add_special_tokens=False)
        ids = np.array(found.ids, np.int32).tobytes()
        stretch_ends = np.cumsum([len(s) for s in part])
        owner = np.searchsorted(stretch_ends, np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0], "right")
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(part)))).tolist()
        yield from zip(part, (ids[a:b] for a, b in zip([0, *ends], ends)), strict=True)
    others = [s for s in stretches if s[0] not in " \n" or s[-1] in " \n"]
    encoded = tokenizer.encode_batch_fast(others, add_special_tokens=False)
    yield from zip(others, (np.array(e.ids, np.int32).tobytes() for e in encoded), strict=True)


def encode_texts(texts: list[str], definition: str) -> list[np.ndarray]:
    """Token ids of each text. Stretches between white space are encoded once while remembered."""
    tokenizer, known = load_tokenizer(definition)
    stretches = [STRETCH.findall(t) for t in texts]
    if len(known) > REMEMBERED:
        known.clear()
    known.update(encode_stretches(list(set(chain.from_iterable(stretches)).difference(known)), tokenizer))
    return [np.frombuffer(b"".join(map(known.__getitem__, s)), np.int32) for s in stretches]


@dataclass(frozen=True)
class Encoded:
    """A text and its tokens: ids, and the characters that each stands for."""

    text: str
    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def tokens(self, first: int, last: int, shift: int) -> dict[tuple[int, ...], int]:
        """Index of each token that starts within the characters first to last, by its id and
        its characters, counted from shift. Tokens that share a character, as parts of its
        bytes, are told apart by their order."""
        lo, hi = np.searchsorted(self.start, (first, last)).tolist()
        out, at, order = {}, -1, 0
        for i, token, a, b in zip(range(lo, hi), self.ids[lo:hi].tolist(), self.start[lo:hi].tolist(), self.end[lo:hi].tolist(), strict=True):
            order = order + 1 if a == at else 0
            at = a
            out[a + shift, b + shift, order, token] = i
        return out


def encode_piece(text: str, definition: str) -> Encoded:
    found = load_tokenizer(definition)[0].encode(text, add_special_tokens=False)
    bounds = np.array(found.offsets, dtype=np.int32).reshape(-1, 2)
    return Encoded(text, np.array(found.ids, dtype=np.int32), bounds[:, 0], bounds[:, 1])


def safe_cut(text: str, at: int) -> int:
    """The first place from ``at`` on where no character belongs to the one before it: a
    combining mark, or a later letter of a Korean syllable, is never cut off."""
    while 0 < at < len(text) and (unicodedata.category(text[at])[0] == "M" or "ᅠ" <= text[at] <= "ᇿ"):
        at += 1
    return min(max(at, 0), len(text))


def cut_in_halves(text: str, piece_chars: int) -> list[str]:
    """The pieces of a text, halved until none is longer than piece_chars (unless it has no safe cut)."""
    at = safe_cut(text, len(text) // 2)
    if len(text) <= piece_chars or at == len(text):
        return [text]
    return cut_in_halves(text[:at], piece_chars) + cut_in_halves(text[at:], piece_chars)


def put_together(left: Encoded, right: Encoded, encode: Callable[[str], Encoded], window: int = WINDOW_CHARS) -> Encoded:
    """The encoding of both texts in a row."""
    text, cut = left.text + right.text, len(left.text)
    while True:
        first, last = safe_cut(text, cut - window), safe_cut(text, cut + window)
        middle = encode(text[first:last])
        # Where the window reaches an end of the text, its own tokens hold up to there.
        joint_left = (0, 0) if first == 0 else common(left.tokens(first, cut - LOOK_AHEAD, 0), middle.tokens(0, cut - first - LOOK_AHEAD, first))
        joint_right = (len(right.ids), len(middle.ids)) if last == len(text) else common(right.tokens(0, last - cut - LOOK_AHEAD, cut), middle.tokens(cut - first, last - first - LOOK_AHEAD, first))
        if joint_left and joint_right:
            (l, m), (r, n) = joint_left, joint_right
            join = lambda a, b, c: np.concatenate([a[:l], b[m:n], c[r:]])
            return Encoded(text, join(left.ids, middle.ids, right.ids), join(left.start, middle.start + first, right.start + cut), join(left.end, middle.end + first, right.end + cut))
        window *= 2


def common(side: dict[tuple[int, ...], int], middle: dict[tuple[int, ...], int]) -> tuple[int, int] | None:
    """Indexes of a token that both have, if there is one."""
    return next(((i, middle[token]) for token, i in side.items() if token in middle), None)


def put_all_together(pieces: list[Encoded], encode: Callable[[str], Encoded]) -> Encoded:
    """Join neighbours, then neighbouring pairs, and so on up to the whole text."""
    while len(pieces) > 1:
        pairs = [put_together(a, b, encode) for a, b in zip(pieces[::2], pieces[1::2], strict=False)]
        pieces = pairs + pieces[len(pairs) * 2 :]
    return pieces[0]


#: Tokens at each end of a piece that travel with their characters. Where a window needs more, it grows to the whole text.
EDGE_TOKENS = 256
PIECE = "ids array<int>, start array<int>, end array<int>"


def at_edges(n_tokens: int) -> np.ndarray:
    place = np.arange(n_tokens)
    return (place < EDGE_TOKENS) | (place >= n_tokens - EDGE_TOKENS)


def packed(pieces: list[Encoded]) -> pa.StructArray:
    columns = [(e.ids, e.start[edge], e.end[edge]) for e in pieces for edge in [at_edges(len(e.ids))]]
    return pa.StructArray.from_arrays([pa.array([c[i] for c in columns], pa.list_(pa.int32())) for i in range(3)], ["ids", "start", "end"])


def unpacked(piece: pa.StructScalar) -> Encoded:
    """The piece, with characters that match no other token's where they did not travel."""
    ids, known_start, known_end = (piece[c].values.to_numpy() for c in ("ids", "start", "end"))
    edge = at_edges(len(ids))
    start, end = np.full(len(ids), known_start[EDGE_TOKENS - 1] if not edge.all() else 0, np.int32), np.full(len(ids), -1, np.int32)
    start[edge], end[edge] = known_start, known_end
    return Encoded(piece["text"].as_py(), ids, start, end)


def encode_documents(docs: DataFrame, definition: str, piece_chars: int = PIECE_CHARS, whole_chars: int = WHOLE_CHARS) -> DataFrame:
    """The rows of docs with a column ``ids``, the token ids of their text. A null text counts as empty.

    definition is the text of a tokenizer file. Texts of over whole_chars, or with over
    piece_chars between white space, are cut into pieces that are spread over all tasks;
    equal ones are encoded once. Added tokens may hold no white space.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(encode_texts(texts.fill_null("").to_pylist(), definition), pa.list_(pa.int32()))

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([cut_in_halves(t, piece_chars) for t in texts.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf(PIECE)
    def encode_pieces(texts: pa.Array) -> pa.Array:
        return packed([encode_piece(t, definition) for t in texts.to_pylist()])

    @F.arrow_udf("array<int>")
    def join_pieces(texts: pa.Array) -> pa.Array:
        whole = [put_all_together([unpacked(p) for p in row.values], lambda t: encode_piece(t, definition)) for row in texts]
        return pa.array([e.ids for e in whole], pa.list_(pa.int32()))

    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    long_stretch = F.col("text").rlike(rf"(?<![^ \n])[^ \n]{{{piece_chars + 1}}}")
    is_long = F.coalesce((F.length("text") > piece_chars) & ((F.length("text") > whole_chars) | long_stretch), F.lit(False))
    ids, key = tables.free_name(docs, "ids"), tables.free_name(docs, "text_key")
    # Spark repeats a Python function for each other one that uses its result, unless it may give another result each time.
    short = docs.where(~is_long).withColumn(ids, encode.asNondeterministic()("text"))
    long = docs.where(is_long).withColumn(key, F.sha2("text", 256))
    pieces = long.select(F.col(key).alias("of_text"), F.posexplode(cut("text")).alias("place", "text"))
    pieces = pieces.groupBy("of_text", "place").agg(F.first("text").alias("text"))
    encoded = pieces.select("of_text", "place", "text", encode_pieces("text").alias("piece")).select("of_text", F.struct("place", "text", "piece.*").alias("piece"))
    whole = encoded.groupBy("of_text").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    whole = whole.select("of_text", join_pieces("pieces").alias(ids))
    return short.unionByName(long.join(whole, F.col(key) == F.col("of_text")).drop(key, "of_text"))


def decode_ids(ids: Column, definition: str) -> Column:
    """The text that token ids stand for, special tokens included."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array(load_tokenizer(definition)[0].decode_batch([r.values.to_numpy().tolist() for r in rows], skip_special_tokens=False), pa.string())

    return decode(ids)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the ids as little-endian 32-bit integers, in lower-case hex."""

    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        return pa.array([sha256(r.values.to_numpy().astype("<u4").tobytes()).hexdigest() for r in rows], pa.string())

    return digest(ids)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them.

    tokenizer is the path of a tokenizer file, word_bpe_49k.json in TOKENIZER_DIR if not given.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoded = encode_documents(tables.read(spark, folder, "documents").select("doc_id", "text"), definition)
    ids = F.col("ids")
    return encoded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"), ids_digest(ids).alias("ids_sha256"), F.sha2(decode_ids(ids, definition), 256).alias("decoded_sha256"))
