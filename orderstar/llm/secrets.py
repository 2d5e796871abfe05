"""Secrets in texts: known forms, and strings that are random by statistical tests.

Three patterns find values assigned to names such as ``password``, cloud access
keys and long hexadecimal numbers. Beyond those, every long run of key characters
is put to a battery of tests over the alphabet of the encoding it seems to be in:
a chi-squared test that all symbols are equally likely, a runs test about the
alphabet's middle, and the correlation of neighbouring symbols. A string that
passes looks random, but a short one may pass by chance. So it is also weighed
how likely ordinary text is to spell the string, against random symbols of its
alphabet. Text seldom keeps to sixteen symbols, changes between letters and digits
or uses rare letters as often as others, so a few dozen symbols tell the two apart
in any encoding. A text's strings are reported under a limit on the share of false
discoveries among them (Benjamini-Hochberg).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import tables

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 8
ACCESS_KEY, HEX_NUMBER = "AKIA[A-Z0-9]{12,}", "[0-9a-f]{32,}"
#: Runs of key characters that are tested for randomness, with the padding of base 32 or 64. A run
#: may start after an equals sign, as in NAME=VALUE.
KEY_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,6}(?![A-Za-z0-9+/_=-])"

#: Encodings, smallest alphabet first, with the symbols in order of value.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = (
    *(DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, LOWER + "234567", UPPER + "234567"),
    *(DIGITS + LOWER, DIGITS + UPPER, UPPER + LOWER, DIGITS + UPPER + LOWER, DIGITS + UPPER + LOWER + "+/-_"),
)
#: Per cent of the letters a to z in English, German, French and Spanish text.
LETTER_SHARES = (
    (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.07),
    (6.5, 1.9, 2.7, 5.1, 16.4, 1.7, 3.0, 4.6, 6.6, 0.27, 1.4, 3.4, 2.5, 9.8, 2.6, 0.67, 0.02, 7.0, 7.3, 6.2, 4.2, 0.85, 1.9, 0.03, 0.04, 1.1),
    (7.6, 0.9, 3.3, 3.7, 14.7, 1.1, 0.87, 0.74, 7.5, 0.61, 0.07, 5.5, 3.0, 7.1, 5.8, 2.5, 1.4, 6.7, 7.9, 7.2, 6.3, 1.8, 0.05, 0.43, 0.13, 0.33),
    (11.5, 2.2, 4.0, 5.0, 12.2, 0.69, 1.8, 0.7, 6.2, 0.49, 0.01, 5.0, 3.2, 6.7, 8.7, 2.5, 0.88, 6.9, 8.0, 4.6, 2.9, 1.1, 0.02, 0.22, 1.0, 0.47),
)
#: Least share, as names and foreign words use letters that a language hardly has.
LEAST_SHARE = 0.1
#: Chance that ordinary text stays among digits, capitals, small letters or other signs for another symbol.
SAME_KIND = 0.8
KINDS_OF_SYMBOLS = "[0-9]+|[A-Z]+|[a-z]+|[+/_-]+"
#: Each test rejects randomness beyond so many standard deviations; all three together reject
#: about one random string in a hundred.
MAX_DEVIATION = 2.8
FALSE_DISCOVERIES = 0.01

MARK = "[SECRET]"
#: Characters of the strips that a text is cut into while it is redacted.
STRIP_CHARS = 256
#: No text is as long as this.
LAST_PLACE = 2**31 - 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str


KINDS = (Kind("assign", ASSIGNED), Kind("access", ACCESS_KEY), Kind("hex", HEX_NUMBER))
RANDOM = Kind("random", KEY_RUN)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once, however often use names it."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's whole numbers (from 0), it and all before it combined: their sum, or the greatest.

    Appending to an array copies it. So the array is cut into about as many blocks as
    each has numbers, and no long array is ever appended to.
    """
    nothing = F.array().cast("array<int>")
    last = lambda a: F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0))
    within = lambda a: F.aggregate(a, nothing, lambda done, x: F.array_append(done, combine(last(done), x)))

    def in_blocks(a: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(a))).cast("int")
        starts = F.sequence(F.lit(1), F.size(a), width)
        return F.transform(starts, lambda at: within(F.slice(a, at, width)))

    def carried(blocks: Column) -> Column:
        before = within(F.transform(blocks, last))
        return bound(before, lambda ends: F.flatten(F.transform(blocks, lambda b, i: bound(F.coalesce(F.get(ends, i - 1), F.lit(0)), lambda e: F.transform(b, lambda x: combine(e, x))))))

    return bound(numbers, lambda a: F.when(F.size(a) == 0, nothing).otherwise(bound(in_blocks(a), carried)))


def add(a: Column, b: Column) -> Column:
    return a + b


def found_at(text: Column, pattern: str, number: int) -> Column:
    """Spans (start, kind, end) of a pattern's matches, in characters, and the matches.

    Spark gives the matches and the pieces between them; adding up their lengths
    gives the places.
    """
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int,text:string>>")

    def placed(matches: Column) -> Column:
        before = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        ends = running(F.zip_with(before, matches, lambda p, m: F.length(p) + F.length(m)), add)
        return F.zip_with(matches, ends, lambda m, end: F.struct((end - F.length(m)).alias("start"), F.lit(number).alias("kind"), end.alias("end"), m.alias("text")))

    return F.when(text.rlike(pattern), bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(nothing)


def long_enough(span: Column) -> Column:
    """An assigned value has a least length; the other patterns hold theirs."""
    return (span["kind"] != 0) | (F.length(F.regexp_extract(span["text"], ASSIGNED, 1)) >= MIN_ASSIGNED)


def text_bits(token: Column) -> Column:
    """Minus the binary logarithm of the chance that ordinary text, in the language that suits best, spells the token."""
    costs = [[-math.log2(max(x, LEAST_SHARE) / sum(max(y, LEAST_SHARE) for y in shares)) for x in shares] for shares in LETTER_SHARES]
    count = lambda pattern: F.regexp_count(token, F.lit(pattern))
    runs = count(KINDS_OF_SYMBOLS)
    kinds = 2 - (runs - 1) * math.log2((1 - SAME_KIND) / 3) - (count("[^=]") - runs) * math.log2(SAME_KIND)
    letters = F.regexp_extract_all(F.lower(token), F.lit("[a-z]"), F.lit(0))
    spelled = F.transform(F.array(*(F.array(*map(F.lit, c)) for c in costs)), lambda c: F.aggregate(letters, F.lit(0.0), lambda sum_, x: sum_ + F.get(c, F.ascii(x) - ord("a"))))
    return kinds + count("[0-9]") * math.log2(10) + count("[+/_-]") * 2 + F.array_min(spelled)


def text_probability(token: Column) -> Column:
    """A bound on the chance that ordinary text looks as random as the token; 1 if the token is not random.

    It is the token's likelihood as ordinary text over that as random symbols of one of
    the alphabets: text reaches a ratio below p with a chance of at most p.
    """
    symbols = F.filter(F.split(token, ""), lambda c: (c != "") & (c != "="))
    alphabet = reduce(
        lambda rest, a: F.when(token.rlike(f"^[{a.replace('-', '')}{'-' if '-' in a else ''}]+=*$"), F.lit(a)).otherwise(rest), reversed(ALPHABETS[:-1]), F.lit(ALPHABETS[-1])
    )
    start = F.struct(symbols.alias("symbols"), alphabet.alias("alphabet"), text_bits(token).alias("text_bits"))

    def with_codes(s: Column) -> Column:
        codes = F.transform(s["symbols"], lambda c: F.instr(s["alphabet"], c) - 1)
        pairs = F.aggregate(F.array_distinct(s["symbols"]), F.lit(0.0), lambda sum_, c: sum_ + F.pow(F.size(F.filter(s["symbols"], lambda x: x == c)), F.lit(2)))
        return F.struct(F.size(s["symbols"]).cast("double").alias("n"), F.length(s["alphabet"]).cast("double").alias("k"), codes.alias("codes"), pairs.alias("pairs"), s["text_bits"])

    def with_tests(s: Column) -> Column:
        n, k, codes = s["n"], s["k"], s["codes"]
        middle = (k - 1) / 2
        neighbours = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(neighbours, lambda p: (p["a"] > middle) != (p["b"] > middle)))
        together = F.aggregate(neighbours, F.lit(0.0), lambda t, p: t + (p["a"] - middle) * (p["b"] - middle))
        chi = k / n * s["pairs"] - n
        spread = F.sqrt(2 * (k - 1) * (1 - 1 / n))
        return F.struct(
            ((chi - (k - 1)) / spread).alias("chi"),
            ((changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)).alias("runs"),
            (together / ((k * k - 1) / 12) / F.sqrt(n - 1)).alias("serial"),
            F.least(F.lit(1.0), F.pow(F.lit(2.0), n * F.log2(k) + math.log2(len(ALPHABETS)) - s["text_bits"])).alias("text"),
        )

    def verdict(s: Column) -> Column:
        passes = (s["chi"] <= MAX_DEVIATION) & (F.abs(s["runs"]) <= MAX_DEVIATION) & (F.abs(s["serial"]) <= MAX_DEVIATION)
        return F.when(passes, s["text"]).otherwise(1.0)

    value = F.array(start)
    for step in (with_codes, with_tests, verdict):
        value = F.transform(value, step)
    return value[0]


def random_spans(spans: Column) -> Column:
    """Of one text's tested strings, those reported with a bounded share of false discoveries."""
    scored = F.transform(spans, lambda s: F.struct(text_probability(s["text"]).alias("p"), s.alias("span")))

    def discoveries(all_: Column) -> Column:
        ranked = F.transform(F.array_sort(F.transform(all_, lambda x: x["p"])), lambda p, i: F.struct(p.alias("p"), (i + 1).alias("rank")))
        limit = F.array_max(F.transform(F.filter(ranked, lambda r: r["p"] <= FALSE_DISCOVERIES * r["rank"] / F.size(all_)), lambda r: r["p"]))
        return bound(limit, lambda most: F.transform(F.filter(all_, lambda x: x["p"] <= most), lambda x: x["span"]))

    return bound(scored, discoveries)


def apart_from(known: Column, tested: Column) -> Column:
    """The tested spans that overlap no known one.

    In order of their starts, a span overlaps an earlier known one if the greatest end so far
    lies behind its start. Read from the back, the same holds for later ones.
    """

    def reach(spans: Column) -> Column:
        back = F.transform(F.reverse(spans), lambda s: F.when(s["kind"] < len(KINDS), LAST_PLACE - s["start"]).otherwise(0))
        ends = running(F.transform(spans, lambda s: F.when(s["kind"] < len(KINDS), s["end"]).otherwise(0)), F.greatest)
        return F.arrays_zip(spans.alias("span"), ends.alias("before"), F.reverse(running(back, F.greatest)).alias("after"))

    free = lambda s: (s["span"]["kind"] == len(KINDS)) & (s["before"] <= s["span"]["start"]) & (LAST_PLACE - s["after"] >= s["span"]["end"])
    apart = bound(F.array_sort(F.concat(known, tested)), lambda spans: F.transform(F.filter(reach(spans), free), lambda s: s["span"]))
    return F.when((F.size(known) > 0) & (F.size(tested) > 0), apart).otherwise(tested)


def secret_spans(text: Column) -> Column:
    """Secrets of a text as (start, kind, end), by start and then kind: kinds 0 to 2 are
    KINDS, 3 is a random string that overlaps none of them. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    known = F.concat(*(F.filter(found_at(text, kind.pattern, i), long_enough) for i, kind in enumerate(KINDS)))
    tested = found_at(text, RANDOM.pattern, len(KINDS))

    def combine(both: Column) -> Column:
        apart = apart_from(both["known"], both["tested"])
        kept = bound(apart, lambda a: F.when(F.size(a) > 0, random_spans(a)).otherwise(a))
        return F.array_sort(F.transform(F.concat(both["known"], kept), lambda s: F.struct(*(s[c].alias(c) for c in ("start", "kind", "end")))))

    return bound(F.struct(known.alias("known"), tested.alias("tested")), combine)


def span_names(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*(F.lit(k.name) for k in (*KINDS, RANDOM)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each secret replaced by MARK; secrets that overlap or touch become one.

    spans are in order. Finding a place in a long text takes time, so the text is cut into
    short strips first, and what lies between two secrets is taken from its own strips.
    """

    def cut(strips: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / STRIP_CHARS).cast("int")
        own = F.slice(strips, first + 1, F.floor(end / STRIP_CHARS).cast("int") - first + 1)
        return F.substring(F.array_join(own, ""), start - first * STRIP_CHARS + 1, end - start)

    def replaced(x: Column) -> Column:
        def part(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(x["ends"], i - 1), F.lit(0))
            return F.when((span["start"] > before) | (i == 0), F.concat(cut(x["strips"], before, span["start"]), F.lit(MARK))).otherwise("")

        rest = cut(x["strips"], F.element_at(x["ends"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(x["spans"], part), ""), rest)

    def with_strips(s: Column) -> Column:
        strips = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{STRIP_CHARS}}}"), F.lit(0))
        ends = running(F.transform(s, lambda x: x["end"]), F.greatest)
        return F.when(F.size(s) > 0, bound(F.struct(s.alias("spans"), ends.alias("ends"), strips.alias("strips")), replaced)).otherwise(text)

    return bound(spans, with_strips)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts, a digest of those of known form, and all places."""
    docs = tables.read(spark, folder, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("found", lambda s: s["kind"] < len(KINDS))
    counts = [count(i).alias(f"n_{kind.name}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_names(known), 256).alias("base_sha256"), span_names(F.col("found")).alias("spans"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with their secrets replaced; a column n_chars follows the new text."""
    found = docs.withColumn("text", redact(docs["text"], secret_spans(docs["text"])))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found
