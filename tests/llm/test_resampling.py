"""Importance resampling against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

from made_up import SCHEMA, odd_documents, prose

from orderstar.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, max_n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, max_n + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs, target, percent, min_words, max_n, buckets, seed):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    here = Counter(bucket(f) for _, t in docs for f in features(t, max_n)[1])
    there = Counter(bucket(f) for t in target for f in features(t, max_n)[1])
    big_s, big_t = sum(here.values()), sum(there.values())
    rows = []
    for doc_id, text in docs:
        words, found = features(text, max_n)
        weight = sum(math.floor(1000 * math.log((there[b] + 1) * (big_s + buckets) / ((here[b] + 1) * (big_t + buckets)))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i for i, r in enumerate(order[: len(order) * percent // 100], 1)}
    return {(r[0], *r[2:], rank.get(r[0])) for r in rows}


def test_resampling_matches_plain_python(spark):
    texts = [prose(i, 5 + 7 * (i % 11)) for i in range(300)] + ["ABC abc,ab-c  é Éa\x00b 1a2", "", None, " .,", "É"]
    docs = [(i, t) for i, t in enumerate(texts)]
    target = [prose(i, 40) for i in range(0, 60, 7)] + [None, "abc"]
    df = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in docs], SCHEMA).repartition(7)
    for percent, min_words, max_n, buckets, seed in ((10, 20, 1, 10_000, 2024), (55, 3, 3, 97, 5)):
        got = resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent, min_words, max_n, buckets, seed).collect()
        assert len(got) == len(docs) and set(map(tuple, got)) == plain_resample(docs, target, percent, min_words, max_n, buckets, seed)


def test_texts_like_the_target_are_drawn(spark):
    other_language = lambda seed: prose(seed, 60).replace(" ", "x ")
    rows = [(i, prose(i, 60) if i % 10 else other_language(i), "en", "s", 0) for i in range(400)]
    target = spark.createDataFrame([(other_language(1000 + i),) for i in range(40)], "text string")
    drawn = [r.doc_id for r in resampling.resample(spark.createDataFrame(rows, SCHEMA), target).where("rank is not null").collect()]
    assert len(drawn) == 40 and sum(d % 10 == 0 for d in drawn) > 35


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    got = resampling.resample(docs, docs, percent=50).collect()
    assert len(got) == docs.count() and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    empty = docs.limit(0)
    assert resampling.resample(empty, docs).collect() == [] and len(resampling.resample(docs, empty).collect()) == docs.count()
