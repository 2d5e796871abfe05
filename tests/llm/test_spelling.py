"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest
from made_up import SCHEMA, odd_documents

from orderstar.llm import spelling, tables


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def plain_variants(texts):
    runs = Counter("".join(c.lower() if c.isascii() else c for c in run) for t in texts if t for run in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
    near = {w: [o for o in words if one_edit_apart(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def misspelt_texts(seed, alphabet, n_words, length):
    """Made-up words, and the same with one random edit, at very different frequencies."""
    pick = random.Random(seed)
    texts = []
    for _ in range(n_words):
        word, n = "".join(pick.choice(alphabet) for _ in range(pick.randint(*length))), 1000
        while n > 1:
            texts.append(" ".join([word if pick.random() < 0.9 else word.upper()] * n))
            at, letter = pick.randrange(len(word) + 1), pick.choice(alphabet)
            word = word[:at] + pick.choice(["", letter]) + word[at + pick.randint(0, 1) :]
            n //= pick.choice([3, 11, 12])
    return texts


@pytest.mark.parametrize("alphabet, length, long_list, frequent", [("abcdefghijklmnopé", (7, 12), 1000, 100), ("ab", (7, 9), 1000, 5), ("abc", (7, 9), 3, 5), ("aÿ", (6, 16), 20, 2)])
def test_variants_match_comparing_all_pairs(spark, alphabet, length, long_list, frequent):
    texts = [*misspelt_texts(len(alphabet), alphabet, 60, length), None, "", "12 é", "Internet internet"]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)
    got = spelling.spelling_variants(docs, long_list=long_list, frequent=frequent).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_variants(texts)


def test_near_words_stand_in_a_list_that_is_looked_up():
    pick, frequent = random.Random(4), {"abc": 9, "bca": 9, "abca": 9, "aaa": 9, "aaaa": 9, "aaaaa": 9, "a\0\0": 7}
    found = 0
    for _ in range(5000):
        word = "".join(pick.choice("abc") for _ in range(pick.randint(3, 12)))
        at = pick.randrange(len(word) + 1)
        other = word[:at] + pick.choice(["", "a", "b"]) + word[at + pick.randint(0, 1) :]
        a, b = (spelling.variable_grams(w, frequent) for w in (word, other))
        sought = spelling.looked_up(a, frequent)
        assert not sought or any(a[p] in b[max(p - 1, 0) : p + 2] for p in sought)
        found += bool(sought)
    assert found > 4000


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    got = spelling.spelling_variants(docs).collect()
    assert set(map(tuple, got)) == plain_variants([r.text for r in docs.select("text").collect()])
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def test_chains_of_forms_end_at_the_last(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(13)], "word string, form string")
    assert {r.root for r in spelling.last_forms(chain, tables.Scratch(spark, "chain")).collect()} == {"w13"}


def test_tables_of_words_are_never_broadcast(spark):
    docs = spark.createDataFrame([(1, "internet " * 20 + "internat " * 2, "en", "s", 0)], SCHEMA)
    result = spelling.spelling_variants(docs)
    assert {r.word: r.root for r in result.collect()} == {"internet": "internet", "internat": "internet"}
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()


def test_only_the_most_frequent_grams_are_kept(spark):
    words = spark.createDataFrame([("abcdefg",), ("abcdxyz",), ("abcmnop",)], "word string")
    scratch = tables.Scratch(spark, "test_grams")
    assert spelling.frequent_grams(words, scratch, frequent=2) == {"abc": 3, "abcd": 2, "bcd": 2}
    assert spelling.frequent_grams(words, tables.Scratch(spark, "test_grams"), frequent=2, most=2) == {"abc": 3}
