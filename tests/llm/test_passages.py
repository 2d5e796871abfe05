"""Repeated passages and benchmark items against plain searches."""

import math
import random
import re
from collections import Counter

from made_up import prose

from orderstar.llm import decontaminate, repeated_passages


def plain_removal(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words, covered = text.split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                covered.update(range(i, i + 20))
            seen.add(window)
        out[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in covered), len(words), len(covered))
    return out


def shared_texts():
    pick = random.Random(4)
    passages = [prose(100 + i, n) for i, n in enumerate((19, 20, 21, 45, 200))]
    rows = [(i, " ".join([prose(i, pick.randint(0, 40)), pick.choice(passages), prose(-i, pick.randint(0, 40)), pick.choice(passages)])) for i in range(60)]
    return [*rows, (60, "again " * 50), (61, rows[3][1])]


def test_removal_equals_plain_search(spark, monkeypatch):
    for frequent in (200, 3):  # with 3, most windows go the way of frequent anchors
        monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
        docs = spark.createDataFrame(shared_texts(), "doc_id bigint, text string").repartition(7)
        got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeated_passages.remove_repeated_passages(docs).collect()}
        assert got == plain_removal(shared_texts())


def test_a_full_sketch_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CELL_BITS", (3, 3))
    monkeypatch.setattr(repeated_passages, "SLICE_CELLS", 8)
    docs = spark.createDataFrame(shared_texts(), "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert got == plain_removal(shared_texts())


def test_benchmark_items_are_found_wherever_they_stand(spark):
    items = [(i, prose(1000 + i, 15 + 3 * i)) for i in range(40)]
    docs = [(i, " ".join([prose(i, 37 * i % 300), items[i][1].upper() if i % 3 == 0 else items[i][1], prose(-i, 50)])) for i in range(40)]
    docs += [(100 + i, prose(5000 + i, 400)) for i in range(60)]
    docs += [(200 + i, " ".join(sorted(items[i][1].split()))) for i in range(40)]  # same words, other order
    docs += [(300 + i, items[i][1][: len(items[i][1]) // 2]) for i in range(40)]  # no answer
    found = decontaminate.find_benchmark_items(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(40)}


def found_items(spark, docs, items):
    docs, items = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    return {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, items).collect()}


def test_numeric_answers_count(spark):
    question = "A farmer sells eggs at the market every morning and keeps a dozen for breakfast. How many are left?"
    items = [(1, f"{question}\n42"), (2, "12 + 30 = 42"), *((i, prose(i, 30)) for i in range(10, 30))]
    around = lambda text: f"{prose(50, 90)} {text} {prose(51, 90)}"
    docs = [(1, around(f"{question} 42")), (2, around(f"{question} 17")), (3, around(question)), (4, around("12 + 30 = 42")), (5, around("12 + 31 = 43"))]
    assert found_items(spark, docs, items) == {(1, 1), (4, 2)}


def test_repeated_and_templated_items_are_found(spark):
    around = lambda text: f"{prose(5000, 90)} {text} {prose(5001, 90)}"
    few = [(i, prose(1, 30)) for i in range(3)]
    many = [(i, prose(2, 30) if i < 11 else prose(i, 30)) for i in range(200)]
    colours, things = "red green blue white".split(), "box ball cup hat".split()
    templated = [(4 * i + j, f"The {c} {t} is in the room. Where is the {c} {t}?\nThe {c} {t} is in the room.") for i, c in enumerate(colours) for j, t in enumerate(things)]
    for items, held in ((few, range(3)), (many, range(11)), (templated, [5])):
        found = found_items(spark, [(1, around(items[held[0]][1])), (2, prose(5002, 200))], items)
        assert found >= {(1, i) for i in held} and not any(doc == 2 for doc, _ in found)


def test_a_long_item_leaves_the_verdict_on_short_ones(spark):
    question = "which river runs through the old town and under the stone bridge"
    words, filler = question.split(), prose(6000, 900).split()
    scattered = " ".join(" ".join([*filler[60 * i : 60 * i + 60], *words[i : i + 2]]) for i in range(len(words) - 1)) + " danube"
    docs = [(1, scattered), (2, f"{prose(6001, 300)} {question}? The answer is: Danube. {prose(6002, 300)}"), (3, f"{prose(6003, 70)} {prose(7000, 1000)} {prose(6004, 700)}")]
    short, long = [(1, f"{question}?\nDanube"), *((i, prose(i, 30)) for i in range(10, 30))], [(2, prose(7000, 1000))]
    assert found_items(spark, docs, short) == {(2, 1)}
    assert found_items(spark, docs, short + long) == {(2, 1), (3, 2)}


def test_question_and_answer():
    assert decontaminate.question_and_answer("What is it?\nA cat.") == ("What is it?", "A cat.")
    assert decontaminate.question_and_answer("One. Two three. Four") == ("One. Two three.", "Four")
    assert decontaminate.question_and_answer("a b c d") == ("a b", "c d")


def every_item_scored(docs, items):
    """The best score of each item in each document, with every item scored at every place."""
    words = lambda text: re.findall("[a-z0-9]+", text.lower())
    pairs = lambda w: set(zip(w, w[1:])) if len(w) > 1 else set(w)
    listed = {i: words(t) for i, t in items}
    distinct = {tuple(w) for w in listed.values()}
    df = Counter(w for item in distinct for w in set(item))
    mean, found = sum(map(len, listed.values())) / len(listed), {}
    for item_id, text in items:
        item = listed[item_id]
        length = 0.25 + 0.75 * len(item) / mean
        weight = {w: math.log(1 + (len(distinct) - df[w] + 0.5) / (df[w] + 0.5)) * n * 2.2 / (n + 1.2 * length) for w, n in Counter(item).items()}
        parts, width = [pairs(words(p)) for p in decontaminate.question_and_answer(text)], len(item) + len(item) // 2 + 8
        for doc_id, doc in docs:
            doc_words = words(doc)
            for at in range(len(doc_words)):
                here = doc_words[at : at + width]
                held = set(here) | set(zip(here, here[1:]))
                score = sum(w for t, w in weight.items() if t in held) / sum(weight.values())
                if score >= 0.6 and all(len(p & held) >= 0.6 * len(p) for p in parts):
                    found[doc_id, item_id] = max(found.get((doc_id, item_id), 0), round(score, 6))
    return found


def test_pruning_and_parts_change_no_score(spark, monkeypatch):
    pick = random.Random(3)
    items = [(i, prose(i % 20, 12 + i % 20)) for i in range(24)]
    damaged = lambda text, share: " ".join(w if pick.random() > share else "other" for w in text.split())
    docs = [(i, f"{prose(900 + i, 30)} {damaged(items[i % 24][1], 0.03 * (i % 10))} {prose(800 + i, 30)}") for i in range(48)]
    expected = every_item_scored(docs, items)
    assert 10 < len(expected) < 60
    tables = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    for most in (20_000, 6):
        monkeypatch.setattr(decontaminate, "INDEX_ITEMS", most)
        assert {(r.doc_id, r.item_id): round(r.score, 6) for r in decontaminate.find_benchmark_items(*tables).collect()} == expected
