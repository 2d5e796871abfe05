"""Every operator on nulls, empty and long texts, repeated rows, clashing columns, and empty tables."""

import pytest
from made_up import odd_documents
from pyspark.sql import functions as F

from orderstar.llm import decontaminate, main_text, mixing, quality, quality_rules, repeated_passages, secrets, simhash, tables, toxicity


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    tables.ready(spark)
    found = odd_documents(spark)
    return found if request.param == "odd" else found.limit(0)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (6, 0, 1), (None, 1, 1), (7, None, None)], "doc_id bigint, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, None), (None, "some words of an item. And an answer."), (2, ""), (3, "...")], "item_id bigint, text string")


def test_row_for_row_operators_return_every_row(spark, docs, labels):
    n = docs.count()
    rules = docs.select(quality_rules.quality_rules("text").alias("r")).select("r.*").collect()
    assert len(rules) == n and all(r.kept is False for r in rules if r.n_words < 50)
    assert all(r[0] is not None for r in docs.select(main_text.page_text(F.col("text"))).collect())
    assert all(r[0] is not None for r in docs.select(secrets.secret_spans(F.col("text"))).collect())
    for module in (quality, toxicity):
        model = module.fit_on_labels(docs, labels)
        score = quality.quality_score if module is quality else toxicity.toxicity_score
        assert all(0 <= r[0] <= 1 for r in docs.select(score(F.col("text"), model)).collect())


def test_repeated_rows_are_copies_of_each_other(docs):
    kept = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(kept) == docs.count()
    of_first = sorted(r.n_removed for r in kept if r.doc_id in (1, 7))
    assert of_first == ([0, 80, 80] if kept else [])


def test_near_duplicates_of_odd_rows(docs):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.component_id) for r in found} == ({(1, 1), (2, 2), (3, 2), (4, 2), (5, 5), (None, None), (6, 6), (7, 1)} if found else set())
    left = simhash.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == ([0, 0, 1, 1, 2, 5, 6] if found else [])


def test_stages_keep_columns(docs, labels, benchmark):
    for out in (quality.keep_good_documents(docs, labels), decontaminate.drop_contaminated(docs, benchmark), secrets.redact_documents(docs)):
        assert out.columns == docs.columns
        out.collect()
    assert decontaminate.drop_contaminated(docs, benchmark).count() == docs.count()


def test_mix_of_odd_rows(docs):
    mix = mixing.mix_sources(docs).collect()
    assert len(mix) == docs.count()
    assert all(0 <= r.taken <= 2 * r.size for r in mix)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "_mix"]
    assert mixed.count() <= docs.count()


def test_benchmark_without_items(spark, docs, benchmark):
    assert decontaminate.find_benchmark_items(docs, benchmark.limit(0)).count() == 0
