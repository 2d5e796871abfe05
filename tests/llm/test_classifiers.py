"""The classifiers on held-out made-up rows."""

import random

from made_up import prose
from pyspark.sql import functions as F

from orderstar.llm import quality, tables, toxicity


def test_quality_of_unseen_texts(spark):
    tables.ready(spark)
    good = [prose(i, 40 + i) for i in range(200)]
    bad = [" | ".join(prose(1000 + i, 30 + i).upper().split()) if i % 2 else f"{prose(i, 1)} " * 90 for i in range(100)]
    rows = [(i, t, int(i < 200)) for i, t in enumerate(good + bad)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = quality.fit(df.where("doc_id % 4 <> 0"))
    right = df.where("doc_id % 4 = 0").select(((quality.quality_score(F.col("text"), model) >= quality.KEEP_FROM).cast("int") == F.col("label")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.95


def test_toxicity_needs_two_words_together(spark):
    # Made-up insults: either alone is harmless, both together are toxic.
    tables.ready(spark)
    pick, rows = random.Random(8), []
    for i in range(900):
        words = prose(i, 40).split()
        if i % 3 != 1:
            words.insert(pick.randrange(40), "zonkhead")
        if i % 3 != 2:
            words.insert(pick.randrange(40), "blorfface")
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = toxicity.fit(df.where("doc_id % 5 <> 0"))
    right = df.where("doc_id % 5 = 0").select(((toxicity.toxicity_score(F.col("text"), model) >= 0.5).cast("int") == F.col("label")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.95
