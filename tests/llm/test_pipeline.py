"""The corpus pipeline on a small made-up folder."""

import corpus_pipeline
from made_up import SCHEMA, prose


def test_each_stage_takes_effect(spark, scratch):
    # Made-up documents: 200 good ones, 100 bad ones, and a copy, a benchmark item and a made-up key among the good.
    # Both sources are smaller than their share of the mix, so it leaves out no document.
    good = {i: prose(i, 60 + i) for i in range(200)}
    bad = {i: " | ".join(prose(i, 60).upper().split()) if i % 2 else f"{prose(i, 1)} " * 90 for i in range(200, 300)}
    good[11] = good[10]
    item = prose(5000, 40)
    good[12] = f"{good[12]} {item} {good[12]}"
    good[13] += " password = hunter2222 and more"
    rows = [(i, t, "en", "aab"[i % 3], len(t)) for i, t in (good | bad).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), *((i, prose(6000 + i, 30)) for i in range(2, 20))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not {11, 12} & set(kept) and {10, 13} <= set(kept)
    assert len([i for i in kept if i >= 200]) <= 5 and len([i for i in kept if i < 200]) >= 190
    assert kept[13].text == good[13].replace("password = hunter2222", "[SECRET]") and kept[13].n_chars == len(kept[13].text)
    assert all(kept[i].text == good[i] for i in kept if i < 200 and i != 13)
