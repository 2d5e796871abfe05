"""Fingerprints and their groups against plain Python."""

import numpy as np
import pyarrow as pa
import xxhash
from made_up import prose

from orderstar.llm import simhash, tables
from orderstar.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    texts = [None, "", "One", "one TWO", "É é Ü", "x" * 500, *(prose(i, 3**i) for i in range(8)), "a b " * 600]
    got = simhash.fingerprints(pa.array(texts)).to_numpy().view(np.uint64).tolist()
    assert got == [plain_fingerprint(t) for t in texts]


def test_near_pairs_equal_plain_distances():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 30, dtype=np.uint64)
    flips = [seeds ^ (np.uint64(1) << rng.integers(0, 64, 30, dtype=np.uint64)) for _ in range(5)]
    values, group = np.concatenate([seeds, *flips]), np.sort(rng.integers(0, 5, 180))
    for radius in range(5):
        for step in (1, 7, 30, 60):
            near = [i for i in range(180 - step) if group[i] == group[i + step] and bin(int(values[i] ^ values[i + step])).count("1") <= radius]
            assert simhash.near_pairs(values, group, step, radius).tolist() == near


def groups_by_all_pairs(values, radius):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if bin(a ^ values[j]).count("1") <= radius:
                a_root, b_root = find(i), find(j)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return [find(i) for i in range(len(values))]


def test_links_connect_all_groups_also_when_large_groups_are_divided(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_GROUP", 10)
    tables.ready(spark)
    rng = np.random.default_rng(5)
    centre, values = 0x0123456789ABCDEF, set()
    while len(values) < 150:
        values.add(centre ^ sum({1 << int(b) for b in rng.integers(0, 40, 3)}) if len(values) < 100 else int(rng.integers(0, 2**62)))
    values = sorted(values)
    distinct = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint bigint, doc_id bigint")
    found = connected_components(simhash.fingerprint_links(distinct), tables.Scratch(spark, "test")).collect()
    component = {r.node: r.component for r in found}
    assert [component.get(i, i) for i in range(len(values))] == groups_by_all_pairs(values, 2)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 6), (6, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), tables.Scratch(spark, "test")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
