"""Fingerprints, BK-tree links and groups of near copies against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from gradeflow.llm import simhash


def slow_fingerprint(text, size=3):
    import xxhash
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(codes: dict, bits=3):
    group = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i, a in codes.items():
            for j, b in codes.items():
                if (a ^ b).bit_count() <= bits and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def test_single_shingle_hash_is_sparks_xxhash64(spark):
    row = spark.sql("SELECT xxhash64('one twö three') AS h").first()
    assert simhash.fingerprint("One twö\tthree".encode()) == row.h % 2**64


def test_groups_match_brute_force_on_odd_rows(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "ONE", "Ä b", "ä b"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(120)]
        texts.append(" ".join(base))
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(120)] = "changed"
            texts.append("\n".join(copy))
    texts.append(" ".join(rng.choice(vocabulary) for _ in range(70_000)))
    rows = [(i * 3 + 1, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string").repartition(3)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    codes = {i: slow_fingerprint(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == codes
    assert {i: r.component_id for i, r in got.items()} == slow_components(codes)


def test_links_in_a_sliced_block(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_ROWS", 7)
    monkeypatch.setattr(simhash, "SHARD_ROWS", 50)
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    codes = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for _ in range(150)}
    signed = [(int(np.uint64(c).view(np.int64)),) for c in codes]
    links = simhash.link_codes(spark.createDataFrame(signed, "code long"), 3)
    got = simhash.connected_components(links, "a", "b").collect()
    groups = {}
    for row in got:
        groups.setdefault(row.component, set()).add(row.node % 2**64)
    expected = {}
    for code, root in slow_components({c: c for c in codes}).items():
        expected.setdefault(root, set()).add(code)
    assert (sorted(map(sorted, groups.values()))
            == sorted(sorted(g) for g in expected.values() if len(g) > 1))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_null_ids_are_kept(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "q")], "doc_id long, text string")
    got = simhash.near_duplicates(docs).groupBy("doc_id", "component_id").agg(F.count("*").alias("n")).collect()
    assert {(r.doc_id, r.component_id, r.n) for r in got} == {(None, 4, 1), (4, 4, 1), (None, None, 1)}


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (4, "d e f"), (None, "q"), (None, "q"), (None, "r s"), (7, "d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, simhash.keep_one_each(docs).collect()), key=str)
    assert got == sorted([(4, "a b c"), (4, "d e f"), (None, "q"), (None, "r s")], key=str)
