import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tradelens.llm.benchmark_leaks import find_leaks, without_leaks
from tradelens.llm.components import connected_components
from tradelens.llm.near_copies import byte_sets, fingerprint, linked_fingerprints, near_copies


def plain_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def gap(a, b):
    return ((a ^ b) & (1 << 64) - 1).bit_count()


def test_byte_sets_meet_every_pair():
    for bits in range(7):
        sets = byte_sets(bits)
        for off in range(256):
            if off.bit_count() <= bits:
                assert any(all(not off >> p & 1 for p in s) for s in sets)


@pytest.mark.parametrize("longest_list", [10_000, 3])
def test_links_join_the_same_fingerprints_as_all_pairs(spark, longest_list):
    rng = random.Random(3)
    values = set()
    for _ in range(12):
        base = rng.getrandbits(63)
        values |= {base} | {base ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 4))) for _ in range(6)}
    links = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 3, longest_list)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == groups_of(sorted(values), lambda a, b: gap(a, b) <= 3)


def test_near_copies_match_all_pairs(make_docs, prose):
    long = prose(400)
    texts = [long, long + " end", long.upper(), None, "", " \n", "two words", "TWO words", prose(30), prose(30)]
    keys = [9, 8, 7, 6, 5, 4, 3, 2, None, 1]
    rows = near_copies(make_docs(texts, keys)).select("doc.*", "fingerprint", "group", "first").collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints == {k: plain_fingerprint(t) for k, t in zip(keys, texts)}
    known = groups_of([k for k in sorted(filter(None, keys))], lambda a, b: gap(prints[a], prints[b]) <= 3)
    assert {r.doc_id: r.group for r in rows if r.doc_id} == known
    assert sum(r.first for r in rows) == len({r.group for r in rows})


def test_fingerprint_of_a_very_long_text():
    assert fingerprint("a b c " * 100_000, 3) == plain_fingerprint("a b c " * 100_000)


def test_leaks_are_found_and_other_documents_stay(spark, make_docs, prose):
    item, long_item = prose(30), prose(300)
    changed = item.split()
    changed[-1] = "other"
    texts = [
        prose(200) + " " + item.upper() + ". " + prose(50),
        " ".join(changed),
        " ".join(item.split()[:15]) + " " + prose(60),
        prose(90),
        None,
        "",
        "x " + long_item,
        item,
        item,
    ]
    items = spark.createDataFrame([(1, item), (2, long_item), (3, "too short"), (4, None)], "item_id int, text string")
    docs = make_docs(texts, [0, 1, 2, 3, 4, 5, 6, None, 7])
    leaks = find_leaks(docs, items)
    assert {(r.key, r.item) for r in leaks.collect()} == {(0, 1), (1, 1), (6, 2), (None, 1), (7, 1)}
    assert {r.start for r in leaks.collect() if r.key == 0} == {200}
    left = without_leaks(docs, leaks)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 3, 4, 5}
    assert find_leaks(docs.filter(F.lit(False)), items).count() == 0


def test_long_items_leak_only_as_a_whole(spark, make_docs, prose):
    item = prose(125)
    words = prose(400).split()
    repeated = words[:200] + words[:200]
    edited = [w for i, w in enumerate(repeated) if i not in (70, 290)]
    texts = [
        prose(40) + " " + " ".join(item.split()[-5:]) + " " + prose(40),
        " ".join(item.split()[:70]) + " " + prose(80),
        prose(30) + " " + item,
        prose(25) + " " + " ".join(edited) + " " + prose(9),
        " ".join(words[:200]),
    ]
    items = spark.createDataFrame([(1, item), (2, " ".join(repeated))], "item_id int, text string")
    found = {(r.key, r.item): (r.start, r.similarity) for r in find_leaks(make_docs(texts), items).collect()}
    assert found.keys() == {(2, 1), (3, 2)}
    assert found[2, 1] == (30, 1.0)

    def shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def similarity(start):
        a, b = shingles(texts[3].split()[start : start + 400]), shingles(repeated)
        return (a & b).total() / (a | b).total()

    known = shingles(repeated)
    best = max((i for i in range(len(texts[3].split()) - 4) if tuple(texts[3].split()[i : i + 5]) in known), key=similarity)
    assert found[3, 2] == (best, pytest.approx(similarity(best)))
