"""Near-copy groups against a comparison of all pairs, hot keys included."""

import random

import xxhash

from basketry.llm import simhash
from basketry.llm.graph import connected_components


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        new = {n: min([root[n], *(root[m] for m in nodes if linked(n, m))]) for n in nodes}
        if new == root:
            break
        root = new
    return root


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(5)
    cluster = rng.getrandbits(64)
    prints = {0, 1, 3, 2**64 - 1, *(cluster ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(150))}
    for _ in range(60):  # chains of fingerprints one to three bits apart
        f = rng.getrandbits(64)
        for _ in range(3):
            prints.add(f)
            for b in rng.sample(range(64), rng.randint(1, 3)):
                f ^= 1 << b
    signed = [f - (1 << 64) if f >> 63 else f for f in prints]
    frame = spark.createDataFrame([(f,) for f in signed], "fp long")
    got = {r.node: r.root for r in connected_components(simhash.link_fingerprints(frame, 2)).collect()}
    want = smallest_reachable(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {f: got.get(f, f) for f in signed} == want


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_fingerprint_bits():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d a")]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint("A b\tc\x0b d\n a", 3) & (1 << 64) - 1 == want
    assert simhash.fingerprint(" \n", 3) == 0
    assert simhash.fingerprint("a B", 3) & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"a b", 42)


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "one two three four", "x"), (2, "One two three  four", "y"), (2, "One two three  four", "y"),
            (None, "one two three four", "z"), (7, None, "n"), (6, "", "e"), (None, "all alone here now", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    kept = simhash.drop_near_copies(docs, shingle=3, max_bits=2)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[1], rows[5], rows[6]]))
    groups = {(r.doc_id, r.component_id) for r in simhash.near_copy_groups(docs, 3, 2).collect()}
    assert groups == {(4, 2), (2, 2), (None, 2), (7, 6), (6, 6), (None, None)}
    assert simhash.drop_near_copies(docs.limit(0), 3, 2).count() == 0
